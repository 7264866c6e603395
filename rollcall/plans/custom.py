"""Run user-supplied SQL as a daily job."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollcall.days import DATE_COLUMN, DayRange
from rollcall.functions import register_functions, with_any_types
from rollcall.plans.family import read_stored_rows
from rollcall.session import clone_session
from rollcall.sources.folders import Folder
from rollcall.sources.inputs import SCHEMAS, Inputs
from rollcall.sources.tables import Warehouse, with_generated_time
from rollcall.vocabulary import DEFAULT_DAYS

EXAMPLE_FILE = Path(__file__).parent / "examples" / "desktop_habits.sql"


def custom_sql_job(
    spark: SparkSession,
    source_dir: str,
    sql_file: str | Path = EXAMPLE_FILE,
    destination: str | None = None,
    submission_date: date = DEFAULT_DAYS.last,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run a SQL file for one date and write the result to that date's partition of a table.

    The query references raw and stored tables by unqualified name (raw tables take precedence)
    and the date as ``:submission_date``. It may call the library's functions, with ``mode_last``
    and ``get_key`` accepting any type. Every row's ``submission_date`` must equal that date, or
    nothing is written. The ``destination`` table name defaults to the file's stem.
    """
    query = Path(sql_file).read_text(encoding="utf-8")
    session = clone_session(spark)
    inputs = Inputs(session, source_dir)
    warehouse = Warehouse(session, warehouse_dir)
    query_tokens = set(re.findall(r"\w+", query.lower()))
    for name in query_tokens.intersection(Folder(session, warehouse.folder).names("")):
        if (table := warehouse.table(name)).exists():
            table.read().createOrReplaceTempView(name)
    source_tables = (
        name.removesuffix(".parquet") for name in Folder(session, source_dir).names("")
    )
    for name in query_tokens.intersection(source_tables):
        read_source = inputs.read if name in SCHEMAS else inputs.read_as_delivered
        read_source(name).createOrReplaceTempView(name)
    register_functions(session)

    result = session.sql(with_any_types(query), args={DATE_COLUMN: submission_date})
    if (DATE_COLUMN, "date") not in result.dtypes:
        raise ValueError(f"{sql_file} gives no date column {DATE_COLUMN}")
    name, day = destination or Path(sql_file).stem, DayRange.single(submission_date)
    table = Warehouse(spark, warehouse.folder).table(name)
    table.replace(with_generated_time(result), day)
    return read_stored_rows(table, day)
