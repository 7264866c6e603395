"""Load landing files into tables and quarantine invalid lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollcall.functions.names import get_leaf_paths
from rollcall.session import materialize, run_concurrently
from rollcall.sources.detection import detect_json_schema
from rollcall.sources.files import ensure_min_partitions, read_files, read_lines
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.sources.parsing import (
    accepted,
    parse_csv_lines,
    parse_json_lines,
    get_rejected_lines,
)
from rollcall.sources.tables import Table, Warehouse
from rollcall.vocabulary import PAGES_VISITED

DESKTOP_LINE_SCHEMA = f"""
    {DELIVERY_DATE} DATE NOT NULL,
    client_id STRING NOT NULL,
    active_hours_sum DOUBLE NOT NULL,
    attribution STRUCT<source: STRING NOT NULL> NOT NULL,
    {PAGES_VISITED} BIGINT"""

EXPORT_LINE_SCHEMA = """
    user_id STRING, event_type STRING, country STRING,
    event_date DATE NOT NULL, event_time TIMESTAMP_NTZ"""


def landing_lines(
    inputs: Inputs, extension: str, files_dir: str | None = None
) -> DataFrame:
    """Read the lines to load from the files in ``files_dir`` if given, else the landing table."""
    if files_dir:
        return ensure_min_partitions(read_lines(inputs.spark, files_dir, extension))
    lines_df = inputs.read("landing_lines")
    return ensure_min_partitions(
        lines_df.filter(lines_df.file_name.endswith(extension))
    )


def load_parsed(
    parsed_df: DataFrame, warehouse: Warehouse, name: str, day_column: str
) -> DataFrame:
    """Overwrite table ``name`` with valid records and ``<name>_quarantine`` with rejected lines.

    Returns each line's id, status and values. All three outputs share a single parsing pass.
    """
    materialized_df = materialize(parsed_df)
    table = warehouse.table(name, day_column)
    quarantine = warehouse.table(f"{name}_quarantine", day_column=None)
    writes = [
        (table, accepted(materialized_df)),
        (quarantine, get_rejected_lines(materialized_df).hint("rebalance")),
    ]
    run_concurrently(
        warehouse.spark, (partial(target.overwrite, df) for target, df in writes)
    )
    return materialized_df.selectExpr(
        "line_id", "status", *get_leaf_paths(materialized_df.schema["record"])
    )


def load_desktop_ndjson(
    spark: SparkSession,
    source_dir: str,
    files_dir: str | None = None,
    schema: str = DESKTOP_LINE_SCHEMA,
    day_column: str = DELIVERY_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load JSON lines into ``desktop_loaded``, and return each line's status and values.

    Fields that ``schema`` declares NOT NULL are required.
    """
    lines_df = landing_lines(Inputs(spark, source_dir), ".ndjson", files_dir)
    parsed_df = parse_json_lines(lines_df, schema)
    return load_parsed(
        parsed_df, Warehouse(spark, warehouse_dir), "desktop_loaded", day_column
    )


def load_export_csv(
    spark: SparkSession,
    source_dir: str,
    files_dir: str | None = None,
    schema: str = EXPORT_LINE_SCHEMA,
    day_column: str = "event_date",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load CSV lines into ``export_loaded``, and return each line's status and values."""
    lines_df = landing_lines(Inputs(spark, source_dir), ".csv", files_dir)
    parsed_df = parse_csv_lines(lines_df, schema)
    return load_parsed(
        parsed_df, Warehouse(spark, warehouse_dir), "export_loaded", day_column
    )


def load_files(table: Table, path: str, schema: str) -> None:
    """Overwrite a table from trusted files, inferring the format from the file extension."""
    table.overwrite(read_files(table.spark, path, schema))


def profile_desktop_load(loaded_df: DataFrame) -> DataFrame:
    """Compute daily metrics that reveal rows, nesting, nulls or characters lost during a load."""
    return loaded_df.groupBy(DELIVERY_DATE).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT client_id) AS clients"),
        expr("count_if(attribution IS NULL) AS null_attribution"),
        expr("count_if(country IS NULL) AS null_country"),
        expr("coalesce(sum(length(attribution.content)), 0) AS content_chars"),
    )


def detect_landing_schema(
    spark: SparkSession, source_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Infer the schema of the landing JSON files from all their lines, and report conflicts."""
    return detect_json_schema(
        landing_lines(Inputs(spark, source_dir), ".ndjson", files_dir)
    )
