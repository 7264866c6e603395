"""Test helpers for building small DataFrames and comparing results."""

import itertools
import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollcall.definitions import build_definition_query
from rollcall.sources.folders import Folder
from tests.made_up import arrow_table


def day(offset):
    return date(2019, 1, 1) + timedelta(days=offset)


def make_dataframe(spark, schema, rows):
    """Build a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    table = arrow_table(schema, [dict(zip(struct.names, row)) for row in rows])
    return spark.createDataFrame(table, struct)


def collect_sorted(result):
    """Return rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return sorted(
        map(tuple, result),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def assert_same_rows(actual, expected):
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(map(_approx_value, expected_row))
    assert len(actual) == len(expected)


def query(source_dir, sql):
    """Run SQL in DuckDB on the raw tables in ``source_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def reference_rows(source_dir, name, columns="*", clauses=""):
    return query(
        source_dir, f"SELECT {columns} FROM ({build_definition_query(name)}) {clauses}"
    )[1]


class Stopped(Exception):
    """Raised to simulate a killed process."""


def fail_before_commit(monkeypatch, path_part, after=0):
    """Make one table write fail after its files are written but before they are committed."""
    original_publish = Folder.publish_text
    calls = itertools.count()

    def publish_or_fail(folder, file, text):
        if path_part in folder.path and next(calls) == after:
            raise Stopped(folder.path)
        return original_publish(folder, file, text)

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)


def _approx_value(value):
    if isinstance(value, float) and not math.isinf(value):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value
