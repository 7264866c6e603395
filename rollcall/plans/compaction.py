"""Compact raw pings so that queries filtering by day or client read few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name

from rollcall.days import DayRange, Days, to_day_range
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.sources.tables import Warehouse

ROWS_PER_FILE = 100_000
# A task writes a small file at either end of its range, so size each task to fill several files.
_FILES_PER_TASK = 4


def compact_raw_pings(
    spark: SparkSession,
    source_dir: str | None,
    days: Days = None,
    warehouse_dir: str | None = None,
    file_rows: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the raw pings for ``days`` into files of bounded size, sorted by client id.

    Each file holds at most ``file_rows`` rows for one day and one id range; a skewed id spans
    several files and tasks. No row is changed or dropped. Without a ``source_dir``, the input is
    the ``compacted_pings`` table itself. Returns file statistics for each day.
    """
    table = Warehouse(spark, warehouse_dir).table("compacted_pings", DELIVERY_DATE)
    requested_days = to_day_range(days)
    if source_dir:
        pings = Inputs(spark, source_dir).read_as_delivered(
            "core_pings", requested_days
        )
    else:
        pings = table.read(requested_days)
    pings = pings.filter(requested_days.holds(DELIVERY_DATE))
    days = DayRange.spanning(pings, DELIVERY_DATE) if days is None else requested_days
    num_partitions = max(pings.count() // (file_rows * _FILES_PER_TASK), 1)
    sort_columns = [DELIVERY_DATE, "client_id", "ingest_id"]
    sorted_pings = pings.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    table.replace(sorted_pings, days, arranged=True, file_rows=file_rows)
    return _file_report(table.read(days).withColumn("file", input_file_name()))


def _file_report(pings: DataFrame) -> DataFrame:
    client_file_counts = pings.groupBy(DELIVERY_DATE, "file", "client_id").count()
    file_stats = client_file_counts.groupBy(DELIVERY_DATE, "file").agg(
        expr("sum(count) AS file_rows"), expr("count(client_id) AS clients")
    )
    layout_stats = file_stats.groupBy(DELIVERY_DATE).agg(
        expr("count(*) AS files"),
        expr("max(file_rows) AS largest_file_rows"),
        expr("sum(clients) AS client_files"),
    )
    daily_counts = pings.groupBy(DELIVERY_DATE).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT ingest_id) AS pings"),
        expr("count(DISTINCT client_id) AS clients"),
    )
    return daily_counts.join(layout_stats, DELIVERY_DATE)
