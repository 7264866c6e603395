"""Tests for erasure, compaction and custom SQL jobs."""

import math
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollcall.days import DATE_COLUMN, DayRange
from rollcall.plans import compact_raw_pings, custom_sql_job
from rollcall.plans.erasure import erase_ids
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.sources.tables import Warehouse
from tests.helpers import (
    Stopped,
    assert_same_rows,
    day,
    make_dataframe,
    query,
    fail_before_commit,
)
from tests.made_up import DAYS

ROWS = [
    (day(0), "stays"),
    (day(1), "stays"),
    (day(1), "goes"),
    (day(1), None),
    (day(2), "goes"),
]


@pytest.fixture
def table(spark, warehouse_dir):
    visits_table = Warehouse(spark, warehouse_dir).table("visits")
    visits_table.replace(
        make_dataframe(spark, f"{DATE_COLUMN} DATE, id STRING", ROWS),
        DayRange(day(0), day(2)),
    )
    return visits_table


def make_erasure_ids(spark):
    return make_dataframe(spark, "id STRING", [("goes",), ("unknown",), (None,)])


def ids_on_disk(directory):
    files = Path(directory).rglob("*.parquet")
    return {
        user_id
        for file in files
        for user_id in pq.ParquetFile(file).read()["id"].to_pylist()
    }


def test_erasure_purges_ids_and_skips_unaffected_partitions(
    spark, table, warehouse_dir, monkeypatch
):
    unaffected_files = table.read({day(0)}).inputFiles()
    fail_before_commit(monkeypatch, "visits")
    with pytest.raises(Stopped):
        erase_ids(table, make_erasure_ids(spark))
    report_df = erase_ids(table, make_erasure_ids(spark))
    assert_same_rows(
        report_df, [(day(0), 0, 1, False), (day(1), 1, 2, True), (day(2), 1, 0, True)]
    )
    assert table.read({day(0)}).inputFiles() == unaffected_files
    assert ids_on_disk(warehouse_dir) == {"stays", None}
    files = table.read().inputFiles()
    assert erase_ids(table, make_erasure_ids(spark)).filter("rewritten").isEmpty()
    assert table.read().inputFiles() == files


def test_erasure_logs_but_does_not_delete_files_from_previous_run(
    spark, table, warehouse_dir, caplog
):
    reopened_table = Warehouse(spark, warehouse_dir).table("visits")
    erase_ids(reopened_table, make_erasure_ids(spark))
    assert table.read().filter("id = 'goes'").isEmpty() and "goes" in ids_on_disk(
        warehouse_dir
    )
    assert all(f"{DATE_COLUMN}={day(n)}" in caplog.text for n in (1, 2))


def test_compaction_preserves_rows_in_few_range_partitioned_files(
    spark, odd_dir, warehouse_dir
):
    report_df = compact_raw_pings(
        spark, odd_dir, warehouse_dir=warehouse_dir, file_rows=20
    )
    compacted_df = (
        Warehouse(spark, warehouse_dir).table("compacted_pings", DELIVERY_DATE).read()
    )
    assert_same_rows(compacted_df, Inputs(spark, odd_dir).read("core_pings"))
    count_exprs = "count(*), count(DISTINCT ingest_id), count(DISTINCT client_id)"
    _, expected = query(
        odd_dir, f"SELECT {DELIVERY_DATE}, {count_exprs} FROM core_pings GROUP BY ALL"
    )
    assert_same_rows(report_df.select(report_df.columns[:4]), expected)
    for row in report_df.collect():
        assert row.largest_file_rows <= 20 and row.files <= 2 * math.ceil(
            row.row_count / 20
        )
        assert row.clients <= row.client_files < row.clients + row.files

    key_ranges = defaultdict(list)
    for file in Path(warehouse_dir).rglob("*.parquet"):
        client_ids = pq.ParquetFile(file).read()["client_id"].to_pylist()
        sort_keys = [
            () if client_id is None else (client_id,) for client_id in client_ids
        ]
        key_ranges[file.parent].append((min(sort_keys), max(sort_keys)))
    assert all(
        a[1] <= b[0]
        for ranges in key_ranges.values()
        for a, b in pairwise(sorted(ranges))
    )


def test_compacts_single_partition_in_place(spark, odd_dir, warehouse_dir):
    pings_table = Warehouse(spark, warehouse_dir).table(
        "compacted_pings", DELIVERY_DATE
    )
    pings_df = Inputs(spark, odd_dir).read("core_pings")
    for batch_id in range(3):
        pings_table.append(pings_df.filter(f"pmod(ingest_id, 3) = {batch_id}"))
    unaffected_files = pings_table.read(DAYS[1:]).inputFiles()
    [report] = compact_raw_pings(spark, None, DAYS[0], warehouse_dir).collect()
    assert report.files == 1 and sorted(
        pings_table.read(DAYS[1:]).inputFiles()
    ) == sorted(unaffected_files)
    assert_same_rows(pings_table.read(), pings_df)


def test_custom_sql_overwrites_only_target_partition(
    spark, odd_dir, table, tmp_path, warehouse_dir
):
    def run_sql_job(sql, run_date):
        (tmp_path / "tally.sql").write_text(sql)
        custom_sql_job(
            spark, odd_dir, tmp_path / "tally.sql", None, run_date, warehouse_dir
        )

    for run_date in (day(0), day(1), day(1)):
        run_sql_job(
            f"SELECT {DATE_COLUMN}, count(*) AS n FROM visits WHERE {DATE_COLUMN} = :{DATE_COLUMN} GROUP BY ALL;",
            run_date,
        )
    for invalid_sql in (
        "SELECT * FROM visits",
        f"SELECT date(NULL) AS {DATE_COLUMN}, 1L AS n",
        "SELECT 1",
    ):
        with pytest.raises(ValueError):
            run_sql_job(invalid_sql, day(1))
    stored_df = Warehouse(spark, warehouse_dir).table("tally").read()
    assert_same_rows(stored_df.select(DATE_COLUMN, "n"), [(day(0), 1), (day(1), 3)])
