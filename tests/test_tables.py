from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollcall.days import DayRange
from rollcall.session import run_concurrently
from rollcall.sources.tables import Table
from tests.helpers import (
    Stopped,
    assert_same_rows,
    day,
    make_dataframe,
    fail_before_commit,
)

SCHEMA = "submission_date DATE, value STRING"
ORIGINAL_ROWS = [(day(0), "old"), (day(1), "old"), (day(2), "old")]


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values)


@pytest.fixture
def table(spark, warehouse_dir, rows):
    Table(spark, warehouse_dir).replace(rows(*ORIGINAL_ROWS), DayRange(day(0), day(2)))
    return Table(spark, warehouse_dir)


def test_replace_does_not_rewrite_other_partitions(table, rows):
    original_files = table.read({day(0)}).inputFiles()
    table.replace(rows((day(1), "new")), DayRange(day(1), day(2)))
    assert_same_rows(table.read(), [(day(0), "old"), (day(1), "new")])
    assert table.read({day(0)}).inputFiles() == original_files


def test_empty_result_clears_partitions_and_marks_them_written(table, rows):
    table.replace(rows(), DayRange(day(2), day(3)))
    assert table.days() == [day(0), day(1)]
    assert table.read({day(2)}).dtypes == [
        ("submission_date", "date"),
        ("value", "string"),
    ]
    assert table.covers(DayRange(day(0), day(3)))
    assert table.unfinished(DayRange(day(1), day(9))) == DayRange(day(4), day(9))


@pytest.mark.parametrize("stray", [day(2), None], ids=str)
def test_replace_rejects_rows_outside_date_range(table, rows, stray):
    with pytest.raises(ValueError):
        table.replace(rows((day(1), "new"), (stray, "new")), DayRange.single(day(1)))
    assert_same_rows(table.read(), ORIGINAL_ROWS)


def test_failed_write_commits_neither_rows_nor_metadata(table, rows, monkeypatch):
    fail_before_commit(monkeypatch, "warehouse")
    with pytest.raises(Stopped):
        table.replace_delivered(
            rows((day(1), "new"), (day(5), "new")), notes={"done": True}
        )
    assert_same_rows(table.read(), ORIGINAL_ROWS)
    assert table.note("done") is None


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(
        snapshot_df.filter("day(submission_date) = 1").replace("old", "new")
    )
    assert_same_rows(table.read(), [(day(0), "new")])
    assert_same_rows(snapshot_df, ORIGINAL_ROWS)


def test_concurrent_writes_to_different_partitions_preserve_all_rows(
    spark, table, rows
):
    new_rows = [(day(offset), "new") for offset in range(3, 9)]
    writers = [
        partial(Table(spark, table.path).replace_delivered, rows(row))
        for row in new_rows
    ]
    run_concurrently(spark, writers)
    assert_same_rows(table.read(), ORIGINAL_ROWS + new_rows)


def test_added_column_is_null_in_older_partitions(spark, table):
    table.replace_delivered(
        make_dataframe(spark, f"{SCHEMA}, extra INT", [(day(2), "new", 1)])
    )
    assert_same_rows(
        table.read({day(1), day(2)}), [(day(1), "old", None), (day(2), "new", 1)]
    )


def test_rewriting_older_partition_preserves_evolved_schema(spark, table):
    table.replace_delivered(
        make_dataframe(spark, f"{SCHEMA}, extra INT", [(day(2), "new", 1)])
    )
    table.replace_delivered(make_dataframe(spark, SCHEMA, [(day(1), "again")]))
    assert_same_rows(
        table.read({day(1), day(2)}), [(day(1), "again", None), (day(2), "new", 1)]
    )


def test_supports_min_and_max_partition_dates(table, rows):
    table.overwrite(rows((date.min, "first"), (date.max, "last")))
    assert_same_rows(table.read(), [(date.min, "first"), (date.max, "last")])


@pytest.mark.parametrize("day_column", ["submission_date", None])
def test_compaction_preserves_rows_and_marks_old_files_unused(
    spark, warehouse_dir, rows, day_column
):
    table = Table(spark, warehouse_dir, day_column)
    for value in "abc":
        table.append(rows((day(0), value)))
    original_dirs = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    table.compact(max_pieces=2)
    assert_same_rows(table.read(), [(day(0), value) for value in "abc"])
    unused_paths = {
        Path(urlparse(path).path) for path in Table(spark, warehouse_dir).unused_paths()
    }
    assert all(unused_paths & {data_dir, data_dir.parent} for data_dir in original_dirs)
    for file in table.read().inputFiles():
        assert not unused_paths & set(Path(urlparse(file).path).parents)


def test_only_replaced_partitions_become_unused(table, rows):
    table.replace_delivered(rows((day(1), "new")))
    unused_names = [path.rpartition("/")[2] for path in table.unused_paths()]
    assert unused_names == [f"submission_date={day(1)}", "0000000001.json"]


def test_read_requires_existing_table(spark, warehouse_dir):
    table = Table(spark, warehouse_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(SCHEMA)
    assert (
        table.read().columns == ["submission_date", "value"] and table.read().isEmpty()
    )
