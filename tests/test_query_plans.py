"""Tests for query plan properties needed at scale: pruned scans, few shuffles, no cross joins."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from rollcall import reports
from rollcall.days import DATE_COLUMN, DayRange
from rollcall.operators.last_seen import advance_state
from rollcall.plans.accounts import LiveAccounts
from rollcall.plans.desktop import Desktop, desktop_mau_total
from rollcall.plans.erasure import erase_ids
from rollcall.plans.family import read_stored_rows
from rollcall.plans.mobile import Mobile, client_days
from rollcall.session import preferring
from tests.helpers import assert_same_rows, make_dataframe
from tests.made_up import DAYS

TODAY = DayRange.single(DAYS[-1])


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def table_writes(plan, monkeypatch):
    """Capture the query plan of each DataFrame written to a table, in write order."""
    plans, original_save = [], DataFrameWriter.save

    def explain_and_save(writer, *args, **kwargs):
        plans.append(plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    return plans


def shuffles(text):
    return len(re.findall(r"^\(\d+\) Exchange", text, re.MULTILINE))


def get_plan_entries(text, label):
    return re.findall(rf"^{label}: (.*)$", text, re.MULTILINE)


def test_daily_pings_are_deduplicated_and_aggregated_in_one_shuffle(
    spark, odd_dir, plan
):
    text = plan(Mobile(spark, odd_dir).daily_rows(TODAY))
    assert shuffles(text) == 1
    assert (
        "LessThanOrEqual(submission_date_s3,2019-04-30)"
        in get_plan_entries(text, "PushedFilters")[0]
    )
    assert "networks" not in get_plan_entries(text, "ReadSchema")[0]


def test_hot_keys_are_partially_aggregated_before_each_shuffle(spark, odd_dir, plan):
    text = plan(client_days(Mobile(spark, odd_dir).pings(), crowd_rows=20))
    assert shuffles(text) == 1 + 3 and len(get_plan_entries(text, "ReadSchema")) == 2
    assert "Partial" in text and "partial_min(struct(_rank" in text


def test_only_partitions_with_hot_keys_are_rescanned(spark, odd_dir, tmp_path, plan):
    template_df = Mobile(spark, odd_dir).pings().orderBy("ingest_id").limit(1)
    template_df.drop(DATE_COLUMN, "ingest_id", "document_id").selectExpr(
        "*", "explode(sequence(1L, 60L)) AS ingest_id"
    ).selectExpr(
        "*",
        "string(ingest_id) AS document_id",
        f"date_sub(DATE '2019-04-30', int(greatest(ingest_id - 50, 0))) AS {DATE_COLUMN}",
    ).write.partitionBy(
        DATE_COLUMN
    ).parquet(
        str(tmp_path / "pings")
    )
    pings_df = spark.read.parquet(str(tmp_path / "pings"))
    daily_df = client_days(pings_df, crowd_rows=20)
    [partition_filters] = get_plan_entries(plan(daily_df), "PartitionFilters")
    assert "= 2019-04-30" in partition_filters
    assert_same_rows(daily_df, client_days(pings_df, crowd_rows=100))


@pytest.mark.parametrize(
    "kind, to_reduce", [(Desktop, 1), (Mobile, 1), (LiveAccounts, 2)]
)
def test_multi_day_write_adds_no_extra_shuffle(
    spark, odd_dir, table_writes, kind, to_reduce
):
    family = kind(spark, odd_dir)
    days = DayRange(DAYS[0], DAYS[-1])
    family.store_daily(days)
    assert list(map(shuffles, table_writes)) == [to_reduce]
    assert_same_rows(read_stored_rows(family.daily), family.daily_rows(days))


def test_erasure_shuffles_table_only_when_ids_exceed_broadcast_limit(
    spark, odd_dir, table_writes
):
    desktop = Desktop(spark, odd_dir)
    desktop.store_originals(lit(True))
    broadcast_ids_df, shuffle_ids_df = (
        make_dataframe(spark, "client_id STRING", [(client_id,), (None,)])
        for client_id in "aA"
    )
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        erase_ids(desktop.deliveries, broadcast_ids_df)
        assert list(map(shuffles, table_writes)) == [1, 0]
        erase_ids(desktop.deliveries, shuffle_ids_df, broadcast_bytes=100)
        assert "Broadcast" not in table_writes[2]
    expected_df = (
        desktop.delivered()
        .distinct()
        .filter("client_id IS NULL OR client_id NOT IN ('a', 'A')")
    )
    assert_same_rows(desktop.deliveries.read(), expected_df)


def test_desktop_step_shuffles_each_side_once(spark, odd_dir, plan):
    desktop = Desktop(spark, odd_dir)
    state_df = desktop.inputs.read("desktop_state")
    daily_df = desktop.daily_rows(TODAY)
    assert (
        shuffles(plan(advance_state(desktop.rule, state_df, daily_df, TODAY.first)))
        == 2
    )


def test_date_filter_is_pushed_down_to_log_scans_as_timestamp_range(
    spark, odd_dir, plan
):
    text = plan(LiveAccounts(spark, odd_dir).daily_rows(TODAY))
    range_filters = [
        filters
        for filters in get_plan_entries(text, "PushedFilters")
        if "LessThan(log_time" in filters
    ]
    assert len(range_filters) == 3
    assert not any(
        "service" in schema or "device" in schema
        for schema in get_plan_entries(text, "ReadSchema")
    )


def test_default_activity_reads_two_columns_without_sorting(spark, odd_dir, plan):
    text = plan(Mobile(spark, odd_dir).activity())
    assert get_plan_entries(text, "ReadSchema") == [
        "struct<submission_date_s3:date,client_id:string>"
    ]
    assert "Sort" not in text


def test_view_filter_prunes_table_partitions(spark, odd_dir, warehouse_dir, plan):
    Desktop(spark, odd_dir, warehouse_dir).store_active_users(TODAY.with_lookback(2))
    view_df = desktop_mau_total(spark, odd_dir, TODAY.with_lookback(2), warehouse_dir)
    [partition_filters] = get_plan_entries(
        plan(view_df.filter(TODAY.holds())), "PartitionFilters"
    )
    assert "2019-04-30" in partition_filters


@pytest.mark.parametrize("name", reports.__all__)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, odd_dir, plan, name):
    text = plan(getattr(reports, name)(spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", text)
