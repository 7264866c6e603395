"""Tests for table jobs across runs: incremental loads, idempotency, recovery and repair."""

from datetime import date

import pytest

from rollcall.days import DATE_COLUMN, DayRange, shift_date
from rollcall.functions.names import flatten_struct
from rollcall.plans import accounts, desktop, mobile
from rollcall.plans.backfill import backfill_in_chunks, replay_day_by_day
from rollcall.plans.catalog import publish_views
from rollcall.plans.family import read_stored_rows
from rollcall.plans.lifetime import client_lifetimes
from rollcall.plans.restatement import repair_after_restatement, replace_partitions
from rollcall.plans.schedule import scheduled_day_run
from rollcall.reports.ids import fingerprint_id_buckets
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.sources.tables import Warehouse
from tests.helpers import Stopped, assert_same_rows, reference_rows, fail_before_commit
from tests.made_up import DAYS, make_edge_case_tables, write_tables

CUTOVER = date(2019, 3, 28)


def reference_rows_for_days(source_dir, name, days):
    return reference_rows(source_dir, name, clauses=f"WHERE {days.holds()}")


def test_desktop_step_continues_from_initial_state_and_propagates_new_columns(
    spark, odd_dir, tmp_path, warehouse_dir
):
    run_date = DAYS[4]
    source_df = Inputs(spark, odd_dir).read("desktop_daily")
    desktop.desktop_last_seen_init(
        spark, odd_dir, shift_date(run_date, -1), warehouse_dir
    )
    source_df.selectExpr("*", "1 AS added").write.parquet(
        f"{tmp_path}/desktop_daily.parquet"
    )
    last_seen_df = desktop.desktop_last_seen_step(
        spark, str(tmp_path), run_date, warehouse_dir
    )
    expected = reference_rows_for_days(
        odd_dir, "desktop_last_seen_backfill", DayRange.single(run_date)
    )
    assert_same_rows(last_seen_df.drop("added"), expected)
    added_values_df = last_seen_df.selectExpr("days_since_seen = 0", "added").distinct()
    assert_same_rows(added_values_df, [(True, 1), (False, None)])


def test_backfill_preserves_map_column(spark, odd_dir, tmp_path):
    source_df = Inputs(spark, odd_dir).read("desktop_daily")
    tagged_df = source_df.selectExpr("*", "map('country', country) AS tags")
    tagged_df.write.parquet(f"{tmp_path}/desktop_daily.parquet")
    days = DayRange(DAYS[4], DAYS[6])
    last_seen_df = desktop.desktop_last_seen_backfill(spark, str(tmp_path), days)
    actual_df = last_seen_df.withColumn("country", last_seen_df.tags["country"]).drop(
        "tags"
    )
    assert_same_rows(
        actual_df, reference_rows_for_days(odd_dir, "desktop_last_seen_backfill", days)
    )


@pytest.mark.parametrize("count", [0, accounts.MAX_IN_LIST_TYPES + 1])
def test_supports_any_number_of_passive_event_types(spark, tmp_path, count):
    event_types = ["reg_view", *(f"unused {n}" for n in range(count))][:count]
    overrides = {"passive_event_types": [{"event_type": name} for name in event_types]}
    source_dir = write_tables(tmp_path, make_edge_case_tables() | overrides)
    daily_df = accounts.LiveAccounts(spark, source_dir).daily_rows()
    assert_same_rows(daily_df, reference_rows(source_dir, "account_users_daily"))


def test_aggregates_retain_fingerprint_bucketing_across_runs(
    spark, odd_dir, warehouse_dir
):
    first_day = DayRange.single(DAYS[0])
    last_day = DayRange.single(DAYS[-1])
    desktop.Desktop(spark, odd_dir, warehouse_dir, "fingerprint").store_active_users(
        first_day
    )
    with pytest.raises(ValueError, match="cannot be mixed"):
        desktop.Desktop(spark, odd_dir, warehouse_dir, "md5").store_active_users(
            last_day
        )
    mau_df = desktop.desktop_mau_by_dimensions(spark, odd_dir, last_day, warehouse_dir)
    users_df = (
        desktop.Desktop(spark, odd_dir).activity(last_day).selectExpr("client_id AS id")
    )
    expected_df = (
        fingerprint_id_buckets(spark, odd_dir)
        .filter("family = 'desktop'")
        .join(users_df, "id")
    )
    assert_same_rows(
        mau_df.groupBy("id_bucket").sum("mau"), expected_df.groupBy("id_bucket").count()
    )


def test_restarted_backfill_reruns_only_incomplete_chunks(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    days = DayRange(DAYS[3], DAYS[6])
    first_chunk, second_chunk, third_chunk = days.chunks(3)

    def make_family():
        return accounts.ExportedAccounts(spark, odd_dir, warehouse_dir)

    assert backfill_in_chunks(make_family(), days, 3, max_chunks=1) == [
        second_chunk,
        third_chunk,
    ]
    committed_files = make_family().last_seen.read().inputFiles()
    fail_before_commit(monkeypatch, "last_seen")
    with pytest.raises(Stopped):
        backfill_in_chunks(make_family(), days, 3, max_chunks=1)
    assert make_family().last_seen.days() == list(first_chunk)

    assert backfill_in_chunks(make_family(), days, 3) == []
    assert make_family().last_seen.read(first_chunk).inputFiles() == committed_files
    assert_same_rows(
        read_stored_rows(make_family().last_seen),
        reference_rows_for_days(odd_dir, "export_last_seen", days),
    )
    assert (
        len(backfill_in_chunks(make_family(), days, 3, label="again", max_chunks=0))
        == 3
    )


def test_replay_resumes_after_last_committed_day(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    days = DayRange(DAYS[0], shift_date(DAYS[0], 2))
    state_df = Inputs(spark, odd_dir).read("desktop_state")
    uninterrupted = desktop.Desktop(spark, odd_dir)
    replay_day_by_day(uninterrupted, state_df, days)

    fail_before_commit(monkeypatch, "last_seen", after=1)
    with pytest.raises(Stopped):
        replay_day_by_day(
            desktop.Desktop(spark, odd_dir, warehouse_dir), state_df, days
        )
    resumed = desktop.Desktop(spark, odd_dir, warehouse_dir)
    assert resumed.last_seen.days() == [days.first]
    replay_day_by_day(resumed, state_df.limit(0), days)
    assert_same_rows(
        read_stored_rows(resumed.last_seen), read_stored_rows(uninterrupted.last_seen)
    )


def test_restatement_is_idempotent_and_skips_unaffected_partitions(
    spark, odd_dir, warehouse_dir
):
    table = Warehouse(spark, warehouse_dir).table("desktop_deliveries", DELIVERY_DATE)
    replace_partitions(spark, odd_dir, warehouse_dir)
    unaffected_files = table.read({DAYS[0]}).inputFiles()
    rerun_df = replace_partitions(spark, odd_dir, warehouse_dir)
    assert_same_rows(rerun_df, reference_rows(odd_dir, "replace_partitions"))
    assert table.read({DAYS[0]}).inputFiles() == unaffected_files


def test_repair_matches_rebuild_and_skips_unaffected_partitions(
    spark, odd_dir, tmp_path, warehouse_dir
):
    tables = make_edge_case_tables()
    restated_days = {row[DELIVERY_DATE] for row in tables["desktop_restated"]}
    unchanged_rows = [
        row
        for row in tables["desktop_daily"]
        if row[DELIVERY_DATE] not in restated_days
    ]
    restated_dir = write_tables(
        tmp_path / "new", {"desktop_daily": unchanged_rows + tables["desktop_restated"]}
    )

    family = desktop.Desktop(spark, odd_dir, warehouse_dir)
    date_range = family.span()
    family.store_daily(date_range)
    family.store_last_seen(date_range)
    family.store_active_users(date_range)
    unaffected_days = {shift_date(DAYS[4], -1), shift_date(DAYS[4], 30)}
    unaffected_files = family.last_seen.read(unaffected_days).inputFiles()
    repair_after_restatement(spark, odd_dir, warehouse_dir)

    repaired_df = flatten_struct(read_stored_rows(family.last_seen), "attribution")
    assert_same_rows(
        repaired_df, reference_rows(restated_dir, "desktop_last_seen_backfill")
    )
    assert family.last_seen.read(unaffected_days).inputFiles() == unaffected_files
    expected_mau = reference_rows_for_days(
        restated_dir, "desktop_mau_by_dimensions", date_range
    )
    assert_same_rows(read_stored_rows(family.active_users, date_range), expected_mau)
    assert_same_rows(
        read_stored_rows(family.daily),
        desktop.Desktop(spark, restated_dir).daily_rows(),
    )

    rerun_df = desktop.desktop_last_seen_backfill(
        spark, odd_dir, warehouse_dir=warehouse_dir
    )
    assert_same_rows(rerun_df, repaired_df)


def test_view_materializes_partition_once_newer_day_arrives(
    spark, tmp_path, warehouse_dir
):
    rows = make_edge_case_tables()["desktop_daily"]
    source_dir = tmp_path / "source"
    table = Warehouse(spark, warehouse_dir).table("desktop_users_by_country")
    files_per_run = []
    for batch_id, days in enumerate([DAYS[:2], DAYS[2:3]]):
        batch_rows = [row for row in rows if row[DELIVERY_DATE] in days]
        write_tables(source_dir, {"desktop_daily": batch_rows}, f"part-{batch_id}")
        desktop.mostly_materialized_view(spark, str(source_dir), warehouse_dir)
        view_df = spark.table("desktop_users_by_country")
        assert_same_rows(
            view_df, reference_rows(source_dir, "mostly_materialized_view")
        )
        assert table.days()[-1] == shift_date(days[-1], -1)
        files_per_run.append(table.read({DAYS[0]}).inputFiles())
    assert files_per_run[0] == files_per_run[1]


def test_lifetimes_are_unaffected_by_batch_order_overlap_and_failures(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    source_df = Inputs(spark, odd_dir).read("desktop_daily")
    late_df, early_df = (
        source_df.filter(f"day({DELIVERY_DATE}) {condition}")
        for condition in ("> 1", "< 28")
    )
    fail_before_commit(monkeypatch, "lifetimes", after=1)
    with pytest.raises(Stopped):
        client_lifetimes([late_df, early_df], Warehouse(spark, warehouse_dir))
    merged_df = client_lifetimes([early_df, early_df], Warehouse(spark, warehouse_dir))
    assert_same_rows(merged_df, reference_rows(odd_dir, "client_lifetimes"))


@pytest.mark.parametrize(
    "job",
    [
        desktop.desktop_last_seen_step,
        desktop.mostly_materialized_view,
        mobile.mobile_last_seen_init,
        mobile.mobile_mau_by_product,
        accounts.account_last_seen,
        accounts.account_mau_total,
        repair_after_restatement,
    ],
)
def test_empty_sources_produce_empty_tables(spark, empty_dir, job):
    result_df = job(spark, empty_dir)
    assert DATE_COLUMN in result_df.columns and result_df.isEmpty()
