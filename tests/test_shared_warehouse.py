"""Jobs run sequentially against a shared warehouse must not drop users."""

from datetime import date, datetime

import pytest

from rollcall import plans
from rollcall.cli import main
from rollcall.days import DATE_COLUMN, DayRange, shift_date
from rollcall.plans.catalog import publish_views
from rollcall.plans.desktop import Desktop
from rollcall.plans.family import read_stored_rows
from rollcall.plans.restatement import restate_partitions
from rollcall.plans.schedule import run_day, update_aggregates
from rollcall.reports import approx_mau_sketches, fingerprint_id_buckets
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.vocabulary import Vocabulary
from tests.helpers import assert_same_rows, reference_rows, collect_sorted
from tests.made_up import DAYS, make_edge_case_tables, write_tables


def setup_late_desktop_rows(source_dir, *days):
    """Write the edge-case tables, withholding some desktop rows for ``days``.

    Return the source path and a callback that writes the withheld rows for a given day.
    """
    tables = make_edge_case_tables()
    rows = tables["desktop_daily"]
    late_rows = [
        row
        for row in rows
        if row[DELIVERY_DATE] in days and (row["client_id"] or "") > "8"
    ]

    def write_late_rows(day):
        day_rows = [row for row in late_rows if row[DELIVERY_DATE] == day]
        write_tables(source_dir, {"desktop_daily": day_rows}, str(day))

    on_time_rows = [row for row in rows if row not in late_rows]
    return (
        write_tables(source_dir, tables | {"desktop_daily": on_time_rows}),
        write_late_rows,
    )


def test_restatement_preserves_clients_from_seeded_state(spark, odd_dir, warehouse_dir):
    days = DayRange(DAYS[0], shift_date(DAYS[0], 2))
    desktop = Desktop(spark, odd_dir, warehouse_dir)
    plans.desktop_serial_replay(spark, odd_dir, days, warehouse_dir)
    original_rows = collect_sorted(read_stored_rows(desktop.last_seen))
    restate_partitions(desktop, [DAYS[1]], days.last)
    desktop.seed_last_seen(DAYS[0])
    assert_same_rows(read_stored_rows(desktop.last_seen), original_rows)


def test_restatement_counts_rows_arriving_after_redelivery(
    spark, tmp_path, warehouse_dir
):
    source, write_late_rows = setup_late_desktop_rows(tmp_path / "source", DAYS[1])
    plans.replace_partitions(spark, source, warehouse_dir)
    plans.desktop_mau_by_dimensions(spark, source, DAYS[1], warehouse_dir)
    write_late_rows(DAYS[1])
    restate_partitions(Desktop(spark, source, warehouse_dir), [DAYS[1]], DAYS[1])
    expected = reference_rows(
        source, "desktop_mau_total", clauses=f"WHERE {DATE_COLUMN} = '{DAYS[1]}'"
    )
    assert_same_rows(
        plans.desktop_mau_total(spark, source, DAYS[1], warehouse_dir), expected
    )
    stored_df = plans.replace_partitions(spark, source, warehouse_dir)
    assert_same_rows(stored_df, reference_rows(source, "replace_partitions"))


def test_incremental_step_without_prior_state_does_not_affect_counts(
    spark, odd_dir, warehouse_dir, caplog
):
    for max_days_since_seen, day in enumerate(DAYS[4:6]):
        last_seen_df = plans.desktop_last_seen_step(spark, odd_dir, day, warehouse_dir)
        assert (
            last_seen_df.selectExpr("max(days_since_seen)").first()[0]
            == max_days_since_seen
        )
        assert f"knows only {max_days_since_seen + 1} days" in caplog.text
        expected = reference_rows(
            odd_dir, "desktop_mau_total", clauses=f"WHERE {DATE_COLUMN} = '{day}'"
        )
        assert_same_rows(
            plans.desktop_mau_total(spark, odd_dir, day, warehouse_dir), expected
        )


def test_daily_run_reads_no_files_outside_its_window(
    spark, odd_dir, tmp_path, warehouse_dir
):
    df = Inputs(spark, odd_dir).read("desktop_daily")
    table_dir = tmp_path / "desktop_daily.parquet"
    is_new = df[DELIVERY_DATE] == DAYS[1]
    for batch_df in (
        df.filter(~is_new),
        df.filter(is_new).selectExpr("*", "1 AS added"),
    ):
        batch_df.write.parquet(str(table_dir), mode="append", partitionBy=DELIVERY_DATE)
    (table_dir / f"{DELIVERY_DATE}={DAYS[2]}" / "part-cut.parquet").write_text(
        "made up, no Parquet"
    )

    plans.desktop_last_seen_init(spark, str(tmp_path), DAYS[0], warehouse_dir)
    plans.desktop_last_seen_step(spark, str(tmp_path), DAYS[1], warehouse_dir)
    desktop = Desktop(spark, str(tmp_path), warehouse_dir)
    empty_day = shift_date(DAYS[1], 1)
    run_day(desktop, empty_day)
    carried_forward_df = (
        desktop.last_seen.read({empty_day})
        .select("days_since_seen", "added")
        .distinct()
    )
    assert_same_rows(carried_forward_df, [(1, 1), (2, None)])


def test_country_view_reflects_new_rows_and_restatements(
    spark, tmp_path, warehouse_dir
):
    source, write_late_rows = setup_late_desktop_rows(
        tmp_path / "source", DAYS[2], DAYS[-1]
    )
    plans.mostly_materialized_view(spark, source, warehouse_dir)
    approx_mau_sketches(spark, source, warehouse_dir=warehouse_dir)
    write_late_rows(DAYS[2])
    path_args = ["--source", source, "--warehouse", warehouse_dir]
    main(["repair", "desktop", str(DAYS[2]), *path_args], spark)
    write_late_rows(DAYS[-1])
    view_name = "mostly_materialized_view"
    assert_same_rows(spark.table(view_name), reference_rows(source, view_name))
    estimates = (
        approx_mau_sketches(spark, source, DAYS[3], warehouse)
        for warehouse in (warehouse_dir, None)
    )
    assert_same_rows(*estimates)

    new_rows = [{DELIVERY_DATE: shift_date(DAYS[-1], 2), "client_id": "new"}]
    write_tables(source, {"desktop_daily": new_rows}, "newer")
    expected = reference_rows(source, view_name, "* EXCLUDE origin")
    assert_same_rows(spark.table(view_name).drop("origin"), expected)


@pytest.mark.parametrize("job", [plans.mobile_mau_by_dimensions, plans.account_mau_raw])
def test_aggregate_accepts_custom_hash_and_bucket_count(spark, odd_dir, job):
    result_df = job(spark, odd_dir, DAYS[-1], bucket_hash="fingerprint", buckets=2)
    assert_same_rows(result_df.select("id_bucket").distinct(), [(0,), (1,)])


def test_custom_vocabulary_overrides_counting_rules(spark, tmp_path):
    day = date(2010, 1, 1)
    vocabulary = Vocabulary(
        tier1_countries={"Côte d'Ivoire": "CI"},
        mobile_products={"Ibis": "{os} Ibis"},
        mobile_systems=["KaiOS"],
        placeholder_client="x",
        counter_cap=5,
        first_mobile_day=day,
        first_export_day=day,
        first_live_day=day,
    )
    # Synthetic pings from a valid client and the placeholder client, plus one login event.
    base_ping = {
        DELIVERY_DATE: day,
        "app_name": "Ibis",
        "os": "KaiOS",
        "sessions": 5,
        "durations": 6,
    }
    pings = [
        base_ping | {"client_id": client_id, "metadata": {"geo_country": "CI"}}
        for client_id in "ax"
    ]
    fields = {"user_id": "u", "event_type": "login", "country": "Côte d'Ivoire"}
    login = {"log_timestamp": datetime(2010, 1, 1), "json_payload": {"fields": fields}}
    tables = dict.fromkeys(make_edge_case_tables(), []) | {
        "core_pings": pings,
        "account_auth_events": [login],
    }
    source = write_tables(tmp_path, tables)
    daily_df = plans.mobile_clients_daily(spark, source, vocabulary=vocabulary)
    assert_same_rows(
        daily_df.select("client_id", "sessions", "durations"), [("a", 5, 0)]
    )
    products_df = plans.mobile_mau_by_product(spark, source, vocabulary=vocabulary)
    assert_same_rows(products_df, [(day, "KaiOS Ibis", *[1] * 6)])
    assert_same_rows(
        plans.account_mau_total(spark, source, vocabulary=vocabulary), [(day, *[1] * 6)]
    )
