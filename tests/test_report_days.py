"""Tests that a report run for a date range matches the full report filtered to that range."""

from datetime import date

import pytest

from rollcall import reports
from rollcall.days import DATE_COLUMN, DayRange
from rollcall.plans.schedule import FAMILIES
from rollcall.sources.inputs import DELIVERY_DATE
from tests.helpers import assert_same_rows, reference_rows
from tests.made_up import DAYS, make_edge_case_tables, write_tables

# The last day of the export and the first day of the live logs.
REQUESTED_DAYS = DayRange(DAYS[7], DAYS[8])

LAST_SEEN_REPORTS = [
    reports.desktop_mau_change_drivers,
    reports.desktop_mau_confidence,
    reports.desktop_mau_cube,
    reports.desktop_stickiness_confidence,
    reports.kpi_all_products,
    reports.kpi_change_confidence,
    reports.mobile_tier1_inclusive,
]
RAW_DATA_REPORTS = [
    reports.account_arrival_completeness,
    reports.account_mau_by_service,
    reports.desktop_activity_bits,
    reports.desktop_dau_anomalies,
    reports.desktop_growth_accounting,
    reports.experiment_active_users,
    reports.mobile_daily_searches,
    reports.mobile_days_active_histogram,
    reports.mobile_engagement,
    reports.partition_volume_check,
    reports.pathological_clients,
    reports.ping_dedup_latest,
    reports.ping_quality_report,
]


@pytest.fixture(scope="module")
def stored_dir(spark, odd_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("stored"))
    for family_cls in FAMILIES:
        family_cls(spark, odd_dir, warehouse_dir).store_last_seen(
            REQUESTED_DAYS.with_lookback(7)
        )
    return warehouse_dir


def assert_matches_requested_days(result_df, source_dir, report_name):
    date_column = DATE_COLUMN if DATE_COLUMN in result_df.columns else DELIVERY_DATE
    expected = reference_rows(
        source_dir, report_name, clauses=f"WHERE {REQUESTED_DAYS.holds(date_column)}"
    )
    assert expected
    assert_same_rows(result_df, expected)


def test_mobile_kpis_start_on_first_day_with_full_window(spark, tmp_path):
    base_ping = {"client_id": "a", "app_name": "Wren", "os": "iOS"}
    pings = [
        base_ping | {"ingest_id": n, DELIVERY_DATE: date(2017, 1, n)} for n in (20, 28)
    ]
    source_dir = write_tables(
        tmp_path, dict.fromkeys(make_edge_case_tables(), []) | {"core_pings": pings}
    )
    expected = [
        (name, date(2017, 1, 28), 1, 1, 1, 0, None)
        for name in ("mobile", "all_browsers")
    ]
    assert_same_rows(reports.kpi_all_products(spark, source_dir), expected)
