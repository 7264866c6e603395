"""Test that the audit passes valid tables and reports the date and failed check for corrupted ones."""

import pytest
from pyspark.sql.functions import expr, lit, lower

from rollcall.days import DayRange, collect_distinct_days
from rollcall.plans import audit
from rollcall.plans.audit import AUDIT_FAILURE_PREDICATE, audit_tables
from rollcall.plans.desktop import Desktop
from tests.made_up import DAYS

AUDITED_DAYS = DayRange(DAYS[3], DAYS[5])
DAMAGED, NEXT = DAYS[4], DAYS[5]
AUDIT_CHECKS = ("repeated", "out_of_range", "unexplained", "miscounted")


@pytest.fixture(scope="module")
def family(spark, odd_dir):
    desktop = Desktop(spark, odd_dir)
    desktop.store_daily(AUDITED_DAYS)
    desktop.store_last_seen(AUDITED_DAYS)
    desktop.store_active_users(AUDITED_DAYS)
    return desktop


def get_audit_failures(family):
    failed_rows = (
        audit_tables(family, AUDITED_DAYS).filter(AUDIT_FAILURE_PREDICATE).collect()
    )
    return {
        (row.submission_date, check)
        for row in failed_rows
        for check in AUDIT_CHECKS
        if row[check]
    }


def test_audit_passes_valid_tables(family):
    assert get_audit_failures(family) == set()


@pytest.mark.parametrize(
    "table_name, damage, expected",
    [
        ("daily", lambda df: df.union(df), {(DAMAGED, "repeated")}),
        ("daily", lambda df: df.limit(0), {(DAMAGED, "unexplained")}),
        (
            "last_seen",
            lambda df: df.filter("days_since_seen = 0"),
            {(DAMAGED, "unexplained"), (DAMAGED, "miscounted"), (NEXT, "unexplained")},
        ),
        (
            "last_seen",
            lambda df: df.fillna({"days_since_visited_5_uri": 28}),
            {(DAMAGED, "out_of_range"), (DAMAGED, "unexplained")},
        ),
        (
            "last_seen",
            lambda df: df.withColumn("app_version", lit("wrong")),
            {(DAMAGED, "unexplained"), (NEXT, "unexplained")},
        ),
        (
            "last_seen",
            lambda df: df.withColumn("days_since_visited_5_uri", expr("bigint(NULL)")),
            {(DAMAGED, "unexplained"), (DAMAGED, "miscounted"), (NEXT, "unexplained")},
        ),
        (
            "active_users",
            lambda df: df.withColumn("country", lower("country")),
            {(DAMAGED, "miscounted")},
        ),
    ],
    ids=[
        "loaded twice",
        "day lost",
        "nobody carried",
        "never expired",
        "wrong attribute",
        "counter lost",
        "other dimensions",
    ],
)
def test_audit_detects_corruption(family, table_name, damage, expected):
    table = getattr(family, table_name)
    day = DayRange.single(DAMAGED)
    original_df = table.read(day)
    table.replace(damage(original_df), day)
    try:
        assert get_audit_failures(family) == expected
    finally:
        table.replace(original_df, day)


def test_row_level_comparison_runs_only_on_affected_days(family, monkeypatch):
    compared_days = []
    original_evidence = audit._evidence

    def spy_evidence(*args):
        compared_days.append(collect_distinct_days(original_evidence(*args)))
        return original_evidence(*args)

    monkeypatch.setattr(audit, "_evidence", spy_evidence)
    desktop = Desktop(family.spark, family.inputs.folder)
    days = DayRange(DAYS[0], DAYS[6])
    desktop.store_daily(days)
    desktop.store_last_seen(days)
    desktop.store_active_users(days)
    report_df = audit_tables(desktop, days)
    assert report_df.filter(AUDIT_FAILURE_PREDICATE).isEmpty() and compared_days == [[]]
    assert not any(desktop.active_users.path in file for file in report_df.inputFiles())

    # Swap two client IDs, which preserves all counts and each column's set of values.
    day = DayRange.single(DAMAGED)
    original_df = desktop.last_seen.read(day)
    [newest_id], *_, [oldest_id] = (
        original_df.orderBy("days_since_seen").select("client_id").collect()
    )
    swapped_df = original_df.replace(
        {newest_id: oldest_id, oldest_id: newest_id}, subset="client_id"
    )
    desktop.last_seen.replace(swapped_df, day)
    assert audit_tables(desktop, days).filter(day.holds()).first().unexplained == 2
    assert compared_days == [[], [DAMAGED, NEXT]]

    # Matching duplicates in both tables must not cancel each other out.
    active_df = original_df.filter("days_since_seen = 0")
    desktop.last_seen.replace(original_df.union(active_df), day)
    desktop.daily.append(desktop.daily.read(day))
    assert (
        audit_tables(desktop, days).filter(day.holds()).first().repeated
        == active_df.count()
        > 0
    )
