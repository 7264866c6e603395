"""Warehouse-wide jobs: the initial build, the daily run and aggregate refreshes."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollcall.days import DATE_COLUMN, DayRange, shift_date, sql_date
from rollcall.operators.activity import user_totals
from rollcall.plans import accounts, desktop, mobile
from rollcall.plans.audit import audit_tables
from rollcall.plans.family import Family
from rollcall.session import run_concurrently
from rollcall.sources.tables import Warehouse
from rollcall.vocabulary import DEFAULT_DAYS, DEFAULT_VOCABULARY, Vocabulary

LIVE_FAMILIES = (desktop.Desktop, mobile.Mobile, accounts.LiveAccounts)
FAMILIES = (*LIVE_FAMILIES, accounts.ExportedAccounts)
# The class that populates each of the three active-users tables.
AGGREGATES = {
    "desktop": desktop.Desktop,
    "mobile": mobile.Mobile,
    "accounts": accounts.AllAccounts,
}


def run_day(family: Family, day: date) -> None:
    """Write one day of a family's daily, last-seen and active-users tables, in that order.

    Each step replaces its partition atomically, so a run is safe to interrupt or repeat. If
    the previous day's last-seen partition is missing, it is first seeded from the raw rows.
    """
    today = DayRange.single(day)
    yesterday = shift_date(day, -1)
    if not family.last_seen.covers(DayRange.single(yesterday)):
        family.seed_last_seen(yesterday)
    family.store_daily(today)
    family.advance_last_seen(day)
    if day in family.reported:
        family.store_active_users(today)


def scheduled_day_run(
    spark: SparkSession,
    source_dir: str,
    submission_date: date = DEFAULT_DAYS.last,
    warehouse_dir: str | None = None,
    bucket_hash: str | None = None,
    buckets: int | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Run all families for one date, and return a summary of the rows written per live family.

    ``entered`` and ``expired`` count the ids added to and dropped from the last-seen table that day.
    """
    warehouse_path = Warehouse(spark, warehouse_dir).folder
    family_args = (spark, source_dir, warehouse_path, bucket_hash, buckets, vocabulary)
    live_families = [family_cls(*family_args) for family_cls in LIVE_FAMILIES]
    export = accounts.ExportedAccounts(*family_args)
    families_to_run = (
        [*live_families, export]
        if submission_date in export.reported
        else live_families
    )
    run_concurrently(
        spark, (partial(run_day, family, submission_date) for family in families_to_run)
    )
    return reduce(
        DataFrame.unionByName,
        (_build_daily_report(family, submission_date) for family in live_families),
    )


def warehouse_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    bucket_hash: str | None = None,
    buckets: int | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Rebuild every family's tables from the full raw history, and audit each day written.

    Use this to initialize a warehouse, or to rebuild it after definitions change.
    """
    warehouse_path = Warehouse(spark, warehouse_dir).folder
    family_args = (spark, source_dir, warehouse_path, bucket_hash, buckets, vocabulary)

    def rebuild(family: Family) -> DataFrame:
        days = family.span()
        family.store_daily(days.with_lookback())
        family.backfill_last_seen(days)
        family.store_active_users(days)
        return audit_tables(family, days)

    jobs = (partial(rebuild, family_cls(*family_args)) for family_cls in FAMILIES)
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def update_aggregates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> None:
    """Incrementally update the aggregate tables behind the views with newly landed days.

    The latest stored day is recomputed because it may have been incomplete. For late-arriving
    rows in earlier partitions, use ``restate_partitions``.
    """

    def update(family: Family | accounts.AllAccounts) -> None:
        days = family.resolve(None)
        table = family.active_users
        first_missing = (
            table.unfinished(days) or DayRange.single(shift_date(days.last, 1))
        ).first
        family.store_active_users(
            DayRange(shift_date(first_missing, -1), days.last) & days
        )

    families = {
        name: family_cls(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
        for name, family_cls in AGGREGATES.items()
    }
    updates = [partial(update, family) for family in families.values()]
    run_concurrently(spark, [*updates, families["desktop"].settle_countries])


def rebucket_aggregates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    bucket_hash: str = "fingerprint",
    buckets: int | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Rebuild the three active-users tables with a different hash or number of id buckets.

    Totals across buckets are unchanged. The report has one row per family, day and bucket.
    """
    warehouse_path = Warehouse(spark, warehouse_dir).folder
    qualified_mau_columns = {
        "desktop": "visited_5_uri_mau",
        "accounts": "mau_tier1_inclusive",
    }

    def rebuild(name: str) -> DataFrame:
        family = AGGREGATES[name](
            spark, source_dir, warehouse_path, bucket_hash, buckets, vocabulary
        )
        span = family.resolve(None)
        dates = [
            *family.active_users.days(),
            *([span.first, span.last] if span else []),
        ]
        family.store_active_users(DayRange(min(dates), max(dates)) if dates else span)
        grouped = family.active_users.read().groupBy(
            lit(name).alias("family"), DATE_COLUMN, "id_bucket"
        )
        return grouped.agg(
            expr("count(*) AS aggregate_rows"),
            *user_totals(),
            expr(
                f"sum({qualified_mau_columns.get(name, 'bigint(NULL)')}) AS qualified_mau"
            ),
        )

    reports = run_concurrently(spark, (partial(rebuild, name) for name in AGGREGATES))
    return reduce(DataFrame.unionByName, reports)


def _build_daily_report(family: Family, day: date) -> DataFrame:
    id_column = family.rule.id_column
    daily_df = family.daily.read({day}).selectExpr(id_column, "'daily' AS place")
    last_seen_df = family.last_seen.read({shift_date(day, -1), day}).selectExpr(
        id_column, f"if({DATE_COLUMN} = {sql_date(day)}, 'today', 'yesterday') AS place"
    )
    presence_flags = [
        expr(f"any(place = '{source}') AS {source}")
        for source in ("daily", "today", "yesterday")
    ]
    presence_df = (
        daily_df.unionByName(last_seen_df).groupBy(id_column).agg(*presence_flags)
    )
    return presence_df.selectExpr(
        f"'{family.name}' AS family",
        f"{sql_date(day)} AS {DATE_COLUMN}",
        "count_if(daily) AS daily_rows",
        "count_if(today) AS last_seen_rows",
        "count_if(today AND NOT yesterday) AS entered",
        "count_if(yesterday AND NOT today) AS expired",
    )
