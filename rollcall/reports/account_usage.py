"""Account sign-up and usage reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from rollcall.days import DATE_COLUMN, MONTH_DAYS, DayRange, Days, shift_date, sql_date
from rollcall.functions.dimensions import is_tier1_name
from rollcall.functions.times import count_distinct_days
from rollcall.operators.activity import rolling_activity, user_counts
from rollcall.operators.asof import asof_join
from rollcall.operators.components import connected_components
from rollcall.operators.funnel import compute_funnel_progress
from rollcall.operators.runs import find_activity_periods
from rollcall.operators.series import fill_missing_days
from rollcall.plans.accounts import ExportedAccounts, LiveAccounts
from rollcall.session import materialize
from rollcall.vocabulary import FIRST_LIVE_MAU_DAY

DAY_SECONDS = 24 * 60 * 60

# Sign-up event types in funnel order, mapped to the output column for each step's user count.
SIGNUP_STEPS = {
    "reg_view": "viewed",
    "reg_submit": "submitted",
    "reg_created": "created",
    "reg_email_confirmed": "confirmed",
    "reg_complete": "completed",
}

# From the first stable day of the live logs to the last day of the export.
OVERLAP_DAYS = DayRange(date(2019, 3, 1), shift_date(FIRST_LIVE_MAU_DAY, -1))


def account_calendar_actives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct users per calendar week and month, since daily counts are not additive."""
    period_keys = ["period_kind", "period_start"]
    return (
        LiveAccounts(spark, source_dir)
        .active_events()
        .selectExpr(
            "*",
            f"stack(2, 'week', trunc({DATE_COLUMN}, 'week'), 'month', trunc({DATE_COLUMN}, 'month'))"
            " AS (period_kind, period_start)",
        )
        .groupBy("user_id", *period_keys)
        .agg(
            count_distinct_days(DATE_COLUMN).alias("days"),
            bool_or(is_tier1_name("country")).alias("tier1"),
        )
        .groupBy(*period_keys)
        .agg(
            expr("count(*) AS users"),
            expr("sum(days) AS user_days"),
            expr("count_if(tier1) AS tier1_users"),
        )
    )


def account_mau_by_service(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Count active users per service. A user can use several, so counts are not additive."""
    live = LiveAccounts(spark, source_dir)
    events = live.active_events().filter("service IS NOT NULL")
    users = rolling_activity(events, ["user_id", "service"], live.resolve(days))
    return users.groupBy(DATE_COLUMN, "service").agg(*user_counts())


def account_source_reconciliation(
    spark: SparkSession, source_dir: str, days: DayRange = OVERLAP_DAYS
) -> DataFrame:
    """Reconcile the live logs with the export on overlapping dates to validate the cutover."""
    in_tier1 = is_tier1_name("country")
    export_events, live_events = (
        source_cls(spark, source_dir)
        .active_events(days)
        .select(DATE_COLUMN, "user_id", in_tier1.alias(source_name))
        for source_name, source_cls in (
            ("export", ExportedAccounts),
            ("live", LiveAccounts),
        )
    )
    # Each source's column is null if the user is absent that day, otherwise their tier-1 flag.
    users = (
        export_events.unionByName(live_events, allowMissingColumns=True)
        .groupBy("user_id", DATE_COLUMN)
        .agg(expr("any(export) AS export"), expr("any(live) AS live"))
    )
    counts = users.groupBy(DATE_COLUMN).agg(
        expr("count_if(export IS NOT NULL AND live IS NOT NULL) AS in_both"),
        expr("count_if(live IS NULL) AS export_only"),
        expr("count_if(export IS NULL) AS live_only"),
        expr("count_if(export != live) AS tier1_disagree"),
    )
    return fill_missing_days(counts, days).selectExpr(
        "*", "try_divide(in_both, in_both + export_only + live_only) AS agreement"
    )


def bounce_country_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill each bounce's missing country with the user's last known country within 28 days."""
    events = LiveAccounts(spark, source_dir).events()
    bounces = events.filter("log_name = 'bounce'").select(
        "entry_id", "user_id", "event_time"
    )
    filled = asof_join(
        bounces.distinct(),
        events,
        "user_id",
        "event_time",
        "country",
        MONTH_DAYS * DAY_SECONDS,
    )
    return filled.withColumnsRenamed(
        {"event_time": "bounced_at", "known_at": "country_seen_at"}
    )


def account_activity_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's continuous monthly-active periods, a compact form of last-seen history."""
    live = LiveAccounts(spark, source_dir)
    return find_activity_periods(
        live.active_events(), "user_id", MONTH_DAYS
    ).selectExpr(
        "*",
        f"datediff({sql_date(live.span().last)}, last_day) < {MONTH_DAYS} AS is_open",
    )


def account_signup_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count users who reach each sign-up step within 24 hours, grouped by funnel start date."""
    events = LiveAccounts(spark, source_dir).events().filter("user_id IS NOT NULL")
    users = compute_funnel_progress(
        events, "user_id", "event_time", "event_type", list(SIGNUP_STEPS), DAY_SECONDS
    )
    return users.groupBy(expr("date(started) AS start_date")).agg(
        *(
            expr(f"count_if(steps >= {step}) AS {name}")
            for step, name in enumerate(SIGNUP_STEPS.values(), start=1)
        )
    )


def account_device_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts connected by shared devices to show how user counts overstate households.

    Each device's users are linked to its minimum user id (the owner), so edges grow linearly:
    a kiosk with a million users produces a million edges, and an unshared device produces none.
    """
    events = LiveAccounts(spark, source_dir).events()
    user_devices = materialize(
        events.select("user_id", "device_id").dropna().distinct()
    )
    owners = materialize(
        user_devices.groupBy("device_id").agg(F.min("user_id").alias("owner"))
    )
    edges = user_devices.join(owners, "device_id").selectExpr(
        "user_id AS a", "owner AS b"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "user_id")

    # Attribute each device to its owner so that summing over a cluster's users counts it once.
    devices_owned = (
        user_devices.selectExpr("user_id", "0 AS devices")
        .unionByName(owners.selectExpr("owner AS user_id", "1 AS devices"))
        .groupBy("user_id")
        .agg(expr("sum(devices) AS devices"))
    )
    users = materialize(
        devices_owned.join(components, "user_id", "left").selectExpr(
            "user_id", "devices", "coalesce(component, user_id) AS component"
        )
    )
    clusters = users.groupBy("component").agg(
        expr("min(user_id) AS cluster_id"),
        expr("count(*) AS cluster_users"),
        expr("sum(devices) AS cluster_devices"),
    )
    return users.join(materialize(clusters), "component").drop("component", "devices")
