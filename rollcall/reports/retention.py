"""User acquisition, retention and churn reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from rollcall.days import DATE_COLUMN, MONTH_DAYS, DayRange, Days, shift_date, sql_date
from rollcall.functions.dimensions import mobile_product
from rollcall.operators.runs import find_activity_periods
from rollcall.plans.desktop import Desktop
from rollcall.plans.mobile import Mobile, client_days
from rollcall.vocabulary import VISITED_5_URI


def desktop_growth_accounting(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Break down the daily change in MAU as new plus resurrected minus churned clients.

    The MAU window is extended by one day to detect clients entering and leaving it. A client that
    returns after exactly 28 days does not count as churned.
    """
    desktop = Desktop(spark, source_dir)
    mau_changes = (
        desktop.activity(days, window=MONTH_DAYS + 1)
        .groupBy(DATE_COLUMN)
        .agg(
            expr(f"count_if(days_since_seen < {MONTH_DAYS}) AS mau"),
            expr("count_if(seen_bits = 1) AS entered"),
            expr(f"count_if(days_since_seen = {MONTH_DAYS}) AS churned"),
        )
    )
    first_seen = (
        desktop.sightings()
        .groupBy("client_id")
        .agg(F.min(DATE_COLUMN).alias(DATE_COLUMN))
    )
    return mau_changes.join(
        first_seen.groupBy(DATE_COLUMN).count(), DATE_COLUMN, "left"
    ).selectExpr(
        DATE_COLUMN,
        "mau",
        "coalesce(count, 0) AS new_clients",
        "entered - coalesce(count, 0) AS resurrected",
        "churned",
    )


def mobile_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly retention of mobile clients, in cohorts by the week they were first seen."""
    pings = Mobile(spark, source_dir).pings()
    cohort_counts = (
        pings.selectExpr("client_id", f"trunc({DATE_COLUMN}, 'week') AS week")
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY client_id) AS cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
        )
        .count()
    )
    cohort_size = "first(count) OVER (PARTITION BY cohort_week ORDER BY week_offset)"
    return cohort_counts.selectExpr(
        "cohort_week",
        "week_offset",
        f"{cohort_size} AS cohort_size",
        "count AS retained",
        f"count / {cohort_size} AS retention",
    )


def mobile_new_profile_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute second-week retention for profiles that send a ping on their creation date.

    The creation date distinguishes new clients from existing ones seen for the first time, so no
    warm-up period is needed. A profile is included once its first 14 days have passed and is
    attributed to the product it reported on its creation date.
    """
    mobile = Mobile(spark, source_dir)
    second_week_frame = (
        f"ORDER BY {DATE_COLUMN} RANGE BETWEEN 7 FOLLOWING AND 13 FOLLOWING"
    )
    return (
        client_days(mobile.pings(), ["app_name", "os"])
        .selectExpr(
            "*",
            f"count(*) OVER (PARTITION BY client_id {second_week_frame}) > 0 AS came_back",
        )
        .filter(
            f"profile_date = {DATE_COLUMN} AND {DATE_COLUMN} <= {sql_date(shift_date(mobile.span().last, -13))}"
        )
        .withColumn("product", mobile_product())
        .filter("product IS NOT NULL")
        .groupBy("profile_date", "product")
        .agg(expr("count(*) AS new_profiles"), expr("count_if(came_back) AS retained"))
        .selectExpr("*", "retained / new_profiles AS retention")
    )


def desktop_attribution_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute activation and retention of new clients for each campaign.

    Activation is active browsing in week one; retention is any use in week four. A client is
    considered new only if 28 days of data precede its first row, and is included only once its
    own first 28 days have passed.
    """
    desktop = Desktop(spark, source_dir)
    available_days = desktop.span()
    cohort_days = DayRange(
        shift_date(available_days.first, MONTH_DAYS),
        shift_date(available_days.last, 1 - MONTH_DAYS),
    )
    campaign = "struct(attribution.source, attribution.medium, attribution.campaign)"
    new_clients = (
        desktop.client_days(f"{campaign} AS campaign", f"{VISITED_5_URI} AS visited")
        .selectExpr(
            "*", f"min({DATE_COLUMN}) OVER (PARTITION BY client_id) AS first_day"
        )
        .filter(cohort_days.holds("first_day"))
        .selectExpr("*", f"datediff({DATE_COLUMN}, first_day) AS age")
        .groupBy("client_id")
        .agg(
            expr("min_by(campaign, age) AS first"),
            expr("any(age <= 6 AND visited) AS activated"),
            expr("any(age >= 21 AND age <= 27) AS retained"),
        )
    )
    return new_clients.groupBy("first.source", "first.medium", "first.campaign").agg(
        expr("count(*) AS new_clients"),
        expr("count_if(activated) AS activated"),
        expr("count_if(retained) AS retained"),
        expr("count_if(retained) / count(*) AS retention"),
    )


def desktop_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier survival curve of time to churn for new clients in each channel.

    Churn can only be confirmed after 28 days of inactivity, so clients are right-censored 28 days
    before the last available date.
    """
    desktop = Desktop(spark, source_dir)
    available_days = desktop.span()
    observation_days = DayRange(
        shift_date(available_days.first, MONTH_DAYS),
        shift_date(available_days.last, -MONTH_DAYS),
    )
    censor_date = sql_date(observation_days.last)
    activity_periods = find_activity_periods(
        desktop.sightings(), "client_id", MONTH_DAYS, ["normalized_channel"]
    )
    age_days = expr(f"datediff(least(last_day, {censor_date}), first_day) AS age_days")
    counts_by_age = (
        activity_periods.filter(
            f"spell_number = 1 AND {observation_days.holds('first_day')}"
        )
        .groupBy("normalized_channel", age_days)
        .agg(
            expr("count(*) AS ended"),
            expr(f"count_if(last_day <= {censor_date}) AS lapsed"),
        )
    )

    channel_window = Window.partitionBy("normalized_channel")
    survival = product(expr("1 - lapsed / at_risk")).over(
        channel_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("ended").over(channel_window.orderBy(desc("age_days")))
        )
        .filter("lapsed > 0")
        .select(
            "normalized_channel",
            "age_days",
            "at_risk",
            "lapsed",
            survival.alias("survival"),
        )
    )
