"""Data quality checks on the raw tables, to run before relying on downstream metrics."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    expr,
    levenshtein,
    lit,
    lower,
    struct,
    transform,
    translate,
    when,
)

from rollcall.days import DATE_COLUMN, DayRange, Days, to_day_range, shift_date
from rollcall.functions.arrays import array_median
from rollcall.functions.dimensions import mobile_product
from rollcall.functions.measures import date_or_null
from rollcall.operators.ranking import top_n_per_group
from rollcall.operators.series import with_weekly_lags
from rollcall.plans.accounts import LOG_TABLES, LiveAccounts
from rollcall.plans.desktop import Desktop
from rollcall.plans.mobile import COUNTERS, DOCUMENT_KEY, Mobile
from rollcall.session import materialize
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.vocabulary import (
    COUNTER_CAP,
    DEFAULT_DAYS,
    MOBILE_PRODUCTS,
    PLACEHOLDER_CLIENT,
)

# Maximum edit distance at which an unknown app name is treated as a misspelling of a known one.
MAX_TYPOS = 2


def ping_error_conditions() -> dict[str, Column]:
    """Return a predicate for each data quality error in the output of ``flatten_pings``."""
    out_of_range_sql = " OR ".join(
        f"{name} < 0 OR {name} > {COUNTER_CAP}" for name in COUNTERS
    )
    parsed_date_is_null = date_or_null("profile_date").isNull()
    return {
        "out_of_range": expr(out_of_range_sql),
        "bad_profile_date": expr("profile_date IS NOT NULL") & parsed_date_is_null,
        "late": expr(f"date(ping_timestamp) < {DATE_COLUMN}"),
        "unknown_product": mobile_product().isNull(),
    }


def ping_quality_report(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Return daily counts of the pings that the daily job drops, zeroes out or cannot classify."""
    error_conditions = ping_error_conditions()
    pings = (
        Mobile(spark, source_dir)
        .all_pings(days)
        .withColumns(error_conditions)
        .groupBy(
            "ingest_id", DATE_COLUMN, "client_id", *DOCUMENT_KEY, *error_conditions
        )
        .agg(expr("count(*) AS copies"))
    )
    dedup_key = (
        f"if(client_id IS NULL, NULL, struct(client_id, {', '.join(DOCUMENT_KEY)}))"
    )
    return pings.groupBy(col(DATE_COLUMN).alias(DELIVERY_DATE)).agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS pings"),
        expr("count_if(client_id IS NULL) AS null_client"),
        expr(f"count_if(client_id = '{PLACEHOLDER_CLIENT}') AS placeholder"),
        expr("count_if(document_id IS NULL) AS null_document"),
        expr(f"count(client_id) - count(DISTINCT {dedup_key}) AS resent"),
        *(expr(f"count_if({error}) AS {error}") for error in error_conditions),
    )


def partition_volume_check(
    spark: SparkSession, source_dir: str, days: DayRange = DEFAULT_DAYS
) -> DataFrame:
    """Detect missing, partially loaded and duplicated daily partitions in every live source.

    Each day's row count is compared with the median for that weekday over the previous three weeks.
    """
    inputs = Inputs(spark, source_dir)
    lookback_weeks = 3
    date_exprs = dict.fromkeys(["core_pings", "desktop_daily"], DELIVERY_DATE)
    date_exprs |= dict.fromkeys(LOG_TABLES.values(), "date(log_timestamp)")
    source_dfs = [
        inputs.read(table)
        .selectExpr(
            f"'{table}' AS source_table",
            f"{date_expr} AS {DATE_COLUMN}",
            "1 AS row_count",
        )
        .filter(days.with_lookback(7 * lookback_weeks).holds())
        for table, date_expr in date_exprs.items()
    ]
    date_spine = days.calendar(spark).select(
        explode(lit(list(date_exprs))).alias("source_table"),
        DATE_COLUMN,
        expr("0 AS row_count"),
    )
    daily_counts = (
        reduce(DataFrame.unionByName, source_dfs, date_spine)
        .groupBy("source_table", DATE_COLUMN)
        .agg(expr("sum(row_count) AS row_count"))
    )
    return (
        with_weekly_lags(daily_counts, ["source_table"], "row_count", lookback_weeks)
        .filter(days.holds())
        .select(
            "source_table",
            DATE_COLUMN,
            "row_count",
            array_median("earlier").cast("long").alias("baseline"),
        )
        .selectExpr(
            "*",
            """CASE
                WHEN row_count = 0 THEN 'missing'
                WHEN baseline = 0 THEN 'no_baseline'
                WHEN row_count < 0.75 * baseline THEN 'low'
                WHEN row_count > 1.25 * baseline THEN 'high'
                ELSE 'ok' END AS status""",
        )
    )


def account_arrival_completeness(
    spark: SparkSession,
    source_dir: str,
    waits: Sequence[int] = (0, 1, 6, 24, 72),
    days: Days = None,
) -> DataFrame:
    """Return the fraction of each day's account users available ``waits`` hours after it ends.

    Events can arrive late, so use this to choose the daily job's schedule and reprocessing window.
    """
    arrived_by_cutoff = (
        "first_received <= timestampadd(HOUR, 24 + hours_waited, day_start)"
    )
    return (
        LiveAccounts(spark, source_dir)
        .active_events(days)
        .groupBy("user_id", DATE_COLUMN)
        .agg(expr("min(receive_timestamp) AS first_received"))
        .withColumn("day_start", col(DATE_COLUMN).cast("timestamp_ntz"))
        .withColumn("hours_waited", explode(lit(sorted(set(waits)))))
        .groupBy(DATE_COLUMN, "hours_waited")
        .agg(
            expr("count(*) AS dau"),
            expr(f"count_if({arrived_by_cutoff}) AS users_found"),
        )
        .selectExpr("*", "users_found / dau AS completeness")
    )


def desktop_dau_anomalies(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Flag days on which a country's DAU deviates from its baseline for that weekday.

    The baseline is the median over the previous four weeks. ``score`` is an approximate z-score
    for a Poisson count with that mean; an absolute score of 3 or more is an anomaly.
    """
    desktop = Desktop(spark, source_dir)
    lookback_weeks = 4
    if days is None:
        available_days = desktop.span()
        days = DayRange(
            shift_date(available_days.first, 7 * lookback_weeks), available_days.last
        )
    clients = desktop.client_days(
        "country", days=to_day_range(days).with_lookback(7 * lookback_weeks)
    )
    daily_counts = clients.groupBy(DATE_COLUMN, "country").agg(expr("count(*) AS dau"))
    return (
        with_weekly_lags(daily_counts, ["country"], "dau", lookback_weeks)
        .filter(to_day_range(days).holds())
        .select(
            DATE_COLUMN, "country", "dau", array_median("earlier").alias("expected")
        )
        .filter("dau > 0 OR expected > 0")
        .selectExpr("*", "(dau - expected) / sqrt(expected + 1) AS score")
        .selectExpr("*", "abs(score) >= 3 AS is_anomaly")
    )


def pathological_clients(
    spark: SparkSession, source_dir: str, top: int = 10, days: Days = None
) -> DataFrame:
    """Return each day's top mobile clients by ping count.

    Distinct device and country counts are included to help identify cloned client IDs.
    """
    keys = ["client_id", DATE_COLUMN]
    pings = Mobile(spark, source_dir).all_pings(days).dropna(subset=keys)
    client_counts = pings.groupBy(*keys).agg(expr("count(DISTINCT ingest_id) AS pings"))
    daily_totals = client_counts.groupBy(DATE_COLUMN).agg(
        expr("sum(pings) AS all_pings")
    )
    top_clients = top_n_per_group(
        client_counts, [DATE_COLUMN], "pings DESC, client_id", top, "client_rank"
    )
    # Count distinct devices and countries in a second pass, for the top clients only.
    return (
        pings.join(materialize(top_clients.join(daily_totals, DATE_COLUMN)), keys)
        .groupBy(*keys, "client_rank", "pings", "all_pings")
        .agg(
            expr("count(DISTINCT device) AS devices"),
            expr("count(DISTINCT country) AS countries"),
        )
        .selectExpr(
            f"{DATE_COLUMN} AS {DELIVERY_DATE}",
            "client_rank",
            "client_id",
            "pings",
            "pings / all_pings AS ping_share",
            "devices",
            "countries",
        )
    )


def unknown_app_names(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Return app names that map to no product, with the closest known name within ``MAX_TYPOS``."""
    unknown_apps = (
        Mobile(spark, source_dir)
        .all_pings(days)
        .filter(~col("app_name").isin(*MOBILE_PRODUCTS))
        .groupBy("app_name")
        .agg(
            expr("count(DISTINCT ingest_id) AS pings"),
            expr("count(DISTINCT client_id) AS clients"),
            expr(f"min({DATE_COLUMN}) AS first_day"),
            expr(f"max({DATE_COLUMN}) AS last_day"),
        )
    )
    lowercase_name = translate(
        "app_name", string.ascii_uppercase, string.ascii_lowercase
    )

    def score_candidate(known_name: Column, index: Column) -> Column:
        distance = levenshtein(lowercase_name, lower(known_name), MAX_TYPOS)
        return when(distance >= 0, struct(distance, index, known_name.alias("name")))

    best_match = array_min(transform(lit(list(MOBILE_PRODUCTS)), score_candidate))
    return unknown_apps.withColumn("nearest_known", best_match["name"])
