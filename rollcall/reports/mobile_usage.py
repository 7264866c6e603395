"""Mobile app usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from rollcall.days import DATE_COLUMN, Days
from rollcall.functions.dimensions import is_tier1_code, mobile_product
from rollcall.functions.measures import plausible_count
from rollcall.operators.activity import rolling_activity, user_counts
from rollcall.operators.last_seen import QUALIFIED_AGE
from rollcall.operators.ranking import exact_percentiles
from rollcall.plans.mobile import Mobile, client_days, deduplicate_pings
from rollcall.session import materialize
from rollcall.vocabulary import MOBILE_PRODUCTS


def mobile_tier1_inclusive(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count tier-1 MAU by latest country (exclusive) and by any day in the window (inclusive)."""
    users = Mobile(spark, source_dir, warehouse_dir).users(
        days, ["country"], qualified=True
    )
    return users.groupBy(DATE_COLUMN).agg(
        expr("count(*) AS mau"),
        count_if(is_tier1_code("country")).alias("tier1_mau_exclusive"),
        expr(f"count({QUALIFIED_AGE}) AS tier1_mau_inclusive"),
    )


def mobile_daily_searches(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Count searches and searching clients per day and engine, using each ping's latest version."""
    search_entries = deduplicate_pings(
        Mobile(spark, source_dir).pings(days)
    ).selectExpr(DATE_COLUMN, "client_id", "inline(searches.key_value)")
    return (
        search_entries.filter("key IS NOT NULL")
        .groupBy(
            "client_id", DATE_COLUMN, expr("substring_index(key, '.', 1) AS engine")
        )
        .agg(F.sum(plausible_count("value")).alias("own"))
        .groupBy(DATE_COLUMN, "engine")
        .agg(
            expr("sum(own) AS searches"), expr("count_if(own > 0) AS searching_clients")
        )
    )


def experiment_active_users(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Count active users per experiment. A client can be in several, so counts are not additive."""
    mobile = Mobile(spark, source_dir)
    days = mobile.resolve(days)
    client_experiments = mobile.pings().selectExpr(
        DATE_COLUMN, "client_id", "explode(experiments) AS experiment"
    )
    enrolled = client_experiments.filter("experiment IS NOT NULL")
    users = rolling_activity(enrolled, ["client_id", "experiment"], days)
    return users.groupBy(DATE_COLUMN, "experiment").agg(*user_counts())


def mobile_days_active_histogram(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Build a daily histogram of monthly active users by days active in the last 28 days."""
    users = Mobile(spark, source_dir).activity(days)
    histogram = users.groupBy(
        DATE_COLUMN, expr("bit_count(seen_bits) AS days_active")
    ).count()
    return histogram.selectExpr(
        DATE_COLUMN,
        "days_active",
        "count AS clients",
        f"sum(count) OVER (PARTITION BY {DATE_COLUMN} ORDER BY days_active DESC)"
        f" / sum(count) OVER (PARTITION BY {DATE_COLUMN}) AS share_at_least",
    )


def mobile_engagement(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Sum sessions and seconds of use per product and day, with exact percentiles over clients."""
    clients = client_days(Mobile(spark, source_dir).pings(days), ["app_name", "os"])
    return exact_percentiles(
        clients.withColumn("product", mobile_product()).filter("product IS NOT NULL"),
        keys=[DATE_COLUMN, "product"],
        value="durations",
        percents={"median_durations": 50, "p95_durations": 95},
        sums=["sessions", "durations"],
    ).withColumnRenamed("row_count", "dau")


def mobile_version_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each version's share of its app's DAU, by days since the version first appeared."""
    version_keys = ["app_name", "metadata_app_version"]
    clients = client_days(Mobile(spark, source_dir).pings(), version_keys)
    known_app_clients = clients.filter(col("app_name").isin(*MOBILE_PRODUCTS))
    counts = materialize(
        known_app_clients.groupBy(DATE_COLUMN, *version_keys).agg(
            expr("count(*) AS dau")
        )
    )
    # Client-reported versions have unbounded cardinality, so get app totals by join, not window.
    totals = counts.groupBy(DATE_COLUMN, "app_name").agg(expr("sum(dau) AS app_dau"))
    first_seen = f"min({DATE_COLUMN}) OVER (PARTITION BY {', '.join(version_keys)})"
    return counts.join(totals, [DATE_COLUMN, "app_name"]).selectExpr(
        DATE_COLUMN,
        *version_keys,
        "dau",
        "dau / app_dau AS dau_share",
        f"datediff({DATE_COLUMN}, {first_seen}) AS days_since_first_seen",
    )
