"""Compact summaries of each desktop client's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from rollcall.days import DATE_COLUMN, MONTH_DAYS, Days
from rollcall.functions.dimensions import is_tier1_code
from rollcall.functions.times import count_distinct_days
from rollcall.operators.modes import build_mode_vote, tallied_modes
from rollcall.operators.runs import build_validity_intervals
from rollcall.plans.desktop import Desktop
from rollcall.vocabulary import VISITED_5_URI


def desktop_activity_bits(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Return 28-day activity bitmasks per client, so one day's rows cover any shorter window.

    Bit k is set if the client was seen, or visited five pages, k days earlier.
    """
    users = Desktop(spark, source_dir).activity(days, qualifies=VISITED_5_URI)
    return users.selectExpr(
        DATE_COLUMN,
        "client_id",
        "seen_bits AS days_seen_bits",
        "qualified_bits AS days_visited_5_uri_bits",
        "bigint(bit_count(seen_bits)) AS days_active",
        "days_since_seen",
    )


def desktop_usual_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's most frequent country, channel and version, breaking ties by recency."""
    dimensions = ["country", "normalized_channel", "app_version"]
    client_months = Desktop(spark, source_dir).client_months(*dimensions)
    modes = tallied_modes(
        client_months.agg(
            count_distinct_days(DATE_COLUMN).alias("active_days"),
            build_mode_vote(dimensions, -unix_date(F.max(DATE_COLUMN))),
        ),
        keys=["client_id"],
        totals={"active_days": "sum"},
        weight="active_days",
        votes={"country": "country_days"},
    )
    return modes.selectExpr("client_id", *dimensions, "active_days", "country_days")


def desktop_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return validity intervals for each client's country, channel, version and distribution."""
    attributes = ["country", "normalized_channel", "app_version", "distribution_id"]
    client_days = Desktop(spark, source_dir).client_days(*attributes)
    return build_validity_intervals(client_days, "client_id", attributes)


def desktop_country_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count country changes by monthly active users, which shift per-country MAU without growth.

    ``tier1_change`` is the net effect of these changes on the tier-1 count.
    """
    client_window = f"OVER (PARTITION BY client_id ORDER BY {DATE_COLUMN})"
    transitions = (
        Desktop(spark, source_dir)
        .client_days("country")
        .selectExpr(
            "client_id",
            f"trunc({DATE_COLUMN}, 'month') AS month_start",
            f"lag(country) {client_window} AS from_country",
            "country AS to_country",
            f"datediff({DATE_COLUMN}, lag({DATE_COLUMN}) {client_window}) AS gap",
        )
    )
    tier1_delta = is_tier1_code("to_country").cast("int") - is_tier1_code(
        "from_country"
    ).cast("int")
    return (
        transitions.filter(
            f"gap <= {MONTH_DAYS} AND from_country IS DISTINCT FROM to_country"
        )
        .groupBy("month_start", "from_country", "to_country")
        .agg(expr("count(*) AS moves"), expr("count(DISTINCT client_id) AS clients"))
        .withColumn("tier1_change", tier1_delta * col("moves"))
    )
