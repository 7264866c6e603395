"""Detect daily drift in dimension value distributions against a trailing baseline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollcall.days import DATE_COLUMN, MONTH_DAYS, Days, to_day_range
from rollcall.session import materialize
from rollcall.sources.inputs import DELIVERY_DATE, Inputs

_LOG_FIELDS = ("json_payload.fields.country", "json_payload.fields.event_type")
# Table name -> (date expression, row identifier within a day, dimensions to monitor).
MONITORED_TABLES = {
    "desktop_daily": (
        DELIVERY_DATE,
        "client_id",
        ("country", "distribution_id", "attribution.source"),
    ),
    "core_pings": (
        DELIVERY_DATE,
        "ingest_id",
        ("app_name", "os", "metadata.geo_country"),
    ),
    "account_auth_events": ("date(log_timestamp)", "entry_id", _LOG_FIELDS),
    "account_content_events": ("date(log_timestamp)", "entry_id", _LOG_FIELDS),
}


def dimension_drift_check(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Compare each day's country, product and event type distributions with the previous 28 days.

    This catches broken upstream lookups, which leave row counts unchanged.
    """
    inputs, days = Inputs(spark, source_dir), to_day_range(days)

    def count_values(table: str) -> DataFrame:
        date_expr, id_column, field_paths = MONITORED_TABLES[table]
        dimensions = [path.rpartition(".")[2] for path in field_paths]
        df = inputs.read(table).selectExpr(
            id_column, f"{date_expr} AS {DATE_COLUMN}", *field_paths
        )
        deduplicated = df.filter(days.with_lookback(MONTH_DAYS).holds()).distinct()
        unpivoted = deduplicated.unpivot(DATE_COLUMN, dimensions, "dimension", "value")
        return unpivoted.groupBy(
            lit(table).alias("source_table"), *unpivoted.columns
        ).count()

    counts = materialize(
        reduce(DataFrame.unionByName, map(count_values, MONITORED_TABLES))
    )
    return compute_drift(counts, ["source_table", "dimension"]).filter(days.holds())


def compute_drift(
    counts: DataFrame, keys: Sequence[str], baseline_days: int = MONTH_DAYS
) -> DataFrame:
    """Compute daily drift from the baseline, given the ``count`` of each ``value`` per key and day.

    ``drift`` is the total variation distance: the share of rows that would have to change value
    to match the baseline distribution. ``top_value`` is the value whose share increased most, and
    ``new_values`` counts the values absent from the baseline.
    """
    keys = [*keys, DATE_COLUMN]

    def aggregate_with_baseline(*extra_keys: str) -> DataFrame:
        exploded = counts.selectExpr(
            "*", f"explode(sequence(0, {baseline_days:d})) AS later"
        )
        shifted = exploded.withColumn(
            DATE_COLUMN, expr(f"date_add({DATE_COLUMN}, later)")
        )
        sum_exprs = (
            "sum(if(later = 0, count, 0)) AS today",
            "sum(if(later > 0, count, 0)) AS earlier",
        )
        return shifted.groupBy(*keys, *extra_keys).agg(*map(expr, sum_exprs))

    totals = aggregate_with_baseline().filter("today > 0 AND earlier > 0")
    totals = materialize(totals.toDF(*keys, "row_count", "baseline_rows"))
    # Compare share changes as integers over a common denominator so rounding cannot affect ties.
    gain_expr = "today::DECIMAL(18) * baseline_rows - earlier::DECIMAL(18) * row_count"
    value_gains = (
        aggregate_with_baseline("value")
        .join(totals, keys)
        .selectExpr("*", f"{gain_expr} AS gain")
    )
    return value_gains.groupBy(*totals.columns).agg(
        expr("double(sum(greatest(gain, 0))) / row_count / baseline_rows AS drift"),
        expr("min(struct(-gain, value)).value AS top_value"),
        expr("count_if(earlier = 0) AS new_values"),
    )
