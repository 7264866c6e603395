"""Headline KPIs: active users across products, standard errors and drivers of change.

These reports skip the raw data if the last-seen tables in ``warehouse_dir`` cover the dates needed.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from rollcall.days import DATE_COLUMN, WINDOWS, Days, to_day_range
from rollcall.functions.dimensions import is_tier1_code, is_tier1_name, mobile_product
from rollcall.functions.names import format_column_list
from rollcall.operators.activity import user_counts, user_totals
from rollcall.operators.jackknife import ratio_with_error, total_with_error
from rollcall.operators.ranking import top_n_per_group
from rollcall.operators.series import with_weekly_lags
from rollcall.plans.accounts import Accounts, AllAccounts
from rollcall.plans.desktop import Desktop
from rollcall.plans.mobile import Mobile
from rollcall.session import run_concurrently

# The 97.5th percentile of Student's t with 19 degrees of freedom (20 id buckets).
T_95 = 2.093


def users_by_bucket(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count active users, including ``tier1_mau``, per product ``family``, day and id bucket."""

    def count_desktop_users() -> DataFrame:
        users = Desktop(spark, source_dir, warehouse_dir).users(days, ["country"])
        return count_by_bucket("desktop", users, is_tier1_code("country"))

    def count_mobile_users() -> DataFrame:
        mobile = Mobile(spark, source_dir, warehouse_dir)
        users = mobile.users(
            mobile.resolve(days) & mobile.reported, ["app_name", "os", "country"]
        )
        known_product_users = users.filter(mobile_product().isNotNull())
        return count_by_bucket("mobile", known_product_users, is_tier1_code("country"))

    def count_account_users() -> DataFrame:
        sources = AllAccounts(spark, source_dir, warehouse_dir)
        get_users_with_country = partial(Accounts.users, dimensions=["country"])
        users = sources.spliced(get_users_with_country, sources.resolve(days))
        return count_by_bucket("accounts", users, is_tier1_name("country"))

    def count_by_bucket(family: str, users: DataFrame, in_tier1: Column) -> DataFrame:
        by_bucket = users.groupBy(lit(family).alias("family"), DATE_COLUMN, "id_bucket")
        return by_bucket.agg(*user_counts(), count_if(in_tier1).alias("tier1_mau"))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [count_desktop_users, count_mobile_users, count_account_users]
        ),
    )


def kpi_all_products(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return daily user counts for desktop, mobile and accounts, with week-over-week MAU change.

    'all_browsers' is the sum of desktop and mobile. Accounts are excluded to avoid double
    counting, as account users also use one of the browsers.
    """
    rollup_families = (
        "if(family = 'accounts', array(family), array(family, 'all_browsers'))"
    )
    week_ago_window = f"PARTITION BY family ORDER BY {DATE_COLUMN} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        users_by_bucket(spark, source_dir, _with_week_lookback(days), warehouse_dir)
        .withColumn("family", expr(f"explode({rollup_families})"))
        .groupBy("family", DATE_COLUMN)
        .agg(*user_totals(), expr("sum(tier1_mau) AS tier1_mau"))
        .selectExpr("*", f"mau - max(mau) OVER ({week_ago_window}) AS mau_week_change")
        .filter(to_day_range(days).holds())
    )


def kpi_change_confidence(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Test the week-over-week MAU change for statistical significance, per family and day.

    Most users are counted on both days, so the change has a much smaller standard error than
    either count. Computing paired differences within each id bucket accounts for that correlation.
    """
    keys = ["family", DATE_COLUMN]
    counts = users_by_bucket(
        spark, source_dir, _with_week_lookback(days), warehouse_dir
    )
    lagged_counts = with_weekly_lags(counts, ["family", "id_bucket"], "mau", weeks=1)
    family_day_window = f"OVER (PARTITION BY {format_column_list(keys)})"
    changes = lagged_counts.selectExpr(
        *keys,
        "mau - earlier[0] AS mau_week_change",
        f"max(mau) {family_day_window} > 0 AND max(earlier[0]) {family_day_window} > 0 AS on_both_days",
    )
    return total_with_error(
        changes.filter("on_both_days"), keys, "mau_week_change"
    ).selectExpr(
        *keys,
        "mau_week_change",
        "standard_error",
        f"abs(mau_week_change) > {T_95} * standard_error AS is_significant",
    )


def desktop_mau_confidence(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count desktop users with 95% confidence intervals to separate changes from sampling noise."""
    users = Desktop(spark, source_dir, warehouse_dir).users(days)
    by_bucket = users.groupBy(DATE_COLUMN, "id_bucket").agg(*user_counts())
    by_metric = by_bucket.unpivot(DATE_COLUMN, list(WINDOWS), "metric", "users")
    return total_with_error(by_metric, [DATE_COLUMN, "metric"], "users").selectExpr(
        DATE_COLUMN,
        "metric",
        "users",
        "standard_error",
        f"users - {T_95} * standard_error AS ci_low",
        f"users + {T_95} * standard_error AS ci_high",
    )


def desktop_stickiness_confidence(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute stickiness (DAU/MAU) and its standard error per day and channel."""
    keys = [DATE_COLUMN, "normalized_channel"]
    users = Desktop(spark, source_dir, warehouse_dir).users(
        days, ["normalized_channel"]
    )
    by_bucket = users.groupBy(*keys, "id_bucket").agg(*user_counts())
    return ratio_with_error(by_bucket, keys, "dau", "mau").selectExpr(
        *keys, "mau", "dau", "ratio AS stickiness", "standard_error"
    )


def desktop_mau_cube(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build a cube of exact desktop user counts by country, source and distribution.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from null values. Subtotals are summed from the finest-grained counts
    to avoid aggregating the client rows again.
    """
    keys = [DATE_COLUMN, "country", "source", "distribution_id"]
    users = Desktop(spark, source_dir, warehouse_dir).users(
        days, ["country", "attribution.source", "distribution_id"]
    )
    grouping_sets = [
        [DATE_COLUMN, *subset]
        for size in range(4)
        for subset in combinations(keys[1:], size)
    ]
    return (
        users.groupBy(*keys)
        .agg(*user_counts())
        .groupingSets(grouping_sets, *keys)
        .agg(expr("int(grouping_id()) AS rolled_up"), *user_totals())
        .selectExpr(DATE_COLUMN, "rolled_up", *keys[1:], *WINDOWS)
    )


def desktop_mau_change_drivers(
    spark: SparkSession,
    source_dir: str,
    top: int = 5,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each day's top countries, sources or channels by absolute week-over-week MAU change."""
    desktop = Desktop(spark, source_dir, warehouse_dir)
    days = desktop.resolve(days)
    dimensions = ["country", "attribution.source", "normalized_channel"]
    segments = (
        desktop.users(_with_week_lookback(days), dimensions)
        .groupBy(DATE_COLUMN, "country", "source", "normalized_channel")
        .count()
        .selectExpr(
            DATE_COLUMN,
            "count AS mau",
            "stack(3, 'country', country, 'source', source, 'channel', normalized_channel)"
            " AS (dimension, segment_value)",
        )
    )
    changes = (
        with_weekly_lags(segments, ["dimension", "segment_value"], "mau", weeks=1)
        .selectExpr(
            "*", "earlier[0] AS mau_week_before", "mau - earlier[0] AS mau_change"
        )
        .filter(f"mau_change != 0 AND {days.holds()}")
    )
    order_by = "abs(mau_change) DESC, dimension, segment_value"
    return top_n_per_group(
        changes, [DATE_COLUMN], order_by, top, "driver_rank"
    ).selectExpr(
        DATE_COLUMN,
        "driver_rank",
        "dimension",
        "segment_value",
        "mau",
        "mau_week_before",
        "mau_change",
    )


def _with_week_lookback(days: Days) -> Days:
    return None if days is None else to_day_range(days).with_lookback(7)
