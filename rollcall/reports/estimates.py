"""Low-cost estimates with known error, computed from samples or mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollcall.days import (
    DATE_COLUMN,
    MONTH_DAYS,
    NO_DAYS,
    WINDOWS,
    DayRange,
    Days,
    shift_date,
    sql_date,
)
from rollcall.functions.ids import id_bucket
from rollcall.operators.activity import rolling_activity, user_counts
from rollcall.operators.copies import deduplicate
from rollcall.plans.desktop import SKETCH_BITS, Desktop
from rollcall.plans.mobile import COUNTERS, Mobile
from rollcall.sources.inputs import Inputs
from rollcall.vocabulary import COUNTER_CAP, ID_BUCKETS

# Maximum supported KLL sketch size. Its rank error is within 0.005%.
QUANTILE_SKETCH_SIZE = 65_535
PERMILLES = (500, 900, 990, 999)
# Each task builds a sketch. Pre-merge them in groups so that no single task merges them all.
MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"


def sampled_mau_estimate(
    spark: SparkSession,
    source_dir: str,
    buckets: int = 2,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store the full history of clients in the first id ``buckets`` and extrapolate user counts.

    Sampling depends only on client ids, so it is deterministic across runs and dates.
    """
    if not 1 <= buckets <= ID_BUCKETS:
        raise ValueError(f"a sample holds 1 to {ID_BUCKETS} id buckets, not {buckets}")
    desktop = Desktop(spark, source_dir, warehouse_dir)
    sample_table = desktop.warehouse.table("desktop_sample", day_column=None)
    sampled = desktop.sightings().filter(id_bucket("client_id") < buckets)
    sample_table.overwrite(deduplicate(sampled, ["client_id", DATE_COLUMN]))
    users = rolling_activity(sample_table.read(), ["client_id"], desktop.span())
    estimate_exprs = [
        f"sample_{name} * {ID_BUCKETS} DIV {buckets} AS estimated_{name}"
        for name in WINDOWS
    ]
    return (
        users.groupBy(DATE_COLUMN)
        .agg(*user_counts(prefix="sample_"))
        .selectExpr("*", *estimate_exprs)
    )


def approx_mau_sketches(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store one HyperLogLog sketch per day and country, and estimate active users from them.

    Unlike the exact counts, this counts a client in every country it reported during the window.
    A daily run builds only that day's sketches and reads the previous 27 days from the table.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir)
    days = desktop.resolve(days)
    required_days = days.with_lookback()
    pending_days = desktop.sketches.unfinished(required_days)
    desktop.store_sketches(pending_days if len(pending_days) > len(days) else days)

    def build_estimate_expr(window: str) -> str:
        union_expr = f"hll_union_agg(if(age < {WINDOWS[window]}, clients, NULL))"
        return f"hll_sketch_estimate({union_expr}) AS approx_{window}"

    return (
        desktop.sketches.read(required_days)
        .selectExpr("*", f"explode(sequence(0, {MONTH_DAYS - 1})) AS age")
        .withColumn(DATE_COLUMN, expr(f"date_add({DATE_COLUMN}, age)"))
        .filter(days.holds())
        .groupBy(DATE_COLUMN, "country")
        .agg(expr(build_estimate_expr("mau")), expr(build_estimate_expr("wau")))
    )


def approx_weekly_overlap(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: Days = None,
) -> DataFrame:
    """Store one theta sketch of mobile clients per week, and estimate pairwise weekly overlap.

    If ``days`` is given, only the weeks it covers are rebuilt. The rest are read from the table.
    """
    mobile = Mobile(spark, source_dir, warehouse_dir)
    table = mobile.warehouse.table("mobile_client_sketches", day_column="week")
    days = mobile.resolve(days)
    full_weeks = days and DayRange(
        shift_date(days.first, -days.first.weekday()),
        shift_date(days.last, 6 - days.last.weekday()),
    )
    sketches = (
        mobile.pings(full_weeks)
        .selectExpr("client_id", f"trunc({DATE_COLUMN}, 'week') AS week", MERGE_GROUP)
        .groupBy("week", "merge_group")
        .agg(expr(f"theta_sketch_agg(xxhash64(client_id), {SKETCH_BITS}) AS clients"))
        .groupBy("week")
        .agg(expr(f"theta_union_agg(clients, {SKETCH_BITS}) AS clients"))
    )
    table.replace(sketches, full_weeks)

    weekly_sketches = table.read()
    last_week = sql_date(max(table.days(), default=NO_DAYS.last))
    week_pairs = weekly_sketches.filter(f"week < {last_week}").selectExpr(
        "week AS week_a",
        "clients AS clients_a",
        f"explode(sequence(week + 7, {last_week}, INTERVAL 7 DAYS)) AS week",
    )
    union_size = (
        f"theta_sketch_estimate(theta_union(clients_a, clients, {SKETCH_BITS}))"
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(clients_a, clients))"
    return week_pairs.join(weekly_sketches, "week").selectExpr(
        "week_a",
        "week AS week_b",
        f"{union_size} AS approx_either",
        f"least({intersection_size}, {union_size}) AS approx_both",
    )


def approx_cap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate upper quantiles of ping counters to check that 99.9% of values are within the cap.

    The KLL sketch stores 64-bit integers losslessly, so each estimate is an observed value.
    """
    pings = (
        Inputs(spark, source_dir)
        .read("core_pings")
        .select("ingest_id", *COUNTERS)
        .distinct()
    )
    measures = (
        pings.unpivot([], list(COUNTERS), "measure_name", "value")
        .filter("value >= 0")
        .selectExpr("*", MERGE_GROUP)
        .groupBy("measure_name", "merge_group")
        .agg(
            expr("count(*) AS value_count"),
            expr(f"count_if(value > {COUNTER_CAP}) AS above_cap"),
            expr(f"kll_sketch_agg_bigint(value, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .groupBy("measure_name")
        .agg(
            expr("sum(value_count) AS value_count"),
            expr("sum(above_cap) AS above_cap"),
            expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
    )
    ranks = ", ".join(f"{permille / 1000}D" for permille in PERMILLES)
    quantiles = f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"
    return measures.selectExpr(
        "* EXCEPT (sketch)",
        f"inline(arrays_zip(array{PERMILLES}, {quantiles})) AS (permille, approx_value)",
    ).selectExpr("measure_name", "permille", "value_count", "above_cap", "approx_value")


def approx_heavy_clients(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: mobile client ids with at least ``share`` of all pings.

    Runs in a single pass with fixed memory. The frequent-items sketch is sized to keep the error
    below ``share / 4`` for any row order. A threshold of ``0.75 * share`` therefore gives no false
    negatives and excludes every id below ``share / 2``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, not {share}")
    top_k = round(2 / share)
    max_items_tracked = round(40 / share)
    pings = Inputs(spark, source_dir).read("core_pings").filter("client_id IS NOT NULL")
    return (
        pings.selectExpr("lower(client_id) AS id", MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id, {max_items_tracked}) AS ids"),
            expr("count(*) AS pings"),
        )
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(ids, {max_items_tracked}) AS ids"),
            expr("sum(pings) AS total_pings"),
        )
        .selectExpr(f"approx_top_k_estimate(ids, {top_k}) AS heaviest", "total_pings")
        .selectExpr("inline(heaviest) AS (client_id, approx_pings)", "total_pings")
        .filter(f"approx_pings >= {0.75 * share}D * total_pings")
    )
