"""Treatment effects of mobile experiments on app usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN, shift_date, sql_date
from rollcall.functions.ids import id_bucket
from rollcall.operators.jackknife import estimate_with_error
from rollcall.plans.mobile import Mobile, client_days

# Metric name -> SQL expression for one client-day's contribution.
METRICS = {"active_days": "1", "sessions": "sessions", "durations": "durations"}


def experiment_branch_effects(
    spark: SparkSession, source_dir: str, observed_days: int = 14
) -> DataFrame:
    """Estimate the effect of branch b versus branch a over each client's first ``observed_days``.

    A client enrols on the first day a ping lists ``<experiment>-a`` or ``-b``. Clients are excluded
    if they appear in both branches or enrolled too late for a full observation window. Standard
    errors use a jackknife over id buckets, and are null if a branch falls within a single bucket.
    """
    mobile = Mobile(spark, source_dir)
    enrolment_cutoff = sql_date(shift_date(mobile.span().last, 1 - observed_days))
    enrolled = (
        mobile.pings()
        .selectExpr("client_id", DATE_COLUMN, "explode(experiments) AS listed")
        .filter("endswith(listed, '-a') OR endswith(listed, '-b')")
        .groupBy("client_id", expr("left(listed, length(listed) - 2) AS experiment"))
        .agg(
            expr(f"min({DATE_COLUMN}) AS start"),
            *(
                expr(f"any(endswith(listed, '{branch}')) AS in_{branch}")
                for branch in "ab"
            ),
        )
        .filter(f"in_a != in_b AND start <= {enrolment_cutoff}")
    )
    observations = enrolled.join(
        client_days(mobile.pings(), fields=()), "client_id"
    ).filter(f"datediff({DATE_COLUMN}, start) BETWEEN 0 AND {observed_days - 1:d}")
    stack_args = ", ".join(
        f"'{name}', bigint({metric_expr})" for name, metric_expr in METRICS.items()
    )
    by_metric = observations.selectExpr(
        "*", f"stack({len(METRICS)}, {stack_args}) AS (metric, amount)"
    )
    # Each client has exactly one row on its enrolment date, so counting those rows counts clients.
    agg_exprs = {
        f"clients_{branch}": f"count_if(in_{branch} AND {DATE_COLUMN} = start)"
        for branch in "ab"
    }
    agg_exprs |= {
        f"total_{branch}": f"sum(if(in_{branch}, amount, 0))" for branch in "ab"
    }
    keys = ["experiment", "metric"]
    by_bucket = by_metric.groupBy(*keys, id_bucket("client_id").alias("id_bucket")).agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items())
    )
    mean_a, mean_b = (
        f"try_divide({{total_{branch}}}, {{clients_{branch}}})" for branch in "ab"
    )
    effects = estimate_with_error(
        by_bucket, keys, list(agg_exprs), f"{mean_b} - {mean_a}"
    )
    return effects.filter("clients_a > 0 AND clients_b > 0").selectExpr(
        *keys,
        "clients_a",
        "clients_b",
        *(f"total_{branch} / clients_{branch} AS mean_{branch}" for branch in "ab"),
        "estimate AS effect",
        "standard_error",
    )
