"""As-of join: look up the latest known value for a key at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from rollcall.functions.times import time_bucket
from rollcall.session import materialize

BUCKET_SECONDS = 60


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    value: str,
    max_age_seconds: int,
) -> DataFrame:
    """Join each probe row to its key's latest fact, adding ``value`` and its time as ``known_at``.

    A fact matches if it is at or before the probe's ``time`` and at most ``max_age_seconds`` older.
    Ties on time are broken by the smallest value. Null keys and null values never match, and
    unmatched probes get nulls.

    No probe is paired with more than one fact. Both sides are unioned into one timeline and
    partitioned into one-minute buckets, so a hot key is spread across tasks by minute. Each bucket
    is seeded with the latest fact from the key's earlier buckets, computed from one row per bucket.
    """
    bucket = time_bucket(time, BUCKET_SECONDS).alias("_slice")
    bucketed_probes = probes.filter(f"{key} IS NOT NULL").select(
        key, bucket, time, struct(*probes.columns).alias("_probe")
    )
    bucketed_facts = (
        facts.filter(
            f"{key} IS NOT NULL AND {time} IS NOT NULL AND {value} IS NOT NULL"
        )
        .groupBy(key, time)
        .agg(F.min(value).alias(value))
        .join(materialize(bucketed_probes.select(key).distinct()), key, "semi")
        .select(
            key, bucket, time, expr(f"struct({time} AS at, {value} AS value) AS _fact")
        )
    )
    timeline = materialize(bucketed_facts).unionByName(
        bucketed_probes, allowMissingColumns=True
    )

    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carried_forward = (
        timeline.groupBy(key, "_slice")
        .agg(expr("max(_fact) AS _fact"))
        .selectExpr(
            key,
            "_slice",
            f"max(_fact) OVER (PARTITION BY {key} ORDER BY _slice {frame}) AS _fact",
        )
    )
    # Carried-forward facts have a null time column, so they sort first within the bucket.
    running_window = f"OVER (PARTITION BY {key}, _slice ORDER BY {time} NULLS FIRST)"
    is_fresh = f"_fact.at >= _probe.{time} - INTERVAL {max_age_seconds:d} SECONDS"
    joined = (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .selectExpr("_probe", f"max(_fact) {running_window} AS _fact")
        .filter("_probe IS NOT NULL")
        .selectExpr(
            "_probe.*",
            f"if({is_fresh}, _fact.value, NULL) AS {value}",
            f"if({is_fresh}, _fact.at, NULL) AS known_at",
        )
    )
    return joined.unionByName(probes.filter(f"{key} IS NULL"), allowMissingColumns=True)
