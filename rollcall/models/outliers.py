"""Detect mobile client ids that do not behave like a single user's installation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from rollcall.days import DATE_COLUMN, Days
from rollcall.plans.mobile import Mobile, client_days
from rollcall.reports.quality import ping_error_conditions
from rollcall.session import materialize

# Fields that rarely change for a single installation.
STABLE_FIELDS = ("device", "country", "profile_date")

# For each anomaly type, the count columns that signal it and the exposure each one scales with.
SIGNALS = {
    "cloned": {f"{field}_changes": "pings" for field in STABLE_FIELDS},
    "automated": {"pings": "active_days", "busiest_day": "log2(1 + active_days)"},
    "corrupt": {"out_of_range": "pings", "bad_profile_date": "pings"},
}
# Additive smoothing for observed and expected counts, so one odd ping can't flag a low-volume id.
COUNT_TOLERANCE = 2
CANDIDATE_SCORE_THRESHOLD = 2.5


def build_id_profiles(pings: DataFrame) -> DataFrame:
    """Aggregate ``flatten_pings`` output to one row per client id with the counts for all signals.

    A field's change count is a lower bound: its distinct values minus one, either summed per day
    or taken over all days, whichever is larger. Distinct counts are exact and are aggregated in
    stages, which spreads a cloned id's values across all tasks to avoid skew.
    """
    error_cols = ["out_of_range", "bad_profile_date"]
    pings_with_id = pings.filter("client_id IS NOT NULL")
    unpivot = (
        f"posexplode(array({', '.join(f'string({field})' for field in STABLE_FIELDS)}))"
    )
    # Each ping explodes to one row per field, so the first field's rows also give the ping count.
    value_counts = materialize(
        pings_with_id.withColumns(ping_error_conditions())
        .select("ingest_id", "client_id", DATE_COLUMN, *error_cols, *STABLE_FIELDS)
        .distinct()
        .selectExpr(
            "client_id", DATE_COLUMN, *error_cols, f"{unpivot} AS (field, value)"
        )
        .groupBy("client_id", DATE_COLUMN, "field", "value")
        .agg(
            F.expr("count(*) AS pings"),
            *(count_if(name).alias(name) for name in error_cols),
        )
    )

    def count_changes(suffix: str) -> list[Column]:
        return [
            F.expr(
                f"greatest(count(value) FILTER (WHERE field = {i}) - 1, 0) AS {field}_{suffix}"
            )
            for i, field in enumerate(STABLE_FIELDS)
        ]

    sums = (
        F.expr(f"sum(if(field = 0, {name}, 0)) AS {name}")
        for name in ("pings", *error_cols)
    )
    daily = value_counts.groupBy("client_id", DATE_COLUMN).agg(
        *sums, *count_changes("in_days")
    )
    clients = daily.groupBy("client_id").agg(
        F.expr("count(*) AS active_days"),
        F.expr("max(pings) AS busiest_day"),
        *(F.sum(name).alias(name) for name in daily.columns[2:]),
    )
    overall = (
        value_counts.select("client_id", "field", "value")
        .distinct()
        .groupBy("client_id")
    )
    return clients.join(overall.agg(*count_changes("overall")), "client_id").selectExpr(
        "client_id",
        "active_days",
        "busiest_day",
        "pings",
        *error_cols,
        *(
            f"greatest({name}_in_days, {name}_overall) AS {name}_changes"
            for name in STABLE_FIELDS
        ),
    )


def fit_outlier_scores(profiles: DataFrame) -> dict[str, str]:
    """Return a SQL expression for each signal's non-negative outlier score.

    The score is the log2 ratio of the observed count to the count expected for a typical id with
    the same activity. It is centred on the median and divided by the distance from the median to
    the 99th percentile, with a minimum divisor of 1 (a doubling). All ids are weighted equally, so
    high-volume outliers cannot skew the baseline.
    """
    exposures = {
        signal: expr for signals in SIGNALS.values() for signal, expr in signals.items()
    }
    rates = profiles.selectExpr(
        *(
            f"nvl(expm1(avg(log1p({signal} / {exposure}))), 0)"
            for signal, exposure in exposures.items()
        )
    ).first()
    log_ratios = {
        signal: f"log2(({signal} + {COUNT_TOLERANCE}) / ({rate}D * {exposure} + {COUNT_TOLERANCE}))"
        for (signal, exposure), rate in zip(exposures.items(), rates)
    }
    signal_percentiles = profiles.selectExpr(
        *(
            f"percentile_approx({log_ratio}, array(0.5, 0.99))"
            for log_ratio in log_ratios.values()
        )
    ).first()
    scores = {}
    for (signal, log_ratio), percentiles in zip(log_ratios.items(), signal_percentiles):
        median, p99 = percentiles or (0, 0)
        scores[signal] = (
            f"greatest(({log_ratio} - {median}D) / {max(p99 - median, 1)}D, 0)"
        )
    return scores


def pathological_client_scores(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Score each mobile id as cloned, automated or corrupt, and flag candidates for exclusion.

    The baseline is estimated from the ids being scored. Each anomaly type takes the score of its
    strongest signal, and ``score`` is the Euclidean norm of the three type scores. For candidates,
    ``reason`` is the primary anomaly type and ``evidence`` is the signal behind it.
    """
    profiles = materialize(build_id_profiles(Mobile(spark, source_dir).all_pings(days)))
    scores = fit_outlier_scores(profiles)
    anomaly_scores = [
        f"greatest({', '.join(scores[signal] for signal in signals)}) AS {anomaly}_score"
        for anomaly, signals in SIGNALS.items()
    ]
    # Installations sharing an id also explain its high volume, so clear cloning takes precedence.
    findings = ", ".join(
        f"""struct({anomaly == "cloned"} AND {scores[signal]} >= {CANDIDATE_SCORE_THRESHOLD} AS is_clone,
            {scores[signal]} AS score, '{anomaly}' AS reason, '{signal}' AS evidence)"""
        for anomaly, signals in SIGNALS.items()
        for signal in signals
    )
    scored = profiles.selectExpr(
        "client_id",
        "pings",
        "active_days",
        *anomaly_scores,
        f"greatest({findings}) AS worst",
    )
    overall_score = (
        f"sqrt({' + '.join(f'pow({anomaly}_score, 2)' for anomaly in SIGNALS)})"
    )
    is_candidate = f"{overall_score} >= {CANDIDATE_SCORE_THRESHOLD}"
    return scored.selectExpr(
        "* EXCEPT (worst)",
        f"{overall_score} AS score",
        f"{is_candidate} AS is_candidate",
        f"if({is_candidate}, worst.reason, NULL) AS reason",
        f"if({is_candidate}, worst.evidence, NULL) AS evidence",
    )


def mobile_exclusion_impact(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Measure how excluding ``pathological_client_scores`` candidates would affect daily totals.

    A cloned id counts as at most one user, but can account for a large share of sessions and time
    spent.
    """
    scores = pathological_client_scores(spark, source_dir, days)
    candidates = materialize(
        scores.filter("is_candidate").select("client_id", "is_candidate")
    )
    clients = client_days(Mobile(spark, source_dir).pings(days), fields=())
    flagged = clients.join(candidates, "client_id", "left")
    measures = {"dau": "1", "sessions": "sessions", "durations": "durations"}
    return flagged.groupBy(DATE_COLUMN).agg(
        *(F.expr(f"sum({value}) AS {name}") for name, value in measures.items()),
        *(
            F.expr(f"sum(if(is_candidate, {value}, 0)) AS excluded_{name}")
            for name, value in measures.items()
        ),
    )
