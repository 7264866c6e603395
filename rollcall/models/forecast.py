"""Forecast desktop DAU and activity states from historical usage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollcall.days import (
    ALL_DAYS,
    DATE_COLUMN,
    MONTH_DAYS,
    DayRange,
    collect_distinct_days,
    shift_date,
    sql_date,
)
from rollcall.plans.desktop import Desktop
from rollcall.session import materialize
from rollcall.vocabulary import DEFAULT_DAYS

HALF_LIFE_DAYS = 28
HORIZON_DAYS = 14

# Inclusive (min, max) days since a client was last seen, for each activity state.
STATES = {
    "daily": (0, 0),
    "weekly": (1, 6),
    "monthly": (7, 27),
    "lapsed": (28, len(ALL_DAYS)),
}


def desktop_dau_forecast(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = shift_date(DEFAULT_DAYS.last, -HORIZON_DAYS),
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast DAU per country after ``cutoff``, alongside actuals and a flat mean baseline.

    The forecast is the weighted median for that weekday over all days up to the cutoff, with
    weights halving every ``half_life_days``. It is scaled by the ratio of actuals to those medians
    over the last four weeks. Medians are robust to partially loaded days and holidays, and days
    with no data at all are excluded rather than treated as zero.
    """
    horizon = DayRange(shift_date(cutoff, 1), shift_date(cutoff, horizon_days))
    history = DayRange(ALL_DAYS.first, cutoff)
    age = f"greatest(datediff({sql_date(cutoff)}, {DATE_COLUMN}), 0)"
    weight = f"1 + bigint(1e6 * pow(0.5, {age} / {half_life_days}))"
    weighted_median = f"percentile(if({history.holds()}, dau, NULL), 0.5, {weight})"
    is_recent = DayRange.single(cutoff).with_lookback().holds()
    input_range = DayRange(history.first, horizon.last)
    clients = Desktop(spark, source_dir).client_days("country", days=input_range)
    counts = materialize(
        clients.groupBy(DATE_COLUMN, "country").agg(expr("count(*) AS dau"))
    )

    days = ", ".join(map(sql_date, sorted({*collect_distinct_days(counts), *horizon})))
    countries = counts.select("country").distinct()
    zeros = countries.selectExpr(
        "country", f"explode(array({days})) AS {DATE_COLUMN}", "0L AS dau"
    )
    country_window = "OVER (PARTITION BY country)"
    weekday_window = f"OVER (PARTITION BY country, weekday({DATE_COLUMN}))"
    fitted = (
        counts.unionByName(zeros)
        .repartition("country")
        .groupBy("country", DATE_COLUMN)
        .agg(expr("sum(dau) AS dau"))
        .selectExpr("*", f"{weighted_median} {weekday_window} AS usual")
        .selectExpr(
            "*",
            f"median(if({is_recent}, try_divide(dau, usual), NULL)) {country_window} AS level",
            f"sum(if({is_recent}, dau, 0)) {country_window} / {MONTH_DAYS} AS baseline_dau",
        )
    )
    return fitted.filter(f"baseline_dau > 0 AND {horizon.holds()}").selectExpr(
        "country",
        f"{DATE_COLUMN} AS forecast_date",
        "dau AS actual_dau",
        "baseline_dau",
        "coalesce(usual * level, baseline_dau) AS forecast_dau",
    )


def activity_state_projection(
    spark: SparkSession, source_dir: str, steps: int = 90
) -> DataFrame:
    """Project desktop clients per activity state with a Markov chain of observed daily transitions.

    Spark aggregates the history to 16 counts; the 4x4 transition matrix is applied on the driver.
    """
    desktop = Desktop(spark, source_dir)
    transitions, state_counts = _count_state_transitions(
        desktop.client_days(), desktop.span().last
    )
    transitions += np.diag(transitions.sum(axis=1) == 0)
    rates = transitions / transitions.sum(axis=1, keepdims=True)
    expected = [
        state_counts @ np.linalg.matrix_power(rates, step) for step in range(steps + 1)
    ]
    projection = {
        "step": np.repeat(np.arange(steps + 1, dtype=np.int32), len(STATES)),
        "activity_state": list(STATES) * (steps + 1),
        "expected_clients": np.concatenate(expected),
    }
    return spark.createDataFrame(pa.table(projection))


def _count_state_transitions(
    client_days: DataFrame, last_day: date
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix of daily transition counts and the clients per state on ``last_day``.

    The length of the inactivity gap after a row determines the state of every day in that gap, so
    there is no need to generate a row per day.
    """
    next_date = (
        f"lead({DATE_COLUMN}) OVER (PARTITION BY client_id ORDER BY {DATE_COLUMN})"
    )
    gaps = client_days.selectExpr(
        f"datediff(coalesce({next_date} - 1, {sql_date(last_day)}), {DATE_COLUMN}) AS pause",
        f"{next_date} IS NOT NULL AS came_back",
    )
    agg_exprs = [
        f"""array(
            nvl(sum(greatest(least(pause, {max_days}) - {min_days}, 0)), 0),
            count_if(pause > {max_days}),
            count_if(pause >= {min_days} AND pause <= {max_days} AND came_back),
            count_if(pause >= {min_days} AND pause <= {max_days} AND NOT came_back)) AS {state}"""
        for state, (min_days, max_days) in STATES.items()
    ]
    stayed, aged_out, returned, state_counts = np.array(
        gaps.selectExpr(*agg_exprs).first(), float
    ).T
    transitions = np.diag(stayed) + np.diag(aged_out[:-1], k=1)
    transitions[:, 0] += returned
    return transitions, state_counts
