"""Funnel analysis: each id's progress through an ordered list of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from rollcall.functions.times import time_bucket

BUCKET_SECONDS = 60


def compute_funnel_progress(
    events_df: DataFrame,
    id_column: str,
    time_column: str,
    event_type_column: str,
    steps: Sequence[str],
    conversion_window_seconds: int,
) -> DataFrame:
    """Return the ``started`` time and number of completed ``steps`` per id entering the funnel.

    An id enters once, at its earliest event whose ``event_type_column`` matches the first step.
    It completes each later step at the earliest matching event at or after the previous step, and
    at most ``conversion_window_seconds`` after entering. A missed step ends the funnel.
    """
    step_events_df = events_df.filter(col(event_type_column).isin(*steps)).select(
        id_column,
        time_column,
        array_position(lit(list(steps)), col(event_type_column)).alias("_step"),
    )
    id_window = f"OVER (PARTITION BY {id_column})"
    progress_df = _prune_redundant_events(
        step_events_df.distinct(), id_column, time_column, len(steps)
    ).selectExpr(
        "*", f"min(if(_step = 1, {time_column}, NULL)) {id_window} AS _reached1"
    )
    in_conversion_window = (
        f"{time_column} <= _reached1 + INTERVAL {conversion_window_seconds:d} SECONDS"
    )
    for step in range(2, len(steps) + 1):
        completes_step = f"_step = {step} AND {time_column} >= _reached{step - 1} AND {in_conversion_window}"
        progress_df = progress_df.selectExpr(
            "*",
            f"min(if({completes_step}, {time_column}, NULL)) {id_window} AS _reached{step}",
        )
    completed_steps = " + ".join(
        f"int(_reached{step} IS NOT NULL)" for step in range(1, len(steps) + 1)
    )
    return (
        progress_df.filter("_reached1 IS NOT NULL")
        .groupBy(id_column)
        .agg(
            expr("min(_reached1) AS started"), expr(f"max({completed_steps}) AS steps")
        )
    )


def _prune_redundant_events(
    events_df: DataFrame, id_column: str, time_column: str, step_count: int
) -> DataFrame:
    """Drop events that cannot be the first to complete a step.

    An event is redundant if the same step already occurred since the last retained event of the
    previous step. Pruning within short time buckets spreads a hot id over many tasks, and leaves
    at most n events per bucket for step n in the subsequent per-id window.
    """
    preceding_window = f"""OVER (PARTITION BY {id_column}, _slice ORDER BY {time_column}, _step
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    events_df = events_df.withColumn("_slice", time_bucket(time_column, BUCKET_SECONDS))
    for step in range(1, step_count + 1):
        last_relevant_step = f"last(if(_step IN ({step - 1}, {step}), _step, NULL), true) {preceding_window}"
        is_redundant = expr(f"_step = {step} AND {last_relevant_step} <=> {step}")
        events_df = events_df.withColumn("_repeats", is_redundant).filter(
            "NOT _repeats"
        )
    return events_df.drop("_slice", "_repeats")
