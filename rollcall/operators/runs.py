"""Gaps-and-islands operators: activity periods, validity intervals and sessions per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN
from rollcall.functions.names import format_column_list
from rollcall.functions.times import time_bucket

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def find_activity_periods(
    observations_df: DataFrame,
    id_column: str,
    max_gap_days: int,
    first_day_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run of an id's active days that are at most ``max_gap_days`` apart.

    ``first_day_columns`` take their values from the period's first day. An id may have any number
    of rows per day, provided they agree on those columns. Days are pre-aggregated before the
    shuffle into buckets too short to contain a gap, so only a few rows per id are sorted.
    """
    day_offset = f"pmod(unix_date({DATE_COLUMN}), {min(max_gap_days + 1, 64)})"
    buckets_df = observations_df.groupBy(
        id_column, expr(f"date_sub({DATE_COLUMN}, {day_offset})"), *first_day_columns
    ).agg(
        expr(f"min({DATE_COLUMN}) AS first_day"),
        expr(f"max({DATE_COLUMN}) AS last_day"),
        expr(f"bit_count(bit_or(shiftleft(1L, {day_offset}))) AS active_days"),
    )
    window_spec = f"PARTITION BY {id_column} ORDER BY first_day"
    previous_end = f"max(last_day) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
    return (
        buckets_df.selectExpr(
            "*", f"datediff(first_day, {previous_end}) > {max_gap_days:d} AS _opens"
        )
        .selectExpr(
            "*", f"int(count_if(_opens) OVER ({window_spec})) + 1 AS spell_number"
        )
        .groupBy(id_column, "spell_number")
        .agg(
            *(
                expr(f"min_by({name}, first_day) AS {name}")
                for name in first_day_columns
            ),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
            expr("sum(active_days) AS active_days"),
        )
    )


def build_validity_intervals(
    daily_df: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 intervals of unchanged ``attributes`` from one row per id and day.

    An interval ends the day before the id's next one starts; the last has a null ``valid_to``.
    """
    id_window = f"OVER (PARTITION BY {id_column})"
    ordered_window = f"OVER (PARTITION BY {id_column} ORDER BY {DATE_COLUMN})"
    attribute_struct = f"struct({format_column_list(attributes)})"
    changes_df = daily_df.selectExpr(
        "*",
        f"{attribute_struct} IS DISTINCT FROM lag({attribute_struct}) {ordered_window} AS _changed",
        f"row_number() {ordered_window} AS _position",
        f"count(*) {id_window} + 1 AS _past_last",
    ).filter("_changed")
    return changes_df.selectExpr(
        id_column,
        f"{DATE_COLUMN} AS valid_from",
        f"lead({DATE_COLUMN}) {ordered_window} - 1 AS valid_to",
        *attributes,
        f"coalesce(lead(_position) {ordered_window}, _past_last) - _position AS active_days",
    )


def merge_sessions(
    partial_sessions_df: DataFrame, id_column: str, gap_seconds: int
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_seconds`` apart.

    Each input row has ``session_start``, ``session_end`` and an ``events`` count, and may be a
    single event or a previously computed session. Rows starting in the same ``gap_seconds`` time
    bucket always share a session and are merged before the shuffle. An id's window therefore
    holds at most one row per bucket, regardless of its event count.
    """
    session_aggs = [
        expr("min(session_start) AS session_start"),
        expr("max(session_end) AS session_end"),
        expr("sum(events) AS events"),
    ]
    window_spec = f"PARTITION BY {id_column} ORDER BY session_start"
    previous_end = f"max(session_end) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
    return (
        partial_sessions_df.groupBy(
            id_column, time_bucket("session_start", gap_seconds).alias("_slice")
        )
        .agg(*session_aggs)
        .selectExpr(
            "*",
            f"session_start > {previous_end} + INTERVAL {gap_seconds:d} SECONDS AS _opens",
        )
        .selectExpr("*", f"count_if(_opens) OVER ({window_spec}) AS _session")
        .groupBy(id_column, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
