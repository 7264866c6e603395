"""Daily time series of counts, where a missing day is treated as zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN, DayRange


def fill_missing_days(counts_df: DataFrame, days: DayRange) -> DataFrame:
    """Return one row for each of ``days``, zero-filling missing counts. Input days must be unique."""
    return (
        days.calendar(counts_df.sparkSession)
        .join(counts_df, DATE_COLUMN, "left")
        .fillna(0)
    )


def with_weekly_lags(
    counts_df: DataFrame, keys: Sequence[str], count_column: str, weeks: int
) -> DataFrame:
    """Return each day's count with an ``earlier`` array of the counts 1 to ``weeks`` weeks before.

    Rows with the same key and day are summed. A key gets a row for every day that has a current or
    lagged count, so a series that stops appears with 0, even past the last day of the data.
    """
    exploded_df = counts_df.selectExpr(
        *keys, DATE_COLUMN, count_column, f"explode(sequence(0, {weeks:d})) AS _weeks"
    )

    def build_lag_expr(week: int) -> str:
        return f"sum(if(_weeks = {week}, {count_column}, 0))"

    return exploded_df.groupBy(
        *keys, expr(f"date_add({DATE_COLUMN}, 7 * _weeks) AS {DATE_COLUMN}")
    ).agg(
        expr(
            f"array({', '.join(build_lag_expr(week) for week in range(1, weeks + 1))}) AS earlier"
        ),
        expr(f"{build_lag_expr(0)} AS {count_column}"),
    )
