"""Jackknife (leave-one-bucket-out) standard errors for counts split into id buckets.

The operators expect at most one row per group and bucket; missing buckets are treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.functions.names import format_column_list
from rollcall.vocabulary import ID_BUCKETS


def total_with_error(
    df: DataFrame, keys: Sequence[str], count_column: str, buckets: int = ID_BUCKETS
) -> DataFrame:
    """Return the total of ``count_column`` and its ``standard_error`` for each group."""
    # Exact decimal arithmetic avoids precision loss when subtracting the two large terms.
    decimal_count = f"CAST({count_column} AS DECIMAL(19))"
    scaled_sum_of_squares = f"{buckets} * sum({decimal_count} * {decimal_count}) - sum({decimal_count}) * sum({decimal_count})"
    return df.groupBy(*keys).agg(
        expr(
            f"sqrt(double({scaled_sum_of_squares}) / {buckets - 1}) AS standard_error"
        ),
        expr(f"sum({count_column}) AS {count_column}"),
    )


def ratio_with_error(
    df: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Return both totals, their ``ratio`` and its ``standard_error`` for each group.

    The error is null if one bucket holds the entire ``denominator``, since the ratio is undefined
    without that bucket.
    """
    ratio_formula = f"try_divide({{{numerator}}}, {{{denominator}}})"
    estimates_df = estimate_with_error(
        df, keys, [numerator, denominator], ratio_formula, buckets
    )
    return estimates_df.withColumnRenamed("estimate", "ratio")


def estimate_with_error(
    df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    formula: str,
    buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Return an ``estimate``, its ``standard_error`` and the ``sum_columns`` totals per group.

    ``formula`` is a SQL template with a placeholder such as ``{dau}`` for each total. The error is
    null if leaving out any one bucket makes the formula null.
    """
    totals = {
        name: f"sum({name}) OVER (PARTITION BY {format_column_list(keys)})"
        for name in sum_columns
    }
    leave_one_out_totals = {
        name: f"({total} - {name})" for name, total in totals.items()
    }
    # Leaving out an empty bucket does not change the estimate, so empty buckets need no rows.
    delta = (
        f"({formula.format_map(leave_one_out_totals)}) - ({formula.format_map(totals)})"
    )
    deltas_df = df.selectExpr("*", f"{delta} AS _shift")
    sum_of_squares = (
        f"greatest(sum(_shift * _shift) - pow(sum(_shift), 2) / {buckets}, 0)"
    )
    standard_error = f"if(any(_shift IS NULL), NULL, sqrt({sum_of_squares} * {buckets - 1} / {buckets}))"
    sum_exprs = {name: f"sum({name})" for name in sum_columns}
    return deltas_df.groupBy(*keys).agg(
        expr(f"{formula.format_map(sum_exprs)} AS estimate"),
        expr(f"{standard_error} AS standard_error"),
        *(expr(f"{total} AS {name}") for name, total in sum_exprs.items()),
    )
