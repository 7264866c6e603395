"""Ranking within groups: top-N rows and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.functions.names import format_column_list


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return each group's first ``n`` rows by SQL ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit within each task before the shuffle, so a group of any size shuffles at
    most ``n`` rows per task.
    """
    row_number = f"row_number() OVER (PARTITION BY {format_column_list(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{row_number} AS {rank_column}").filter(
        f"{rank_column} <= {n:d}"
    )


def first_row_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's first row by SQL ``order_by``. Null keys are grouped together."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``row_count``, totals of ``sums`` and exact percentiles of ``value``.

    ``percents`` maps output columns to percentages p; the percentile is the value at ascending
    rank ceiling(p * row_count / 100). Rows are first aggregated into a histogram, so only each
    group's distinct values are sorted. This suits small integers such as capped counters.
    """
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in sums]
    partition_clause = f"PARTITION BY {format_column_list(keys)}"
    histogram_df = df.groupBy(*keys, expr(f"{value} AS _value")).agg(
        expr("count(*) AS _rows"), *sum_exprs
    )
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(_rows) OVER ({partition_clause} ORDER BY _value) AS _reached",
        f"sum(_rows) OVER ({partition_clause}) AS _all",
    )
    return cumulative_df.groupBy(*keys).agg(
        expr("sum(_rows) AS row_count"),
        *sum_exprs,
        *(
            expr(
                f"min(_value) FILTER (WHERE _reached * 100 >= _all * {percent:d}) AS {name}"
            )
            for name, percent in percents.items()
        ),
    )
