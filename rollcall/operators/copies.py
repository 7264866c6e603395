"""Deduplication of exact duplicate rows, such as those left by replays and reloads.

Rows with the same ``keys`` must be identical in every column. List the highest-cardinality key
first: Spark sorts by its prefix when it spills, and compares full rows only when prefixes tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.names import format_column_list, quote
from rollcall.operators.skew import HOT_KEY_ROWS, hot_key_predicate


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly one row per key.

    Comparing full rows lets Spark hash rather than sort, but does not work for maps or variants.
    """
    if any(type_name in df.schema.simpleString() for type_name in ("map<", "variant")):
        return df.dropDuplicates(list(keys))
    reordered_df = df.selectExpr(*keys, f"* EXCEPT ({format_column_list(keys)})")
    return reordered_df.distinct().selectExpr(*map(quote, df.columns))


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], crowd_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Deduplicate only where the first key is hot, i.e. has too many rows for one task.

    This avoids a full shuffle before a step whose result is unaffected by duplicates.
    """
    is_hot_key = hot_key_predicate(df, keys[:1], crowd_rows)
    if not is_hot_key:
        return df
    return df.filter(f"NOT ({is_hot_key})").unionByName(
        deduplicate(df.filter(is_hot_key), keys)
    )


def deduplicate_by_day(df: DataFrame, id_column: str, day_column: str) -> DataFrame:
    """Return exactly one row per id and day, range-partitioned so each task writes few days.

    Deduplication and partitioning share one shuffle, which spreads a large day over many tasks.
    """
    keys = [id_column, day_column]
    partitioned_df = deduplicate_hot_keys(df, keys).repartitionByRange(
        day_column, id_column
    )
    return deduplicate(partitioned_df, keys)
