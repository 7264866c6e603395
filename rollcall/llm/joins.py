"""Joins between wide rows and a table holding a subset of their keys.

The key table may grow with the corpus, so it must not be broadcast, but a plain join would shuffle
every text to match only a few. Instead, its join keys are hashed into a fixed-size bitmap (a
single-hash Bloom filter), which is broadcast, and only rows that pass the filter are shuffled. With
hundreds of millions of keys the bitmap saturates and every row passes; the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollcall.llm.tasks import unique_column_name

# Maximum number of 64-bit words in the bitmap, stored one per row.
BITMAP_WORDS = 1 << 21


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join on a side that grows with the corpus, so all sizes get the same plan."""
    return rows.hint("merge")


def matching(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` with ``others`` on ``key``."""
    return _prefilter_by_key(rows, others, key, "semi").join(
        hint_shuffle_join(others), key
    )


def unmatched(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Return the rows with no match in ``others`` (left anti join)."""
    return _prefiltered_outer_join(rows, others, keys, "anti")


def enriched(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Left outer join ``rows`` with ``others`` on ``keys``."""
    return _prefiltered_outer_join(rows, others, keys, "left")


def _prefiltered_outer_join(
    rows: DataFrame, others: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    joined = _prefilter_by_key(rows, others, keys[0], "semi").join(
        hint_shuffle_join(others), list(keys), how
    )
    return _prefilter_by_key(rows, others, keys[0], "anti").unionByName(
        joined, allowMissingColumns=True
    )


def _prefilter_by_key(
    rows: DataFrame, others: DataFrame, key: str, how: str
) -> DataFrame:
    """Return the rows that may match ``others`` (``semi``) or definitely do not (``anti``)."""
    key_hash = xxhash64(col(key).cast("string"))
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bitmap = others.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    may_match = (
        (word_index == col(word_col))
        & (mask.bitwiseAND(col(bits_col)) != 0)
        & col(key).isNotNull()
    )
    return rows.join(broadcast(bitmap), may_match, how)
