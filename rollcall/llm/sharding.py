"""Size-balanced sharding by sampled range partitioning, using only built-in Spark functions.

Documents are ordered by a hash of their text, which randomizes them and keeps duplicates together.
The key space is split into many ranges at the quantiles of a sample weighted by byte size. Exact
range sizes are then computed, and oversized ranges are resampled and split again. A shard consists
of consecutive ranges, so no task ever sorts more than one range, regardless of shard size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.tasks import unique_column_name, written

RANGES_PER_SHARD = 256
RANGE_BYTES = 128 << 20
# Bounds the splitter count, and so the data collected to the driver, regardless of corpus size.
MAX_RANGES = 1 << 17

_SAMPLES_PER_RANGE = 16
# Split a range again if, excluding its largest document, it exceeds its target size by this factor.
_OVERSIZE_FACTOR = 3
_MIN_INT64 = -(1 << 63)

SortKey = tuple[int, int]


def document_size() -> Column:
    """Return a document's UTF-8 byte length plus one for its separator. Null text has size 1."""
    return coalesce(octet_length("text").cast("bigint"), lit(0)) + 1


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace a zero-based ``shard`` column and a contiguous ``slot`` within each shard.

    Shard sizes deviate from the mean by about one range or one document, whichever is larger.
    Identical texts, including nulls, get consecutive slots and are split only if they fill several
    ranges. Rows with the same ``doc_id`` and text always share a shard. With too few rows, some
    shards are empty. The result depends on the rows and ``seed``, not on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_hash = xxhash64(lit(seed), "text")
    tiebreaker = xxhash64("doc_id")
    sort_key = struct(text_hash.alias("key"), tiebreaker.alias("tie"))
    doc_sizes = written(
        docs.select(sort_key.alias("point"), document_size().alias("size"))
    )
    splitters, range_stats = _compute_range_bounds(doc_sizes, num_shards)
    shard_by_range, first_slot = _assign_ranges_to_shards(
        range_stats, len(splitters) + 1, num_shards
    )

    key_col = unique_column_name(docs, "point")
    range_col = unique_column_name(docs, "range")
    with_ranges = docs.withColumn(key_col, sort_key).withColumn(
        range_col, _find_range_index(col(key_col), splitters)
    )
    row_offset = row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    shard = _long_array_literal(shard_by_range)[col(range_col)]
    slot = _long_array_literal(first_slot)[col(range_col)] + row_offset
    return with_ranges.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        key_col, range_col
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sorted_docs = assign_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _compute_range_bounds(
    doc_sizes: DataFrame, num_shards: int
) -> tuple[list[SortKey], list[Row]]:
    """Repeatedly split oversized ranges, starting from one. Return splitters and range statistics."""
    splitters: list[SortKey] = []
    for iteration in count():
        with_ranges = doc_sizes.withColumn(
            "range", _find_range_index(col("point"), splitters)
        )
        agg_exprs = "count(*) AS rows", "sum(size) AS bytes", "max(size) AS largest"
        range_stats = sorted(
            with_ranges.groupBy("range").agg(*map(expr, agg_exprs)).collect()
        )
        total_bytes = sum(stats.bytes for stats in range_stats)
        target_bytes = max(
            min(total_bytes / num_shards / RANGES_PER_SHARD, RANGE_BYTES),
            total_bytes / MAX_RANGES,
        )
        split_counts = [0] * (len(splitters) + 1)
        for stats in range_stats:
            if stats.bytes - stats.largest > _OVERSIZE_FACTOR * target_bytes:
                split_counts[stats.range] = math.ceil(stats.bytes / target_bytes)
        sampled_splitters = (
            _sample_splitters(with_ranges, split_counts, target_bytes, iteration)
            if any(split_counts)
            else set()
        )
        if sampled_splitters <= set(splitters):
            return splitters, range_stats
        splitters = sorted(sampled_splitters.union(splitters))


def _sample_splitters(
    with_ranges: DataFrame, split_counts: list[int], target_bytes: float, seed: int
) -> set[SortKey]:
    """Pick splitters from a size-weighted sample to divide each range into ``split_counts`` parts."""
    weight = greatest("size", lit(target_bytes / _SAMPLES_PER_RANGE))
    uniform_draw = pmod(xxhash64(lit(seed), "point"), lit(1 << 40)) / (1 << 40)
    sample = with_ranges.withColumns(
        {"pieces": _long_array_literal(split_counts)[col("range")], "weight": weight}
    )
    sample = sample.filter((col("pieces") > 0) & (uniform_draw * weight < col("size")))
    sample = sample.groupBy("range", "pieces", "point").agg(
        F.sum("weight").alias("weight")
    )

    range_window = Window.partitionBy("range")
    step = F.sum("weight").over(range_window) / col("pieces")
    cumulative_weight = F.sum("weight").over(range_window.orderBy("point"))
    key_weight = F.sum("weight").over(
        range_window.orderBy("point.key").rangeBetween(0, 0)
    )
    candidates = sample.select(
        "point.key",
        # Place the splitter before all duplicates of its text, unless they would fill several ranges.
        when(key_weight - col("weight") > 2 * target_bytes, col("point.tie")).otherwise(
            _MIN_INT64
        ),
        (
            floor(cumulative_weight / step)
            > floor((cumulative_weight - col("weight")) / step)
        ).alias("cuts"),
    )
    return set(map(tuple, candidates.filter("cuts").drop("cuts").collect()))


def _assign_ranges_to_shards(
    range_stats: list[Row], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its first slot in that shard."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    byte_offset = 0
    shard_by_range = [0] * num_ranges
    first_slot = [0] * num_ranges
    row_counts = [0] * num_shards
    for stats in range_stats:
        shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        shard_by_range[stats.range], first_slot[stats.range] = shard, row_counts[shard]
        row_counts[shard] += stats.rows
        byte_offset += stats.bytes
    return shard_by_range, first_slot


def _find_range_index(sort_key: Column, splitters: list[SortKey]) -> Column:
    """Count the splitters less than or equal to ``sort_key`` using binary search."""
    keys, tiebreakers = (
        _long_array_literal([splitter[i] for splitter in splitters]) for i in (0, 1)
    )
    steps = _long_array_literal(
        [1 << bit for bit in range(len(splitters).bit_length())][::-1]
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        splitter = struct(
            keys[next_index - 1].alias("key"), tiebreakers[next_index - 1].alias("tie")
        )
        overshoots = when(next_index > len(splitters), True).otherwise(
            splitter > sort_key
        )
        return when(overshoots, index).otherwise(next_index)

    return aggregate(steps, lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a bigint array from a single literal. One per value would overload the optimizer."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )
