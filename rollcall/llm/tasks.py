"""Helpers for running Arrow-based Python tasks with bounded memory and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm.arrays import offsets, find_run_bounds, slice_by_size
from rollcall.session import materialize, preferring

CHUNK_BYTES = 1 << 19

_ROW_BYTES = 64
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python has several off-heap copies, and tasks need one chunk at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files."""
    with preferring(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(df)


def encode_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return unused memory to the OS so that a reused worker does not stay at its peak usage.

    Arrow has its own allocator, while NumPy and Python use the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[str],
    text: str | Column,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of UTF-8 texts and return ``keep_cols`` plus its output columns."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, len(keep_cols), chunk_bytes):
            yield *chunk.columns[:-1], *func(chunk.columns[-1].to_pylist())

    fields = df.select(*keep_cols).schema.fields + StructType.fromDDL(schema).fields
    texts = df.select(
        *keep_cols, encode_utf8(text).alias(unique_column_name(df, "bytes"))
    )
    return map_batches(texts, process_partition, StructType(fields))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of the integer column ``key``. Callers must bound group sizes.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most are tiny.
    """

    def apply_to_groups(table: pa.Table) -> Columns:
        bounds = find_run_bounds(table[key].to_numpy()).tolist()
        results = [func(table[start:stop]) for start, stop in zip(bounds, bounds[1:])]
        return [np.concatenate(column) for column in zip(*results)]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in filter(len, batches):
            last_group_start = find_run_bounds(batch[key].to_numpy())[-2]
            if last_group_start or pending and pending[-1][key][0] != batch[key][0]:
                yield apply_to_groups(
                    pa.Table.from_batches([*pending, batch[:last_group_start]])
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield apply_to_groups(pa.Table.from_batches(pending))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def explode_tiles(group_col: str, block: Column, num_blocks: Column) -> Column:
    """Split a group's pairwise comparisons into tiles, with one row and tile key per block pair.

    Each row in ``block`` is paired with blocks ``0 .. num_blocks - 1``, so a tile contains at most
    two blocks.
    """
    other_blocks = sequence(lit(0).cast("bigint"), num_blocks - 1)

    def tile_key(other_block: Column) -> Column:
        return xxhash64(
            group_col, least(block, other_block), greatest(block, other_block)
        )

    return explode(transform(other_blocks, tile_key))


def chunks(
    batches: Batches, column: int | str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into chunks with about ``target_bytes`` of data in the binary ``column``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(column)).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for row_slice in slice_by_size(sizes, max(target_bytes // 8, 1)):
            pending.append(batch[row_slice])
            pending_bytes += sizes[row_slice].sum()
            if pending_bytes >= target_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix, one list per row."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def unpack_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-empty binary column."""
    values = column.cast(pa.large_binary()).combine_chunks()
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pack_binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary column from concatenated bytes and the size of each value."""
    buffers = [None, pa.py_buffer(offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
