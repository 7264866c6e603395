"""Exact substring deduplication using suffix arrays.

A *window* is any ``length`` consecutive bytes of a document. It is a repeat if the same bytes
occur earlier, either in a document with a smaller id or in the same document.

1. A window's *anchor* is its minimizer, the minimum hash of its short substrings, so identical
   windows share an anchor. Windows whose anchor is unique in the corpus cannot repeat and are
   filtered out.
2. The remaining text is packed into shards. Each shard's suffix array and longest common prefix
   (LCP) array identify its identical windows, of which all but the earliest are repeats. Even a
   passage found in a third of all documents is therefore shuffled only once per shard.
3. The remaining windows are emitted as short runs in suffix order. Runs from all shards are
   repartitioned by anchor and merged by binary search to find cross-shard repeats. To avoid skew,
   windows with a very frequent anchor are partitioned individually by their own hash.

Hashes are used only to route text. Every removal is confirmed by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    flatten,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollcall.llm import suffix_arrays
from rollcall.llm.arrays import (
    hash_ngrams,
    merge_spans,
    offsets,
    concat_ranges,
    find_run_bounds,
    sliding_argmin,
)
from rollcall.llm.joins import hint_shuffle_join
from rollcall.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    map_batches,
    pack_binary,
    unpack_binary,
    unique_column_name,
    encode_utf8,
    written,
)

# The checksum distinguishes different texts that share an id.
_DOCUMENT_KEYS = ["doc_id", "checksum"]
_SPAN_SCHEMA = "doc_id LONG, checksum LONG, start LONG, stop LONG"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, anchor LONG, bytes BINARY, suffixes BINARY"
_RUN_WINDOWS = 256


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. Only ``length``, the minimum repeat length in bytes, affects the result.

    ``shard_bytes`` is the amount of text per suffix array. ``crowd`` is the skew threshold: the
    occurrence count above which an anchor's windows are spread across partitions.
    """

    length: int = 100
    shard_bytes: int = 1 << 19
    crowd: int = 2048

    def __post_init__(self) -> None:
        if (
            self.length < 8
            or not 0 < 2 * self.shard_bytes < suffix_arrays.MAX_BYTES - self.length
        ):
            raise ValueError(
                "length must be at least 8, and a shard smaller than a megabyte"
            )


def find_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``kept`` bytes for each row.

    Spans are maximal and sorted, with ``start`` and ``stop`` as UTF-8 byte offsets. Null text is
    treated as empty. Rows with the same id and text count as one document and get the same result;
    different texts sharing an id are ordered by CRC-32. Rows with a null id are excluded from the
    search and keep their full text. Other columns are ignored.
    """
    annotated, spans_col = _with_spans(docs, search)
    text = encode_utf8("text")
    spans = col(spans_col)
    return annotated.select(
        "doc_id",
        F.length(text).cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        _evaluate_once(text, partial(_remove_spans, spans))
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving other columns unchanged.

    Characters only partly inside a span are kept so the text remains valid UTF-8. Null stays null.
    """
    annotated, spans_col = _with_spans(docs, search)

    def deduplicate_text(text: Column) -> Column:
        def align_span(span: Column) -> Column:
            start = _align_to_char_boundary(text, span["start"], 1)
            stop = _align_to_char_boundary(text, span["stop"], -1)
            return struct(start.alias("start"), stop.alias("stop"))

        return _remove_spans(transform(spans_col, align_span), text)

    deduplicated = when(
        F.size(spans_col) > 0, _evaluate_once(encode_utf8("text"), deduplicate_text)
    ).otherwise(col("text"))
    return annotated.withColumn("text", deduplicated).drop(spans_col)


def _with_spans(docs: DataFrame, search: RepeatSearchConfig) -> tuple[DataFrame, str]:
    """Add a column of repeated spans to ``docs``. Return the DataFrame and the column name."""
    doc_id = col("doc_id").cast("bigint")
    checksum = crc32(encode_utf8("text"))
    texts = docs.filter(doc_id.isNotNull()).select(
        doc_id, checksum, encode_utf8("text")
    )
    spans_col = unique_column_name(docs, "repeats")
    repeats = _find_repeated_spans(texts.toDF(*_DOCUMENT_KEYS, "text"), search)
    join_condition = (doc_id == col(spans_col)["doc_id"]) & (
        checksum == col(spans_col)["checksum"]
    )
    annotated = docs.join(
        hint_shuffle_join(repeats.select(struct("*").alias(spans_col))),
        join_condition,
        "left",
    )
    return (
        annotated.withColumn(spans_col, coalesce(col(spans_col)["spans"], array())),
        spans_col,
    )


def _find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    segments = hint_shuffle_join(_find_candidate_segments(texts, search))
    candidates = texts.join(segments, _DOCUMENT_KEYS).dropDuplicates(_DOCUMENT_KEYS)
    sorted_shards = written(
        map_batches(candidates, partial(_sort_shards, search), _RUN_SCHEMA)
    )
    runs = sorted_shards.filter("bytes IS NOT NULL")
    runs = runs.withColumn("anchor", coalesce("anchor", xxhash64("bytes")))
    runs = runs.repartition("anchor").sortWithinPartitions(
        "anchor", *_DOCUMENT_KEYS, "start"
    )
    across_shards = map_batches(runs, partial(_merge_runs, search), _SPAN_SCHEMA)
    within_shards = sorted_shards.filter("bytes IS NULL").select(across_shards.columns)
    return written(_merge_document_spans(within_shards.union(across_shards)))


def _find_candidate_segments(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return each document's window segments whose anchor occurs more than once in the corpus."""
    schema = f"{_SPAN_SCHEMA}, anchor LONG, occurrences LONG"
    segments = map_batches(texts, partial(_emit_anchor_segments, search), schema)
    anchor_counts = segments.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
    candidates = segments.join(
        hint_shuffle_join(written(anchor_counts.filter("total > 1"))), "anchor"
    )
    flat_segments = flatten(collect_list(array("start", "stop", "anchor", "total")))
    return written(
        candidates.groupBy(_DOCUMENT_KEYS).agg(flat_segments.alias("stretches"))
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per document."""
    doc_window = Window.partitionBy(_DOCUMENT_KEYS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if("apart").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = spans.withColumn("apart", col("start") > prev_max_stop).withColumn(
        "gaps", gap_count
    )
    merged = numbered.groupBy(*_DOCUMENT_KEYS, "gaps").agg(
        struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias("span")
    )
    return merged.groupBy(_DOCUMENT_KEYS).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, then apply ``func``. A cast in a loop would copy the text each time."""
    return transform(array(value), lambda x: func(x))[0]


def _remove_spans(spans: Column, text: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(text))
    substrings = zip_with(
        starts, stops, lambda a, b: substring(text, a + 1, b - a).cast("string")
    )
    return array_join(substrings, "")


def _align_to_char_boundary(text: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given direction."""
    boundary = offset + 3 * direction
    for step in (2, 1, 0):
        position = offset + step * direction
        is_continuation = substring(text, position + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(position)
    return boundary


def _emit_anchor_segments(
    search: RepeatSearchConfig, batches: Batches
) -> Iterator[Columns]:
    """Emit one row per segment of windows sharing an anchor, slicing long texts to shard size."""
    slice_bytes = search.shard_bytes + search.length - 1
    for chunk in chunks(batches, "text", CHUNK_BYTES):
        row_indices, segments = [], []
        for row_idx, text in enumerate(chunk["text"].to_pylist()):
            for start in range(0, len(text) - search.length + 1, search.shard_bytes):
                row_indices.append(row_idx)
                segments.append(
                    _segment_by_anchor(
                        text[start : start + slice_bytes], start, search.length
                    )
                )
        if row_indices:
            doc_keys = chunk.select(_DOCUMENT_KEYS).take(
                np.repeat(row_indices, [len(s[0]) for s in segments])
            )
            yield *doc_keys.columns, *map(np.concatenate, zip(*segments))


def _segment_by_anchor(text: bytes, offset: int, length: int) -> tuple[np.ndarray, ...]:
    ngram_words = min(max(length // 24, 1), 4)
    words = suffix_arrays.sliding_uint64_words(np.frombuffer(text, np.uint8))[:-7]
    hashes = hash_ngrams(words, ngram_words, step=8)
    anchor_positions = sliding_argmin(hashes, length - 8 * ngram_words + 1)
    position_bounds = find_run_bounds(anchor_positions)
    anchors = hashes[anchor_positions[position_bounds[:-1]]].view(np.int64)
    value_bounds = find_run_bounds(anchors)
    bounds = position_bounds[value_bounds] + offset
    return (
        bounds[:-1],
        bounds[1:],
        anchors[value_bounds[:-1]],
        value_bounds[1:] - value_bounds[:-1],
    )


class _Excerpt(NamedTuple):
    """The bytes covered by some of a document's segments, and each segment's offset into them."""

    place: tuple[int, int, int]
    data: bytes
    stretches: np.ndarray
    positions: np.ndarray


def _sort_shards(search: RepeatSearchConfig, batches: Batches) -> Iterator[Columns]:
    shard, size = [], 0
    for excerpt in _iter_excerpts(search, batches):
        shard.append(excerpt)
        size += len(excerpt.data)
        if size >= search.shard_bytes:
            yield from _sort_shard(search, shard)
            shard, size = [], 0
    if shard:
        yield from _sort_shard(search, shard)


def _iter_excerpts(search: RepeatSearchConfig, batches: Batches) -> Iterator[_Excerpt]:
    for batch in batches:
        for doc_id, checksum, text, doc_segments in zip(*batch.columns):
            text, doc_segments = text.as_py(), doc_segments.values.to_numpy().reshape(
                -1, 4
            )
            doc_segments = doc_segments[doc_segments[:, 0].argsort()]
            bounds = find_run_bounds(doc_segments[:, 0] // search.shard_bytes)
            for segments in (doc_segments[a:b] for a, b in zip(bounds, bounds[1:])):
                segment_starts = segments[:, 0]
                starts, stops = merge_spans(
                    segment_starts, segments[:, 1] + search.length - 1
                )
                shift = offsets(stops - starts)[:-1] - starts
                yield _Excerpt(
                    place=(doc_id.as_py(), checksum.as_py(), int(segment_starts[0])),
                    data=b"".join(
                        text[a:b] for a, b in zip(starts.tolist(), stops.tolist())
                    ),
                    stretches=segments,
                    positions=segment_starts
                    + shift[starts.searchsorted(segment_starts, "right") - 1],
                )


def _sort_shard(search: RepeatSearchConfig, shard: list[_Excerpt]) -> Iterator[Columns]:
    """Yield the repeats within one shard, then sorted runs of its remaining windows."""
    locations, texts, segments, positions = zip(
        *sorted(shard, key=lambda excerpt: excerpt.place)
    )
    counts = list(map(len, segments))
    data = np.frombuffer(b"".join(texts), np.uint8)
    doc_id, checksum, _ = np.repeat(np.array(locations, np.int64), counts, axis=0).T
    start, stop, anchor, anchor_count = np.concatenate(segments).T
    shard_offsets = np.concatenate(positions) + np.repeat(
        offsets(list(map(len, texts)))[:-1], counts
    )
    segment_at = np.full(len(data), -1)
    segment_at[concat_ranges(shard_offsets, stop - start)] = np.repeat(
        np.arange(len(shard_offsets)), stop - start
    )

    is_window = segment_at >= 0
    first_seen = _find_first_occurrences(data, is_window, search.length)
    is_window[first_seen] = False
    segment_idx, starts, stops = _windows_to_spans(
        np.flatnonzero(is_window), shard_offsets, start, search.length
    )
    yield doc_id[segment_idx], checksum[segment_idx], starts, stops, *[
        pa.nulls(len(segment_idx))
    ] * 3

    segment_idx = segment_at[first_seen]
    is_skewed = anchor_count > search.crowd
    run_ids = np.where(
        is_skewed[segment_idx],
        first_seen,
        first_seen - (first_seen - shard_offsets[segment_idx]) % _RUN_WINDOWS,
    )
    run_order = run_ids.argsort(kind="stable")
    first_seen = first_seen[run_order]
    bounds = find_run_bounds(run_ids[run_order])
    run_offsets = np.minimum.reduceat(first_seen, bounds[:-1])
    sizes = np.maximum.reduceat(first_seen, bounds[:-1]) + search.length - run_offsets
    segment_idx = segment_at[run_offsets]
    window_counts = np.diff(bounds)
    starts = start[segment_idx] + run_offsets - shard_offsets[segment_idx]
    yield (
        doc_id[segment_idx],
        checksum[segment_idx],
        starts,
        starts + sizes,
        pa.array(anchor[segment_idx], mask=is_skewed[segment_idx]),
        pack_binary(data[concat_ranges(run_offsets, sizes)], sizes),
        pack_binary(
            (first_seen - np.repeat(run_offsets, window_counts)).astype(np.uint8),
            window_counts,
        ),
    )


def _find_first_occurrences(
    data: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return the earliest position of each distinct window, in suffix order."""
    suffix_array = suffix_arrays.build_suffix_array(data)
    group_ids = np.cumsum(
        suffix_arrays.build_lcp_array(data, suffix_array, length) < length
    )
    mask = is_window[suffix_array]
    return np.minimum.reduceat(
        suffix_array[mask], find_run_bounds(group_ids[mask])[:-1]
    )


def _windows_to_spans(
    windows: np.ndarray,
    buffer_offsets: np.ndarray,
    doc_offsets: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert ascending window positions to document spans, each with its segment index.

    Segment ``i`` starts at ``buffer_offsets[i]`` in the buffer, ``doc_offsets[i]`` in its document.
    """
    segment_idx = buffer_offsets.searchsorted(windows, "right") - 1
    bounds = find_run_bounds(segment_idx, windows - np.arange(len(windows)))
    segment_idx = segment_idx[bounds[:-1]]
    starts = (
        windows[bounds[:-1]] - buffer_offsets[segment_idx] + doc_offsets[segment_idx]
    )
    return segment_idx, starts, starts + np.diff(bounds) + length - 1


def _merge_runs(search: RepeatSearchConfig, batches: Batches) -> Iterator[Columns]:
    """Yield repeated spans across runs. Input must be sorted by anchor, then earliest first."""
    carryover = []
    for chunk in chunks(batches, "bytes", search.shard_bytes):
        runs = pa.concat_tables([*carryover, chunk])
        (data, run_offsets), (suffixes, bounds) = unpack_binary(
            runs["bytes"]
        ), unpack_binary(runs["suffixes"])
        anchors = runs["anchor"].to_numpy()
        sizes = np.diff(bounds)
        windows = np.repeat(run_offsets[:-1], sizes) + suffixes
        repeats = suffix_arrays.find_repeats_across_runs(
            data, windows, sizes, anchors, search.length
        )
        run_idx, starts, stops = _windows_to_spans(
            repeats, run_offsets, runs["start"].to_numpy(), search.length
        )
        yield *runs.select(_DOCUMENT_KEYS).take(run_idx).columns, starts, stops
        # The last anchor may continue in the next chunk; carry over only its runs with new windows.
        has_new_windows = np.diff(repeats.searchsorted(run_offsets)) < sizes
        carryover = [runs.filter(has_new_windows & (anchors == anchors[-1]))]
