"""Detect benchmark contamination in training documents using winnowing.

Each sliding window selects its minimum word n-gram hash as a fingerprint. Two texts that share a
full window select the same hash, so joining on fingerprints finds every shared span of that
length. Each candidate match is then verified word by word to find the windows that actually
match. The method is from Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, length, struct, xxhash64

from rollcall.llm.arrays import (
    hash_ngrams,
    merge_spans,
    concat_ranges,
    find_run_bounds,
    slice_by_size,
    sliding_argmin,
    hash_words,
)
from rollcall.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    map_batches,
    map_texts,
    encode_utf8,
    written,
)

# Lowercase ASCII letters and treat every non-alphanumeric ASCII character as a word separator.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_HIT_BATCH_SIZE = 1 << 16
# Sentinel between documents (benchmark items use 0), so that no match crosses a boundary.
_GAP = 1


@dataclass(frozen=True)
class WinnowingConfig:
    """A run of ``window`` shared words counts as contamination; ``gram`` is the n-gram size.

    A benchmark with an estimated size of up to ``broadcast_bytes`` is sent to every task, so the
    corpus is scanned once without a shuffle. Larger ones use a Spark join, with the same result.
    """

    window: int = 10
    gram: int = 5
    broadcast_bytes: int = 16 << 20

    def fingerprints(
        self, words: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints for the given window size and their word positions."""
        ngram_size = min(self.gram, window)
        hashes = hash_ngrams(words, ngram_size)
        positions = sliding_argmin(hashes, window - ngram_size + 1)
        positions = positions[find_run_bounds(positions)[:-1]]
        return hashes[positions].view(np.int64), positions


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``spans`` and ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than a window must match in full.
    Spans are maximal and given as word offsets ``start`` and ``stop``. Null text has no words, and
    items without words never match. Item ids are distinct and sorted; an item with a null id can
    match but is not listed. Duplicate documents are preserved, and other columns are ignored.
    """
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    estimated_bytes = (
        items.agg(F.sum(length("text") + 8 * winnowing.window)).first()[0] or 0
    )
    if estimated_bytes <= winnowing.broadcast_bytes:
        index = _BenchmarkIndex(items.collect(), winnowing)
    else:
        index = None
        texts = _with_candidate_items(texts, items, winnowing)
    schema = f"""
        doc_id {texts.dtypes[0][1]}, n_words LONG, spans ARRAY<STRUCT<start: LONG, stop: LONG>>,
        item_ids ARRAY<{items.dtypes[0][1]}>"""
    return map_batches(texts, partial(_match_texts, index, winnowing), schema)


def _with_candidate_items(
    texts: DataFrame, items: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """Add an ``items`` column of the benchmark items that share a fingerprint with each text."""

    def fingerprint_items(chunk: list[bytes]) -> Columns:
        word_hashes = _hash_words_per_text(chunk)
        item_windows = [
            min(max(len(words), 1), winnowing.window) for words in word_hashes
        ]
        return item_windows, [
            winnowing.fingerprints(*item)[0] for item in zip(word_hashes, item_windows)
        ]

    def fingerprint_texts(chunk: list[bytes]) -> Columns:
        fingerprints = (
            [winnowing.fingerprints(words, n)[0] for n in window_sizes]
            for words in _hash_words_per_text(chunk)
        )
        return [[np.unique(np.concatenate(by_window)) for by_window in fingerprints]]

    items = written(items.distinct().withColumn("item", xxhash64("item_id", "text")))
    item_fingerprints = written(
        map_texts(
            items, ["item"], "text", fingerprint_items, "window INT, kept ARRAY<LONG>"
        )
    )
    window_sizes = [
        window for (window,) in item_fingerprints.select("window").distinct().collect()
    ]
    texts = texts.withColumn("doc", xxhash64("doc_id"))
    doc_fingerprints = map_texts(
        texts, ["doc"], "text", fingerprint_texts, "kept ARRAY<LONG>"
    )
    fingerprint = explode("kept").alias("fingerprint")
    hits = doc_fingerprints.select("doc", fingerprint).join(
        item_fingerprints.select("item", fingerprint), "fingerprint"
    )
    candidates = (
        written(hits.select("doc", "item").distinct())
        .join(items, "item")
        .groupBy("doc")
    )
    items_by_doc = candidates.agg(
        collect_list(struct("item_id", "text")).alias("items")
    )
    return texts.join(written(items_by_doc), "doc", "left").drop("doc")


def _match_texts(
    index: _BenchmarkIndex | None, winnowing: WinnowingConfig, batches: Batches
) -> Iterator[Columns]:
    for chunk in chunks(batches, "text", CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        if index:
            matches = index.match(texts)
        else:
            row_indexes = (
                _BenchmarkIndex(items or [], winnowing)
                for items in chunk["items"].to_pylist()
            )
            matches = (
                next(item_index.match([text]))
                for item_index, text in zip(row_indexes, texts)
            )
        yield chunk["doc_id"], *map(list, zip(*matches))


def _hash_words_per_text(texts: list[bytes]) -> list[np.ndarray]:
    words, bounds = hash_words(texts, _NORMALIZATION_TABLE)
    return [words[start:stop] for start, stop in pairwise(bounds.tolist())]


class _BenchmarkIndex:
    """Concatenated word hashes of benchmark items, with sorted fingerprints per window size."""

    def __init__(self, items: Sequence[Mapping], winnowing: WinnowingConfig):
        self.winnowing, self.ids = winnowing, []
        padding = np.zeros(winnowing.window, np.uint64)
        segments = [padding]
        offset = len(padding)
        entries = defaultdict(list)
        for item, words in zip(
            items, _hash_words_per_text([item["text"] for item in items])
        ):
            if window := min(len(words), winnowing.window):
                # Deduplicate fingerprints with identical context, since they add no new matches.
                by_context = {
                    (
                        min(pos, window),
                        words[max(pos - window, 0) : pos + window].tobytes(),
                    ): (key, pos)
                    for key, pos in zip(*winnowing.fingerprints(words, window))
                }
                for key, pos in by_context.values():
                    entries[window].append((key, offset + pos, len(self.ids)))
                self.ids.append(item["item_id"])
                segments += [words, padding]
                offset += len(words) + len(padding)
        self.words = np.concatenate(segments)
        self.tables = {
            n: np.array(sorted(rows), np.int64).T.copy() for n, rows in entries.items()
        }

    def match(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, list[tuple[int, int]], list]]:
        """Yield the word count, matched spans and matched item ids for each text."""
        words, bounds = hash_words(texts, _NORMALIZATION_TABLE)
        words = np.insert(words, bounds[1:], _GAP)
        bounds = bounds + np.arange(len(bounds))
        match_lengths = np.zeros(len(words), np.int64)
        ids_by_row = defaultdict(set)
        for window in self.tables:
            for starts, item_indices in self._occurrences(words, window):
                match_lengths[starts] = np.maximum(match_lengths[starts], window)
                rows = bounds.searchsorted(starts, "right") - 1
                for row, item_idx in zip(rows.tolist(), item_indices.tolist()):
                    ids_by_row[row].add(self.ids[item_idx])
        for row, (start, stop) in enumerate(pairwise(bounds.tolist())):
            spans = (
                _windows_to_spans(match_lengths[start:stop])
                if row in ids_by_row
                else []
            )
            yield stop - start - 1, spans, sorted(ids_by_row[row] - {None})

    def _occurrences(
        self, words: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Join on fingerprints, verify the hits, and yield window starts and item indices."""
        keys, positions, item_indices = self.tables[window]
        doc_keys, doc_positions = self.winnowing.fingerprints(words, window)
        entry_starts = keys.searchsorted(doc_keys)
        is_hit = keys.take(entry_starts, mode="clip") == doc_keys
        entry_starts = entry_starts[is_hit]
        doc_positions = doc_positions[is_hit]
        counts = keys.searchsorted(doc_keys[is_hit], "right") - entry_starts
        max_shift = window - min(self.winnowing.gram, window)
        context_offsets = np.arange(-max_shift, window)
        padded = np.pad(words, window, constant_values=_GAP)
        for batch_slice in slice_by_size(counts, _HIT_BATCH_SIZE):
            entries = concat_ranges(entry_starts[batch_slice], counts[batch_slice])
            hit_positions = np.repeat(doc_positions[batch_slice], counts[batch_slice])
            doc_context = hit_positions[:, None] + window + context_offsets
            item_context = positions[entries, None] + context_offsets
            is_equal = padded[doc_context] == self.words[item_context]
            for shift in range(max_shift + 1):
                is_match = is_equal[:, shift : shift + window].all(axis=1)
                yield hit_positions[is_match] - max_shift + shift, item_indices[
                    entries[is_match]
                ]


def _windows_to_spans(match_lengths: np.ndarray) -> list[tuple[int, int]]:
    """Merge matched windows into maximal spans, given the match length starting at each word."""
    starts = match_lengths.nonzero()[0]
    starts, stops = merge_spans(
        starts, np.maximum.accumulate(starts + match_lengths[starts])
    )
    return list(zip(starts.tolist(), stops.tolist()))
