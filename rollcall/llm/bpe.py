"""Byte-level BPE: encode a corpus by replaying the vocabulary's merges, and decode token ids.

Each task processes megabytes of text at a time and concatenates the distinct words into a linked
list of bytes. An inverted index maps each mergeable token pair to the positions where it occurs.
Merges are then applied in rank order, each vectorized over all its positions, and only the
neighbours of those positions are reindexed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rollcall.llm.arrays import offsets, find_run_bounds, slice_by_size
from rollcall.llm.tasks import CHUNK_BYTES, map_texts, pack_binary

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 3 << 20

_NO_TOKEN = -1
_DECODE_TOKENS = 1 << 18


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge pair that produces each one.

    Ranks must be valid BPE training output: all 256 bytes are tokens, and applying lower-ranked
    merges to a longer token's bytes leaves exactly two tokens. Other inputs are rejected. The
    split ``pattern`` must have no capturing groups.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_ranks = np.array(
            [rank for rank, token in by_rank.items() if len(token) > 1], np.int32
        )
        self.halves = np.full((len(self.tokens), 2), _NO_TOKEN, np.int32)
        for rank in merge_ranks.tolist():
            self.halves[rank] = _find_merge_pair(by_rank[rank], ranks)
        pair_keys = _pair_keys(*self.halves[merge_ranks].T)
        order = pair_keys.argsort()
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._merged = merge_ranks[order]

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self, pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable token pairs and the ranks they merge into."""
        indices = self._pairs.searchsorted(pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        return is_mergeable, self._merged[indices[is_mergeable]]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    replay_bytes: int = REPLAY_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning the ``keep`` columns and ``token_ids``.

    Null and empty texts produce no tokens, and there are no special tokens. Invalid UTF-8 bytes
    are encoded like punctuation, so decoding is always lossless. Duplicate rows are preserved.
    ``round_trip`` adds the ``decoded`` bytes, avoiding the second worker ``decode`` would need.
    """

    def encode_chunk(texts: list[bytes]) -> list[pa.Array]:
        pa.default_memory_pool().release_unused()
        token_ids = encode_texts(vocabulary, texts)
        if not round_trip:
            return [token_ids]
        return [token_ids, pa.chunked_array(decode_lists(vocabulary, token_ids))]

    schema = "token_ids ARRAY<INT>" + (", decoded BINARY" if round_trip else "")
    return map_texts(docs, keep, "text", encode_chunk, schema, replay_bytes)


def decode(token_ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; null if the list is null or contains a null or unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from decode_lists(vocabulary, id_lists)

    return arrow_udf(decode_batches, "binary")(token_ids)


def decode_lists(vocabulary: Vocabulary, id_lists: pa.ListArray) -> Iterator[pa.Array]:
    """Decode each list of token ids to bytes, in batches with a bounded token count."""
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    for batch_slice in slice_by_size(sizes, _DECODE_TOKENS):
        ids = id_lists[batch_slice].flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens))
        )
        tokens = vocabulary.tokens.take(pc.if_else(in_range, ids, None))
        bounds = offsets(sizes[batch_slice])
        null_mask = id_lists[batch_slice].is_null()
        yield pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens, mask=null_mask), b""
        )


def encode_texts(vocabulary: Vocabulary, texts: list[bytes]) -> pa.ListArray:
    """Return the token ids of each text, using one merge pass over all distinct words."""
    fragments, fragment_counts = _split_fragments(
        texts, at_spaces=vocabulary.pattern == SPLIT_PATTERN
    )
    pretokenize = regex.compile(vocabulary.pattern).findall
    word_to_id = defaultdict(itertools.count().__next__)
    word_ids = array("i")
    word_counts = []
    for batch_slice in slice_by_size(
        pc.binary_length(fragments.dictionary).to_numpy(), CHUNK_BYTES
    ):
        for fragment in fragments.dictionary[batch_slice].to_numpy(
            zero_copy_only=False
        ):
            words = pretokenize(
                fragment.decode("utf-8", "surrogateescape"), concurrent=False
            )
            word_ids.extend(map(word_to_id.__getitem__, words))
            word_counts.append(len(words))
    state = _MergeState(
        vocabulary, [word.encode("utf-8", "surrogateescape") for word in word_to_id]
    )
    word_to_id.clear()
    fragment_tokens = _concat_lists(state.run().take(np.asarray(word_ids)), word_counts)
    return _concat_lists(fragment_tokens.take(fragments.indices), fragment_counts)


def _split_fragments(
    texts: list[bytes], at_spaces: bool
) -> tuple[pa.DictionaryArray, list[int]]:
    """Return fragments that can be pre-tokenized independently, and their count per text.

    With the default pattern, no match spans a printable character followed by a space. Splitting
    there yields mostly duplicate fragments, so the slow regex only runs on the distinct ones.
    """
    lengths = []
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = at_spaces and (data[1:] == 32) & (
            data[:-1].view(np.int8) > 32
        )
        bounds = is_boundary.nonzero()[0]
        lengths.append(bounds[1:] - bounds[:-1])
    fragments = pack_binary(
        np.frombuffer(b"".join(texts), np.uint8), np.concatenate(lengths)
    )
    return fragments.dictionary_encode(), list(map(len, lengths))


def _concat_lists(lists: pa.ListArray, group_sizes: list[int]) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(offsets(group_sizes)), lists.values
    )


class _MergeState:
    """A linked list of tokens, with sentinels around each word, and an inverted index of pairs."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        self.vocabulary = vocabulary
        self.gaps = offsets([len(word) + 1 for word in words])
        self.tokens = vocabulary.byte_ranks[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self.tokens[self.gaps] = _NO_TOKEN
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._enter(positions[:-1])

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.due:
            self._merge(heapq.heappop(self.due))
        positions = np.flatnonzero(self.tokens != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            positions.searchsorted(self.gaps), self.tokens[positions]
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        pair_keys = _pair_keys(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = pair_keys.argsort()
        positions = positions[order]
        pair_keys = pair_keys[order]
        bounds = find_run_bounds(pair_keys)
        is_mergeable, ranks = self.vocabulary.merges(pair_keys[bounds[:-1]])
        starts = bounds[:-1][is_mergeable].tolist()
        stops = bounds[1:][is_mergeable].tolist()
        for rank, start, stop in zip(ranks.tolist(), starts, stops):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[start:stop])

    def _merge(self, rank: int) -> None:
        left, right = self.vocabulary.halves[rank]
        positions = np.concatenate(self.index.pop(rank))
        # Lazy deletion: entries invalidated by an earlier merge are only filtered out here.
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.after[positions]] == right)
        ]
        if left == right:
            positions = self._every_other(np.sort(positions))
        if not len(positions):
            return
        right_positions = self.after[positions]
        self.tokens[positions], self.tokens[right_positions] = rank, _NO_TOKEN
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        prev_positions = self.before[positions]
        self._enter(
            np.concatenate(
                [prev_positions[self.tokens[prev_positions] != rank], positions]
            )
        )

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, within each run of identical tokens."""
        indices = np.arange(len(positions))
        run_starts = indices.copy()
        run_starts[1:][self.after[positions[:-1]] == positions[1:]] = 0
        return positions[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each token pair into an int64 key, which is negative if either side is a sentinel."""
    return left.astype(np.int64) << 32 | right


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the two token ids left after applying all lower-ranked merges to a token's bytes."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(a + b, token_rank) for a, b in itertools.pairwise(parts)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(f"{token!r} is not a merge of two earlier tokens")
        idx = pair_ranks.index(min(pair_ranks))
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return [ranks[part] for part in parts]
