"""Near-duplicate document detection using a chosen-path set similarity join.

Each document is a set of word shingles, summarized by a MinHash sketch. A tree starts with all
documents in its root. Every node samples its own sketch positions, ``1 / threshold`` on average,
and has a child for each MinHash token found there. Two documents at the threshold are therefore
expected to share one node at every depth, while less similar ones quickly separate. Small nodes
are compared exhaustively, and independent trees are added until the target recall is met. The
method is from Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

Only connected components are needed, which keeps large duplicate clusters cheap. Identical sets
are deduplicated up front. Each document is first compared with a pivot from its nodes, and after
that only documents in different components are compared. Spark splits nodes that are too large
for one task, and tasks do the remaining splits locally. Tasks emit candidate groups, never pairs,
which are verified against the full shingle sets.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rollcall.llm.arrays import (
    hash_ngrams,
    label_components,
    offsets,
    concat_ranges,
    find_run_bounds,
    mix64,
    hash_words,
)
from rollcall.llm.components import compute_component_ids, with_components
from rollcall.llm.joins import matching, hint_shuffle_join, unmatched
from rollcall.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    chunks,
    map_groups,
    map_texts,
    pack_binary,
    explode_tiles,
    unpack_binary,
    encode_utf8,
    written,
)

# Lowercase ASCII letters and treat all ASCII whitespace as word separators.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_SKETCH_STEP = 2048
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair exactly at the Jaccard ``threshold`` is found with probability ``recall`` even if it
    must share a node all the way to ``depth``. Most nodes end at depth 1, where false negatives
    are far rarer. A node with at most ``leaf`` unconnected documents is compared exhaustively. A
    task holds two blocks of about ``block_shingles`` shingles at a time.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    minhashes: int = 128
    depth: int = 5
    leaf: int = 32
    block_shingles: int = 1_500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.depth > 0):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1) and depth above 0"
            )

    @cached_property
    def trees(self) -> int:
        """Minimum tree count for the target recall, from branching-process extinction probability."""
        similarity = np.arange(self.minhashes + 1) / self.minhashes
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros_like(similarity)
        for _ in range(self.depth):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        n_trees = 1
        while (self._agreement_odds * miss_prob**n_trees)[1:].sum() > 0.99 * (
            1 - self.recall
        ):
            n_trees += 1
        return n_trees

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching sketch positions for a candidate; uses 1% of the false-negative budget."""
        return int(self._agreement_odds.cumsum().searchsorted(0.01 * (1 - self.recall)))

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        n, p = self.minhashes, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text with fewer words than a shingle counts as one shingle; null or blank text has no shingles
    and matches nothing. Rows with the same id share a component. A row with a null id matches
    nothing, has a null component and is kept. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    schema = "n_shingles LONG, digest BINARY, tokens ARRAY<INT>, sketch BINARY"
    sketches = written(
        map_texts(texts, ["doc_id"], "text", partial(_compute_sketches, paths), schema)
    )
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_counts = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = eligible.join(
        hint_shuffle_join(written(digest_counts.filter("n > 1"))), "digest"
    )
    duplicates = written(
        duplicates.filter("doc_id != first").select("doc_id", "digest", "first")
    )
    weight = (col("n_shingles") + 2 * paths.minhashes).alias("weight")
    unique_docs = unmatched(eligible, duplicates, "doc_id", "digest")
    unique_docs = unique_docs.select("doc_id", weight, "tokens", "sketch")

    members = _build_initial_nodes(unique_docs, paths)
    pivot_edges = _verify_candidates(_build_pivot_groups(members, paths), texts, paths)
    labels = hint_shuffle_join(compute_component_ids(pivot_edges, "doc_id"))
    members = members.join(labels, "doc_id", "left").select(
        "node", "doc_id", "weight", coalesce("component_id", "doc_id").alias("label")
    )
    tiles = _split_oversized_nodes(written(members), eligible, paths)
    schema = "group LONG, doc_id LONG, label LONG"
    candidates = map_groups(
        tiles, "tile", partial(_find_candidate_groups, paths), schema
    ).distinct()
    edges = duplicates.selectExpr("doc_id AS a", "first AS b").union(pivot_edges)
    edges = edges.union(_verify_candidates(candidates, texts, paths))
    return with_components(sketches.select("doc_id", "n_shingles"), edges, "doc_id")


def _branch_nodes(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Assign each member of a ``node`` to child nodes by its tokens at the sampled positions."""
    uniform_sample = pmod(xxhash64("node"), lit(1 << 20)) / (1 << 20)
    fanout = floor(uniform_sample + 1 / paths.threshold)
    branches = members.withColumn(
        "branch", explode(sequence(lit(1).cast("bigint"), fanout))
    )
    position = pmod(xxhash64("node", "branch"), lit(paths.minhashes)).cast("int")
    child = xxhash64("node", "branch", col("tokens")[position])
    return branches.withColumn("node", child).drop("branch", "tokens", "sketch")


def _build_initial_nodes(docs: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return the members of non-singleton nodes at depth 1, each with its node's pivot."""
    roots = array(
        *(xxhash64(lit(paths.seed), lit(tree)) for tree in range(paths.trees))
    )
    members = _branch_nodes(docs.withColumn("node", explode(roots)), paths)
    nodes = members.groupBy("node").agg(
        min_by("doc_id", xxhash64("doc_id")).alias("pivot"), count("*").alias("size")
    )
    return written(
        matching(members, written(nodes.filter("size > 1").drop("size")), "node")
    )


def _build_pivot_groups(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Group documents that share many nodes with a pivot into blocks that each include the pivot."""
    pair_counts = (
        members.filter("doc_id != pivot").groupBy("doc_id", "weight", "pivot").count()
    )
    frequent_pairs = pair_counts.filter(col("count") >= 0.6 * paths.trees).groupBy(
        "doc_id", "weight"
    )
    assignments = written(
        frequent_pairs.agg(min_by("pivot", xxhash64("pivot")).alias("pivot"))
    )
    n_blocks = ceil(F.sum("weight") / paths.block_shingles).alias("blocks")
    with_block_counts = assignments.join(
        hint_shuffle_join(written(assignments.groupBy("pivot").agg(n_blocks))), "pivot"
    )
    grouped = with_block_counts.select(
        xxhash64("pivot", pmod(xxhash64("pivot", "doc_id"), "blocks")).alias("group"),
        explode(array("doc_id", "pivot")).alias("doc_id"),
    )
    return grouped.distinct().withColumn("label", col("doc_id"))


def _split_oversized_nodes(
    members: DataFrame, docs: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Split nodes until their unconnected members fit in one task, then partition them into tiles.

    Members with the same ``label`` are already connected, so single-label nodes are skipped.
    Blocks of a node's dominant label need no comparison with each other, however many there are.
    """
    levels = []
    for depth in range(1, paths.depth + 1):
        label_weights = members.groupBy("node", "label").agg(
            F.sum("weight").alias("weight")
        )
        nodes = label_weights.groupBy("node").agg(
            max_by("label", struct("weight", "label")).alias("main"),
            ceil(F.max("weight") / paths.block_shingles).alias("inside"),
            ceil((F.sum("weight") - F.max("weight")) / paths.block_shingles).alias(
                "outside"
            ),
        )
        nodes = written(nodes.filter("outside > 0"))
        joined = members.join(hint_shuffle_join(nodes), "node")
        too_large = (col("outside") > 1) & lit(depth < paths.depth)
        levels.append(joined.filter(~too_large).withColumn("depth", lit(depth)))
        if nodes.filter(too_large).isEmpty():
            break
        members = written(joined.filter(too_large).select(members.columns))
        members = matching(docs.select("doc_id", "tokens"), members, "doc_id")
        members = written(_branch_nodes(members, paths))

    salt = xxhash64("node", "doc_id")
    is_dominant = col("label") == col("main")
    dominant_blocks = col("inside")
    minority_blocks = col("outside")
    block = when(is_dominant, minority_blocks + pmod(salt, dominant_blocks)).otherwise(
        pmod(salt, minority_blocks)
    )
    tile = explode_tiles(
        "node",
        block,
        when(is_dominant, minority_blocks).otherwise(minority_blocks + dominant_blocks),
    )
    sketches = hint_shuffle_join(docs.select("doc_id", "sketch"))
    joined = reduce(DataFrame.unionByName, levels).join(sketches, "doc_id")
    return joined.select(tile.alias("tile"), "depth", "doc_id", "label", "sketch")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the verified near duplicates within each ``group``."""
    with_texts = matching(texts, written(candidates), "doc_id")
    return written(
        map_groups(
            with_texts, "group", partial(_find_group_edges, paths), "a LONG, b LONG"
        )
    )


def _build_shingle_sets(
    paths: ChosenPathConfig, texts: list[bytes]
) -> list[np.ndarray]:
    """Return each text's shingle set as a sorted array of 64-bit hashes."""
    words, bounds = hash_words(texts, _NORMALIZATION_TABLE)
    shingles = hash_ngrams(words, paths.shingle_words)
    shingle_sets = []
    for start, stop in pairwise(bounds.tolist()):
        if stop - start < paths.shingle_words:
            shingle_sets.append(hash_ngrams(words[start:stop], max(stop - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : stop - paths.shingle_words + 1])
            shingle_sets.append(sorted_shingles[find_run_bounds(sorted_shingles)[:-1]])
    return shingle_sets


def _compute_sketches(paths: ChosenPathConfig, texts: list[bytes]) -> Columns:
    multipliers = np.random.PCG64(paths.seed).random_raw(paths.minhashes) | np.uint64(1)
    signatures = np.full(
        (len(texts), paths.minhashes), np.iinfo(np.uint64).max, np.uint64
    )
    shingle_sets = _build_shingle_sets(paths, texts)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SKETCH_STEP):
            hashes = multipliers[:, None] * shingles[start : start + _SKETCH_STEP]
            np.minimum(signature, hashes.min(axis=1), out=signature)
    # The high bits of a minimum hash are near zero, so use the low 32 bits to distinguish tokens.
    tokens = pa.FixedSizeListArray.from_arrays(
        signatures.astype(np.int32).ravel(), paths.minhashes
    )
    # One byte per token is enough within a node and cuts the shuffle size to a quarter.
    token_bytes = (signatures >> np.uint64(24)).astype(np.uint8)
    sketches = pack_binary(token_bytes.ravel(), np.full(len(texts), paths.minhashes))
    return (
        list(map(len, shingle_sets)),
        list(map(xxh3_128_digest, shingle_sets)),
        tokens,
        sketches,
    )


def _find_candidate_groups(
    paths: ChosenPathConfig, node: pa.Table
) -> tuple[np.ndarray, ...]:
    """Cluster a node's members into candidate groups by sketch similarity.

    The group id is a hash of its member ids, so a group found by several trees is verified once.
    """
    ids = node["doc_id"].to_numpy()
    labels = node["label"].to_numpy()
    sketches = unpack_binary(node["sketch"])[0].reshape(len(node), -1)
    groups = np.arange(len(node))
    rng = random.Random(node["tile"][0].as_py())
    remaining_depth = paths.depth - node["depth"][0].as_py()
    for rows, minority_rows in _iter_leaves(
        paths, sketches, labels, np.arange(len(node)), remaining_depth, rng
    ):
        leaf_sketches, step = sketches[rows], max(_PAIR_BATCH_SIZE // len(rows), 1)
        for batch in (
            minority_rows[start : start + step]
            for start in range(0, len(minority_rows), step)
        ):
            match_counts = (sketches[batch, None] == leaf_sketches).sum(
                axis=2, dtype=np.int16
            )
            is_candidate = (match_counts >= paths.least_agreement) & (
                labels[batch, None] != labels[rows]
            )
            if is_candidate.any():
                a, b = is_candidate.nonzero()
                groups = label_components(len(ids), groups[batch[a]], groups[rows[b]])[
                    groups
                ]
    group_ids = np.zeros(len(ids), np.uint64)
    np.add.at(group_ids, groups, mix64(mix64(ids.view(np.uint64))))
    has_candidates = np.bincount(groups)[groups] > 1
    return (
        group_ids.view(np.int64)[groups[has_candidates]],
        ids[has_candidates],
        labels[has_candidates],
    )


def _iter_leaves(
    paths: ChosenPathConfig,
    sketches: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    remaining_depth: int,
    rng: random.Random,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split a node, yielding each leaf's rows and those outside its dominant label."""
    minority_rows = rows[_minority_label_mask(labels[rows])]
    if len(minority_rows) <= paths.leaf or not remaining_depth:
        yield rows, minority_rows
        return
    for _ in range(int(rng.random() + 1 / paths.threshold)):
        tokens = sketches[rows, rng.randrange(paths.minhashes)]
        order = tokens.argsort()
        bounds = find_run_bounds(tokens[order])
        for child in np.flatnonzero(np.diff(bounds) > 1):
            child_rows = rows[order[bounds[child] : bounds[child + 1]]]
            yield from _iter_leaves(
                paths, sketches, labels, child_rows, remaining_depth - 1, rng
            )


def _minority_label_mask(labels: np.ndarray) -> np.ndarray:
    sorted_labels = np.sort(labels)
    bounds = find_run_bounds(sorted_labels)
    return labels != sorted_labels[bounds[(bounds[1:] - bounds[:-1]).argmax()]]


def _find_group_edges(
    paths: ChosenPathConfig, group: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Find a group's edges by exact Jaccard similarity, skipping pairs already connected."""
    ids = group["doc_id"].to_numpy()
    labels = group["label"].to_numpy().copy()
    batches = chunks(group.to_batches(), "text", CHUNK_BYTES)
    shingle_sets = [
        shingles
        for batch in batches
        for shingles in _build_shingle_sets(paths, batch["text"].to_pylist())
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    bounds = offsets(sizes)
    in_query = np.zeros(len(vocabulary), bool)
    numerator, denominator = (
        Fraction(paths.threshold).limit_denominator().as_integer_ratio()
    )
    order = np.lexsort([ids, ~_minority_label_mask(labels)])
    src_ids, dst_ids = [ids[:0]], [ids[:0]]
    for start, row in enumerate(order[:-1], 1):
        candidates = order[start:]
        smaller, larger = (
            op(sizes[candidates], sizes[row]) for op in (np.minimum, np.maximum)
        )
        candidates = candidates[
            (labels[candidates] != labels[row])
            & (denominator * smaller >= numerator * larger)
        ]
        if not len(candidates):
            continue
        query_shingles = shingle_ids[bounds[row] : bounds[row + 1]]
        in_query[query_shingles] = True
        is_shared = in_query[
            shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]
        ]
        in_query[query_shingles] = False
        overlap = np.add.reduceat(
            is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            denominator * overlap
            >= numerator * (sizes[row] + sizes[candidates] - overlap)
        ]
        labels[np.isin(labels, labels[matches])] = labels[row]
        src_ids.append(np.full(len(matches), ids[row]))
        dst_ids.append(ids[matches])
    return np.concatenate(src_ids), np.concatenate(dst_ids)
