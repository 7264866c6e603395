"""Near-duplicate embedding detection using locality-sensitive hashing (LSH) with collision counting.

Unit vectors are projected onto many random directions and sorted along each. A vector collides with
a query on a projection if it falls in a window centered on the query. Similar vectors collide on
nearly all projections and others on few, so cosine similarity is computed only for pairs that reach
a collision count calibrated to the target recall. See Huang et al., "Query-aware locality-sensitive
hashing" (2015).

Collisions are counted in tiles of two bounded blocks. A label with very many vectors is first
partitioned into cells (hash buckets) by random hyperplanes, using as many independent hash tables
as the recall requires, and a pair is counted only in the first cell it shares. Tiles return a
neighbor count and one edge per vector, never all pairs. Identical vectors are deduplicated first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from rollcall.llm.arrays import label_components, find_run_bounds
from rollcall.llm.components import with_components
from rollcall.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    to_matrix,
    explode_tiles,
    written,
)

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_SCALE = 2.5
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. A pair exactly at the cosine ``threshold`` is found with probability ``recall``.

    A tile holds two blocks of about ``block`` vectors, sorted along ``projections`` directions.
    """

    threshold: float = 0.98
    recall: float = 0.999999
    projections: int = 32
    block: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must lie in (0, 1), projections in 1 to 255"
            )

    @cached_property
    def least_count(self) -> int:
        """Minimum collision count for a candidate pair. Uses half of the false-negative budget."""
        n = self.projections
        p = math.erf(_WINDOW_SCALE / math.sqrt(2))
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return int(np.cumsum(pmf).searchsorted((1 - self.recall) / 2))

    def cuts(self, num_vectors: int) -> tuple[int, int]:
        """Return the cheapest (hash table count, bits per hash) for a label of the given size."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        miss_rate = (1 - self.recall) / 2
        plans = [(1, 0)] + [
            (
                math.ceil(
                    math.log(miss_rate) / math.log1p(-(collision_prob**num_bits))
                ),
                num_bits,
            )
            for num_bits in range(1, 40)
        ]
        return min(
            plans, key=lambda plan: plan[0] * (num_vectors / 2 ** plan[1] + self.block)
        )


def find_similar_vectors(
    embeddings: DataFrame, collisions: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum reachable id) and ``kept`` per row.

    Two rows are linked if they have the same ``label`` and ``embedding`` length and their cosine
    similarity, in double precision, is at least the threshold. A row has no links if its id, label
    or vector is null, or the vector is empty, zero or has a null or non-finite element. A null id
    gives a null component. Rows with the same id share their result, and a duplicate row is not its
    own neighbor. Other columns are ignored.
    """
    vectors = _filter_valid_embeddings(embeddings).distinct()
    by_vector = vectors.groupBy("space", "vector")
    unique_vectors = written(
        by_vector.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    schema = "first LONG, neighbours LONG, root LONG"
    tile_counts = map_groups(
        _assign_tiles(unique_vectors, collisions),
        "tile",
        partial(_count_tile_neighbors, collisions),
        schema,
    )
    tile_counts = written(tile_counts)

    duplicates = vectors.join(unique_vectors.filter("copies > 1"), ["space", "vector"])
    singletons = unique_vectors.filter("copies = 1").withColumn("vec_id", col("first"))
    members = written(
        duplicates.unionByName(singletons).select("vec_id", "first", "copies")
    )
    neighbor_counts = written(
        tile_counts.groupBy("first").agg(F.sum("neighbours").alias("neighbours"))
    )
    link_counts = members.join(neighbor_counts, "first", "left").groupBy("vec_id")
    link_counts = link_counts.agg(
        expr("sum(coalesce(neighbours, 0) + copies - 1) AS n_links")
    )
    vertices = embeddings.select(col("vec_id").cast("bigint")).join(
        link_counts, "vec_id", "left"
    )
    edges = members.selectExpr("vec_id AS a", "first AS b").union(
        tile_counts.select("first", "root")
    )
    return with_components(vertices.fillna({"n_links": 0}), edges, "vec_id")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the valid rows, with a ``space`` key shared by rows that can be compared."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    return embeddings.filter(
        is_valid & expr("label IS NOT NULL AND vec_id IS NOT NULL")
    ).select(
        col("vec_id").cast("bigint"),
        xxhash64("label", size("embedding")).alias("space"),
        col("embedding").alias("vector"),
    )


def _assign_tiles(unique_vectors: DataFrame, collisions: LshConfig) -> DataFrame:
    """Return one row per vector and tile, with its cells in previous hash tables as ``earlier``."""
    with_counts = unique_vectors.join(
        written(unique_vectors.groupBy("space").count()), "space"
    )
    schema = unique_vectors.withColumn("cells", lit(None).cast("array<bigint>")).schema
    with_counts = with_counts.select(*unique_vectors.columns, "count")
    hashed = written(
        map_batches(with_counts, partial(_assign_cells, collisions), schema)
    )
    cells = hashed.select("*", posexplode("cells").alias("way", "signs")).withColumns(
        {
            "cell": xxhash64("space", "way", "signs"),
            "earlier": F.slice("cells", 1, col("way")),
        }
    )
    block_counts = cells.groupBy("cell").agg(
        ceil(F.count("*") / collisions.block).alias("blocks")
    )
    cells = cells.join(
        written(block_counts.filter("blocks > 1")), "cell", "left"
    ).fillna({"blocks": 1})
    cells = cells.withColumn("block", pmod(xxhash64("first"), "blocks"))
    tile = explode_tiles("cell", col("block"), col("blocks")).alias("tile")
    diagonal_tile = xxhash64("cell", "block", "block").alias("own_tile")
    return cells.select(
        tile, diagonal_tile, "block", "first", "copies", "vector", "earlier"
    )


def _assign_cells(collisions: LshConfig, batches: Batches) -> Iterator[Columns]:
    """Assign each vector to a cell in each of its label's hash tables."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by("space")
        bounds, counts = (
            find_run_bounds(rows["space"].to_numpy()),
            rows["count"].to_numpy(),
        )
        plans = {count: collisions.cuts(count) for count in set(counts.tolist())}
        cells = []
        for start, stop in zip(bounds, bounds[1:]):
            num_tables, num_bits = plans[counts[start]]
            vectors = _rescale_vectors(rows["vector"][start:stop])
            sign_bits = (
                vectors
                @ _lines((collisions.seed, 1), vectors.shape[1], num_tables * num_bits)
                > 0
            )
            cells.extend(
                sign_bits.reshape(len(vectors), num_tables, num_bits)
                @ (1 << np.arange(num_bits))
            )
        yield *rows.columns[:-1], cells


def _count_tile_neighbors(
    collisions: LshConfig, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the id, neighbor count and component root of each linked vector within a tile."""
    ids = tile["first"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbor_counts = np.zeros(len(ids), np.int64)
    components = np.arange(len(ids))
    vectors = _rescale_vectors(tile["vector"])
    earlier_cells = to_matrix(tile["earlier"])
    norms = np.linalg.norm(vectors, axis=1)
    for queries, targets, pair_mask in _find_candidate_pairs(
        collisions, tile, vectors / norms[:, None]
    ):
        similarities = (
            vectors[queries]
            @ vectors[targets].T
            / np.outer(norms[queries], norms[targets])
        )
        pair_mask &= similarities >= collisions.threshold
        for cells in earlier_cells.T:
            pair_mask &= cells[queries, None] != cells[targets]
        neighbor_counts[queries] += pair_mask @ copies[targets]
        neighbor_counts[targets] += copies[queries] @ pair_mask
        a, b = pair_mask.nonzero()
        components = label_components(
            len(ids), components[queries[a]], components[targets[b]]
        )[components]
    has_neighbors = neighbor_counts > 0
    return (
        ids[has_neighbors],
        neighbor_counts[has_neighbors],
        ids[components[has_neighbors]],
    )


def _find_candidate_pairs(
    collisions: LshConfig, tile: pa.Table, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, target indices, candidate mask). Each pair appears once."""
    queries = targets = np.arange(len(tile))
    is_diagonal = tile["tile"][0] == tile["own_tile"][0]
    if not is_diagonal:
        in_lower_block = tile["block"].to_numpy() == tile["block"].to_numpy().min()
        queries, targets = queries[in_lower_block], targets[~in_lower_block]
    radius = _WINDOW_SCALE * math.sqrt(2 - 2 * collisions.threshold)
    projections = (
        unit_vectors
        @ _lines((collisions.seed, 0), unit_vectors.shape[1], collisions.projections)
    ).T
    windows = [
        _find_query_windows(projection[queries], projection[targets], radius)
        for projection in projections
    ]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        counts = np.zeros((len(queries[batch]), len(targets)), np.uint8)
        for rank, low, high in windows:
            counts += ((low[batch, None] <= rank) & (rank < high[batch, None])).view(
                np.uint8
            )
        pair_mask = counts >= collisions.least_count
        if is_diagonal:
            pair_mask &= queries[batch, None] < targets
        query_mask = pair_mask.any(axis=1)
        target_mask = pair_mask.any(axis=0)
        if query_mask.any():
            yield queries[batch][query_mask], targets[target_mask], pair_mask[
                query_mask
            ][:, target_mask]


def _find_query_windows(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return the target ranks along one projection and the rank bounds of each query's window."""
    sorted_targets = np.sort(targets)
    rank_arrays = (
        sorted_targets.searchsorted(targets),
        sorted_targets.searchsorted(queries - radius),
        sorted_targets.searchsorted(queries + radius, "right"),
    )
    return [ranks.astype(np.min_scalar_type(len(targets))) for ranks in rank_arrays]


def _rescale_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and rescale exactly so squares neither overflow nor underflow."""
    values = to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _lines(seed: tuple[int, int], dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))
