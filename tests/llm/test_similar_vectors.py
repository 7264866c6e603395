import math

import numpy as np
import pytest

from rollcall.llm import jobs
from rollcall.llm.similar_vectors import LshConfig, find_similar_vectors
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import (
    reference_components,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    neighbor_counts = dict(zip(components, adjacency.sum(axis=1).tolist()))
    return [
        (
            vec_id,
            neighbor_counts[vec_id],
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]


def make_edge_case_vectors():
    """Generate pairs just above and below the threshold, a borderline cluster, duplicates and a chain."""
    rng, vectors = np.random.default_rng(1), []
    for n in range(300):
        base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        cosine = 0.98 + (1e-7 if n % 3 else -1e-7)
        vectors += [base, 7 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)]
    vectors += [base + 0.02 * rng.standard_normal(48) for _ in range(200)] + [
        vectors[2]
    ] * 100
    vectors += [
        math.cos(step / 6) * orthogonal - math.sin(step / 6) * base
        for step in range(15)
    ]
    ids = (rng.permutation(len(vectors)) - 100).tolist()
    return [
        (vec_id, v.tolist(), int(i % 100 > 95))
        for i, (vec_id, v) in enumerate(zip(ids, vectors))
    ]


@pytest.mark.parametrize("block", [2048, 200, 8])
def test_similar_vectors_match_brute_force_regardless_of_block_size(spark, block):
    config = LshConfig(block=block)
    rows = make_edge_case_vectors()
    assert (config.cuts(700)[0] > 1) == (block == 8)
    result_df = find_similar_vectors(
        with_conflicting_columns(make_dataframe(spark, SCHEMA, rows)), config
    )
    assert_same_rows(result_df, brute_force(rows))


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0, 0.0], 1)]
    )
    scales = [(100, 1.0), (100, 1.0), (101, 1e300), (102, 1e-300), (None, 1.0)]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)] + [
        (vec_id, [x, x], 1) for vec_id, x in scales
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]]
    expected += [(vec_id, 2, 100, vec_id == 100) for vec_id in (100, 100, 101, 102)]
    assert_same_rows(
        find_similar_vectors(make_dataframe(spark, SCHEMA, rows)), expected
    )


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(
        read_table_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(jobs.near_duplicate_embeddings(spark, small_dir), expected)
