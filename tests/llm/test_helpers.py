import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import arrays, joins
from rollcall.llm.components import compute_component_ids
from rollcall.llm.tasks import CHUNK_BYTES, map_batches, map_groups, written
from tests.helpers import assert_same_rows, make_dataframe, collect_sorted
from tests.llm.corpus import reference_components


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    actual = arrays.sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width)
    window_starts = range(len(values) - width + 1)
    assert actual.tolist() == [
        values.index(min(values[i : i + width]), i) for i in window_starts
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=60))
def test_label_components_matches_reference(edges):
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    assert arrays.label_components(30, a, b).tolist() == [
        *reference_components(range(30), edges).values()
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([b" ", b"\0", b"a", b"b" * 7, b"c" * 60])).map(
            b"".join
        )
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = arrays.hash_words(texts, bytes(range(256)))
    words = b" ".join(texts).split()
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("task_links", [0, 1000])
def test_single_task_and_distributed_components_match_reference(spark, task_links):
    chain = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(90, 120)),
        (7000, 7000),
    ]
    components_df = compute_component_ids(
        make_dataframe(spark, "a LONG, b LONG", edges * 2), "id", task_links
    )
    assert dict(collect_sorted(components_df)) == reference_components(
        {*chain, *range(90, 120)}, edges[:-1]
    )


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_prefiltered_joins_match_plain_joins_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    left_df = make_dataframe(
        spark, "id INT, word INT", [(n, 0) for n in [None, 7, *range(300)]]
    )
    right_df = make_dataframe(
        spark, "id LONG, extra INT", [(n, 1) for n in [None, 7, *range(0, 400, 7)]]
    )
    join_types = {
        joins.matching: "inner",
        joins.unmatched: "anti",
        joins.enriched: "left",
    }
    for join, how in join_types.items():
        assert_same_rows(
            join(left_df, right_df, "id"), left_df.join(right_df, "id", how)
        )


def test_map_groups_does_not_split_groups_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    sizes = dict(enumerate([4, 4, 1, 9, 2, 8, 1, 1, 3, 12]))
    df = make_dataframe(
        session, "key LONG", [(key,) for key in sizes for _ in range(sizes[key])]
    )
    counts_df = map_groups(
        df,
        "key",
        lambda group: (group["key"].to_numpy()[:1], [len(group)]),
        "key LONG, n LONG",
    )
    assert sorted(collect_sorted(counts_df)) == sorted(sizes.items())


def test_materialization_limits_batch_size_and_preserves_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "lpad(string(id), 100000, 'a') AS text"
    )
    batch_stats_df = map_batches(
        texts_df,
        lambda batches: (([len(batch)], [batch.nbytes]) for batch in batches),
        "n LONG, size LONG",
    )
    counts, sizes = zip(*collect_sorted(written(batch_stats_df)))
    assert sum(counts) == 200
    assert max(sizes) < 5 * CHUNK_BYTES
    assert session.conf.getAll == original_conf


def test_text_larger_than_batch_limit_is_not_split(spark):
    size = 10 * CHUNK_BYTES
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        f"lpad(string(id), {size}, 'a') AS text"
    )
    lengths_df = map_batches(
        texts_df,
        lambda batches: ([[*map(len, batch[0].to_pylist())]] for batch in batches),
        "size LONG",
    )
    assert collect_sorted(written(lengths_df)) == [(size,)] * 3
