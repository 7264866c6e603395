import random
from itertools import combinations

import pytest

from rollcall.llm import jobs
from rollcall.llm.near_duplicates import ChosenPathConfig, find_near_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
)


def brute_force(rows):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def meets_jaccard_threshold(a, b):
        intersection_size = len(a & b)
        return intersection_size and 100 * intersection_size >= 75 * (
            len(a) + len(b) - intersection_size
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    components = reference_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def clustered_texts():
    base = random_text(1, 200)
    center = random_text(2, 200)
    passage = random_text(3, 60)
    long_text = random_text(4, 9000)
    words = random_text(5, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO\n",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 50, 0),
    ]
    texts += [base] * 30 + [replace_random_words(base, 1, seed) for seed in range(120)]
    # Similarity to the center is just above or below the threshold; variants don't match each other.
    texts += [center] + [
        replace_random_words(center, 5 + seed % 3, seed) for seed in range(60)
    ]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 12)]
    texts += [f"{passage} {random_text(100 + n, 5 + n)}" for n in range(60)]
    rng = random.Random(6)
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "paths",
    [ChosenPathConfig(), ChosenPathConfig(depth=3, leaf=2, block_shingles=5000)],
)
def test_components_match_brute_force_regardless_of_node_splitting(spark, paths):
    rows = clustered_texts()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), paths), brute_force(rows)
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(1000):
        words = random_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    duplicates_df = find_near_duplicates(documents(spark, texts)).filter("NOT kept")
    assert_same_rows(duplicates_df, [(i + 1, 75, i, False) for i in range(0, 2000, 4)])


def test_duplicate_rows_get_same_result_and_null_ids_are_kept(spark):
    text = random_text(7, 30)
    result_df = find_near_duplicates(
        documents(spark, [(doc_id, text) for doc_id in (1, 1, 2, 2, None)])
    )
    assert_same_rows(
        result_df, [(1, 26, 1, True), (2, 26, 1, False)] * 2 + [(None, 26, None, True)]
    )


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(depth=12).trees
    )


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert not all(row[3] for row in expected)
    assert_same_rows(jobs.near_duplicate_documents(spark, small_dir), expected)
