import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import jobs, suffix_arrays
from rollcall.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 9])
).map(b"".join)


def brute_force(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        text = (text or "").encode()
        mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(text[start : start + min_length])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeat in zip(text, mask) if not is_repeat
        )


@given(REPETITIVE_BYTES.filter(bool), st.integers(1, 120))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)[:limit])
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_array, limit).tolist()
        == expected_lcp
    )


def overlapping_texts():
    rng = random.Random(5)
    base = random_text(1, 300)
    passage = random_text(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base[:99],
        base[:100],
        base[1:101],
        passage * 3,
        "é" * 120,
    ]
    texts += [replace_random_words(base, 3, seed) for seed in range(10)]
    texts += [
        f"{random_text(10 + n, n)} {passage[n:]} {random_text(50 + n, 20)}"
        for n in range(30)
    ]
    texts += [
        f"{random_text(90 + n, 9)} {passage[:95]} {random_text(130 + n, 9)}"
        for n in range(30)
    ]
    texts += ["".join(rng.choices(["a" * 37, "b", "ab" * 31], k=40)) for _ in range(10)]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(shard_bytes=150),
        RepeatSearchConfig(shard_bytes=700, crowd=3),
        RepeatSearchConfig(length=13, shard_bytes=2000, crowd=20),
    ],
)
def test_repeats_match_brute_force_regardless_of_sharding(spark, search):
    rows = overlapping_texts()
    assert_same_rows(
        find_repeats(documents(spark, rows), search), brute_force(rows, search.length)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(3, 40)[:160]
    result_df = find_repeats(documents(spark, [text[:80], text[80:], text]))
    assert result_df.filter("size(spans) > 0").isEmpty()


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = random_text(4, 50)
    other_text = random_text(5, 50)
    rows = [(1, text), (1, text), (None, text), (2, text), (2, other_text)]
    result_df = find_repeats(documents(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(result_df, [*rows[:3], (2, ""), (2, other_text)])


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    passage = random_text(6, 40)
    # The surrounding characters differ between documents but share the UTF-8 byte next to the passage.
    docs_df = documents(spark, [f"aé{passage}éa", f"bĩ{passage}üb", None])
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.drop("text"), docs_df.drop("text"))
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate([f"aé{passage}éa", "bĩüb", None])
    )


def test_long_text_with_many_repeats_matches_brute_force(spark):
    passage = random_text(7, 30)[:100]
    unique_segments = [f"{n:05d}x{str(n)[::-1]}" for n in range(12_000)]
    rows = [(1, passage.join(unique_segments))]
    assert_same_rows(find_repeats(documents(spark, rows)), brute_force(rows, 100))


def test_job_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            read_table_rows(small_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)
