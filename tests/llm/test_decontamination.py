import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rollcall.llm import jobs
from rollcall.llm.decontamination import WinnowingConfig, find_contamination
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(broadcast_bytes=0)]
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words, matched_ids = split_words(text), set()
        mask = bytearray(len(words))
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    mask[start : start + length] = b"\1" * length
                    matched_ids |= ngram_index[words[start : start + length]] - {None}
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(words), spans, sorted(matched_ids)


def assert_matches_brute_force(spark, docs, items, config):
    benchmark_df = with_conflicting_columns(
        make_dataframe(spark, "item_id LONG, text STRING", items)
    )
    result_df = find_contamination(documents(spark, docs), benchmark_df, config)
    assert_same_rows(result_df, brute_force(docs, items))


@WITH_AND_WITHOUT_BROADCAST
def test_injected_and_edge_case_items_match_brute_force(spark, winnowing):
    item_words = random_text(1, 40).split()
    texts = [
        " ".join(item_words),
        " ".join(item_words[5:20]),
        *(random_text(9 + n, n) for n in range(1, 12)),
    ]
    items = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (1, texts[1]),
        (None, random_text(2, 12)),
    ]
    docs = [
        *EDGE_CASE_TEXTS,
        random_text(2, 12),
        "-, ".join(item_words).upper(),
        random_text(3, 50_000) + " " + texts[0],
    ]
    docs += [
        f"{random_text(40 + n, n)} {' '.join(item_words[n : n + 9 + n % 3])} end"
        for n in range(30)
    ]
    docs += [f"x {text} y {text}" for text in texts] + [
        text.rpartition(" ")[0] for text in texts
    ]
    assert_matches_brute_force(
        spark, [*enumerate(docs), (None, texts[0]), (9, docs[9])], items, winnowing
    )


@WITH_AND_WITHOUT_BROADCAST
def test_two_word_vocabulary_matches_brute_force(spark, winnowing):
    rng = random.Random(4)

    def make_rows(count, min_words, max_words):
        lengths = (rng.randint(min_words, max_words) for _ in range(count))
        return list(
            enumerate(" ".join(rng.choices("aab", k=length)) for length in lengths)
        )

    assert_matches_brute_force(
        spark, make_rows(150, 0, 80), make_rows(12, 7, 30), winnowing
    )


def test_empty_benchmark_finds_no_contamination(spark):
    assert_matches_brute_force(
        spark, list(enumerate(EDGE_CASE_TEXTS)), [], WinnowingConfig()
    )


def test_job_matches_brute_force(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, spans, item_ids in brute_force(docs, items):
        num_matched_words = sum(span["stop"] - span["start"] for span in spans)
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                num_matched_words,
                len(item_ids),
                digest,
                num_matched_words > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, small_dir), expected)
