"""Check each corpus job that can be expressed in SQL against its brute-force SQL definition."""

import math

import pytest

from rollcall.definitions import build_definition_query
from rollcall.llm import jobs
from tests.helpers import assert_same_rows, query
from tests.llm.corpus import replace_random_words, random_text
from tests.llm.test_pipeline import write_corpus

JOBS_WITH_DEFINITIONS = (
    jobs.archive_round_trip,
    jobs.benchmark_overlap,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write synthetic data with duplicates, near-duplicate chains, contamination and edge cases."""
    base = random_text(0, 200)
    item = random_text(1, 14)
    page = "é" * 500
    texts = [
        None,
        "",
        " \t",
        "Two words",
        "two\nWORDS",
        "É",
        "é",
        base,
        base,
        replace_random_words(base, 2, 0),
    ]
    texts += [
        replace_random_words(base, 40, 1),
        f"{random_text(2, 30)}, {item}! {item}",
    ]
    pages = [None, "", page, page, page, page[1:] + "e", page[1:] + "e"]
    vectors = [[math.cos(step / 7), math.sin(step / 7)] for step in (0, 0, 1, 2, 3, 9)]
    vectors += [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
        benchmark=[(9, item), (10, item), (11, "two, words"), (12, None), (13, "?")],
        pages=[
            (n, f"http://example.org/{n % 2}", html) for n, html in enumerate(pages)
        ],
        embeddings=[
            (100 * group + n, vector, label)
            for group, label in enumerate((1, 2, None))
            for n, vector in enumerate(vectors)
        ],
    )


@pytest.mark.parametrize("data", ["small_dir", "planted_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(request, spark, job, data):
    source_dir = request.getfixturevalue(data)
    expected_columns, expected_rows = query(
        source_dir, build_definition_query(job.__name__)
    )
    result_df = job(spark, source_dir)
    assert result_df.columns == expected_columns and expected_rows
    assert_same_rows(result_df, expected_rows)
