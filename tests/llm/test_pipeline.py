from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from rollcall.llm import cleaning, jobs
from rollcall.llm.__main__ import main
from rollcall.llm.language import train_text_model
from rollcall.llm.tasks import written
from tests.helpers import make_dataframe, collect_sorted
from tests.llm.corpus import replace_random_words, random_text, with_conflicting_columns

ALL_JOBS = (corpus_pipeline.run, *jobs.JOBS)
SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "pages": "page_id LONG, url STRING, html STRING",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
    "benchmark": "item_id LONG, text STRING",
    "labels": "doc_id LONG, quality INT, toxic INT",
}


def write_corpus(spark, output_dir, **tables):
    for name, rows in tables.items():
        make_dataframe(spark, SCHEMAS[name], rows).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = random_text(100, 60)
    item = random_text(101, 14)
    texts = {n: random_text(n, 200) for n in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "123 456 !!!",
        23: texts[0],
        24: replace_random_words(texts[1], 2, 0),
    }
    texts |= {
        25: f"{random_text(25, 90)}.{passage}",
        26: f"{random_text(26, 90)}é{passage}",
        27: passage,
    }
    texts |= {28: f"{random_text(28, 90)} {item}"}
    rows = [
        (n, texts[n], "xx" if n % 5 else None, "a" if n % 2 else None, -1)
        for n in texts
    ]
    source_dir = write_corpus(spark, tmp_path, benchmark=[(1, item), (2, None)])
    docs_df = with_conflicting_columns(
        make_dataframe(spark, SCHEMAS["documents"], [*rows, rows[5]])
    )

    remaining_ids, input_dtypes = [*texts, 5], docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {23, 24}, {27}, {28}]
    ):
        docs_df, remaining_ids = written(stage(spark, docs_df, source_dir)), [
            n for n in remaining_ids if n not in removed_ids
        ]
        assert docs_df.dtypes == input_dtypes and collect_sorted(
            docs_df.select("doc_id")
        ) == collect_sorted(zip(remaining_ids))
    changed_rows = [
        row
        for row in collect_sorted(docs_df)
        if (row[1], row[4]) != (texts[row[0]], -1)
    ]
    expected_text = f"{random_text(26, 90)}é"
    assert [(row[0], row[1], row[4]) for row in changed_rows] == [
        (26, expected_text, len(expected_text))
    ]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir)
    assert encoded_df.filter("round_trips AND n_tokens > 0").count() == len(
        remaining_ids
    )


def test_filter_keeps_only_requested_languages(spark, small_dir):
    docs_df = jobs.read_table(spark, small_dir, "documents")
    german_df = cleaning.filter_by_language(docs_df, train_text_model(docs_df), ["de"])
    assert collect_sorted(german_df.select("lang").distinct()) == [("de",)]


def test_cli_runs_job(spark, small_dir, tmp_path):
    main(["page_texts", "--source", small_dir, "--output", f"{tmp_path}/texts"], spark)
    assert spark.read.parquet(f"{tmp_path}/texts").columns == ["page_id", "url", "text"]


def test_full_pipeline_retains_most_documents(spark, small_dir):
    encoded_df = corpus_pipeline.run(spark, small_dir)
    assert 160 < encoded_df.count() == encoded_df.filter("round_trips").count() < 190


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "null rows"])
def hollow_runs(request, spark, tmp_path_factory):
    """Run all jobs, four at a time; return the all-null row count per table and a future per job."""
    tables = dict.fromkeys(SCHEMAS, [(None,) * 5] * request.param)
    source_dir = write_corpus(spark, tmp_path_factory.mktemp("hollow"), **tables)

    def run_job(job):
        return collect_sorted(job(spark.newSession(), source_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return request.param, {job: pool.submit(run_job, job) for job in ALL_JOBS}


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_empty_tables_and_all_null_rows(hollow_runs, job):
    num_rows, futures = hollow_runs
    assert len(futures[job].result()) == num_rows * (
        2 if job is jobs.corpus_languages else 1
    )
