import pytest
from pyspark.sql.functions import col, expr, max_by

from rollcall.llm import jobs, language
from tests.helpers import assert_same_rows, make_dataframe, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return jobs.read_table(spark, f"{data_dir}/sf0.01", "documents")


@pytest.fixture(scope="module")
def model(docs):
    return language.train_text_model(docs.filter("crc32(text) % 2 = 0"))


@pytest.mark.parametrize(
    "text, accuracy", [("text", 0.98), ("substr(text, length(text) / 2, 60)", 0.9)]
)
def test_accuracy_on_held_out_texts_and_snippets(docs, model, text, accuracy):
    held_out_df = docs.filter("crc32(text) % 2 = 1").withColumn("text", expr(text))
    result_df = language.identify_languages(held_out_df, model, keep=["lang"])
    assert result_df.agg(expr("avg(int(language = lang))")).first()[0] >= accuracy


def test_declared_language_and_host_decide_only_when_text_is_inconclusive(
    spark, docs, model
):
    text_by_lang = dict(
        collect_sorted(docs.groupBy("lang").agg(max_by("text", "n_chars")))
    )
    # These hostnames are fictitious.
    host_langs = {
        "www.a.de": "de",
        "www.b.fr": "fr",
        "es.c.com": "es",
        "www.c.com": "fr",
    }
    host_langs |= {"docs.c.com": "fr", **{f"{name}.com": "en" for name in "defgh"}}
    background_rows = [
        (None, host, host_langs[host], text_by_lang[host_langs[host]][:2000])
        for host in host_langs
    ] * 30
    cases = [
        ("es", "ES.c.com", None, None),
        ("fr", "new.c.com", None, "123"),
        ("de", "unseen.de", None, ""),
        ("en", None, None, None),
        ("es", "unseen.com", " ES-mx", None),
        ("de", "www.b.fr", "fr", text_by_lang["de"]),
        ("und", "www.b.fr", "fr", "Совсем другой язык, которого модель не знает. " * 5),
    ]
    df = make_dataframe(
        spark,
        "expected STRING, site STRING, tag STRING, text STRING",
        background_rows + cases,
    )
    result_df = language.identify_languages(
        df, model, ["expected"], col("site"), col("tag")
    )
    predictions_df = result_df.filter("expected IS NOT NULL").select(
        "expected", "language"
    )
    assert_same_rows(predictions_df, [(case[0], case[0]) for case in cases])


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the"),
        (4, "a"),
        (20, "the and " * 200_000),
    ]
    predictions = collect_sorted(
        language.identify_languages(documents(spark, rows), model)
    )
    assert len(predictions) == len(rows) and all(
        0 < confidence <= 1 for _, _, confidence, _ in predictions
    )
    assert {doc_id for doc_id, *_, text_lang in predictions if text_lang is None} == {
        0,
        1,
        2,
        3,
        6,
    }


def test_language_is_undetermined_without_training_labels(spark):
    rows = [(1, None, "a"), (2, "en", None)]
    unlabelled_df = make_dataframe(spark, "doc_id LONG, lang STRING, text STRING", rows)
    result_df = language.identify_languages(
        unlabelled_df, language.train_text_model(unlabelled_df)
    )
    assert_same_rows(result_df, [(1, "und", 1.0, "und"), (2, "und", 1.0, None)])


def test_extracts_host_and_declared_language(spark):
    meta_tag_html = "<html data-lang=x><meta content=fr http-equiv=Content-Language>"
    cases = [
        (
            "https://u:p@A.example.:80/x",
            "<HTML class=x LANG='de-AT'>",
            "A.example",
            "de-AT",
        ),
        ("//b.example?q", meta_tag_html, "b.example", "fr"),
        ("nonsense", "<p lang=es>", None, None),
        (None, None, None, None),
    ]
    pages_df = make_dataframe(
        spark, "url STRING, html STRING", [case[:2] for case in cases]
    )
    result_df = pages_df.select(
        "*", language.extract_host("url"), language.extract_declared_language("html")
    )
    assert_same_rows(result_df, cases)


def test_job_covers_pages_and_documents(spark, small_dir):
    result_df = jobs.corpus_languages(spark, small_dir)
    pages_df, docs_df = (
        jobs.read_table(spark, small_dir, name) for name in ("pages", "documents")
    )
    assert result_df.count() == pages_df.count() + docs_df.count()
    matches_declared = language.extract_declared_language("html") == result_df.language
    assert (
        result_df.join(pages_df, "page_id").filter(matches_declared).count()
        >= 0.95 * pages_df.count()
    )
