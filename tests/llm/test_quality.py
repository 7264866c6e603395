import numpy as np
import pytest
from pyspark.sql.functions import crc32, expr

from rollcall.llm import jobs
from rollcall.llm.quality import score_quality, train_quality_model
from tests.helpers import assert_same_rows, make_dataframe, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def low_quality_text(seed):
    """Generate synthetic text that is deliberately low quality."""
    return random_text(seed, 80).upper().replace(" ", "!!! ")


def make_training_data(spark, rows):
    labelled_df = with_conflicting_columns(
        make_dataframe(spark, "quality INT, text STRING", rows)
    )
    labelled_df = labelled_df.withColumn("doc_id", crc32("text"))
    return labelled_df.drop("quality"), labelled_df.drop("text")


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels_df = jobs.read_table(spark, large_dir, "labels")
    held_out_df = (
        jobs.document_quality(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    score, predicted, quality = np.array(
        collect_sorted(held_out_df.select("score", "predicted", "quality"))
    ).T
    assert (
        predicted[quality == 1].mean() > 0.97 and predicted[quality == 0].mean() < 0.1
    )
    assert (
        abs(score.mean() - quality.mean()) < 0.02
        and np.mean((score - quality) ** 2) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = jobs.read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = jobs.read_table(spark, small_dir, "documents").repartition(3)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            jobs.document_quality(spark, source_dir)
            for source_dir in (small_dir, tmp_path)
        )
    )


def test_trains_on_small_sample_and_scores_edge_case_rows(spark):
    rows = [
        (n % 2, random_text(n, 80) if n % 2 else low_quality_text(n))
        for n in range(400)
    ]
    rows += [
        (None, "a"),
        (7, "b"),
        (1, None),
        (0, ""),
        (1, random_text(0, 100_000)),
        *rows[:5],
    ]
    model = train_quality_model(
        *make_training_data(spark, rows), sample_rows=100, sample_bytes=30_000
    )
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (4, "a"),
        (20, random_text(999, 80)),
        (21, low_quality_text(998)),
    ]
    scores = collect_sorted(score_quality(documents(spark, docs), model))
    assert len(scores) == len(docs) and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[20] > 0.9
        and dict(scores)[21] < 0.1
        and dict(scores)[0] == dict(scores)[1]
    )


@pytest.mark.parametrize("labels, leaning", [([], 0), ([1] * 9, 1), ([0], -1)])
def test_score_follows_class_prior_with_too_few_examples(spark, labels, leaning):
    rows = [(label, random_text(n, 30)) for n, label in enumerate(labels)]
    [score] = train_quality_model(*make_training_data(spark, rows)).scores(
        [random_text(99, 30).encode()]
    )
    assert np.sign(score - 0.5) == leaning
