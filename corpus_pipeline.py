"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. Results are
checkpointed to Parquet between stages, so losing an executor recomputes at most part of a stage.
See ``rollcall.llm.cleaning`` for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from rollcall.llm import bpe, cleaning
from rollcall.llm.jobs import load_vocabulary, read_table
from rollcall.llm.language import train_text_model
from rollcall.llm.tasks import written


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labeled languages."""
    return cleaning.filter_by_language(docs, train_text_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return cleaning.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage."""
    return cleaning.remove_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return cleaning.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether they decode to its text.

    Null text is treated as empty. The id, language and source columns are passed through.
    """
    vocabulary = load_vocabulary()
    keep_cols = ("doc_id", "lang", "source")
    docs = docs.select(
        *keep_cols, "text", sha2(coalesce("text", lit("")), 256).alias("digest")
    )
    return bpe.encode(
        docs, vocabulary, keep=(*keep_cols, "digest"), round_trip=True
    ).select(
        *keep_cols,
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
