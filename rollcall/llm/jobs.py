"""Jobs that run each operator over a corpus directory and return a compact per-row report.

The directory holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as
Parquet. Where an operator returns texts, tokens or payloads, the report contains their sizes and
digests, so that two runs can be compared without storing their full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
)

from rollcall.llm import bpe, language, quality, sharding, warc
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.html_text import extract_text
from rollcall.llm.near_duplicates import find_near_duplicates
from rollcall.llm.repeats import find_repeats
from rollcall.llm.similar_vectors import find_similar_vectors
from rollcall.llm.tasks import encode_utf8
from rollcall.session import new_scratch_path
from rollcall.sources.files import ensure_min_partitions

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def load_vocabulary(ranks_path: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``ranks_path``, or from ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        ranks_path or f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting token counts and digests of the ids and bytes."""
    docs = ensure_min_partitions(read_table(spark, source_dir, "documents"))
    return bpe.encode(docs, load_vocabulary(ranks_path), round_trip=True).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def corpus_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of every page and document.

    Each output row has either a page id or a document id. The text model is trained on the
    documents' labels. Pages add their markup and URL host as evidence; documents add their source.
    """
    docs, pages = (
        read_table(spark, source_dir, table) for table in ("documents", "pages")
    )
    pages = pages.withColumns(
        {
            "host": language.extract_host("url"),
            "declared": language.extract_declared_language("html"),
        }
    )
    corpus = docs.select("doc_id", col("source").alias("host"), "text").unionByName(
        extract_text(pages, keep=("page_id", "host", "declared")),
        allowMissingColumns=True,
    )
    model = language.train_text_model(docs)
    id_cols = ("doc_id", "page_id")
    return language.identify_languages(
        corpus, model, id_cols, col("host"), col("declared")
    )


def archive_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read each back through the capture index and summarize its record."""
    pages = read_table(spark, source_dir, "pages")
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_dir)
    return warc.read_captures(pages, archive_dir, match="page").select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels, then score every document."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_table(spark, source_dir, "labels").filter(~is_held_out)
    model = quality.train_quality_model(docs, train_labels)
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, items = (
        read_table(spark, source_dir, table) for table in ("documents", "benchmark")
    )
    n_matched_words = expr(
        "aggregate(spans, 0L, (words, span) -> words + span.stop - span.start)"
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        _size("item_ids").alias("n_items"),
        _list_digest(sorted_item_ids, ",").alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes across the corpus, keeping first occurrences."""
    return find_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_table(spark, source_dir, "pages"), keep=("page_id", "url"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document to one of ``shards`` shards of nearly equal size in bytes.

    The ``law`` column names the balancing strategy. Balancing by bytes is not stable under
    resharding, so ``grown_shard``, the assignment after adding one shard, is always null.
    """
    docs = read_table(spark, source_dir, "documents").withColumns(
        {"size": sharding.document_size(), "text_crc32": crc32(encode_utf8("text"))}
    )
    return sharding.assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_similar_vectors(read_table(spark, source_dir, "embeddings"))


JOBS = (
    page_texts,
    archive_round_trip,
    corpus_languages,
    document_quality,
    near_duplicate_documents,
    near_duplicate_embeddings,
    repeated_passages,
    benchmark_overlap,
    token_round_trip,
    document_shards,
)


def _size(array_col: str) -> Column:
    return size(array_col).cast("bigint")


def _list_digest(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
