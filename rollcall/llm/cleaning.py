"""Cleaning steps that apply the operators' results and return the retained documents.

Every step preserves all input columns, regardless of name, and accepts an empty DataFrame.
Rows with the same ``doc_id`` are kept or dropped together. Rows with a null id cannot be matched
to an operator's result, so they are kept.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, when

from rollcall.llm.decontamination import find_contamination
from rollcall.llm.joins import unmatched
from rollcall.llm.language import TextModel, identify_languages
from rollcall.llm.near_duplicates import find_near_duplicates
from rollcall.llm.repeats import remove_repeats
from rollcall.llm.tasks import unique_column_name, written


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents in one of ``languages``, which defaults to all the model's languages.

    Drops texts with no letters (including null and empty texts) and texts whose language
    confidence is below ``min_confidence``. A model with no languages drops only the former.
    """
    allowed_languages = list(languages or model.languages[:-1] or model.languages)
    predictions = identify_languages(docs, model, host=col("source"))
    is_accepted = col("language").isin(allowed_languages) & (
        col("confidence") >= min_confidence
    )
    return _exclude_documents(
        docs, predictions.filter(col("text_language").isNull() | ~is_accepted)
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, and all null or blank texts."""
    return _exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove passages that duplicate earlier ones, and update ``n_chars`` for modified texts.

    Documents reduced to only whitespace are dropped. Those already null or blank are kept.
    """
    original_size_col = unique_column_name(docs, "bytes_before")
    deduplicated = remove_repeats(
        docs.withColumn(original_size_col, octet_length("text"))
    )
    is_modified = ~octet_length("text").eqNullSafe(col(original_size_col))
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    retained_docs = deduplicated.filter(~is_modified | col("text").rlike(r"\S"))
    return retained_docs.withColumn("n_chars", n_chars).drop(original_size_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that share a word window with the benchmark. Null and empty texts are kept."""
    return _exclude_documents(
        docs, find_contamination(docs, benchmark).filter("size(spans) > 0")
    )


def _exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return unmatched(docs, written(rejected_docs.select("doc_id")), "doc_id")
