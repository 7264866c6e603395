"""Language identification by Bayesian fusion of text, markup and URL evidence.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The text model counts byte trigrams. The other two factors need no labels: they are estimated by
aggregating the text model's predictions over all rows. Priors are smoothed hierarchically: host
towards domain, domain towards domain suffix, and suffix towards the whole corpus. The text
likelihood dominates for long texts, while short texts depend more on the other factors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rollcall.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    map_batches,
    map_texts,
    encode_utf8,
    written,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_TRIGRAM_BATCH_SIZE = 1 << 16
_UNSEEN_PROBABILITY_MASS = 0.02
# Each byte appears in three trigrams, so their log-likelihoods are weighted by one third.
_EVIDENCE_WEIGHT = 1 / 3
# Prior probability that the declared language is correct, before updating from the corpus.
_MARKUP_RELIABILITY = 0.9
# Lowercase ASCII letters and replace every other ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()
# A top-level domain, including the generic second level some countries use (e.g. co.uk).
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)"
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams per language. The last language, ``und``, is uniform."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return per-language likelihoods that sum to 1, or None if the text has no letters."""
        log_likelihoods = np.zeros(len(self.languages))
        for features in _hash_trigrams(text):
            log_likelihoods += self.weights.take(features, axis=1).sum(
                axis=1, dtype=np.float64
            )
        if not log_likelihoods.any():
            return None
        scores = np.exp((log_likelihoods - log_likelihoods.max()) * _EVIDENCE_WEIGHT)
        return scores / scores.sum()


def train_text_model(labelled_docs: DataFrame) -> TextModel:
    """Train a trigram model on the ``text`` and ``lang`` columns, ignoring rows missing either.

    The model's size depends only on the number of languages, which is limited to ``MAX_LANGUAGES``.
    """
    language = col("lang").cast("string")
    texts = labelled_docs.filter(~language.isin("", UNDETERMINED)).select(
        language, encode_utf8("text")
    )
    if texts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different language labels")
    partial_counts = map_batches(
        texts, _count_trigrams, "lang STRING, feature LONG, n LONG"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, lang_indices = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages) + 1, _FEATURES))
    counts[lang_indices, totals["feature"].to_numpy()], counts[-1] = (
        totals["n"].to_numpy(),
        1,
    )
    probs = counts / counts.sum(axis=1, keepdims=True)
    weights = np.log(
        (1 - _UNSEEN_PROBABILITY_MASS) * probs + _UNSEEN_PROBABILITY_MASS / _FEATURES
    )
    return TextModel((*languages.tolist(), UNDETERMINED), weights.astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    keep: Sequence[str] = ("doc_id",),
    host: Column | None = None,
    declared: Column | None = None,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return the ``keep`` columns, ``language``, ``confidence`` and ``text_language`` for each row.

    ``host`` is a hostname or other source identifier, and ``declared`` is a language tag; either
    may be omitted or null. ``smoothing`` is the weight of the parent level's prior, as a
    pseudo-count of rows. A row is excluded from its own host prior, but its duplicates are not.

    ``text_language`` is predicted from ``text`` alone. It is null when the text is null, empty or
    has no letters, in which case ``language`` relies on the other evidence. Text that resembles no
    known language is labelled ``und``. Ties go to the language that sorts first.
    """
    languages = lit(list(model.languages))
    tag = nullif(regexp_extract(lower(lit(declared)), r"^\s*([a-z]*)", 1), lit(""))
    tag_position = coalesce(
        nullif(array_position(languages, tag), lit(0)), size(languages)
    )
    inputs = df.select(
        struct(*keep).alias("row"),
        lower(lit(host)).alias("host"),
        when(tag.isNotNull(), tag_position - 1).cast("int").alias("declared"),
        "text",
    )

    def score_texts(texts: list[bytes]) -> Columns:
        return [list(map(model.likelihoods, texts))]

    evidence = written(
        map_texts(inputs, inputs.columns[:-1], "text", score_texts, "own ARRAY<DOUBLE>")
    )
    n_languages = len(model.languages)
    scored = evidence.filter("own IS NOT NULL")
    totals_by_tag = dict(
        scored.groupBy("declared").agg(_sum_vectors("own", n_languages)).collect()
    )

    zeros = array_repeat(lit(0.0), n_languages)
    ones = array_repeat(lit(1.0), n_languages)
    prior = lit(_estimate_corpus_prior(totals_by_tag, n_languages))
    joined = evidence.join(
        _sum_host_likelihoods(evidence, n_languages), "host", "left"
    ).withColumn("prior", prior)
    for level in _HOST_LEVELS:
        leave_one_out = zip_with(
            f"{level}_votes", coalesce("own", zeros), lambda a, b: F.abs(a - b)
        )
        smoothed = zip_with(
            coalesce(leave_one_out, zeros), "prior", lambda n, p: n + smoothing * p
        )
        joined = joined.withColumn("prior", smoothed).withColumn(
            "prior", _normalize_vector("prior")
        )
    markup_likelihoods = _estimate_markup_likelihoods(
        totals_by_tag, n_languages, smoothing
    )
    scores = zip_with("prior", coalesce(markup_likelihoods, ones), lambda a, b: a * b)
    scores = zip_with(scores, coalesce("own", ones), lambda a, b: a * b)

    def predict_language(scores_col: str) -> Column:
        best_position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(col(scores_col).isNotNull(), element_at(languages, best_position))

    return joined.withColumn("odds", scores).select(
        "row.*",
        predict_language("odds").alias("language"),
        F.round(array_max(_normalize_vector("odds")), 6).alias("confidence"),
        predict_language("own").alias("text_language"),
    )


def extract_host(url: str | Column) -> Column:
    """Extract a URL's host without user info, port or trailing dot; null if there is none."""
    host = regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return nullif(rtrim(host, lit(".")), lit(""))


def extract_declared_language(html: str | Column) -> Column:
    """Extract the ``html`` element's language tag, falling back to the content-language ``meta``."""
    value_pattern = r"""\s*=\s*["']?\s*([a-z][\w-]*)"""
    patterns = (
        rf"(?i)<html(?:\s[^<>]*?)?\s(?:xml:)?lang{value_pattern}",
        rf"(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent{value_pattern}",
    )
    return coalesce(*(nullif(regexp_extract(html, p, 1), lit("")) for p in patterns))


def _sum_host_likelihoods(evidence: DataFrame, n_languages: int) -> DataFrame:
    """For each host, sum the text likelihoods at the host, domain and suffix levels."""
    hosts = evidence.filter("host IS NOT NULL").groupBy("host")
    domain_pattern = rf"(?:^|\.)([^.]+\.({_DOMAIN_SUFFIX_PATTERN}))$"
    hosts = written(
        hosts.agg(_sum_vectors("own", n_languages).alias("host_votes")).select(
            "*",
            nullif(regexp_extract("host", domain_pattern, 1), lit("")).alias("domain"),
            nullif(regexp_extract("host", domain_pattern, 2), lit("")).alias("suffix"),
        )
    )
    joined = hosts
    for level in ("domain", "suffix"):
        totals = hosts.groupBy(level).agg(
            _sum_vectors("host_votes", n_languages).alias(f"{level}_votes")
        )
        joined = joined.join(written(totals), level, "left")
    return written(joined.drop("domain", "suffix"))


def _estimate_corpus_prior(
    totals_by_tag: dict[int | None, list[float]], n_languages: int
) -> list[float]:
    totals = sum(map(np.array, totals_by_tag.values()), np.ones(n_languages))
    return (totals / totals.sum()).tolist()


def _estimate_markup_likelihoods(
    totals_by_tag: dict[int | None, list[float]], n_languages: int, smoothing: float
) -> Column:
    """Estimate P(declared | language) for a row's declared tag, as an array over languages."""
    confusion = smoothing * (
        _MARKUP_RELIABILITY * np.eye(n_languages)
        + (1 - _MARKUP_RELIABILITY) / n_languages
    )
    for tag in totals_by_tag.keys() - {None}:
        confusion[tag] += totals_by_tag[tag]
    serialized = ",".join(map(str, (confusion / confusion.sum(axis=0)).ravel()))
    flat_likelihoods = split(lit(serialized), ",").cast("array<double>")
    return F.slice(flat_likelihoods, col("declared") * n_languages + 1, n_languages)


def _sum_vectors(vector_col: str, dim: int) -> Column:
    return array(*(coalesce(F.sum(col(vector_col)[i]), lit(0.0)) for i in range(dim)))


def _normalize_vector(vector_col: str) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(vector_col, lambda x: x / total)

    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x, divide_by_total)


def _hash_trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield hashes of the byte trigrams centred on each letter, in bounded batches."""
    normalized = np.frombuffer(b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8)
    for start in range(0, len(text), _TRIGRAM_BATCH_SIZE):
        chunk = normalized[start : start + _TRIGRAM_BATCH_SIZE + 2].astype(np.uint32)
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[chunk[1:-1] != 32]
        yield trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for chunk in chunks(batches, 1, CHUNK_BYTES):
        texts_by_language = defaultdict(list)
        for language, text in zip(*(column.to_pylist() for column in chunk.columns)):
            texts_by_language[language].append(text)
        for language in texts_by_language:
            for features in _hash_trigrams(b" ".join(texts_by_language[language])):
                counts[language] += np.bincount(features, minlength=_FEATURES)
    for language, feature_counts in counts.items():
        seen_features = feature_counts.nonzero()[0]
        yield [language] * len(seen_features), seen_features, feature_counts[
            seen_features
        ]
