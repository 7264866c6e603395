"""Text quality classifier based on Zstandard dictionary compression.

One dictionary is trained on high-quality examples and one on low-quality examples. The bytes saved
by the high-quality dictionary, relative to the text length, feed a logistic regression. Repetitive
text compresses well without either dictionary, so the compression ratio is a second feature. The
regression is fitted on out-of-fold features, so the score can be interpreted as a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from rollcall.llm.tasks import map_texts, encode_utf8, written

SAMPLE_ROWS = 50_000
SAMPLE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10

_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Smoothing term added to the text length so a byte or two cannot swing a very short text's score.
_DAMPING_BYTES = 200
# Savings above roughly this ratio are clear cases, and are damped so they do not flatten the fit.
_SIGNIFICANT_SAVING = 0.02


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries (low quality, high quality) and logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _logistic(_evidence(self.dictionaries, texts) @ self.weights)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train on the full texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses at most ``sample_rows`` labels and ``sample_bytes`` of text, sampled
    deterministically by a hash of the id. Other labels and empty texts are ignored, and duplicate
    rows count once. With no examples all scores are 0.5; with examples of only one class, scores
    are biased toward that class.
    """
    texts, labels = _sample_training_data(docs, labels, sample_rows, sample_bytes)
    features = np.zeros((len(texts), 3))
    folds = np.arange(len(texts)) % _FOLDS
    for held_out in (folds == fold for fold in range(_FOLDS)):
        features[held_out] = _evidence(
            _train_dictionaries(texts[~held_out], labels[~held_out]), texts[held_out]
        )
    return QualityModel(
        _train_dictionaries(texts, labels), _fit_logistic_regression(features, labels)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and a ``score`` from 0 to 1 for each row's full ``text``.

    The score depends only on the text. Null is treated as empty. Neither dictionary saves bytes on
    empty text, so it scores like any text that both compress equally. Duplicate rows are preserved.
    """
    return map_texts(
        docs, keep_cols, "text", lambda texts: [model.scores(texts)], "score DOUBLE"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, byte_budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample labels, then texts within the byte budget. Return texts and labels sorted by label."""
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sampled_labels = written(
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "quality").limit(max_rows)
    )
    examples = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.withColumn("draw", xxhash64("doc_id", "text", "quality"))
    sizes = (
        examples.select("draw", length("text").alias("size"))
        .filter("size > 0")
        .distinct()
    )
    sample_keys = []
    for sample_key, size in sizes.orderBy("draw").limit(max_rows).collect():
        if size <= byte_budget:
            sample_keys.append(sample_key)
            byte_budget -= size
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    sample = (
        examples.join(broadcast(keys_df), "draw").dropDuplicates(["draw"]).toArrow()
    )
    sample = sample.sort_by([("quality", "ascending"), ("draw", "ascending")])
    return sample["text"].to_numpy(), sample["quality"].to_numpy()


def _train_dictionaries(texts: np.ndarray, labels: np.ndarray) -> tuple[bytes, bytes]:
    return _train_dictionary(texts[labels == 0].tolist()), _train_dictionary(
        texts[labels == 1].tolist()
    )


def _train_dictionary(texts: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, texts, k=200, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too few examples to train on; fall back to a raw-content dictionary.
        return b"\n".join(texts)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _evidence(dictionaries: tuple[bytes, bytes], texts: Sequence[bytes]) -> np.ndarray:
    """Build the feature matrix: relative saving, log compression ratio and an intercept term."""
    low_quality_sizes, high_quality_sizes = (
        _compressed_sizes(dictionary, texts) for dictionary in dictionaries
    )
    lengths = np.array(list(map(len, texts))) + _DAMPING_BYTES
    saving = np.arcsinh(
        (low_quality_sizes - high_quality_sizes) / lengths / _SIGNIFICANT_SAVING
    )
    log_ratio = np.log(
        (np.minimum(low_quality_sizes, high_quality_sizes) + _DAMPING_BYTES / 2)
        / lengths
    )
    return np.column_stack([saving, log_ratio, np.ones(len(texts))])


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    )
    return np.array([len(compressor.compress(text)) for text in texts])


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method. A small L2 penalty keeps them finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _logistic(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + 0.1 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + 0.1 * weights
        )
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
