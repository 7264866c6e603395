"""FarmHash Fingerprint64, the hash used to assign id buckets in historical aggregates.

Spark has no built-in equivalent, so it runs as an Arrow UDF. Ids of equal length take the same
code path and are hashed together, as numpy vectors of 64-bit words with wraparound arithmetic.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from rollcall.vocabulary import ID_BUCKETS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Primes and seed from the FarmHash reference implementation.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)
SEED = np.uint64(81)


def fingerprint64(text_col: str) -> Column:
    """Return the Fingerprint64 of a string's UTF-8 bytes as a signed integer, preserving nulls."""
    return fingerprint_udf()(expr(f"binary({text_col})"))


def fingerprint_to_bucket(fingerprint: Column, buckets: int = ID_BUCKETS) -> Column:
    """Return ``abs(fingerprint) % buckets`` without overflowing on the minimum 64-bit integer."""
    return F.abs(fingerprint % buckets)


def fingerprint_bucket(identifier: str, buckets: int = ID_BUCKETS) -> Column:
    """Bucket an id by fingerprint. Use instead of ``id_bucket`` to match historical buckets."""
    return fingerprint_to_bucket(fingerprint64(identifier), buckets)


def fingerprint_udf() -> Callable[[Column], Column]:
    """Wrap ``fingerprint_batch`` as an Arrow UDF over a string or binary column."""
    return arrow_udf(fingerprint_batch, "bigint")


def fingerprint_batch(values: pa.Array) -> pa.Array:
    """Compute the fingerprint of each byte string in an Arrow array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = np.empty(len(values), np.uint64)
    with np.errstate(over="ignore"):
        for length in np.unique(lengths).tolist():
            length_mask = lengths == length
            texts = _EqualLengthTexts(data, starts[length_mask], length)
            hasher = (
                _hash_short
                if length <= 16
                else _hash_medium if length <= 64 else _hash_long
            )
            hashes[length_mask] = hasher(texts)
    return pa.array(
        hashes.view(np.int64), mask=values.is_null().to_numpy(zero_copy_only=False)
    )


class _EqualLengthTexts:
    def __init__(self, data: np.ndarray, starts: np.ndarray, length: int):
        self.data = data
        self.starts = starts
        self.length = length
        self.multiplier = K2 + np.uint64(2 * length)

    def word(self, offset: int, size: int = 8) -> np.ndarray:
        """Read each text's little-endian word at a byte offset, from the end if negative."""
        positions = self.starts[:, None] + (offset % self.length + np.arange(size))
        return self.data[positions].view(f"<u{size}")[:, 0].astype(np.uint64)


def _rotate_right(word, bits: int):
    return (word >> np.uint64(bits)) | (word << np.uint64(64 - bits))


def _shift_mix(word):
    return word ^ (word >> np.uint64(47))


def _hash_len_16(first, second, multiplier):
    return (
        _shift_mix((second ^ _shift_mix((first ^ second) * multiplier)) * multiplier)
        * multiplier
    )


def _hash_short(texts: _EqualLengthTexts):
    length = np.uint64(texts.length)
    multiplier = texts.multiplier
    if length >= 8:
        head, tail = texts.word(0) + K2, texts.word(-8)
        first = _rotate_right(tail, 37) * multiplier + head
        return _hash_len_16(
            first, (_rotate_right(head, 25) + tail) * multiplier, multiplier
        )
    if length >= 4:
        return _hash_len_16(
            length + texts.word(0, 4) * 8, texts.word(-4, 4), multiplier
        )
    if length > 0:
        y = texts.word(0, 1) + texts.word(texts.length // 2, 1) * 256
        z = length + texts.word(-1, 1) * 4
        return _shift_mix((y * K2) ^ (z * K0)) * K2
    return K2


def _hash_medium(texts: _EqualLengthTexts):
    fetch, multiplier = texts.word, texts.multiplier

    def mix(a, b, c, d, salt):
        partial = _rotate_right(a + b, 43) + _rotate_right(c, 30) + d
        return partial, _hash_len_16(
            partial, a + _rotate_right(b + salt, 18) + c, multiplier
        )

    head = fetch(0) * (K1 if texts.length <= 32 else K2)
    partial, outer_hash = mix(
        head, fetch(8), fetch(-8) * multiplier, fetch(-16) * K2, K2
    )
    if texts.length <= 32:
        return outer_hash
    inner_words = (partial + fetch(-32)) * multiplier, (
        outer_hash + fetch(-24)
    ) * multiplier
    return mix(fetch(16) * multiplier, fetch(24), *inner_words, head)[1]


def _hash_long(texts: _EqualLengthTexts):
    fetch, zero = texts.word, np.uint64(0)

    def weak_hash_len_32(offset, a, b):
        a = a + fetch(offset)
        total = a + fetch(offset + 8) + fetch(offset + 16)
        return (
            total + fetch(offset + 24),
            _rotate_right(b + a + fetch(offset + 24), 21)
            + _rotate_right(total, 44)
            + a,
        )

    def process_block(offset, multiplier, weight, x, y, z, v, w):
        x = (_rotate_right(x + y + v[0] + fetch(offset + 8), 37) * multiplier) ^ (
            w[1] * weight
        )
        y = (
            _rotate_right(y + v[1] + fetch(offset + 48), 42) * multiplier
            + v[0] * weight
            + fetch(offset + 40)
        )
        z = _rotate_right(z + w[0], 33) * multiplier
        v = weak_hash_len_32(offset, v[1] * multiplier, x + w[0])
        return (
            z,
            y,
            x,
            v,
            weak_hash_len_32(offset + 32, z + w[1], y + fetch(offset + 16)),
        )

    y = SEED * K1 + np.uint64(113)
    state = (
        SEED * K2 + fetch(0),
        y,
        _shift_mix(y * K2 + np.uint64(113)) * K2,
        (zero, zero),
        (zero, zero),
    )
    for offset in range(0, texts.length - 64, 64):
        state = process_block(offset, K1, np.uint64(1), *state)

    x, y, z, v, w = state
    multiplier = K1 + (z & np.uint64(0xFF)) * np.uint64(2)
    adjusted_w0 = w[0] + np.uint64((texts.length - 1) % 64)
    v = v[0] + adjusted_w0, v[1]
    w = adjusted_w0 + v[0], w[1]
    x, y, z, v, w = process_block(
        texts.length - 64, multiplier, np.uint64(9), x, y, z, v, w
    )
    first = _hash_len_16(v[0], w[0], multiplier) + _shift_mix(y) * K0 + z
    return _hash_len_16(first, _hash_len_16(v[1], w[1], multiplier) + x, multiplier)
