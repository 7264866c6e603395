import itertools
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, expr

from rollcall.functions import register_functions, with_any_types
from rollcall.functions.arrays import (
    get_key,
    array_median,
    mode_last,
    count_occurrences,
)
from rollcall.functions.dimensions import (
    is_tier1_code,
    mobile_product,
    tier1_code_or_other,
)
from rollcall.functions.fingerprint import (
    fingerprint_to_bucket,
    fingerprint64,
    fingerprint_batch,
    fingerprint_bucket,
)
from rollcall.functions.ids import decode_int64, id_bucket, mod_uint128, uuid_bytes
from rollcall.functions.measures import date_or_null, plausible_count
from rollcall.functions.names import sql_text
from rollcall.functions.times import count_distinct_days, truncate_to_hour
from rollcall.reports.ids import fingerprint_id_buckets
from tests.helpers import assert_same_rows, reference_rows, make_dataframe, query


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a Column expression over input values in column ``x``."""

    def evaluate_column(column, data_type, values):
        df = make_dataframe(spark, f"x {data_type}", [(value,) for value in values])
        return df.select(column).toArrow().column(0).to_pylist()

    return evaluate_column


@pytest.fixture
def guava_fingerprint(spark):
    hasher = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    return lambda data: hasher.hashBytes(data).asLong()


def test_mode_last_matches_reference_on_all_short_arrays(evaluate):
    arrays = [
        list(c)
        for n in range(7)
        for c in itertools.product(["a", "b", "", None], repeat=n)
    ]

    def reference_mode_last(values):
        return max(
            (v for v in reversed(values) if v is not None),
            key=values.count,
            default=None,
        )

    assert evaluate(mode_last("x"), "ARRAY<STRING>", arrays) == list(
        map(reference_mode_last, arrays)
    )


def test_mode_last_supports_any_type_and_large_arrays(evaluate):
    arrays = [None, [*range(50_000), 7, 3]]
    assert evaluate(mode_last("x"), "ARRAY<BIGINT>", arrays) == [None, 3]
    assert evaluate(mode_last("x"), "ARRAY<BOOLEAN>", [[True, False, None]]) == [False]


def test_count_occurrences_and_array_median(evaluate):
    assert evaluate(
        count_occurrences("x", "1"), "ARRAY<INT>", [None, [], [1, None, 1]]
    ) == [0, 0, 2]
    assert evaluate(
        array_median("x"), "ARRAY<INT>", [[9], [9, 1, 2], [9, 1, 2, 3]]
    ) == [9, 2, 2.5]


def test_get_key_returns_first_match_even_if_null(evaluate):
    def make_entries(*pairs):
        return [pair and dict(zip(("key", "value"), pair)) for pair in pairs]

    arrays = [
        make_entries(None, (None, 1), ("K", 2), ("k", 3), ("k", 4)),
        make_entries(("k", None), ("k", 4)),
        make_entries(("k ", 1)),
        [],
        None,
    ]
    actual = evaluate(
        get_key("x", "'k'"), "ARRAY<STRUCT<key: STRING, value: INT>>", arrays
    )
    assert actual == [3, None, None, None, None]


def test_out_of_range_counts_are_zeroed_not_clamped(evaluate):
    counters = [None, -1, 0, 100_000, 100_001, 2**63 - 1]
    assert evaluate(plausible_count("x"), "BIGINT", counters) == [
        0,
        0,
        0,
        100_000,
        0,
        0,
    ]


def test_out_of_range_dates_are_null(evaluate):
    epoch_days = [-719163, -719162, 2932896, 2932897, 2**62, None]
    assert evaluate(date_or_null("x"), "BIGINT", epoch_days) == [
        None,
        date.min,
        date.max,
        *[None] * 3,
    ]


def test_truncate_to_hour_ignores_session_timezone_dst_gap(evaluate):
    timestamps = [datetime(2019, 3, 10, 2, 59, 59, 999_999)]
    assert evaluate(truncate_to_hour("x"), "TIMESTAMP_NTZ", timestamps) == [
        datetime(2019, 3, 10, 2)
    ]


def test_count_distinct_days_ignores_duplicates(evaluate):
    days = [date(2019, 1, n) for n in (1, 1, 2, 31, 31)]
    assert evaluate(count_distinct_days("x"), "DATE", days) == [3]
    assert evaluate(
        count_distinct_days("x", "nullif(day(x), 2) > 1"), "DATE", days
    ) == [1]


@pytest.mark.parametrize(
    "text", ["it's", "\\", "\\'; --", "a\\nb\n", "${spark.master}", "\\u0041"]
)
def test_sql_text_escapes_special_characters(evaluate, text):
    assert evaluate(expr(sql_text(text)), "INT", [0]) == [text]


def test_registered_functions_are_callable_from_sql(spark):
    session = spark.newSession()
    register_functions(session)
    low_bits_set = "X'0000000000000000FFFFFFFFFFFFFFFF'"
    cases = {
        "mode_last(array('a', 'b', 'c', 'b', 'c', NULL, NULL, 'd'))": "c",
        "get_key(array(struct('k' AS key, 1L AS value), struct('k' AS key, 2L AS value)), 'k')": 1,
        "decode_int64(X'FFFFFFFFFFFFFFFE')": -2,
        f"mod_uint128({low_bits_set}, 1000)": 615,
        f"mod_uint128({low_bits_set}, 1000, signed_halves => true)": 999,
        "id_bucket('abc')": 0x90015098 % 20,
        "fingerprint64('abc')": 2640714258260161385,
    }
    assert list(session.sql(f"SELECT {', '.join(cases)}").first()) == list(
        cases.values()
    )
    with pytest.raises(ArithmeticException):
        session.sql(f"SELECT mod_uint128({low_bits_set}, 0)").collect()


def test_array_functions_preserve_element_type_in_sql(spark):
    cases = {
        "mode_last(array(true, false, NULL, false, true))": True,
        "MODE_LAST (array(struct(1.5D), struct(2.5D), struct(1.5D))).col1": 1.5,
        "mode_last(collect_list(DATE '2019-01-02') -- it's mode_last(\n)": date(
            2019, 1, 2
        ),
        "get_key(map_entries(map(1, X'01', 2, X'02')), mode_last(array(2, 1, 2)))": b"\2",
        "get_key(map_entries(map('a,)', array(1))), /* ) */ 'a,)')": [1],
        "get_key(map_entries(map(1, 1)), 2)": None,
        r"'it\'s mode_last(x)' AS `get_key(`": "it's mode_last(x)",
    }
    actual = spark.sql(with_any_types(f"SELECT {', '.join(cases)}")).first()
    assert list(actual) == list(cases.values())
    with pytest.raises(ValueError, match="takes 2"):
        with_any_types("SELECT get_key(entries)")


def test_country_and_product_dimensions(evaluate):
    assert evaluate(is_tier1_code("x"), "STRING", ["UK", "GB", "us", None]) == [
        True,
        *[False] * 3,
    ]
    countries = ["Germany", "DE", None]
    assert evaluate(expr(tier1_code_or_other("x")), "STRING", countries) == [
        "DE",
        "Other",
        "Other",
    ]
    products = evaluate(
        mobile_product("x", "'iOS'"), "STRING", ["Lumen", "Wren", "wren", None]
    )
    assert products == ["Lumen iOS", "Heron Lite", None, None]
    assert evaluate(mobile_product("'Wren'", "x"), "STRING", ["ios", None]) == [
        None,
        None,
    ]


def test_id_bucket(evaluate):
    assert evaluate(id_bucket("x"), "STRING", ["abc", None]) == [0x90015098 % 20, None]


def test_uuid_bytes_requires_32_hex_digits(evaluate):
    ids = ["-" + "aB" * 16 + "--", "a" * 31, "a" * 31 + "\n", "g" * 32, "é" * 16, None]
    assert evaluate(uuid_bytes("x"), "STRING", ids) == [b"\xab" * 16, *[None] * 5]


def test_decode_int64(evaluate):
    numbers = [0, 1, -1, 2**63 - 1, -(2**63)]
    raw = [number.to_bytes(8, signed=True) for number in numbers]
    assert evaluate(decode_int64("x"), "BINARY", [*raw, b"short", None]) == [
        *numbers,
        None,
        None,
    ]


@pytest.mark.parametrize("divisor", [1, 10, -1000, 2**32 + 1, 2**63 - 25, -(2**63)])
def test_mod_uint128_is_exact(evaluate, divisor):
    rng = random.Random(divisor)
    halves = [
        bytes(8),
        b"\xff" * 8,
        b"\x80" + bytes(7),
        *(rng.randbytes(8) for _ in range(6)),
    ]
    ids = [high + low for high in halves for low in halves]
    unsigned = [int.from_bytes(raw) for raw in ids]
    signed = [
        int.from_bytes(raw[:8], signed=True) * 2**64
        + int.from_bytes(raw[8:], signed=True)
        for raw in ids
    ]
    for numbers, signed_halves in ((unsigned, False), (signed, True)):
        actual = evaluate(
            mod_uint128("x", divisor, signed_halves), "BINARY", [*ids, b"", bytes(17)]
        )
        assert actual == [*(number % abs(divisor) for number in numbers), None, None]


def test_mod_uint128_rejects_zero():
    with pytest.raises(ValueError):
        mod_uint128("x", 0)


def test_fingerprints_match_guava_across_input_lengths(guava_fingerprint):
    rng = random.Random(0)
    payloads = [rng.randbytes(length) for length in [*range(260), *range(70), 5000]]
    actual = fingerprint_batch(pa.array([b"cut off", *payloads, None])[1:])
    assert actual.to_pylist() == [*map(guava_fingerprint, payloads), None]


def test_fingerprint_columns(evaluate):
    ids = ["", "abc", None]
    expected = [-7286425919675154353, 2640714258260161385, None]
    assert evaluate(fingerprint64("x"), "STRING", ids) == expected
    assert evaluate(fingerprint_bucket("x"), "STRING", ids) == [13, 5, None]
    assert evaluate(fingerprint_to_bucket(col("x")), "BIGINT", [-(2**63)]) == [
        2**63 % 20
    ]


def test_assigns_fingerprint_bucket_to_every_id(spark, odd_dir, guava_fingerprint):
    ids = {
        *query(odd_dir, "SELECT 'desktop', client_id FROM desktop_daily")[1],
        *query(odd_dir, "SELECT 'mobile', lower(client_id) FROM core_pings")[1],
        *reference_rows(odd_dir, "account_events", "'accounts', user_id"),
    }
    hashed = [
        (*key, guava_fingerprint(key[1].encode())) for key in ids if key[1] is not None
    ]
    expected = [(*row, abs(row[2]) % 20) for row in hashed]
    assert_same_rows(fingerprint_id_buckets(spark, odd_dir), expected)
