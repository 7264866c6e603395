"""Deterministic bucketing of device, client and user ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollcall.days import DATE_COLUMN
from rollcall.functions.fingerprint import fingerprint_to_bucket, fingerprint64
from rollcall.functions.ids import decode_int64, mod_uint128, uuid_bytes
from rollcall.functions.times import count_distinct_days
from rollcall.plans.accounts import read_log_events
from rollcall.plans.desktop import Desktop
from rollcall.session import materialize
from rollcall.sources.inputs import Inputs
from rollcall.vocabulary import VISITED_5_URI


def device_id_decode(
    spark: SparkSession, source_dir: str, divisor: int = 1000
) -> DataFrame:
    """Decode each exported device id into two 64-bit halves and its bucket modulo ``divisor``.

    ``signed_bucket`` matches the historical data, and ``unsigned_bucket`` is the true remainder.
    They differ when either half has its sign bit set. Ids that are not 16 bytes decode to nulls.
    """
    decoded_columns = {
        "high_half": decode_int64("substr(whole_id, 1, 8)"),
        "low_half": decode_int64("substr(whole_id, 9, 8)"),
        "signed_bucket": mod_uint128("whole_id", divisor, signed_halves=True),
        "unsigned_bucket": mod_uint128("whole_id", divisor),
    }
    events = (
        Inputs(spark, source_dir)
        .read("account_export_events")
        .filter("device_id IS NOT NULL")
    )
    devices = events.groupBy("device_id").count()
    return (
        devices.selectExpr(
            "lower(hex(device_id)) AS device_hex",
            "count AS events",
            "if(length(device_id) = 16, device_id, NULL) AS whole_id",
        )
        .withColumns(decoded_columns)
        .drop("whole_id")
    )


def client_split_uint128(
    spark: SparkSession, source_dir: str, groups: int = 100
) -> DataFrame:
    """Bucket desktop clients deterministically by their 128-bit id and compare the buckets.

    Buckets that are imbalanced before treatment are unsuitable for sampling or A/B testing.
    Ids that are not UUIDs are assigned to the null bucket.
    """
    bucket = mod_uint128("id_bytes", groups)
    clients = (
        Desktop(spark, source_dir)
        .client_months()
        .agg(
            count_distinct_days(DATE_COLUMN).alias("days"),
            count_distinct_days(DATE_COLUMN, VISITED_5_URI).alias("visited_days"),
        )
        .groupBy("client_id")
        .agg(expr("sum(days) AS days"), expr("sum(visited_days) AS visited_days"))
        .withColumn("id_bytes", uuid_bytes("client_id"))
    )
    bucket_stats = materialize(
        clients.groupBy(bucket.alias("bucket")).agg(
            expr("count(*) AS clients"),
            expr("sum(days) AS client_days"),
            expr("sum(visited_days) AS visited_5_uri_days"),
        )
    )
    return bucket_stats.withColumn(
        "client_share",
        bucket_stats.clients / bucket_stats.agg(F.sum("clients")).scalar(),
    )


def fingerprint_id_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each id's FarmHash bucket so that rebuilt aggregates can match historical data."""
    inputs = Inputs(spark, source_dir)
    family_ids = [
        inputs.read("desktop_daily").selectExpr(
            "'desktop' AS family", "client_id AS id"
        ),
        inputs.read("core_pings").selectExpr(
            "'mobile' AS family", "lower(client_id) AS id"
        ),
        read_log_events(inputs.read).selectExpr(
            "'accounts' AS family", "user_id AS id"
        ),
    ]
    ids = reduce(DataFrame.unionByName, family_ids).filter("id IS NOT NULL").distinct()
    hashed = ids.withColumn("fingerprint", fingerprint64("id"))
    return hashed.withColumn("id_bucket", fingerprint_to_bucket(col("fingerprint")))
