"""Deduplicated and flattened views of the raw pings, with one row per ping."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN, Days
from rollcall.functions.arrays import get_key, mode_last, count_occurrences
from rollcall.functions.names import sql_text
from rollcall.plans.mobile import CLIENT_DAY_KEY, DOCUMENT_KEY, PING_ORDER, Mobile
from rollcall.sources.inputs import DELIVERY_DATE

SEARCH_KEYS = ("findit.actionbar", "findit.suggestion", "seekr.actionbar")


def ping_dedup_latest(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Return the latest version of each document, with the number of ``versions`` sent."""
    keys = [*DOCUMENT_KEY[::-1], *CLIENT_DAY_KEY]
    value_columns = [*PING_ORDER, "sessions", "durations"]
    pings = Mobile(spark, source_dir).all_pings(days).filter("client_id IS NOT NULL")
    documents = (
        pings.selectExpr(*keys, *value_columns)
        .distinct()
        .groupBy(*keys)
        .agg(
            expr(f"max(struct({', '.join(value_columns)})) AS last"),
            expr("count(*) AS versions"),
        )
    )
    return documents.selectExpr(
        "last.ingest_id",
        f"{DATE_COLUMN} AS {DELIVERY_DATE}",
        "client_id",
        "document_id",
        "last.ping_timestamp",
        "last.sessions",
        "last.durations",
        "versions",
    )


def ping_network_mode(
    spark: SparkSession, source_dir: str, days: Days = None
) -> DataFrame:
    """Return the most frequent network type in each ping's sessions, breaking ties by recency."""
    pings = Mobile(spark, source_dir).all_pings(days)
    return (
        pings.withColumn("network", mode_last("networks"))
        .select(
            "ingest_id",
            "network",
            count_occurrences("networks", "network").alias("occurrences"),
        )
        .distinct()
    )


def extract_search_keys(
    spark: SparkSession,
    source_dir: str,
    keys: Sequence[str] = SEARCH_KEYS,
    days: Days = None,
) -> DataFrame:
    """Extract each ping's search counts for ``keys`` as columns, replacing punctuation with '_'."""
    column_to_key = {re.sub(r"\W", "_", key): key for key in keys}
    if len(column_to_key) < len(keys):
        raise ValueError(f"some of the keys {list(keys)} would share a column name")
    search_columns = [
        get_key("searches.key_value", sql_text(key)).alias(name)
        for name, key in column_to_key.items()
    ]
    return (
        Mobile(spark, source_dir)
        .all_pings(days)
        .select("ingest_id", *search_columns)
        .distinct()
    )
