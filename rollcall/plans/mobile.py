"""Mobile pipeline: raw pings to client-days, the last-seen table and exact active-user counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rollcall.days import ALL_DAYS, DATE_COLUMN, DayRange, Days, to_day_range
from rollcall.functions.dimensions import mobile_product
from rollcall.functions.measures import date_or_null, plausible_count
from rollcall.functions.names import is_in_sql
from rollcall.operators.activity import user_totals_sql, user_counts
from rollcall.operators.last_seen import LastSeenRule
from rollcall.operators.modes import build_mode_vote, gathered_modes, tallied_modes
from rollcall.operators.ranking import first_row_per_group
from rollcall.operators.skew import HOT_KEY_ROWS, hot_key_predicate
from rollcall.plans.family import Family, read_stored_rows
from rollcall.sources.inputs import DELIVERY_DATE
from rollcall.sources.views import View
from rollcall.vocabulary import (
    COUNTER_CAP,
    PLACEHOLDER_CLIENT,
    DEFAULT_VOCABULARY,
    Vocabulary,
)

COUNTERS = ("sessions", "durations", "flash_usage")

# Ping fields aggregated to their mode (most frequent value) per client-day.
FIELDS = (
    "app_name",
    "os",
    "country",
    "city",
    "app_build_id",
    "normalized_channel",
    "locale",
    "osversion",
    "device",
    "arch",
    "default_search",
    "distribution_id",
    "campaign",
    "campaign_id",
    "default_browser",
    "show_tracker_stats_share",
    "metadata_app_version",
    "bug_1501329_affected",
)

CLIENT_DAY_KEY = ("client_id", DATE_COLUMN)
# The deduplication key within a client-day, and the sort order of a document's versions.
DOCUMENT_KEY = ("id_spelling", "document_id")
PING_ORDER = ("ping_timestamp", "ingest_id")

DIMENSIONS_VIEW = View("mobile_mau_by_dimensions", "SELECT * FROM {source}")


def flatten_pings(raw_df: DataFrame) -> DataFrame:
    """Flatten ping metadata into top-level columns and lowercase ``client_id``.

    ``id_spelling`` preserves the original id, and is null if it was already lowercase.
    """
    return raw_df.selectExpr(
        f"{DELIVERY_DATE} AS {DATE_COLUMN}",
        "nullif(client_id, lower(client_id)) AS id_spelling",
        "lower(client_id) AS client_id",
        "metadata.document_id",
        "metadata.timestamp AS ping_timestamp",
        "metadata.geo_country AS country",
        "metadata.geo_city AS city",
        "metadata.app_build_id",
        "metadata.normalized_channel",
        f"* EXCEPT ({DELIVERY_DATE}, client_id, metadata)",
    )


def get_client_pings(
    raw_df: DataFrame, placeholder_id: str = PLACEHOLDER_CLIENT
) -> DataFrame:
    """Return flattened pings, excluding those with a null or placeholder client id."""
    return flatten_pings(raw_df).filter(col("client_id") != placeholder_id)


def deduplicate_pings(pings_df: DataFrame) -> DataFrame:
    """Keep the latest ping for each document, so that resent documents are not double-counted."""
    newest_first = ", ".join(f"{column} DESC" for column in PING_ORDER)
    return first_row_per_group(pings_df, [*CLIENT_DAY_KEY, *DOCUMENT_KEY], newest_first)


def client_days(
    pings_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    crowd_rows: int = HOT_KEY_ROWS,
    counter_cap: int = COUNTER_CAP,
    by_day: bool = False,
) -> DataFrame:
    """Deduplicate ``get_client_pings`` output and aggregate it to one row per client and day.

    Each row has the deduplicated ``pings`` count, the earliest ``profile_date``, the sums of
    plausible counter values, and the mode of each of ``fields``, with ties going to the first seen.

    A typical client-day has few pings, so deduplication and aggregation share one shuffle.
    A cloned id can account for much of the table, so hot keys (client-days with more than
    ``crowd_rows`` pings) are partitioned by document and then by value, and are never processed
    by a single task. Only days that contain a hot key are scanned a second time.

    With ``by_day``, the same shuffle partitions the output for writing, with few days per task.
    """
    aggregations = {
        "pings": "sum",
        "profile_date": "min",
        **dict.fromkeys(COUNTERS, "sum"),
    }

    def select_agg_inputs(df: DataFrame) -> DataFrame:
        return df.select(
            *CLIENT_DAY_KEY,
            *DOCUMENT_KEY,
            *PING_ORDER,
            lit(1).alias("pings"),
            "profile_date",
            *(plausible_count(name, counter_cap).alias(name) for name in COUNTERS),
            build_mode_vote(fields, order=struct(*PING_ORDER)),
        )

    hot_key_filter = hot_key_predicate(
        pings_df, CLIENT_DAY_KEY, crowd_rows, day_key=DATE_COLUMN
    )
    non_skewed_df = (
        pings_df.filter(f"NOT ({hot_key_filter})") if hot_key_filter else pings_df
    )
    if by_day:
        partitioned_df = select_agg_inputs(non_skewed_df).repartitionByRange(
            DATE_COLUMN, "client_id"
        )
    else:
        partitioned_df = select_agg_inputs(non_skewed_df).repartition(*CLIENT_DAY_KEY)
    daily_df = gathered_modes(
        deduplicate_pings(partitioned_df), CLIENT_DAY_KEY, aggregations
    )
    if hot_key_filter:
        skewed_df = tallied_modes(
            deduplicate_pings(select_agg_inputs(pings_df.filter(hot_key_filter))),
            CLIENT_DAY_KEY,
            aggregations,
        )
        daily_df = daily_df.unionByName(
            skewed_df.hint("rebalance", DATE_COLUMN) if by_day else skewed_df
        )
    result_df = daily_df.withColumn("profile_date", date_or_null("profile_date"))
    return result_df.selectExpr(DATE_COLUMN, f"* EXCEPT ({DATE_COLUMN})")


class Mobile(Family):
    """Mobile tables. A client is in tier 1 on days when its most frequent country is in tier 1."""

    name = "mobile"
    dimensions = (
        "app_name",
        "os",
        "normalized_channel",
        "campaign",
        "country",
        "distribution_id",
    )

    @cached_property
    def rule(self) -> LastSeenRule:
        return LastSeenRule(
            id_column="client_id",
            qualifies=is_in_sql("country", self.vocabulary.tier1_countries.values()),
            seen_column="date_last_seen",
            qualified_column="date_last_seen_in_tier1_country",
            as_dates=True,
        )

    @cached_property
    def reported(self) -> DayRange:
        return DayRange(self.vocabulary.first_mobile_day, ALL_DAYS.last)

    def span(self) -> DayRange:
        return DayRange.spanning(self.inputs.read("core_pings"), DELIVERY_DATE)

    def all_pings(self, days: Days = None) -> DataFrame:
        """Return the flattened pings for ``days``, including null and placeholder client ids."""
        return flatten_pings(self.inputs.read("core_pings")).filter(
            to_day_range(days).holds()
        )

    def pings(self, days: Days = None) -> DataFrame:
        """Return the flattened pings for ``days``, excluding null and placeholder client ids."""
        pings_df = get_client_pings(
            self.inputs.read("core_pings"), self.vocabulary.placeholder_client
        )
        return pings_df.filter(to_day_range(days).holds())

    def daily_rows(self, days: DayRange = ALL_DAYS) -> DataFrame:
        return client_days(
            self.pings(days), counter_cap=self.vocabulary.counter_cap
        ).drop("pings")

    def daily_rows_by_day(self, days: DayRange) -> DataFrame:
        cap = self.vocabulary.counter_cap
        return client_days(self.pings(days), counter_cap=cap, by_day=True).drop("pings")

    def sightings(
        self, days: DayRange = ALL_DAYS, dimensions: Sequence[str] = ()
    ) -> DataFrame:
        return (
            client_days(self.pings(days), dimensions)
            if dimensions
            else self.pings(days)
        )

    def count_users(self, users: DataFrame) -> DataFrame:
        # Filter unknown apps last, so a client that switched to one drops out of its old product.
        product = mobile_product(vocabulary=self.vocabulary)
        known_product_df = users.withColumn("product", product).filter(
            "product IS NOT NULL"
        )
        other_dimensions = [
            name for name in self.dimensions if name not in ("app_name", "os")
        ]
        return known_product_df.groupBy(
            DATE_COLUMN, "id_bucket", "product", *other_dimensions
        ).agg(*user_counts())


def mobile_clients_daily(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write one row per mobile client and day, with plausible counter sums and dimension modes."""
    mobile = Mobile(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    days = mobile.resolve(days)
    mobile.store_daily(days)
    return read_stored_rows(mobile.daily, days)


def mobile_last_seen_init(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Initialize the mobile last-seen table with a partition for the earliest ping date."""
    mobile = Mobile(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    first_day = mobile.span().first
    mobile.seed_last_seen(first_day)
    return read_stored_rows(mobile.last_seen, DayRange.single(first_day))


def mobile_last_seen(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write the 28-day last-seen rows for mobile clients, including their last date in tier 1."""
    mobile = Mobile(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    days = mobile.resolve(days)
    mobile.store_last_seen(days)
    return read_stored_rows(mobile.last_seen, days)


def mobile_mau_by_dimensions(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    bucket_hash: str | None = None,
    buckets: int | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write exact active users by day, bucket, product, channel, campaign, country and partner."""
    mobile = Mobile(spark, source_dir, warehouse_dir, bucket_hash, buckets, vocabulary)
    days = mobile.resolve(days)
    mobile.store_active_users(days)
    return mobile.serve(DIMENSIONS_VIEW, days)


def products_view(vocabulary: Vocabulary) -> View:
    """Build the view of overall and tier 1 user counts per day and product."""
    in_tier1 = is_in_sql("country", vocabulary.tier1_countries.values())
    totals_sql = (
        f"{user_totals_sql()}, {user_totals_sql('tier1_', f'if({in_tier1}, {{}}, 0)')}"
    )
    query = f"SELECT {DATE_COLUMN}, product, {totals_sql} FROM {{source}} GROUP BY {DATE_COLUMN}, product"
    return View("mobile_mau_by_product", query)


def mobile_mau_by_product(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Serve overall and tier 1 user counts per product as a view over the aggregate table."""
    mobile = Mobile(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return mobile.serve(products_view(vocabulary), mobile.resolve(days))
