"""Account pipeline: from event logs to daily users, last-seen tables and exact active-user counts.

Historical data comes from a one-time export and current data from three live logs. Each source has
its own daily and last-seen tables, so no 28-day window mixes them; they share the aggregate table.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rollcall.days import (
    ALL_DAYS,
    DATE_COLUMN,
    MONTH_DAYS,
    DayRange,
    Days,
    to_day_range,
    shift_date,
)
from rollcall.functions.dimensions import is_tier1_name, tier1_code_or_other
from rollcall.functions.names import is_in_sql
from rollcall.operators.activity import user_totals_sql, user_counts
from rollcall.operators.last_seen import QUALIFIED_AGE, LastSeenRule
from rollcall.operators.modes import build_mode_vote, tallied_modes
from rollcall.plans.family import Family, read_stored_rows
from rollcall.sources.inputs import Inputs
from rollcall.sources.tables import GENERATED_TIME, Table
from rollcall.sources.views import View, define_view
from rollcall.vocabulary import DEFAULT_VOCABULARY, Vocabulary

LOG_TABLES = {
    "auth": "account_auth_events",
    "content": "account_content_events",
    "bounce": "account_bounce_events",
}

# Maximum number of passive event types to inline in a query plan.
MAX_IN_LIST_TYPES = 200

# Sentinel for a null event time, which sorts before any real timestamp.
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '-290000-01-01'"


def read_log_events(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Flatten and union the three nested logs. ``read_table`` loads a table or stream by name."""

    def flatten_log(log_name: str, table: str) -> DataFrame:
        context_columns = [
            (
                f"string(NULL) AS {name}"
                if log_name == "bounce"
                else f"json_payload.fields.{name}"
            )
            for name in ("country", "device_id", "service")
        ]
        return read_table(table).selectExpr(
            f"'{log_name}' AS log_name",
            "entry_id",
            f"date(log_timestamp) AS {DATE_COLUMN}",
            "log_timestamp AS event_time",
            "receive_timestamp",
            "json_payload.fields.user_id",
            "json_payload.fields.event_type",
            *context_columns,
        )

    return reduce(
        DataFrame.unionByName, (flatten_log(*log) for log in LOG_TABLES.items())
    )


def filter_active_events(events_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep events initiated by a known user, excluding passive ones such as being sent an email.

    A short list of passive types is pushed down as a scan filter. A long one needs an anti join.
    """
    valid_df = events_df.filter("user_id IS NOT NULL AND event_type IS NOT NULL")
    passive_types_df = inputs.read("passive_event_types")
    passive_types = [
        row.event_type for row in passive_types_df.take(MAX_IN_LIST_TYPES + 1)
    ]
    if len(passive_types) > MAX_IN_LIST_TYPES:
        return valid_df.join(passive_types_df, "event_type", "anti")
    return valid_df.filter(~col("event_type").isin(passive_types))


def aggregate_user_days(
    events_df: DataFrame,
    weight: str = "1",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    by_day: bool = False,
) -> DataFrame:
    """Aggregate active events to one row per user and day, with an ``events`` count.

    ``country`` is the most frequent value, with ties broken by first seen and then smallest value.
    ``seen_in_tier1_country`` considers all of the day's events, not only that country. Each input
    row represents ``weight`` events, the first of which occurred at its ``event_time``.

    With ``by_day``, the output is range-partitioned so each task writes only a few days.
    """
    prepared_df = events_df.select(
        "user_id",
        DATE_COLUMN,
        expr(weight).alias("events"),
        is_tier1_name("country", vocabulary).alias("seen_in_tier1_country"),
        build_mode_vote(
            ["country"], order=expr(f"coalesce(event_time, {_MIN_TIMESTAMP})")
        ),
    )
    aggregations = {"events": "sum", "seen_in_tier1_country": "max"}
    partition_columns = (DATE_COLUMN, "user_id") if by_day else ()
    daily_df = tallied_modes(
        prepared_df,
        ["user_id", DATE_COLUMN],
        aggregations,
        weight="events",
        ranges=partition_columns,
    )
    return daily_df.selectExpr(
        DATE_COLUMN, "user_id", "events", "country", "seen_in_tier1_country"
    )


class Accounts(Family):
    """Base class for the two sources of account events."""

    rule = LastSeenRule(
        id_column="user_id",
        qualifies="seen_in_tier1_country",
        seen_column="date_last_seen",
        qualified_column="date_last_seen_in_tier1_country",
        as_dates=True,
        not_carried=("seen_in_tier1_country",),
    )
    dimensions = ("country",)

    @cached_property
    def active_users(self) -> Table:
        return self.warehouse.table("accounts_active_users")

    @abstractmethod
    def events(self) -> DataFrame:
        """Return all events, with date, ``event_time``, ``user_id``, ``event_type``, ``country``."""

    def active_events(self, days: Days = None) -> DataFrame:
        """Return the events in ``days`` that pass ``filter_active_events``."""
        days = to_day_range(days)
        events_df = (
            self.events() if days == ALL_DAYS else self.events().filter(days.holds())
        )
        return filter_active_events(events_df, self.inputs)

    def span(self) -> DayRange:
        return DayRange.spanning(self.events())

    def daily_rows(self, days: DayRange = ALL_DAYS) -> DataFrame:
        return aggregate_user_days(
            self.active_events(days), vocabulary=self.vocabulary
        ).drop("events")

    def daily_rows_by_day(self, days: DayRange) -> DataFrame:
        events_df = self.active_events(days)
        return aggregate_user_days(
            events_df, vocabulary=self.vocabulary, by_day=True
        ).drop("events")

    def sightings(
        self, days: DayRange = ALL_DAYS, dimensions: Sequence[str] = ()
    ) -> DataFrame:
        return self.daily_rows(days) if dimensions else self.active_events(days)

    def count_users(self, users_df: DataFrame) -> DataFrame:
        mau_tier1_inclusive = expr(
            f"count_if({QUALIFIED_AGE} < {MONTH_DAYS}) AS mau_tier1_inclusive"
        )
        return users_df.groupBy(DATE_COLUMN, "id_bucket", "country").agg(
            *user_counts(), mau_tier1_inclusive
        )


class LiveAccounts(Accounts):
    """The live log source, used for metrics from the cutover date onward."""

    name = "accounts"

    @cached_property
    def reported(self) -> DayRange:
        return DayRange(self.vocabulary.first_live_day, ALL_DAYS.last)

    def events(self) -> DataFrame:
        return read_log_events(self.inputs.read)


class ExportedAccounts(Accounts):
    """The one-time export source, used for metrics before the cutover date."""

    name = "export"

    @cached_property
    def reported(self) -> DayRange:
        return DayRange(
            self.vocabulary.first_export_day,
            shift_date(self.vocabulary.first_live_day, -1),
        )

    def events(self) -> DataFrame:
        return self.inputs.read("account_export_events").withColumnRenamed(
            "event_date", DATE_COLUMN
        )


class AllAccounts:
    """Both sources as one time series: the export before the cutover, then the live logs."""

    def __init__(self, *args: object, **kwargs: object):
        """Accept the same arguments as ``Family``."""
        self.export = ExportedAccounts(*args, **kwargs)
        self.live = LiveAccounts(*args, **kwargs)

    @property
    def active_users(self) -> Table:
        return self.live.active_users

    def resolve(self, days: Days) -> DayRange:
        """Resolve ``days`` like ``Family.resolve``. None spans the export and the live logs."""
        if days is not None:
            return self.live.resolve(days)
        export_range = self.export.reported
        return DayRange(
            export_range.first, max(export_range.last, self.live.span().last)
        )

    def spliced(
        self, get_rows: Callable[[Accounts, DayRange], DataFrame], days: DayRange
    ) -> DataFrame:
        """Union the results of ``get_rows`` for each source over the part of ``days`` it covers."""
        overlapping_sources = [
            source for source in (self.export, self.live) if days & source.reported
        ]
        source_dfs = (
            get_rows(source, days & source.reported)
            for source in overlapping_sources or [self.live]
        )
        return reduce(DataFrame.unionByName, source_dfs)

    def store_active_users(self, days: DayRange) -> None:
        """Write the active-users partitions for ``days`` from both sources in one step."""
        self.live.replace_active_users(
            self.spliced(Accounts.active_user_rows, days), days
        )

    def serve(self, view: View, days: DayRange) -> DataFrame:
        """Serve ``view`` over both sources, like ``Family.serve``."""
        return self.live.serve(
            view, days, self.spliced(Accounts.served_active_users, days)
        )


def all_events_query(inputs: Inputs) -> str:
    """Return SQL that selects every row present in the three logs at query time."""
    return " UNION ALL ".join(
        f"""SELECT log_timestamp AS submission_timestamp, json_payload.fields.user_id,
            {"string(NULL)" if log_name == "bounce" else "json_payload.fields.country"} AS country,
            json_payload.fields.event_type
        FROM {inputs.relation(table)}""" for log_name, table in LOG_TABLES.items()
    )


def account_all_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the ``account_all_events`` view: a flattened, unfiltered union of the three logs."""
    define_view(
        spark, "account_all_events", all_events_query(Inputs(spark, source_dir))
    )
    return spark.table("account_all_events")


def account_users_daily(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write one row per active user and day from the live logs, with country and tier-1 flag."""
    source = LiveAccounts(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return _read_daily(source, days)


def export_users_daily(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write one row per active user and day from the export, using the live daily table's schema."""
    source = ExportedAccounts(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return _read_daily(source, days)


def account_last_seen(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write the 28-day last-seen rows for the live logs, with each user's last day in tier 1."""
    source = LiveAccounts(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return _read_last_seen(source, days)


def export_last_seen(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write the 28-day last-seen rows for the export, with each user's last day in tier 1."""
    source = ExportedAccounts(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return _read_last_seen(source, days)


def account_mau_raw(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    bucket_hash: str | None = None,
    buckets: int | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write exact active-user counts by day, id bucket and country, across the cutover.

    Users are attributed to their latest country. ``mau_tier1_inclusive`` instead counts every user
    seen in a tier-1 country at any time in the window.
    """
    accounts = AllAccounts(
        spark, source_dir, warehouse_dir, bucket_hash, buckets, vocabulary
    )
    days = accounts.resolve(days)
    accounts.store_active_users(days)
    return read_stored_rows(accounts.active_users, days)


def dimensions_view(vocabulary: Vocabulary) -> View:
    """Return a view of the aggregate that uses the same country codes as the browser tables.

    Countries outside tier 1 become 'Other'. Their rows are relabelled, not re-aggregated.
    """
    query = f"""SELECT {DATE_COLUMN}, id_bucket, {tier1_code_or_other("country", vocabulary)} AS country,
        mau, wau, dau, mau_tier1_inclusive FROM {{source}}"""
    return View("account_mau_by_dimensions", query)


def account_mau_by_dimensions(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Serve the account aggregate as a view with the browser tables' two-letter country codes."""
    accounts = AllAccounts(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return accounts.serve(dimensions_view(vocabulary), accounts.resolve(days))


def totals_view(vocabulary: Vocabulary) -> View:
    """Return a view of active-user totals per day, overall and in tier 1."""
    in_tier1 = is_in_sql("country", vocabulary.tier1_countries)
    totals_sql = (
        f"{user_totals_sql()}, {user_totals_sql('tier1_', f'if({in_tier1}, {{}}, 0)')}"
    )
    return View(
        "account_mau_total",
        f"SELECT {DATE_COLUMN}, {totals_sql} FROM {{source}} GROUP BY {DATE_COLUMN}",
    )


def account_mau_total(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Serve account user totals per day, overall and in tier 1, as a view over the aggregate."""
    accounts = AllAccounts(spark, source_dir, warehouse_dir, vocabulary=vocabulary)
    return accounts.serve(totals_view(vocabulary), accounts.resolve(days))


def _read_daily(source: Accounts, days: Days) -> DataFrame:
    days = source.resolve(days)
    source.store_daily(days)
    return read_stored_rows(source.daily, days)


def _read_last_seen(source: Accounts, days: Days) -> DataFrame:
    days = source.resolve(days)
    source.last_seen.create(
        f"""{DATE_COLUMN} DATE, date_last_seen DATE, date_last_seen_in_tier1_country DATE,
        user_id STRING, country STRING, {GENERATED_TIME} TIMESTAMP_NTZ"""
    )
    source.store_last_seen(days)
    return read_stored_rows(source.last_seen, days)
