"""Last-seen table, exact active-user counts and reporting views for desktop clients."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr, trunc

from rollcall.days import (
    ALL_DAYS,
    DATE_COLUMN,
    WINDOWS,
    DayRange,
    Days,
    collect_distinct_days,
    get_affected_ranges,
    merge_ranges,
    shift_date,
)
from rollcall.functions.names import flatten_struct
from rollcall.operators.activity import user_totals_sql, user_counts
from rollcall.operators.copies import deduplicate, deduplicate_by_day
from rollcall.operators.last_seen import MAX_AGE_DAYS, QUALIFIED_AGE, LastSeenRule
from rollcall.plans.family import Family, read_stored_rows
from rollcall.sources.inputs import DELIVERY_DATE, SCHEMAS
from rollcall.sources.tables import Table
from rollcall.sources.views import View, define_view
from rollcall.vocabulary import DEFAULT_DAYS, VISITED_5_URI

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

TOTALS_VIEW = View(
    "desktop_mau_total",
    f"""SELECT {DATE_COLUMN}, {user_totals_sql()}, {user_totals_sql("visited_5_uri_", "visited_5_uri_{}")}
    FROM {{source}} GROUP BY {DATE_COLUMN}""",
)
COUNTRY_VIEW_NAMES = ("desktop_users_by_country", "mostly_materialized_view")


def filter_identified_rows(df: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the rows in ``days`` with a non-null ``client_id``. Duplicates are not removed."""
    rows = df.withColumnRenamed(DELIVERY_DATE, DATE_COLUMN)
    return rows.filter(f"client_id IS NOT NULL AND {days.holds()}")


class Desktop(Family):
    """Desktop tables. Input is pre-aggregated by client and day; reloads produce duplicates."""

    name = "desktop"
    rule = LastSeenRule(
        id_column="client_id",
        qualifies=VISITED_5_URI,
        seen_column="days_since_seen",
        qualified_column="days_since_visited_5_uri",
    )
    dimensions = (
        "attribution.source",
        "attribution.medium",
        "attribution.campaign",
        "attribution.content",
        "country",
        "distribution_id",
    )
    arrives_reduced = True

    @cached_property
    def deliveries(self) -> Table:
        """Warehouse table of deliveries: restated days, plus other days copied from the source."""
        return self.warehouse.table("desktop_deliveries", DELIVERY_DATE)

    @cached_property
    def by_country(self) -> Table:
        return self.warehouse.table("desktop_users_by_country")

    @cached_property
    def sketches(self) -> Table:
        return self.warehouse.table("desktop_client_sketches")

    def restated_days(self) -> list[date]:
        """Return the days for which an accepted redelivery overrides the source."""
        iso_dates = (
            self.deliveries.note("restated", []) if self.warehouse.in_use else []
        )
        return list(map(date.fromisoformat, iso_dates))

    def delivered(self, all_columns_of: DayRange | None = None) -> DataFrame:
        """Read the latest delivery for each day.

        Uses the declared schema, or all columns delivered for the ``all_columns_of`` days if given.
        """
        if all_columns_of is None:
            source_rows = self.inputs.read("desktop_daily")
        else:
            source_rows = self.inputs.read_as_delivered("desktop_daily", all_columns_of)
        if not (restated := self.restated_days()):
            return source_rows
        unchanged_rows = source_rows.filter(~col(DELIVERY_DATE).isin(restated))
        return unchanged_rows.unionByName(
            self.deliveries.read(restated), allowMissingColumns=True
        )

    def accept(self, delivery: DataFrame) -> list[date]:
        """Atomically overwrite the days contained in a redelivery, and return those days."""
        days = collect_distinct_days(delivery, DELIVERY_DATE)
        restated = sorted(day.isoformat() for day in {*days, *self.restated_days()})
        rows = deduplicate(delivery, ["client_id", DELIVERY_DATE])
        return self.deliveries.replace_delivered(rows, notes={"restated": restated})

    def store_originals(self, predicate: Column) -> None:
        """Copy matching source days into the deliveries table. The source stays authoritative."""
        rows = self.inputs.read_as_delivered("desktop_daily").filter(predicate)
        rows = deduplicate_by_day(rows, "client_id", DELIVERY_DATE)
        self.deliveries.replace_delivered(
            rows, notes={"has_originals": True}, arranged=True
        )

    def span(self) -> DayRange:
        return DayRange.spanning(self.delivered(), DELIVERY_DATE)

    def daily_rows(self, days: DayRange = ALL_DAYS) -> DataFrame:
        rows = self.daily_rows_with_copies(days)
        if len(days) == 1:
            # For a single day the id alone is the key, and the downstream merge reuses this shuffle.
            return rows.dropDuplicates(["client_id"])
        return deduplicate(rows, ["client_id", DATE_COLUMN])

    def daily_rows_with_copies(self, days: DayRange = ALL_DAYS) -> DataFrame:
        return filter_identified_rows(self.delivered(all_columns_of=days), days)

    def daily_rows_by_day(self, days: DayRange) -> DataFrame:
        return deduplicate_by_day(
            self.daily_rows_with_copies(days), "client_id", DATE_COLUMN
        )

    def sightings(
        self, days: DayRange = ALL_DAYS, dimensions: Sequence[str] = ()
    ) -> DataFrame:
        return filter_identified_rows(self.delivered(), days)

    def client_days(self, *columns: str, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return one row per client and day, with only the given columns or SQL expressions."""
        return (
            self.sightings(days)
            .selectExpr("client_id", DATE_COLUMN, *columns)
            .distinct()
        )

    def client_months(self, *columns: str) -> GroupedData:
        """Group rows by client, month and ``columns``, for use with ``count_distinct_days``."""
        return self.sightings().groupBy(
            "client_id", trunc(DATE_COLUMN, "month"), *columns
        )

    def count_users(self, users: DataFrame) -> DataFrame:
        return users.groupBy(
            DATE_COLUMN,
            "id_bucket",
            *(path.rpartition(".")[2] for path in self.dimensions),
        ).agg(*user_counts(), *user_counts(QUALIFIED_AGE, prefix="visited_5_uri_"))

    def store_sketches(self, days: DayRange) -> None:
        """Write one HyperLogLog sketch of client ids per day and country."""
        # Hash the id first because the sketch ignores empty strings.
        sketch = expr(f"hll_sketch_agg(xxhash64(client_id), {SKETCH_BITS}) AS clients")
        self.sketches.replace(
            self.sightings(days).groupBy(DATE_COLUMN, "country").agg(sketch), days
        )

    def settle_countries(self) -> None:
        """Materialize user counts by country for days not yet stored, excluding the latest day."""
        source_range = self.span()
        pending_days = self.by_country.unfinished(
            DayRange(source_range.first, shift_date(source_range.last, -1))
        )
        if pending_days or not self.by_country.exists():
            commit_metadata = (
                {"live_from": source_range.last.isoformat()} if pending_days else None
            )
            self.by_country.replace(
                self._country_counts(pending_days), pending_days, notes=commit_metadata
            )

    def countries_query(self) -> str:
        """Build SQL for users by country: stored days plus later days computed from raw rows."""
        self.deliveries.create(SCHEMAS["desktop_daily"])
        is_restated = f"array_contains({self.deliveries.live_note('restated', 'ARRAY<DATE>')}, day)"
        select_list = f"{DELIVERY_DATE} AS day, client_id, country"
        first_live_day = f"coalesce({self.by_country.live_note('live_from', 'DATE')}, DATE '0001-01-01')"
        count_exprs = (
            f"count_if(age < {window_days}) AS {name}"
            for name, window_days in WINDOWS.items()
        )
        return f"""
            WITH original AS (SELECT {select_list} FROM {self.inputs.relation("desktop_daily")}),
            accepted AS (SELECT {select_list} FROM ({self.deliveries.live_query()})),
            recent AS (
                SELECT * FROM (
                    SELECT * FROM original WHERE {is_restated} IS NOT TRUE
                    UNION ALL SELECT * FROM accepted WHERE {is_restated})
                WHERE day >= (SELECT {first_live_day} - {MAX_AGE_DAYS})),
            reaches AS (
                SELECT *, greatest(day, {first_live_day}) AS since,
                    least(day + {MAX_AGE_DAYS}, (SELECT max(day) FROM recent)) AS until
                FROM recent WHERE client_id IS NOT NULL),
            users AS (
                SELECT {DATE_COLUMN}, max_by(country, day) AS country, datediff({DATE_COLUMN}, max(day)) AS age
                FROM (
                    SELECT *, explode(sequence(since, until)) AS {DATE_COLUMN}
                    FROM reaches WHERE since <= until)
                GROUP BY client_id, {DATE_COLUMN})
            SELECT *, 'stored' AS origin FROM ({self.by_country.live_query()})
            UNION ALL
            SELECT {DATE_COLUMN}, country, {", ".join(count_exprs)}, 'live' FROM users GROUP BY {DATE_COLUMN}, country"""

    def refresh_side_tables(self, changed_days: Collection[date]) -> None:
        if days_to_recopy := set(changed_days) & set(self.deliveries.days()) - set(
            self.restated_days()
        ):
            self.store_originals(col(DELIVERY_DATE).isin(days_to_recopy))
        for changed_range in merge_ranges(map(DayRange.single, changed_days)):
            for days in self.sketches.finished(changed_range):
                self.store_sketches(days)
        for affected_range in get_affected_ranges(changed_days, ALL_DAYS.last):
            for days in self.by_country.finished(affected_range):
                self.by_country.replace(self._country_counts(days), days)

    def _country_counts(self, days: DayRange) -> DataFrame:
        return (
            self.users(days, ["country"])
            .groupBy(DATE_COLUMN, "country")
            .agg(*user_counts())
        )


def desktop_last_seen_step(
    spark: SparkSession,
    source_dir: str,
    submission_date: date = DEFAULT_DAYS.first,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge one day's rows with the previous day's last-seen partition, and store the result.

    If that partition is missing, the run starts from the ``desktop_state`` snapshot. If the snapshot
    is for a different day, the result contains only this day's clients and is not used for counts.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir)
    has_previous_state = desktop.days_behind(shift_date(submission_date, -1)) > 0
    initial_state = (
        None
        if has_previous_state
        else desktop.inputs.read_as_delivered("desktop_state")
    )
    desktop.advance_last_seen(submission_date, initial_state)
    return _read_flat_last_seen(desktop, DayRange.single(submission_date))


def desktop_last_seen_init(
    spark: SparkSession,
    source_dir: str,
    submission_date: date = DEFAULT_DAYS.last,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Seed one last-seen partition from 28 days of rows, as the starting point for daily runs."""
    desktop = Desktop(spark, source_dir, warehouse_dir)
    desktop.seed_last_seen(submission_date)
    return _read_flat_last_seen(desktop, DayRange.single(submission_date)).selectExpr(
        DATE_COLUMN,
        f"date_sub({DATE_COLUMN}, int(days_since_seen)) AS last_seen_date",
        f"* EXCEPT ({DATE_COLUMN})",
    )


def desktop_last_seen_backfill(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the last-seen partitions for ``days`` in one pass over the daily history."""
    desktop = Desktop(spark, source_dir, warehouse_dir)
    days = desktop.resolve(days)
    desktop.backfill_last_seen(days)
    return _read_flat_last_seen(desktop, days)


def desktop_mau_by_dimensions(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
    bucket_hash: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store exact active-user counts by day, id bucket, attribution, country and distribution.

    Each client is counted under the dimensions of its latest row. The ``visited_5_uri`` counts
    include clients that reached five page visits on any day in the window, not just the latest.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir, bucket_hash, buckets)
    days = desktop.resolve(days)
    desktop.store_active_users(days)
    return read_stored_rows(desktop.active_users, days)


def desktop_mau_total(
    spark: SparkSession,
    source_dir: str,
    days: Days = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return daily desktop user totals from a view over the per-dimension aggregate."""
    desktop = Desktop(spark, source_dir, warehouse_dir)
    return desktop.serve(TOTALS_VIEW, desktop.resolve(days))


def mostly_materialized_view(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish ``desktop_users_by_country``: stored counts, with the latest day computed on read.

    The latest day may be incomplete, so it is never materialized and the view reflects its rows as
    they arrive. Later days are also computed on read until the next call stores all but the latest.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir)
    desktop.settle_countries()
    for name in COUNTRY_VIEW_NAMES:
        define_view(spark, name, desktop.countries_query())
    return spark.table(COUNTRY_VIEW_NAMES[0])


def _read_flat_last_seen(desktop: Desktop, days: DayRange) -> DataFrame:
    return flatten_struct(read_stored_rows(desktop.last_seen, days), "attribution")
