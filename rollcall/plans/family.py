"""The table pipeline shared by all product families.

    raw rows -> daily (one row per id and day) -> last seen (28 days) -> active users

Each stage reads its upstream table if that table covers the required days. Otherwise it computes
them on the fly, so any stage can run independently, for a single day or a date range.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from rollcall.days import (
    ALL_DAYS,
    DATE_COLUMN,
    MONTH_DAYS,
    DayRange,
    Days,
    to_day_range,
    shift_date,
)
from rollcall.functions.fingerprint import fingerprint_bucket
from rollcall.functions.ids import id_bucket
from rollcall.operators.activity import rolling_activity
from rollcall.operators.last_seen import (
    LastSeenRule,
    advance_state,
    build_history,
    build_snapshot,
    with_ages,
)
from rollcall.session import materialize
from rollcall.sources.inputs import Inputs
from rollcall.sources.tables import (
    GENERATED_TIME,
    CommitMetadata,
    Table,
    Warehouse,
    with_generated_time,
)
from rollcall.sources.views import View
from rollcall.vocabulary import ID_BUCKETS, DEFAULT_VOCABULARY, Vocabulary

BUCKET_HASHES = {"md5": id_bucket, "fingerprint": fingerprint_bucket}


class Family(ABC):
    """Base class for a product family's three tables and the jobs that populate them.

    Subclasses define how raw rows are aggregated into daily rows and how users are counted. The
    active-users table has ``buckets`` id buckets, assigned by one of ``BUCKET_HASHES``. An existing
    table keeps its bucketing unless it is overridden by a run that rewrites every partition.
    """

    name: str
    rule: LastSeenRule
    # The daily columns that ``count_users`` reads.
    dimensions: tuple[str, ...]
    # The date range for which this family populates its active-users table.
    reported: DayRange = ALL_DAYS
    # Whether the raw rows are already at daily grain, apart from duplicates.
    arrives_reduced: bool = False

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        bucket_hash: str | None = None,
        buckets: int | None = None,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        if (
            bucket_hash not in (None, *BUCKET_HASHES)
            or buckets is not None
            and buckets < 1
        ):
            raise ValueError(
                f"there cannot be {buckets} buckets by the hash {bucket_hash}"
            )
        self.spark = spark
        self.inputs = Inputs(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.vocabulary = vocabulary
        self._wanted_bucketing = {"bucket_hash": bucket_hash, "buckets": buckets}

    @cached_property
    def daily(self) -> Table:
        return self.warehouse.table(f"{self.name}_daily")

    @cached_property
    def last_seen(self) -> Table:
        return self.warehouse.table(f"{self.name}_last_seen")

    @cached_property
    def active_users(self) -> Table:
        return self.warehouse.table(f"{self.name}_active_users")

    @cached_property
    def handed_over(self) -> Table:
        """The external state used to initialize the last-seen table, if any."""
        return self.warehouse.table(f"{self.name}_handed_over")

    @cached_property
    def bucketing(self) -> CommitMetadata:
        """The effective ``bucket_hash`` and number of ``buckets`` for this run."""
        stored = self._stored_bucketing()
        return {
            name: requested or stored[name]
            for name, requested in self._wanted_bucketing.items()
        }

    @abstractmethod
    def span(self) -> DayRange:
        """Return the date range of the raw rows, including rows that the jobs filter out."""

    @abstractmethod
    def daily_rows(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Aggregate the raw rows for ``days`` to exactly one row per id and day."""

    @abstractmethod
    def count_users(self, users: DataFrame) -> DataFrame:
        """Aggregate user-level rows (date, bucket, dimensions, days since seen) into counts."""

    @abstractmethod
    def sightings(
        self, days: DayRange = ALL_DAYS, dimensions: Sequence[str] = ()
    ) -> DataFrame:
        """Return each id's active days and ``dimensions``, computed as cheaply as possible.

        Raw rows are sufficient, even with duplicates, unless the dimensions require aggregation.
        """

    def daily_rows_with_copies(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return ``daily_rows`` for duplicate-tolerant stages, skipping deduplication if cheaper."""
        return self.daily_rows(days)

    def daily_rows_by_day(self, days: DayRange) -> DataFrame:
        """Return ``daily_rows`` partitioned for writing, with only a few days per task."""
        return self.daily_rows(days).hint("rebalance", DATE_COLUMN)

    def activity(
        self,
        days: Days = None,
        dimensions: Sequence[str] = (),
        qualifies: str = "false",
        window: int = MONTH_DAYS,
        buckets: int = ID_BUCKETS,
    ) -> DataFrame:
        """Compute ``rolling_activity`` for this family, including each id's ``id_bucket``.

        A nested dimension such as ``attribution.source`` is returned under its leaf field name.
        """
        days = self.resolve(days)
        id_column = self.rule.id_column
        activity_df = self.sightings(days.with_lookback(window - 1), dimensions)
        return rolling_activity(
            activity_df.selectExpr(
                DATE_COLUMN, id_column, *dimensions, f"{qualifies} AS _qualifies"
            ),
            [id_column],
            days,
            dimensions=[path.rpartition(".")[2] for path in dimensions],
            qualifies="_qualifies",
            derived={"id_bucket": self._id_bucket(buckets)},
            window=window,
            once_a_day=bool(dimensions) and not self.arrives_reduced,
        )

    def users(
        self,
        days: Days = None,
        dimensions: Sequence[str] = (),
        qualified: bool = False,
        buckets: int = ID_BUCKETS,
    ) -> DataFrame:
        """Return each day's monthly users with ``id_bucket``, ``dimensions`` and ``days_since_seen``.

        Set ``qualified`` to also get ``days_since_qualified``. Reads the last-seen table if it
        covers all ``days``, and otherwise computes the result from 28 days of raw rows.
        """
        days = self.resolve(days)
        if not (self.warehouse.in_use and self.last_seen.covers(days)):
            qualifies = self.rule.qualifies if qualified else "false"
            return self.activity(days, dimensions, qualifies, buckets=buckets)
        stored_df = with_ages(self.rule, self.last_seen.read(days))
        flattened_df = stored_df.selectExpr(
            "*", *(path for path in dimensions if "." in path)
        )
        return flattened_df.withColumn("id_bucket", self._id_bucket(buckets))

    def resolve(self, days: Days) -> DayRange:
        """Convert a job's ``days`` argument to a range, defaulting to the full raw date range."""
        return self.span() if days is None else to_day_range(days)

    def store_daily(self, days: DayRange, notes: CommitMetadata | None = None) -> None:
        """Write the daily partitions for ``days`` from the raw rows."""
        daily_df = (
            self.daily_rows_by_day(days) if len(days) > 1 else self.daily_rows(days)
        )
        self.daily.replace(
            with_generated_time(daily_df), days, notes=notes, arranged=True
        )

    def store_last_seen(self, days: DayRange) -> None:
        """Write the last-seen partitions for ``days`` using the cheapest available strategy."""
        if len(days) != 1:
            self.backfill_last_seen(days)
        elif self.last_seen.covers(DayRange.single(shift_date(days.first, -1))):
            self.advance_last_seen(days.first)
        else:
            self.seed_last_seen(days.first)

    def backfill_last_seen(
        self, *ranges: DayRange, notes: CommitMetadata | None = None
    ) -> None:
        """Backfill last-seen partitions for ``ranges`` atomically, without reading earlier ones."""

        def build_range(days: DayRange) -> DataFrame:
            daily_df = self._stored_or(
                self.daily_rows_with_copies, days.with_lookback()
            )
            return build_history(
                self.rule, daily_df, days, has_copies=self.arrives_reduced
            )

        replayed = self._inheriting_rows(ranges)
        remaining = [
            part
            for days in ranges
            for part in days.without(map(DayRange.single, replayed))
        ]
        dfs = [*map(build_range, remaining if replayed else ranges), *replayed.values()]
        last_seen_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        self.last_seen.replace(
            with_generated_time(last_seen_df), *ranges, notes=notes, arranged=True
        )

    def seed_last_seen(self, day: date) -> None:
        """Write one last-seen partition from 28 days of daily rows, without the previous partition."""
        days = DayRange.single(day)
        last_seen_df = self._inheriting_rows([days]).get(day)
        if last_seen_df is None:
            daily_df = self._stored_or(
                self.daily_rows_with_copies, days.with_lookback()
            )
            last_seen_df = build_snapshot(self.rule, daily_df, day)
        self.last_seen.replace(with_generated_time(last_seen_df), days)

    def advance_last_seen(self, day: date, state: DataFrame | None = None) -> None:
        """Write one last-seen partition from the previous one, read from ``state`` or the table.

        A supplied ``state`` is persisted because later restatements depend on it. If it has no rows
        for the previous day, the new partition is missing all earlier users. That partition and
        those derived from it are then stored but not used for counts until they span 28 days.
        """
        days = DayRange.single(day)
        yesterday = DayRange.single(shift_date(day, -1))
        daily_df = self._stored_or(self.daily_rows, days)
        if state is None:
            state = read_stored_rows(self.last_seen, yesterday)
            history_days = self.days_behind(yesterday.last)
            # Columns missing from today's delivery must still be carried forward for other users.
            empty_state_df = state.drop(
                self.rule.seen_column, self.rule.qualified_column
            ).limit(0)
            daily_df = daily_df.unionByName(empty_state_df, allowMissingColumns=True)
        else:
            has_rows = self.handed_over.replace_delivered(
                state.filter(yesterday.holds())
            )
            history_days = MONTH_DAYS if has_rows else 0
        last_seen_df = with_generated_time(
            advance_state(self.rule, state, daily_df, day)
        )
        if history_days + 1 >= MONTH_DAYS:
            self.last_seen.replace(last_seen_df, days)
            return
        logging.getLogger(__name__).warning(
            "%s of %s knows only %d days of users",
            self.last_seen.path,
            day,
            history_days + 1,
        )
        notes = {f"days behind {day}": history_days + 1}
        self.last_seen.replace(last_seen_df, days, notes=notes, complete=False)

    def days_behind(self, day: date) -> int:
        """Return the days of history in a last-seen partition: 28 if complete, 0 if missing."""
        is_complete = self.last_seen.covers(DayRange.single(day))
        return (
            MONTH_DAYS if is_complete else self.last_seen.note(f"days behind {day}", 0)
        )

    def store_active_users(self, days: DayRange) -> None:
        """Write the active-users partitions for the ``days`` in this family's reporting range."""
        self.replace_active_users(self.active_user_rows(days), days & self.reported)

    def replace_active_users(self, df: DataFrame, days: DayRange) -> None:
        """Overwrite active-users partitions and record their bucketing in the commit metadata."""
        table = self.active_users
        stored = self._stored_bucketing()
        if stored != self.bucketing and any(day not in days for day in table.days()):
            raise ValueError(
                f"other days of {table.path} have {stored}; they cannot be mixed"
            )
        table.replace(with_generated_time(df), days, notes=self.bucketing)

    def active_user_rows(self, days: DayRange) -> DataFrame:
        """Compute the active-users rows for the ``days`` in this family's reporting range."""
        days = days & self.reported
        buckets = self.bucketing["buckets"]
        return self.count_users(
            self.users(days, self.dimensions, qualified=True, buckets=buckets)
        )

    def served_active_users(self, days: DayRange) -> DataFrame:
        """Return a view's source rows: stored if the table covers ``days``, else computed on read."""
        days &= self.reported
        if self.active_users.covers(days):
            return read_stored_rows(self.active_users, days)
        return self.active_user_rows(days)

    def serve(
        self, view: View, days: DayRange, df: DataFrame | None = None
    ) -> DataFrame:
        """Serve a view for ``days``. The named view tracks the warehouse table if it covers them."""
        is_stored = self.warehouse.is_lasting and self.active_users.covers(
            days & self.reported
        )
        df = self.served_active_users(days) if df is None else df
        return view.serve(df, self.active_users if is_stored else None)

    def refresh_side_tables(self, changed_days: Collection[date]) -> None:
        """Refresh any auxiliary tables after the raw rows for ``changed_days`` have changed."""

    def _stored_bucketing(self) -> CommitMetadata:
        defaults = {"bucket_hash": "md5", "buckets": ID_BUCKETS}
        if not self.warehouse.in_use:
            return defaults
        return {
            name: self.active_users.note(name, value)
            for name, value in defaults.items()
        }

    def _id_bucket(self, buckets: int) -> Column:
        return BUCKET_HASHES[self.bucketing["bucket_hash"]](
            self.rule.id_column, buckets
        )

    def _inheriting_rows(self, ranges: Sequence[DayRange]) -> dict[date, DataFrame]:
        """Return the last-seen rows for each day that still includes ids from an external state.

        An external state has no underlying daily rows, so these days are replayed from it.
        """
        states_by_day = {}
        for state_day in self.handed_over.days():
            affected_range = DayRange(
                shift_date(state_day, 1), shift_date(state_day, MONTH_DAYS - 1)
            )
            if not (
                requested_days := {
                    day for days in ranges for day in days & affected_range
                }
            ):
                continue
            replay_days = DayRange(affected_range.first, max(requested_days))
            state = self.handed_over.read({state_day})
            daily_df = materialize(
                self._stored_or(self.daily_rows, replay_days).hint(
                    "rebalance", DATE_COLUMN
                )
            )
            for day in replay_days:
                state = materialize(advance_state(self.rule, state, daily_df, day))
                if day in requested_days:
                    states_by_day[day] = state
        return states_by_day

    def _stored_or(
        self, compute: Callable[[DayRange], DataFrame], days: DayRange
    ) -> DataFrame:
        """Return the daily rows for ``days``, reading stored partitions and computing missing ones."""
        if self.daily.covers(days):
            return read_stored_rows(self.daily, days)
        gaps = self.daily.gaps(days)
        if not days or gaps == [days]:
            return compute(days)
        computed_df = compute(DayRange(gaps[0].first, gaps[-1].last))
        missing_df = computed_df.filter(" OR ".join(gap.holds() for gap in gaps))
        return missing_df.unionByName(
            read_stored_rows(self.daily, days), allowMissingColumns=True
        )


def read_stored_rows(table: Table, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read a table without its generation timestamp, the only column that differs between reruns."""
    return table.read(days).drop(GENERATED_TIME)
