"""Streaming jobs over desktop data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rollcall.days import (
    ALL_DAYS,
    DATE_COLUMN,
    NO_DAYS,
    WINDOWS,
    DayRange,
    get_affected_ranges,
)
from rollcall.operators.activity import rolling_activity, user_counts, user_totals
from rollcall.plans.loading import DESKTOP_LINE_SCHEMA
from rollcall.sources.files import ensure_min_partitions, stream_lines
from rollcall.sources.inputs import DELIVERY_DATE
from rollcall.sources.parsing import accepted, parse_json_lines, get_rejected_lines
from rollcall.streaming.jobs import (
    FILES_PER_BATCH,
    ChangeLog,
    StreamJob,
    append_once,
    is_batch_committed,
    filter_by_batch_keys,
)


class UsersByChannel(StreamJob):
    """Maintain exact desktop user counts per day and channel.

    Each batch counts only its own clients, with and without the new rows, and appends the delta.
    Deltas cover all 28 days a row affects, including future dates, so a new day needs no full
    recount. Results are limited to the latest date that has data.
    """

    name = "desktop_users_by_channel"
    keys = (DATE_COLUMN, "normalized_channel")

    @property
    def counts(self) -> ChangeLog:
        return ChangeLog(self.table("counts"), self._added_up)

    def source(self) -> DataFrame:
        df = self.stream("desktop_daily")
        return df.selectExpr(
            f"{DELIVERY_DATE} AS {DATE_COLUMN}", "client_id", "normalized_channel"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_table = self.table("sightings")
        counts = self.counts
        if is_batch_committed(counts.table, batch_id):
            return
        append_once(
            activity_table, batch_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id
        )
        affected_ranges = get_affected_ranges(
            activity_table.days(last_write_only=True), ALL_DAYS.last
        ) or [NO_DAYS]
        activity = activity_table.read(
            {day for days in affected_ranges for day in days.with_lookback()}
        )
        if not counts.table.exists():
            counts.add(self._count(activity, affected_ranges), batch_id)
            return
        activity = filter_by_batch_keys(
            activity_table.read(last_write_only=True), activity, ["client_id"]
        )
        previous_counts = self._count(
            activity.filter(f"NOT batch <=> {batch_id}"), affected_ranges
        )
        retractions = previous_counts.withColumns(
            {name: -col(name) for name in WINDOWS}
        )
        counts.add(
            self._added_up(self._count(activity, affected_ranges).union(retractions)),
            batch_id,
        )

    def result(self) -> DataFrame:
        stored_days = self.table("sightings").days()
        return self.counts.read(
            DayRange(stored_days[0], stored_days[-1]) if stored_days else NO_DAYS
        )

    def _count(self, activity: DataFrame, ranges: list[DayRange]) -> DataFrame:
        valid_df = activity.filter("client_id IS NOT NULL")
        dimensions = self.keys[1:]
        rolling_dfs = (
            rolling_activity(valid_df, ["client_id"], days, dimensions)
            for days in ranges
        )
        return (
            reduce(DataFrame.union, rolling_dfs).groupBy(*self.keys).agg(*user_counts())
        )

    def _added_up(self, deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy(*self.keys).agg(*user_totals())
        return totals.filter(" OR ".join(f"{name} != 0" for name in WINDOWS))


class LandingIngest(StreamJob):
    """Route valid JSON lines to the ``accepted`` table and invalid lines to ``quarantine``.

    Reads files from ``files_dir`` if given, otherwise reads the landing table.
    """

    name = "landing_ingest"
    extension = ".ndjson"

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        files_dir: str | None = None,
    ):
        super().__init__(spark, source_dir, warehouse_dir, files_per_batch)
        self.files_dir = files_dir
        self.accepted = self.table("accepted", DELIVERY_DATE)
        self.quarantine = self.table("quarantine", day_column=None)

    def source(self) -> DataFrame:
        if self.files_dir:
            return stream_lines(
                self.spark, self.files_dir, self.extension, self.files_per_batch
            )
        return self.stream("landing_lines").filter(
            col("file_name").endswith(self.extension)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_json_lines(
            ensure_min_partitions(batch_df), DESKTOP_LINE_SCHEMA
        ).persist()
        try:
            append_once(self.accepted, accepted(parsed_df, "file_name"), batch_id)
            append_once(
                self.quarantine,
                get_rejected_lines(parsed_df).hint("rebalance"),
                batch_id,
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        accepted_df = self.accepted.read().selectExpr(
            "file_name", "client_id", "true AS good"
        )
        rejected_df = self.quarantine.read().selectExpr(
            "file_name", "NULL AS client_id", "false AS good"
        )
        by_file = accepted_df.unionByName(rejected_df).groupBy("file_name")
        return by_file.agg(
            expr("count_if(good) AS accepted"),
            expr("count_if(NOT good) AS rejected"),
            expr("count(DISTINCT client_id) AS clients"),
        )


def stream_desktop_mau(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update exact user counts per channel, correcting past dates for late-arriving partitions."""
    return UsersByChannel(spark, source_dir, warehouse_dir).catch_up()


def stream_landing_ingest(
    spark: SparkSession,
    source_dir: str,
    files_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest JSON lines exactly once and return accepted, rejected and client counts per file."""
    return LandingIngest(
        spark, source_dir, warehouse_dir, files_dir=files_dir
    ).catch_up()
