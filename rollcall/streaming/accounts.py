"""Streaming jobs over the three live account logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from rollcall.days import (
    DATE_COLUMN,
    MONTH_DAYS,
    DayRange,
    merge_ranges,
    shift_date,
    sql_date,
)
from rollcall.functions.dimensions import is_tier1_name
from rollcall.functions.times import truncate_to_hour
from rollcall.operators.copies import deduplicate
from rollcall.operators.runs import merge_sessions
from rollcall.plans.accounts import (
    read_log_events,
    filter_active_events,
    aggregate_user_days,
)
from rollcall.streaming.jobs import (
    LAST_BATCH,
    ChangeLog,
    KeyedRefresh,
    StreamJob,
    append_unseen,
    is_batch_committed,
    filter_by_batch_keys,
)

LOG_ENTRY_KEY = ("entry_id", "log_name")


class UserDays(KeyedRefresh):
    """Maintain account user-days that match the batch job's output for the events so far."""

    name = "account_user_days"
    keys = ("user_id", DATE_COLUMN)

    def source(self) -> DataFrame:
        events = filter_active_events(read_log_events(self.stream), self.inputs)
        return events.selectExpr(*self.keys, "event_time", "country")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_counts = batch_df.groupBy(*self.keys, "country").agg(
            expr("min(event_time) AS event_time"), expr("count(*) AS events")
        )
        super().apply(event_counts, batch_id)

    def summarise(self, facts: DataFrame) -> DataFrame:
        return aggregate_user_days(facts, weight="events")


class MonthlyUsers(StreamJob):
    """Maintain one last-seen row per user active in the 28 days up to the latest date in any log.

    Each batch appends its users' last-seen dates. Only a batch that advances the latest date
    rewrites the table, evicting users outside the window. This is safe as it never moves backwards.
    """

    name = "account_monthly_users"

    @property
    def users(self) -> ChangeLog:
        return ChangeLog(self.table("users", day_column=None), self._latest)

    def source(self) -> DataFrame:
        return read_log_events(self.stream).selectExpr(
            DATE_COLUMN, "user_id", "event_type", "country"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.users.table
        if is_batch_committed(table, batch_id):
            return
        previous_end = self._newest_day()
        batch_range = DayRange.spanning(batch_df)
        window_end = (
            max(previous_end, batch_range.last) if batch_range else previous_end
        )
        in_window = DayRange.single(window_end).with_lookback().holds("seen")
        activity = filter_active_events(batch_df, self.inputs).select(
            "user_id",
            col(DATE_COLUMN).alias("seen"),
            when(is_tier1_name("country"), col(DATE_COLUMN)).alias("tier1"),
        )
        if table.exists() and window_end == previous_end:
            self.users.add(self._latest(activity.filter(in_window)), batch_id)
            return
        if table.exists():
            activity = table.read().unionByName(activity)
        metadata = {LAST_BATCH: batch_id, "newest_day": window_end.isoformat()}
        table.overwrite(self._latest(activity.filter(in_window)), metadata)

    def result(self) -> DataFrame:
        window_end = sql_date(self._newest_day())
        recent_tier1 = f"if(datediff({window_end}, tier1) < {MONTH_DAYS}, tier1, NULL)"
        return self.users.read().selectExpr(
            "user_id",
            f"{window_end} AS {DATE_COLUMN}",
            "seen AS date_last_seen",
            f"bigint(datediff({window_end}, seen)) AS days_since_seen",
            f"{recent_tier1} AS date_last_seen_in_tier1_country",
        )

    def _newest_day(self) -> date:
        return date.fromisoformat(
            self.users.table.note("newest_day", date.min.isoformat())
        )

    @staticmethod
    def _latest(activity: DataFrame) -> DataFrame:
        max_dates = (F.max(column).alias(column) for column in ("seen", "tier1"))
        return activity.groupBy("user_id").agg(*max_dates)


class HourlyCounts(KeyedRefresh):
    """Count events and users per log and hour, routing late events to ``late_events``.

    An event is late if it was received over an hour after its event time. Lateness depends on the
    row's own timestamps rather than a watermark, so a replay gives the same counts as the live run.
    """

    name = "account_hourly_counts"
    keys = ("log_name", "hour_start")

    def source(self) -> DataFrame:
        events = read_log_events(self.stream).drop("device_id", "service")
        return events.withColumns(
            {
                "hour_start": truncate_to_hour("event_time"),
                "late": expr("receive_timestamp > event_time + INTERVAL 1 HOUR"),
            }
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_unseen(
            self.table("late_events"), batch_df.filter("late"), LOG_ENTRY_KEY, batch_id
        )
        super().apply(
            batch_df.selectExpr(
                DATE_COLUMN, *LOG_ENTRY_KEY, "hour_start", "user_id", "late"
            ),
            batch_id,
        )

    def summarise(self, facts: DataFrame) -> DataFrame:
        by_hour = deduplicate(facts, LOG_ENTRY_KEY).groupBy(DATE_COLUMN, *self.keys)
        return by_hour.agg(
            expr("count_if(NOT late) AS events"),
            expr("count(DISTINCT if(late, NULL, user_id)) AS users"),
            expr("count_if(late) AS late_events"),
        )

    def result(self) -> DataFrame:
        return super().result().drop(DATE_COLUMN)


class Sessions(StreamJob):
    """Maintain user sessions, partitioned by session end date.

    New events can only extend or merge the same user's sessions within a day of the event date.
    Each batch retracts changed sessions with a ``sign`` of -1 and appends their replacements.
    """

    name = "account_sessions"
    gap_seconds = 30 * 60

    @property
    def sessions(self) -> ChangeLog:
        return ChangeLog(self.table("sessions"), self._net)

    def source(self) -> DataFrame:
        events = filter_active_events(read_log_events(self.stream), self.inputs)
        return events.selectExpr(DATE_COLUMN, *LOG_ENTRY_KEY, "user_id", "event_time")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = self.table("entries")
        sessions = self.sessions
        if is_batch_committed(sessions.table, batch_id):
            return
        event_sessions = append_unseen(
            entries, batch_df, LOG_ENTRY_KEY, batch_id
        ).selectExpr(
            "user_id",
            "event_time AS session_start",
            "event_time AS session_end",
            "1L AS events",
        )
        event_days = entries.days(last_write_only=True)
        if not (event_days and sessions.table.exists()):
            sessions.add(self._merged(event_sessions), batch_id)
            return
        existing_df = self._net(
            filter_by_batch_keys(
                event_sessions, self._within_reach(event_days), ["user_id"]
            )
        )
        merged_df = self._merged(
            event_sessions.unionByName(existing_df.drop(DATE_COLUMN, "sign"))
        )
        sessions.add(
            self._net(merged_df.unionByName(existing_df.withColumn("sign", lit(-1)))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop(DATE_COLUMN, "sign")

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        merged_df = merge_sessions(partial_sessions, "user_id", self.gap_seconds)
        return merged_df.selectExpr(
            "*", f"date(session_end) AS {DATE_COLUMN}", "1L AS sign"
        )

    def _within_reach(self, event_days: list[date]) -> DataFrame:
        affected_ranges = merge_ranges(
            DayRange(shift_date(day, -1), shift_date(day, 1)) for day in event_days
        )
        overlap_conditions = (
            f"(date(session_start) <= {sql_date(days.last)} AND {DATE_COLUMN} >= {sql_date(days.first)})"
            for days in affected_ranges
        )
        candidate_sessions = self.sessions.table.read(
            DayRange(affected_ranges[0].first, date.max)
        )
        return candidate_sessions.filter(" OR ".join(overlap_conditions))

    @staticmethod
    def _net(changes: DataFrame) -> DataFrame:
        by_session = changes.groupBy(*changes.drop("sign").columns)
        return by_session.agg(expr("sum(sign) AS sign")).filter("sign != 0")


def stream_account_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update account user-days, correcting past dates for late-arriving events."""
    return UserDays(spark, source_dir, warehouse_dir).catch_up()


def stream_account_last_seen(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one last-seen row per user, dropping users after 28 days of inactivity."""
    return MonthlyUsers(spark, source_dir, warehouse_dir).catch_up()


def stream_account_hourly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count events and users per event-time hour, tracking events over an hour late separately."""
    return HourlyCounts(spark, source_dir, warehouse_dir).catch_up()


def stream_account_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize active events as they arrive, merging sessions that a late event connects."""
    return Sessions(spark, source_dir, warehouse_dir).catch_up()
