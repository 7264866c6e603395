"""Resumable backfills of last-seen tables over long date ranges."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN, MONTH_DAYS, DayRange, merge_ranges, sql_date
from rollcall.operators.activity import user_counts
from rollcall.operators.series import fill_missing_days
from rollcall.plans.desktop import Desktop
from rollcall.plans.family import Family
from rollcall.plans.mobile import Mobile
from rollcall.session import MAX_CONCURRENT_JOBS, run_concurrently
from rollcall.sources.tables import CommitMetadata, Table, Warehouse
from rollcall.vocabulary import DEFAULT_DAYS


def backfill_in_chunks(
    family: Family,
    days: DayRange,
    chunk_days: int = MONTH_DAYS,
    label: str = "initial",
    max_chunks: int | None = None,
) -> list[DayRange]:
    """Backfill the pending chunks of ``days`` and return the chunks that remain.

    A chunk depends only on its own daily rows and those of the previous 27 days, so chunks are
    independent and run concurrently. Daily rows are stored first, so the next chunk does not
    have to aggregate the same raw rows again for its lookback window.

    Each chunk is checkpointed under ``label`` in the same commit that publishes its rows. Reuse
    a label to resume, or use a new one to reprocess the range. ``max_chunks`` limits the chunks
    written per call, for a backfill that has to fit between other jobs.
    """
    checkpoint_keys = {
        chunk: f"backfill {label} {chunk}" for chunk in days.chunks(chunk_days)
    }

    def get_pending_chunks(table: Table, chunks: Iterable[DayRange]) -> list[DayRange]:
        return [chunk for chunk in chunks if not table.note(checkpoint_keys[chunk])]

    def build_checkpoint(written_days: DayRange) -> CommitMetadata:
        return {
            key: True for chunk, key in checkpoint_keys.items() if chunk & written_days
        }

    pending_chunks = get_pending_chunks(family.last_seen, checkpoint_keys)
    chunks_to_run = pending_chunks[:max_chunks]
    for batch in batched(chunks_to_run, MAX_CONCURRENT_JOBS):
        for day_range in merge_ranges(get_pending_chunks(family.daily, batch)):
            family.store_daily(day_range, notes=build_checkpoint(day_range))
        jobs = (
            partial(family.backfill_last_seen, chunk, notes=build_checkpoint(chunk))
            for chunk in batch
        )
        run_concurrently(family.spark, jobs)
    return pending_chunks[len(chunks_to_run) :]


def replay_day_by_day(family: Family, initial_state: DataFrame, days: DayRange) -> None:
    """Advance a last-seen table through ``days``, given the previous day's ``initial_state``.

    Use this to continue from a state whose daily rows are no longer available. A restart resumes
    after the last completed partition.
    """
    remaining_days = family.last_seen.unfinished(days)
    if remaining_days and not family.daily.covers(remaining_days):
        # Partition by day once to avoid rescanning the raw rows at every step.
        family.store_daily(remaining_days)
    for day in remaining_days:
        family.advance_last_seen(day, initial_state if day == days.first else None)


def backfill_resume(
    spark: SparkSession,
    source_dir: str,
    days: DayRange = DEFAULT_DAYS,
    chunk_days: int = MONTH_DAYS,
    chunks_per_run: int = 2,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the mobile last-seen table a few chunks per run, and summarise each day.

    Each run resumes using only the table's checkpoints, as it would after a restart.
    """
    if chunks_per_run < 1:
        raise ValueError(
            f"a sitting must write at least one chunk, not {chunks_per_run}"
        )
    create_mobile = partial(
        Mobile, spark, source_dir, Warehouse(spark, warehouse_dir).folder
    )
    while backfill_in_chunks(
        create_mobile(), days, chunk_days, max_chunks=chunks_per_run
    ):
        continue

    state = create_mobile().last_seen.read(days)
    summary = state.groupBy(DATE_COLUMN).agg(
        expr("count(*) AS state_rows"),
        expr(f"count_if(date_last_seen = {DATE_COLUMN}) AS seen_today"),
        expr(f"sum(datediff({DATE_COLUMN}, date_last_seen)) AS inactive_days"),
    )
    chunk_offset = f"datediff({DATE_COLUMN}, {sql_date(days.first)}) % {chunk_days:d}"
    return fill_missing_days(summary, days).selectExpr(
        DATE_COLUMN,
        f"date_sub({DATE_COLUMN}, {chunk_offset}) AS chunk_start",
        f"* EXCEPT ({DATE_COLUMN})",
    )


def desktop_serial_replay(
    spark: SparkSession,
    source_dir: str,
    days: DayRange = DEFAULT_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Replay the desktop last-seen table from the initial state snapshot, and summarise each day.

    ``inherited`` counts the clients known only from that snapshot. Once it reaches 0, the table
    no longer depends on the initial state.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir)
    replay_day_by_day(desktop, desktop.inputs.read_as_delivered("desktop_state"), days)

    first_seen = (
        desktop.sightings(days)
        .groupBy("client_id")
        .agg(F.min(DATE_COLUMN).alias("first_day"))
    )
    state = desktop.last_seen.read(days).join(first_seen, "client_id", "left")
    summary = state.groupBy(DATE_COLUMN).agg(
        *user_counts(),
        expr(f"count_if(days_since_visited_5_uri < {MONTH_DAYS}) AS visited_5_uri_mau"),
        expr(f"count_if(first_day IS NULL OR first_day > {DATE_COLUMN}) AS inherited"),
    )
    return fill_missing_days(summary, days)
