"""Shared streaming infrastructure: checkpointing and exactly-once sinks.

Spark replays a micro-batch if the query stops before it is checkpointed. Each table commits its
last batch ID atomically with the rows and skips replayed batches. A batch writes only its
changes, which are merged on read and during periodic compaction.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.days import ALL_DAYS, DATE_COLUMN, collect_distinct_days
from rollcall.operators.copies import deduplicate
from rollcall.operators.ranking import first_row_per_group
from rollcall.session import materialize, empty_dataframe
from rollcall.sources.inputs import Inputs
from rollcall.sources.tables import MergeFunction, Table, Warehouse

LAST_BATCH = "last_batch"
FILES_PER_BATCH = 10_000
# Compact a partition once it spans more than this many writes.
MAX_PIECES = 32


class StreamJob(ABC):
    """Base class for streaming jobs that apply micro-batches to stored tables."""

    name: str

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming source DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def stream(self, table: str) -> DataFrame:
        return self.inputs.stream(table, self.files_per_batch)

    def table(self, name: str, day_column: str | None = DATE_COLUMN) -> Table:
        """Return a table owned by this job, stored next to the checkpoint it must match."""
        return self.warehouse.table(f"{self.name}/{name}", day_column)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start from the checkpoint with a trigger such as ``processingTime="5 minutes"``."""
        checkpoint = f"{self.warehouse.folder}/{self.name}/checkpoint"
        writer = self.source().writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all available files, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No input files yet. Create the tables with an empty batch that precedes batch 0.
            self.apply(empty_dataframe(self.spark, self.source().schema), -1)
            return self.result()


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table. ``fold`` merges a partition's appended changes into its current rows.

    A partition with a single write, such as after its first batch or compaction, skips the merge.
    """

    table: Table
    fold: MergeFunction

    def add(self, df: DataFrame, batch_id: int) -> None:
        append_once(self.table, df, batch_id, self.fold)

    def read(self, days: Container[date] = ALL_DAYS) -> DataFrame:
        fragmented_days = self.table.scattered(max_pieces=1)
        if not fragmented_days:
            return self.table.read(days)
        if not self.table.day_column:
            return self.fold(self.table.read())
        requested_days = {day for day in self.table.days() if day in days}
        merged_df = self.fold(
            self.table.read(requested_days.intersection(fragmented_days))
        )
        return self.table.read(requested_days.difference(fragmented_days)).unionByName(
            merged_df
        )


class KeyedRefresh(StreamJob):
    """Base class for incremental per-key aggregation, where each key belongs to a single date.

    Each batch is appended to the fact table, and only its keys are re-aggregated, using the same
    function as a batch job. The affected partitions are scanned for those keys; nothing else is
    shuffled or written, and no in-memory state is needed for past dates.
    """

    keys: Sequence[str]

    @abstractmethod
    def summarise(self, facts: DataFrame) -> DataFrame:
        """Aggregate all facts for a set of keys into at most one row per key."""

    @property
    def summaries(self) -> ChangeLog:
        keys = list(dict.fromkeys([*self.keys, DATE_COLUMN]))
        return ChangeLog(
            self.table("summaries"),
            lambda df: first_row_per_group(df, keys, "batch DESC"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_table = self.table("facts")
        summaries = self.summaries
        if is_batch_committed(summaries.table, batch_id):
            return
        append_once(fact_table, batch_df, batch_id)
        facts = fact_table.read(set(fact_table.days(last_write_only=True)))
        if summaries.table.exists():
            facts = filter_by_batch_keys(
                fact_table.read(last_write_only=True), facts, self.keys
            )
        summaries.add(
            self.summarise(facts).selectExpr("*", f"{batch_id}L AS batch"), batch_id
        )

    def result(self) -> DataFrame:
        return self.summaries.read().drop("batch")


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch has already been committed to the table."""
    last_batch_id = table.note(LAST_BATCH)
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, ahead of its stream's checkpoint"
        )
    return last_batch_id == batch_id


def append_once(
    table: Table, df: DataFrame, batch_id: int, merge_fn: MergeFunction | None = None
) -> None:
    """Append a batch idempotently. On return, its rows are the table's last write."""
    if not is_batch_committed(table, batch_id):
        table.compact(MAX_PIECES, merge_fn)
        table.append(df, notes={LAST_BATCH: batch_id})


def filter_by_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    Materializing the keys gives Spark their size, so a small batch is broadcast without a shuffle.
    The result is also materialized so that a skewed key does not stay in the task that joined it.
    """
    batch_keys = materialize(batch_df.select(*keys).distinct())
    return materialize(stored_df.join(batch_keys, list(keys), "semi"))


def append_unseen(
    table: Table, batch_df: DataFrame, ids: Sequence[str], batch_id: int
) -> DataFrame:
    """Deduplicate the batch, then append and return the rows not already in the table.

    Rows with the same ``ids`` are duplicates and share a date, so other partitions are not read.
    """
    if not is_batch_committed(table, batch_id):
        new_df = deduplicate(batch_df, ids)
        if table.exists():
            new_df = new_df.join(
                table.read(set(collect_distinct_days(batch_df))),
                [*ids, DATE_COLUMN],
                "anti",
            )
        append_once(table, new_df, batch_id)
    return table.read(last_write_only=True)
