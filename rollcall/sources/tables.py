"""Date-partitioned Parquet tables with atomic partition overwrites.

Spark's built-in partition overwrite deletes a partition before moving the new files in, and leaves
stale rows behind when the new result is empty. Instead, each write here goes to a new directory
and is committed by publishing a small manifest that lists the directories of each partition::

    <table>/data/_write=<id>/submission_date=2019-04-30/part-....parquet
    <table>/manifests/0000000007.json

An interrupted write commits fully or not at all, a DataFrame keeps the snapshot it was read
from, and a job can read the table it overwrites. Data from earlier runs is never deleted here:
``unused_paths`` lists the paths a retention job can remove.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rollcall.days import ALL_DAYS, DATE_COLUMN, NO_DAYS, DayRange, merge_ranges
from rollcall.functions.names import format_column_list, quote
from rollcall.session import empty_dataframe, preferring, new_scratch_path
from rollcall.sources.folders import Folder

GENERATED_TIME = "generated_time"

_UNPARTITIONED = ""
# Write ID prefix for schema-only files, which give views a schema even when the table is empty.
_COLUMNS_KEY = "columns"
# Up to this many directories, listing on the driver is faster than running one Spark task each.
_DRIVER_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}
# Opening a file costs more than writing a small date partition, so keep AQE from coalescing
# small partitions into one task that would open their files sequentially.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# A task with few dates keeps one writer open per date, avoiding a sort by date and its spill.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# IDs dominate table size and are unique within a partition, so Snappy cannot compress them.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

CommitMetadata = Mapping[str, object]
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    writes_by_day: dict[str, list[str]] = field(default_factory=dict)
    last_write: str | None = None
    finished: list[list[str]] = field(default_factory=list)
    notes: dict[str, object] = field(default_factory=dict)

    @property
    def finished_ranges(self) -> list[DayRange]:
        return [DayRange(*map(date.fromisoformat, bounds)) for bounds in self.finished]


class Table:
    """A stored table, partitioned by the date in ``day_column``, or unpartitioned if that is None.

    Writes accept ``notes``: small JSON metadata values committed atomically with the rows.
    Jobs store their progress there, so data and progress stay consistent after a failure.
    """

    def __init__(
        self, spark: SparkSession, path: str, day_column: str | None = DATE_COLUMN
    ):
        self.spark = spark
        self.day_column = day_column
        self._folder = Folder(spark, path)
        self._known = _Manifest()
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._manifest().version > 0

    def note(self, name: str, default: object = None) -> object:
        return self._manifest().notes.get(name, default)

    def days(self, last_write_only: bool = False) -> list[date]:
        """Return the sorted dates of the non-empty partitions."""
        partitions = self._partitions(self._manifest(), last_write_only)
        return sorted({date.fromisoformat(day) for day, _ in partitions})

    def gaps(self, days: DayRange) -> list[DayRange]:
        """Return the subranges of ``days`` not covered by a complete (even empty) ``replace``."""
        return days.without(self._manifest().finished_ranges)

    def finished(self, days: DayRange) -> list[DayRange]:
        """Return the subranges of ``days`` that are marked complete."""
        return days.without(self.gaps(days))

    def unfinished(self, days: DayRange) -> DayRange:
        """Return the remainder of ``days``, starting at the first gap."""
        gaps = self.gaps(days)
        return DayRange(gaps[0].first, days.last) if gaps else NO_DAYS

    def covers(self, days: DayRange) -> bool:
        """Return whether ``days`` is non-empty and has no gaps."""
        return bool(days) and not self.gaps(days)

    def read(
        self, days: Container[date] = ALL_DAYS, last_write_only: bool = False
    ) -> DataFrame:
        """Read the current snapshot of ``days``, pruning other partitions before file listing."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema)
        partition_paths = [
            f"{self.path}/{self._subfolder(day, write_id)}"
            for day, write_id in self._partitions(manifest, last_write_only)
            if day == _UNPARTITIONED or date.fromisoformat(day) in days
        ]
        if not partition_paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        with preferring(self.spark, _DRIVER_LISTING_CONF):
            return reader.parquet(*partition_paths).selectExpr(
                *map(quote, schema.names)
            )

    def live_query(self) -> str:
        """Return SQL that reads the latest snapshot of a date-partitioned table on every run.

        Spark resolves the latest manifest first and opens only the directories it references.
        """
        schema = self.read(()).schema
        # Spark infers the schema from the first file by name, so wider schemas must sort first.
        write_id = f"{_COLUMNS_KEY}{10**9 - len(schema.json())}"
        schema_dir = self._subfolder(NO_DAYS.last.isoformat(), write_id)
        if not self._folder.has(f"{schema_dir}/_SUCCESS"):
            empty_df = empty_dataframe(self.spark, schema).drop(self.day_column)
            empty_df.write.parquet(f"{self.path}/{schema_dir}", mode="append")
        writes_sql = self._live_entry("$.writes_by_day", "MAP<STRING, ARRAY<STRING>>")
        return f"""SELECT {format_column_list(schema.names)} FROM parquet.{quote(f"{self.path}/data")}
            WHERE array_contains(try_element_at({writes_sql}, string({self.day_column})), _write)"""

    def live_note(self, name: str, sql_type: str) -> str:
        """Return a SQL subquery that reads a commit metadata value from the latest manifest."""
        return self._live_entry(f"$.notes.{name}", sql_type)

    def create(self, schema: str) -> None:
        """Create an empty table from a DDL schema if it does not already exist."""
        if not self.exists():
            self._publish(StructType.fromDDL(schema), None, [], lambda day: False, None)

    def replace(
        self,
        df: DataFrame,
        *ranges: DayRange,
        notes: CommitMetadata | None = None,
        arranged: bool = False,
        complete: bool = True,
        file_rows: int | None = None,
    ) -> None:
        """Overwrite the partitions in ``ranges`` with ``df``, clearing those it has no rows for.

        Rows outside ``ranges`` raise an error and leave the table unchanged. Set ``arranged`` to
        skip the shuffle when each task already holds only a few dates. If ``complete`` is false,
        the partitions are readable but count as gaps.
        """

        def in_ranges(day: str) -> bool:
            return any(date.fromisoformat(day) in days for days in ranges)

        write_id, written_days = self._write(
            df, sum(map(len, ranges)) > 1, arranged, file_rows
        )
        if out_of_range_days := [day for day in written_days if not in_ranges(day)]:
            raise ValueError(
                f"rows for {self.path} carry days outside the run: {out_of_range_days}"
            )
        self._publish(
            df.schema, write_id, written_days, in_ranges, notes, ranges, complete
        )

    def replace_delivered(
        self, df: DataFrame, notes: CommitMetadata | None = None, arranged: bool = False
    ) -> list[date]:
        """Overwrite only the partitions in ``df`` (dynamic overwrite) and return their dates."""
        write_id, written_days = self._write(df, arranged=arranged)
        self._publish(
            df.schema, write_id, written_days, set(written_days).__contains__, notes
        )
        return [
            date.fromisoformat(day) for day in written_days if day != _UNPARTITIONED
        ]

    def overwrite(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df.schema, *self._write(df), lambda day: True, notes)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self._publish(df.schema, *self._write(df), lambda day: False, notes)

    def scattered(self, max_pieces: int) -> list[date | None]:
        """Return dates fragmented across more than ``max_pieces`` writes (None = unpartitioned)."""
        writes_by_day = self._manifest().writes_by_day
        days = (
            day
            for day, write_ids in writes_by_day.items()
            if len(write_ids) > max_pieces
        )
        return [date.fromisoformat(day) if day else None for day in days]

    def compact(self, max_pieces: int, merge_fn: MergeFunction | None = None) -> None:
        """Compact fragmented partitions into a single write, applying ``merge_fn`` if given."""
        if days := self.scattered(max_pieces):
            self.rewrite(
                merge_fn(self.read(days)) if merge_fn else self.read(days), days
            )

    def rewrite(
        self, df: DataFrame, days: Sequence[date | None], arranged: bool = False
    ) -> None:
        """Overwrite ``days`` with a transformation of their stored rows. Gaps are unchanged."""
        partitions = {day.isoformat() if day else _UNPARTITIONED for day in days}
        self._publish(
            df.schema,
            *self._write(df, arranged=arranged),
            partitions.__contains__,
            None,
        )

    def unused_paths(self) -> list[str]:
        """Return unreferenced directories and old manifests, including any in-progress write."""
        manifest = self._manifest()
        manifest_paths = (
            f"manifests/{name}" for name in self._folder.names("manifests")
        )
        unused = [
            path for path in manifest_paths if path < _manifest_file(manifest.version)
        ]
        days_in_use = defaultdict(set)
        for day, write_id in self._partitions(manifest):
            days_in_use[self._subfolder(_UNPARTITIONED, write_id)].add(day)
        for write_dir in (f"data/{name}" for name in self._folder.names("data")):
            if write_dir.startswith(self._subfolder(_UNPARTITIONED, _COLUMNS_KEY)):
                continue
            if write_dir not in days_in_use:
                unused.append(write_dir)
                continue
            for name in self._folder.names(write_dir):
                if "=" in name and name.partition("=")[2] not in days_in_use[write_dir]:
                    unused.append(f"{write_dir}/{name}")
        return [f"{self.path}/{path}" for path in sorted(unused)]

    def discard_superseded(self) -> list[str]:
        """Delete superseded data written by this instance and return other writers' unused paths."""
        unused = (path.removeprefix(f"{self.path}/") for path in self.unused_paths())
        data_paths = (path for path in unused if path.startswith("data/"))
        return [
            f"{self.path}/{path}"
            for path in data_paths
            if not self._folder.discard(path)
        ]

    def _live_entry(self, json_path: str, sql_type: str) -> str:
        latest_manifest = "parse_json(max_by(value, _metadata.file_name))"
        manifest_dir = quote(f"{self.path}/manifests")
        return f"""(SELECT variant_get({latest_manifest}, '{json_path}', '{sql_type}') FROM text.{manifest_dir}
            WHERE endswith(_metadata.file_name, '.json'))"""

    def _write(
        self,
        df: DataFrame,
        multi_day: bool = True,
        arranged: bool = False,
        file_rows: int | None = None,
    ) -> tuple[str, list[str]]:
        """Write ``df`` to a new directory and return the write ID and partition dates."""
        write_dir = self._folder.new_subfolder(self._subfolder(_UNPARTITIONED, "w"))
        write_id = write_dir.rpartition("=")[2]
        output_path = f"{self.path}/{write_dir}"
        options = {
            "format": "parquet",
            "partitionBy": self.day_column,
            **self._folder.options,
        }
        options |= _COMPRESSION_OPTIONS
        if file_rows:
            options["maxRecordsPerFile"] = file_rows
        if self.day_column and multi_day:
            # Rebalancing yields a few well-sized files per date and splits large dates across tasks.
            partitioned_df = df if arranged else df.hint("rebalance", self.day_column)
            # With a per-file row limit, writing dates sequentially best preserves row order.
            conf = _SMALL_PARTITION_CONF | (
                {} if file_rows else _CONCURRENT_WRITERS_CONF
            )
            with preferring(df.sparkSession, conf):
                partitioned_df.write.save(output_path, **options)
        else:
            df.write.save(output_path, **options)
        written_days = self._days_in(write_id)
        if "__HIVE_DEFAULT_PARTITION__" in written_days:
            raise ValueError(f"rows for {self.path} have a null {self.day_column}")
        return write_id, written_days

    def _publish(
        self,
        schema: StructType,
        write_id: str | None,
        written_days: list[str],
        is_replaced: Callable[[str], bool],
        notes: CommitMetadata | None,
        covered_ranges: Sequence[DayRange] = (),
        complete: bool = True,
    ) -> None:
        """Commit the next manifest version, retrying if a concurrent writer commits first."""
        while True:
            current = self._manifest()
            retained = {
                day: ids
                for day, ids in current.writes_by_day.items()
                if not is_replaced(day)
            }
            other_ranges = [
                part
                for days in current.finished_ranges
                for part in days.without(covered_ranges)
            ]
            completed_ranges = merge_ranges(
                [*other_ranges, *covered_ranges] if complete else other_ranges
            )
            updated = _Manifest(
                version=current.version + 1,
                schema=(
                    _merge_schemas(schema, current.schema) if retained else schema
                ).jsonValue(),
                writes_by_day=retained
                | {day: [*retained.get(day, []), write_id] for day in written_days},
                last_write=write_id,
                finished=[
                    [days.first.isoformat(), days.last.isoformat()]
                    for days in completed_ranges
                ],
                notes={**current.notes, **(notes or {})},
            )
            if self._folder.publish_text(
                _manifest_file(updated.version), json.dumps(asdict(updated))
            ):
                self._known = updated
                return

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, listing the directory only if the cached one may be stale."""
        manifest, exists = self._known, self._folder.has
        if exists(_manifest_file(manifest.version)) and not exists(
            _manifest_file(manifest.version + 1)
        ):
            return manifest
        names = [
            name for name in self._folder.names("manifests") if name.endswith(".json")
        ]
        if names:
            manifest = _Manifest(
                **json.loads(self._folder.read_text(f"manifests/{names[-1]}"))
            )
            self._known = manifest
        return manifest

    @staticmethod
    def _partitions(
        manifest: _Manifest, last_write_only: bool = False
    ) -> list[tuple[str, str]]:
        return [
            (day, write_id)
            for day, write_ids in manifest.writes_by_day.items()
            for write_id in write_ids
            if write_id == manifest.last_write or not last_write_only
        ]

    def _subfolder(self, day: str, write_id: str) -> str:
        partition = "" if day == _UNPARTITIONED else f"/{self.day_column}={day}"
        return f"data/_write={write_id}{partition}"

    def _days_in(self, write_id: str) -> list[str]:
        if not self.day_column:
            return [_UNPARTITIONED]
        names = self._folder.names(self._subfolder(_UNPARTITIONED, write_id))
        prefix = f"{self.day_column}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


class Warehouse:
    """The root directory for derived tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.is_lasting = bool(folder)
        self._folder = folder

    @property
    def folder(self) -> str:
        self._folder = self._folder or new_scratch_path(self.spark, "warehouse")
        return self._folder

    @property
    def in_use(self) -> bool:
        """Whether the warehouse may contain data: a directory was given or a table was requested."""
        return bool(self._folder)

    def table(self, name: str, day_column: str | None = DATE_COLUMN) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", day_column)


def with_generated_time(df: DataFrame) -> DataFrame:
    """Add a ``generated_time`` column with the processing time in UTC."""
    return df.withColumn(
        GENERATED_TIME, expr("convert_timezone('UTC', localtimestamp())")
    )


def _merge_schemas(schema: StructType, stored_schema: dict) -> StructType:
    """Return the write schema followed by the columns found only in the stored schema."""
    missing_columns = [
        column
        for column in StructType.fromJson(stored_schema)
        if column.name not in schema.names
    ]
    return StructType([*schema, *missing_columns])


def _manifest_file(version: int) -> str:
    return f"manifests/{version:010d}.json"
