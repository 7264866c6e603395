"""Date and date range utilities. All tables are partitioned, scheduled and overwritten by day."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

DATE_COLUMN = "submission_date"

# Trailing window lengths in days. A user is active on date D if seen in the window ending on D.
WINDOWS = {"mau": 28, "wau": 7, "dau": 1}
MONTH_DAYS = WINDOWS["mau"]


def shift_date(day: date, days: int) -> date:
    """Add days to a date, clamping the result to ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def sql_date(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


@dataclass(frozen=True, order=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``; empty if ``last < first``."""

    first: date
    last: date

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def spanning(cls, df: DataFrame, column: str = DATE_COLUMN) -> DayRange:
        """Return the range from the min to the max date in ``df``. Scans only ``column``."""
        [(first, last)] = df.selectExpr(f"min({column})", f"max({column})").collect()
        return NO_DAYS if first is None else cls(first, last)

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (shift_date(self.first, offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __and__(self, other: DayRange) -> DayRange:
        return DayRange(max(self.first, other.first), min(self.last, other.last))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def with_lookback(self, days: int = MONTH_DAYS - 1) -> DayRange:
        """Return this range extended backwards by a lookback window of ``days`` days."""
        return DayRange(shift_date(self.first, -days), self.last) if self else self

    def without(self, others: Iterable[DayRange]) -> list[DayRange]:
        """Return the subranges that remain after subtracting ``others`` from this range."""
        gaps, remaining = [], self
        for excluded in merge_ranges(other & self for other in others):
            if excluded.first > remaining.first:
                gaps.append(DayRange(remaining.first, shift_date(excluded.first, -1)))
            remaining = (
                DayRange(shift_date(excluded.last, 1), self.last)
                if excluded.last < self.last
                else NO_DAYS
            )
        return [*gaps, remaining] if remaining else gaps

    def chunks(self, chunk_days: int) -> list[DayRange]:
        """Split the range into consecutive chunks of ``chunk_days``; the last may be shorter."""
        if chunk_days < 1:
            raise ValueError(f"a chunk must be at least one day long, not {chunk_days}")
        starts = (
            shift_date(self.first, offset) for offset in range(0, len(self), chunk_days)
        )
        return [
            DayRange(start, shift_date(start, chunk_days - 1)) & self
            for start in starts
        ]

    def holds(self, column: str = DATE_COLUMN) -> str:
        """Return a SQL predicate for the range that allows partition and row group pruning."""
        return f"({column} >= {sql_date(self.first)} AND {column} <= {sql_date(self.last)})"

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per day in the range."""
        offsets_df = spark.range(len(self), numPartitions=1)
        return offsets_df.selectExpr(
            f"date_add({sql_date(self.first)}, int(id)) AS {DATE_COLUMN}"
        )


ALL_DAYS = DayRange(date.min, date.max)
NO_DAYS = DayRange(date(1970, 1, 2), date(1970, 1, 1))

# Accepted types for a job's ``days`` argument. None selects all dates in the source.
Days = DayRange | date | None


def to_day_range(days: Days) -> DayRange:
    """Convert ``days`` to a ``DayRange``; None becomes ``ALL_DAYS``."""
    if days is None:
        return ALL_DAYS
    return DayRange.single(days) if isinstance(days, date) else days


def merge_ranges(ranges: Iterable[DayRange]) -> list[DayRange]:
    """Merge overlapping and adjacent ranges into a sorted list, dropping empty ones."""
    merged: list[DayRange] = []
    for day_range in sorted(filter(None, ranges)):
        if merged and day_range.first <= shift_date(merged[-1].last, 1):
            merged[-1] = DayRange(
                merged[-1].first, max(merged[-1].last, day_range.last)
            )
        else:
            merged.append(day_range)
    return merged


def get_affected_ranges(days: Iterable[date], until: date) -> list[DayRange]:
    """Return the ranges of dates up to ``until`` whose 28-day window contains any of ``days``."""
    return merge_ranges(
        DayRange(day, min(shift_date(day, MONTH_DAYS - 1), until)) for day in days
    )


def collect_distinct_days(df: DataFrame, column: str = DATE_COLUMN) -> list[date]:
    """Collect the sorted distinct dates. Result size is bounded by the date span, not row count."""
    return sorted(day for (day,) in df.selectExpr(column).distinct().collect())
