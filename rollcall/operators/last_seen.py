"""The rolling last-seen table: for each day, one row per id seen in the trailing 28-day window.

Each row holds the attributes and date of the id's latest daily row, and when the id last met a
qualifying condition. Three operators produce the same rows at different costs:

``advance_state``   one day, from yesterday's partition and today's rows (incremental daily run);
``build_snapshot``  one day, from 28 days of daily rows (initial load, needs no stored state);
``build_history``   a date range in one pass (backfill, needs no loop over days).

Daily rows hold a date, an id and any attributes, with one row per id and day apart from exact
duplicates. Rows with a null id are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from rollcall.days import DATE_COLUMN, MONTH_DAYS, DayRange, shift_date, sql_date
from rollcall.functions.names import format_column_list
from rollcall.operators.copies import deduplicate_hot_keys

SEEN_AGE = "days_since_seen"
QUALIFIED_AGE = "days_since_qualified"
MAX_AGE_DAYS = MONTH_DAYS - 1

# Number of days that one task writes together. The task keeps one file open per day.
_CHUNK_DAYS = 14
# High enough that chunks rarely share a partition. AQE then splits or coalesces by actual size.
_CHUNK_PARTITIONS = 1024


@dataclass(frozen=True)
class LastSeenRule:
    """Configuration of what a last-seen table tracks and of its output columns.

    ``qualifies`` is a SQL predicate on a daily row. The last day seen and the last qualifying day
    are stored in ``seen_column`` and ``qualified_column``, as dates or as ages in days. All other
    daily columns are carried forward, except those in ``not_carried``.
    """

    id_column: str
    qualifies: str
    seen_column: str
    qualified_column: str
    as_dates: bool = False
    not_carried: tuple[str, ...] = ()

    def attributes(self, daily_df: DataFrame) -> list[str]:
        excluded_columns = {DATE_COLUMN, self.id_column, *self.not_carried}
        return [name for name in daily_df.columns if name not in excluded_columns]


def advance_state(
    rule: LastSeenRule, state_df: DataFrame, daily_df: DataFrame, day: date
) -> DataFrame:
    """Build the last-seen rows for ``day`` by merging its daily rows with the previous day's state.

    ``daily_df`` must be deduplicated. Columns and nested fields that are new in it are null for
    ids that are only carried forward.
    """
    current_df = _select_observations(rule, daily_df, DayRange.single(day))
    age_schema = StructType.fromDDL(f"{SEEN_AGE} BIGINT, {QUALIFIED_AGE} BIGINT")
    carried_field = StructField("_carried", current_df.schema["_attributes"].dataType)
    previous_df = (
        with_ages(rule, state_df)
        .filter(
            f"{DATE_COLUMN} = {sql_date(shift_date(day, -1))} AND {SEEN_AGE} < {MAX_AGE_DAYS}"
        )
        .selectExpr("*", "struct(*) AS _carried")
        .to(
            StructType(
                [current_df.schema[rule.id_column], carried_field, *age_schema]
            ).toNullable()
        )
    )
    # A null or expired qualifying day gets an age of 28, which becomes null in the output.
    merged_df = current_df.join(previous_df, rule.id_column, "full").selectExpr(
        f"{sql_date(day)} AS {DATE_COLUMN}",
        rule.id_column,
        "coalesce(_attributes, _carried) AS _attributes",
        f"if(_seen_on IS NULL, {SEEN_AGE} + 1, 0) AS {SEEN_AGE}",
        f"if(_qualified_on IS NULL, least({QUALIFIED_AGE}, {MAX_AGE_DAYS}) + 1, 0)"
        f" AS {QUALIFIED_AGE}",
    )
    return _select_output_columns(rule, merged_df)


def build_snapshot(rule: LastSeenRule, daily_df: DataFrame, day: date) -> DataFrame:
    """Build the last-seen rows for ``day`` with one aggregation over its trailing 28-day window."""
    latest_df = (
        _select_observations(rule, daily_df, DayRange.single(day).with_lookback())
        .groupBy(rule.id_column)
        .agg(
            expr("max_by(_attributes, _seen_on) AS _attributes"),
            expr("max(_seen_on) AS _seen_on"),
            expr("max(_qualified_on) AS _qualified_on"),
        )
    )
    return _select_output_columns(
        rule, _add_age_columns(latest_df.withColumn(DATE_COLUMN, lit(day)))
    )


def build_history(
    rule: LastSeenRule, daily_df: DataFrame, days: DayRange, has_copies: bool = False
) -> DataFrame:
    """Build the last-seen rows for all ``days`` at once, partitioned so each task writes few days.

    Each daily row is forward-filled until the id's next row, for at most 28 days. Rows are
    exploded into days after the last shuffle. That shuffle moves each row once per 14-day chunk,
    next to the id's other rows, so shared values compress well. All rows of an id go to one task,
    so set ``has_copies`` if ``daily_df`` contains duplicates.
    """
    observations_df = _select_observations(rule, daily_df, days.with_lookback())
    if has_copies:
        observations_df = deduplicate_hot_keys(
            observations_df, [rule.id_column, "_seen_on"]
        )
    ordered_window = f"OVER (PARTITION BY {rule.id_column} ORDER BY _seen_on)"
    end_date_bounds = f"lead(_seen_on) {ordered_window} - 1, _seen_on + {MAX_AGE_DAYS}, {sql_date(days.last)}"
    # _seen, _stretch and _day are day offsets from the start of the range. _wait and _lasts are
    # relative to the day seen, so they have the same values in most rows.
    intervals_df = observations_df.selectExpr(
        rule.id_column,
        "_attributes",
        f"datediff(_seen_on, max(_qualified_on) {ordered_window}) AS _wait",
        f"datediff(least({end_date_bounds}), _seen_on) AS _lasts",
        f"datediff(_seen_on, {sql_date(days.first)}) AS _seen",
    )
    start_offset = "greatest(_seen, 0)"
    end_offset = "_seen + _lasts"
    chunk_offsets = f"sequence({start_offset} - {start_offset} % {_CHUNK_DAYS}, {end_offset}, {_CHUNK_DAYS})"
    day_offsets = f"sequence(greatest(_seen, _stretch), least({end_offset}, _stretch + {_CHUNK_DAYS - 1}))"
    filled_df = (
        intervals_df.filter(f"{start_offset} <= {end_offset}")
        .selectExpr(f"explode({chunk_offsets}) AS _stretch", "*")
        .hint("rebalance", _CHUNK_PARTITIONS, "_stretch")
        .selectExpr("*", f"explode({day_offsets}) AS _day")
        .selectExpr(
            "*",
            f"date_add({sql_date(days.first)}, _day) AS {DATE_COLUMN}",
            f"_day - _seen AS {SEEN_AGE}",
            f"_day - _seen + _wait AS {QUALIFIED_AGE}",
        )
    )
    return _select_output_columns(rule, filled_df)


def with_ages(rule: LastSeenRule, state_df: DataFrame) -> DataFrame:
    """Add ``days_since_seen`` and ``days_since_qualified``, from either stored dates or ages."""
    source_columns = {SEEN_AGE: rule.seen_column, QUALIFIED_AGE: rule.qualified_column}
    return state_df.withColumns(
        {
            age_column: expr(
                f"datediff({DATE_COLUMN}, {column})" if rule.as_dates else column
            )
            for age_column, column in source_columns.items()
        }
    )


def _select_observations(
    rule: LastSeenRule, daily_df: DataFrame, days: DayRange
) -> DataFrame:
    return daily_df.filter(
        f"{days.holds()} AND {rule.id_column} IS NOT NULL"
    ).selectExpr(
        rule.id_column,
        f"struct({format_column_list(rule.attributes(daily_df))}) AS _attributes",
        f"{DATE_COLUMN} AS _seen_on",
        f"if({rule.qualifies}, {DATE_COLUMN}, NULL) AS _qualified_on",
    )


def _add_age_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"datediff({DATE_COLUMN}, _seen_on) AS {SEEN_AGE}",
        f"datediff({DATE_COLUMN}, _qualified_on) AS {QUALIFIED_AGE}",
    )


def _select_output_columns(rule: LastSeenRule, df: DataFrame) -> DataFrame:
    """Project to the table's output schema. A qualifying day outside the window becomes null."""
    age_exprs = {
        rule.seen_column: SEEN_AGE,
        rule.qualified_column: f"if({QUALIFIED_AGE} <= {MAX_AGE_DAYS}, {QUALIFIED_AGE}, NULL)",
    }
    id_and_attributes = [rule.id_column, "_attributes.*"]
    if rule.as_dates:
        date_columns = [
            f"date_sub({DATE_COLUMN}, int({age})) AS {name}"
            for name, age in age_exprs.items()
        ]
        return df.selectExpr(DATE_COLUMN, *date_columns, *id_and_attributes)
    age_columns = [f"bigint({age}) AS {name}" for name, age in age_exprs.items()]
    return df.selectExpr(DATE_COLUMN, *id_and_attributes, *age_columns)
