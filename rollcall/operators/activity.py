"""Compute exact rolling activity over a date range, and derive active-user counts from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN, MONTH_DAYS, WINDOWS, DayRange, sql_date
from rollcall.functions.names import format_column_list
from rollcall.operators.last_seen import QUALIFIED_AGE, SEEN_AGE

# Days are packed in blocks of 32, so that a block and the previous one fit in a single BIGINT.
BLOCK_DAYS = 32


def rolling_activity(
    activity: DataFrame,
    id_cols: Sequence[str],
    days: DayRange,
    dimensions: Sequence[str] = (),
    qualifies: str = "false",
    derived: Mapping[str, Column] | None = None,
    window: int = MONTH_DAYS,
    once_a_day: bool = False,
) -> DataFrame:
    """For each date in ``days``, return one row per id active in the trailing ``window`` days.

    Bit k of ``seen_bits`` is set if the id was seen k days earlier, and ``days_since_seen`` is
    the lowest such k. ``qualified_bits`` and ``days_since_qualified`` are the equivalents for rows
    that match the SQL predicate ``qualifies``. The ``dimensions`` come from the latest activity
    row, and ``derived`` columns are computed from ids and dimensions once per block rather than
    once per day. An id may have any number of rows per day, provided their dimensions match.
    Set ``once_a_day`` if there is at most one row per id and day, which saves a shuffle.

    Rows are aggregated to one bitmask per id and block before the shuffle, so duplicates and hot
    ids add no shuffle cost, and no id's history is ever sorted. Daily rows are exploded after the
    last shuffle, where they feed directly into the caller's partial aggregation.
    """
    if not 1 <= window <= BLOCK_DAYS + 1:
        raise ValueError(
            f"the window must be 1 to {BLOCK_DAYS + 1} days long, not {window}"
        )
    derived = derived or {}
    first_day, last_day = (
        f"unix_date({sql_date(day)})" for day in (days.first, days.last)
    )
    recent = activity.filter(days.with_lookback(window - 1).holds())
    block_end = f"_block + {BLOCK_DAYS - 1}"
    masks = _build_activity_bitmasks(recent, id_cols, dimensions, qualifies, once_a_day)
    exploded = (
        masks.filter(f"_block <= {last_day} AND {block_end} >= {first_day}")
        .withColumns({**derived, "_end": expr(f"date_from_unix_date({block_end})")})
        .selectExpr(
            "*",
            f"explode(sequence(greatest({block_end} - {last_day}, 0),"
            f" least({block_end} - {first_day}, {BLOCK_DAYS - 1}))) AS _days_back",
        )
    )

    def extract_window_bits(mask: str) -> str:
        return f"(shiftrightunsigned({mask}, _days_back) & {2**window - 1}L)"

    def count_trailing_zeros(bits: str) -> str:
        # Subtracting 1 flips the lowest set bit and all the zeros below it.
        return f"if({bits} = 0, NULL, bigint(bit_count(~{bits} & ({bits} - 1))))"

    seen_bits = extract_window_bits("_seen")
    qualified_bits = extract_window_bits("_qualified")
    has_latest_activity = f"({extract_window_bits('_own')} & ~({seen_bits} - 1)) != 0"
    return exploded.filter(has_latest_activity).selectExpr(
        f"date_sub(_end, _days_back) AS {DATE_COLUMN}",
        *id_cols,
        *dimensions,
        *derived,
        f"{seen_bits} AS seen_bits",
        f"{qualified_bits} AS qualified_bits",
        f"{count_trailing_zeros(seen_bits)} AS {SEEN_AGE}",
        f"{count_trailing_zeros(qualified_bits)} AS {QUALIFIED_AGE}",
    )


def _build_activity_bitmasks(
    activity: DataFrame,
    id_cols: Sequence[str],
    dimensions: Sequence[str],
    qualifies: str,
    once_a_day: bool,
) -> DataFrame:
    """Build bitmasks per id, block and dimension values, covering that block and the previous one.

    ``_block`` is the epoch day on which the block starts, and bit 0 is its last day. ``_own`` marks
    the days with this row's dimensions; ``_seen`` and ``_qualified`` cover all of the id's rows.
    """
    keys = [*id_cols, *dimensions]

    def merge_masks(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "_block").agg(
            expr("bit_or(_own) AS _own"), expr("bit_or(_qualified) AS _qualified")
        )

    day_offset = f"pmod(unix_date({DATE_COLUMN}), {BLOCK_DAYS})"
    day_bit = f"shiftleft(1L, {BLOCK_DAYS - 1} - {day_offset})"
    bits = activity.selectExpr(
        *keys,
        f"unix_date({DATE_COLUMN}) - {day_offset} AS _block",
        f"{day_bit} AS _own",
        f"if({qualifies}, {day_bit}, 0) AS _qualified",
    )
    # To avoid skew, repartition by id only once its row count is bounded by the number of days.
    blocks = (
        merge_masks(bits.repartition(*id_cols))
        if once_a_day
        else merge_masks(bits).repartition(*id_cols)
    )
    with_previous = merge_masks(
        blocks.selectExpr(
            *keys,
            f"""stack(2,
                _block, _own, _qualified,
                _block + {BLOCK_DAYS}, _own << {BLOCK_DAYS}, _qualified << {BLOCK_DAYS}
            ) AS (_block, _own, _qualified)""",
        )
    )
    if not dimensions:
        return with_previous.selectExpr("*", "_own AS _seen")
    id_block_window = f"OVER (PARTITION BY {format_column_list(id_cols)}, _block)"
    return with_previous.selectExpr(
        *keys,
        "_block",
        "_own",
        f"bit_or(_own) {id_block_window} AS _seen",
        f"bit_or(_qualified) {id_block_window} AS _qualified",
    )


def user_counts(age_col: str = SEEN_AGE, prefix: str = "") -> list[Column]:
    """Return MAU, WAU and DAU aggregates from days since last seen. Expects one row per user."""
    return [
        expr(f"count_if({age_col} < {days}) AS {prefix}{name}")
        for name, days in WINDOWS.items()
    ]


def user_totals(prefix: str = "") -> list[Column]:
    """Return sums of MAU, WAU and DAU. Only valid within a day, where each user is in one row."""
    return [expr(f"sum({prefix}{name}) AS {prefix}{name}") for name in WINDOWS]


def user_totals_sql(prefix: str = "", template: str = "{}") -> str:
    """Return SQL that sums MAU, WAU and DAU after wrapping each column in ``template``."""
    return ", ".join(
        f"sum({template.format(name)}) AS {prefix}{name}" for name in WINDOWS
    )
