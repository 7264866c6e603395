"""Consistency checks within and across a family's stored tables.

Each table is replaced atomically, but a run can fail between two table writes, and rerunning a
past day does not update later days. The audit detects such days using only the stored tables.

Every stored row is validated through a per-day checksum that is aggregated map-side.
Rows are shuffled only to count the errors on days with a checksum mismatch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollcall.days import (
    DATE_COLUMN,
    MONTH_DAYS,
    DayRange,
    collect_distinct_days,
    shift_date,
    sql_date,
)
from rollcall.functions.names import format_column_list, quote
from rollcall.operators.last_seen import (
    MAX_AGE_DAYS,
    QUALIFIED_AGE,
    SEEN_AGE,
    with_ages,
)
from rollcall.operators.series import fill_missing_days
from rollcall.plans.family import Family, read_stored_rows
from rollcall.session import materialize

# Matches the days that failed at least one audit check.
AUDIT_FAILURE_PREDICATE = "repeated + out_of_range + unexplained + miscounted > 0"


def audit_tables(family: Family, days: DayRange) -> DataFrame:
    """Return one row per day with ``last_seen_rows`` and four error counts (0 when consistent).

    ``repeated``      ids with duplicate rows in the daily or the last-seen partition;
    ``out_of_range``  ids whose last-seen or last-qualified day is outside the valid range;
    ``unexplained``   ids whose ages or attributes are inconsistent with the previous day's
                      state and the daily rows;
    ``miscounted``    rows found in only one of the active-users table and its recomputation.

    If the day before ``days`` is not stored, ids carried over into the first day are assumed valid.
    """
    previous_day_missing = not family.last_seen.covers(
        DayRange.single(days.first).with_lookback(1)
    )
    assume_valid = f"{previous_day_missing} AND {DATE_COLUMN} = {sql_date(days.first)}"
    expected_exprs = {
        SEEN_AGE: f"if(daily_rows > 0, 0, if({assume_valid}, nullif({SEEN_AGE}, 0), carried_age))",
        QUALIFIED_AGE: f"if(qualified, 0, if({assume_valid}, nullif({QUALIFIED_AGE}, 0), carried_wait))",
        "attributes": f"coalesce(daily_attributes, if({assume_valid}, attributes, carried_attributes))",
    }
    matches_expected = " AND ".join(
        f"{column} <=> {expr}" for column, expr in expected_exprs.items()
    )
    out_of_range = (
        f"{SEEN_AGE} NOT BETWEEN 0 AND {MAX_AGE_DAYS}"
        f" OR {QUALIFIED_AGE} NOT BETWEEN {SEEN_AGE} AND {MAX_AGE_DAYS}"
    )
    state, daily = _read_hashed_rows(family, days)
    reconciliation = materialize(_reconcile_days(state, daily, days.with_lookback(1)))
    # A day is consistent with the previous day if both match the state derived from the daily rows.
    mismatched_days = collect_distinct_days(reconciliation.filter("is_off"))
    days_to_check = [
        day
        for day in {*mismatched_days, *(shift_date(day, 1) for day in mismatched_days)}
        if day in days
    ]
    error_counts = (
        _evidence(state, daily, days_to_check)
        .groupBy(DATE_COLUMN)
        .agg(
            F.expr("count_if(state_rows > 1 OR daily_rows > 1) AS repeated"),
            F.expr(f"count_if({out_of_range}) AS out_of_range"),
            F.expr(f"count_if(NOT ({matches_expected})) AS unexplained"),
        )
    )
    report = (
        reconciliation.filter(days.holds())
        .select(DATE_COLUMN, "last_seen_rows")
        .join(error_counts, DATE_COLUMN, "full")
        .join(
            _count_aggregate_mismatches(family, days & family.reported),
            DATE_COLUMN,
            "full",
        )
    )
    return fill_missing_days(report, days).selectExpr(f"'{family.name}' AS family", "*")


def _read_hashed_rows(family: Family, days: DayRange) -> tuple[DataFrame, DataFrame]:
    """Read the last-seen and daily rows needed to audit ``days``, with attributes as one hash."""
    rule = family.rule
    state = with_ages(rule, family.last_seen.read(days.with_lookback(1)))
    daily = read_stored_rows(family.daily, days.with_lookback(MONTH_DAYS))
    # A plain hash skips nulls and would miss a value that moved to a neighbouring column.
    attribute_columns = sorted(set(rule.attributes(daily)) & set(state.columns))
    attribute_hash = (
        f"xxhash64(to_json(struct({format_column_list(attribute_columns)})))"
    )
    common_exprs = (
        f"{rule.id_column} AS id",
        DATE_COLUMN,
        f"{attribute_hash} AS attributes",
    )
    return (
        state.selectExpr(*common_exprs, SEEN_AGE, QUALIFIED_AGE),
        daily.selectExpr(*common_exprs, f"{rule.qualifies} AS qualified"),
    )


def _reconcile_days(state: DataFrame, daily: DataFrame, days: DayRange) -> DataFrame:
    """Compare each day's stored state with the state derived from the daily rows.

    Returns ``last_seen_rows`` and the mismatch flag ``is_off`` per day. Duplicate daily rows also
    set the flag. Id hash collisions can only cause false positives.
    """
    content_hash = "xxhash64(id, attributes) AS content"
    id_window = f"OVER (PARTITION BY id ORDER BY {DATE_COLUMN})"
    intervals = daily.selectExpr(
        content_hash, "xxhash64(id) AS id", DATE_COLUMN, "qualified"
    ).selectExpr(
        "content",
        f"{DATE_COLUMN} AS seen_on",
        f"max(if(qualified, {DATE_COLUMN}, NULL)) {id_window} AS qualified_on",
        f"datediff(lead({DATE_COLUMN}) {id_window}, {DATE_COLUMN}) AS gap",
    )
    seen_ages = f"sequence(0, greatest(least(gap - 1, {MAX_AGE_DAYS}), 0))"
    qualified_age = f"datediff(seen_on, qualified_on) + {SEEN_AGE}"
    expected = intervals.selectExpr(
        "*", f"explode({seen_ages}) AS {SEEN_AGE}"
    ).selectExpr(
        "content",
        f"date_add(seen_on, {SEEN_AGE}) AS {DATE_COLUMN}",
        SEEN_AGE,
        f"if({qualified_age} <= {MAX_AGE_DAYS}, {qualified_age}, NULL) AS {QUALIFIED_AGE}",
        "gap <=> 0 AS repeats",
    )
    stored = state.selectExpr(
        content_hash, DATE_COLUMN, SEEN_AGE, QUALIFIED_AGE, "false AS repeats"
    )
    checksum_mismatch = _checksum_mismatch_sql(["content", SEEN_AGE, QUALIFIED_AGE])
    return (
        _signed_union(stored, expected.filter(days.holds()))
        .groupBy(DATE_COLUMN)
        .agg(
            F.expr("count_if(_side = 1) AS last_seen_rows"),
            F.expr(f"any(repeats) OR {checksum_mismatch} AS is_off"),
        )
    )


def _evidence(state: DataFrame, daily: DataFrame, days: list[date]) -> DataFrame:
    """Combine the daily rows, stored state and previous day's state into one row per id and day."""
    is_target_day = col(DATE_COLUMN).isin(days)
    is_previous_day = col(DATE_COLUMN).isin([shift_date(day, -1) for day in days])
    carried_state = state.filter(
        is_previous_day & (col(SEEN_AGE) < MAX_AGE_DAYS)
    ).selectExpr(
        "id",
        f"date_add({DATE_COLUMN}, 1) AS {DATE_COLUMN}",
        f"{SEEN_AGE} + 1 AS carried_age",
        f"if({QUALIFIED_AGE} < {MAX_AGE_DAYS}, {QUALIFIED_AGE} + 1, NULL) AS carried_wait",
        "attributes AS carried_attributes",
    )
    stored_state = state.filter(is_target_day).selectExpr("*", "1 AS in_state")
    daily_rows = daily.filter(is_target_day).selectExpr(
        "id",
        DATE_COLUMN,
        "1 AS in_daily",
        "qualified",
        "attributes AS daily_attributes",
    )
    combined = stored_state.unionByName(carried_state, True).unionByName(
        daily_rows, True
    )
    value_columns = combined.drop("id", DATE_COLUMN, "in_state", "in_daily").columns
    return combined.groupBy("id", DATE_COLUMN).agg(
        F.expr("count(in_state) AS state_rows"),
        F.expr("count(in_daily) AS daily_rows"),
        *(F.min(name).alias(name) for name in value_columns),
    )


def _count_aggregate_mismatches(family: Family, days: DayRange) -> DataFrame:
    recomputed = family.active_user_rows(days)
    signed_rows = _signed_union(read_stored_rows(family.active_users, days), recomputed)
    reconciliation = signed_rows.groupBy(DATE_COLUMN).agg(
        F.expr(f"{_checksum_mismatch_sql(recomputed.columns)} AS is_off")
    )
    return (
        signed_rows.filter(
            col(DATE_COLUMN).isin(
                collect_distinct_days(reconciliation.filter("is_off"))
            )
        )
        .groupBy(*recomputed.columns)
        .agg(F.expr("abs(sum(_side)) AS _unmatched"))
        .groupBy(DATE_COLUMN)
        .agg(F.expr("sum(_unmatched) AS miscounted"))
    )


def _signed_union(stored: DataFrame, derived: DataFrame) -> DataFrame:
    return stored.selectExpr("*", "1 AS _side").unionByName(
        derived.selectExpr("*", "-1 AS _side")
    )


def _checksum_mismatch_sql(columns: list[str]) -> str:
    """Build a SQL aggregate that is true if the two ``_signed_union`` inputs' checksums differ."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quote, columns))
    return f"sum(_side * CAST(xxhash64({hash_args}) AS DECIMAL(20))) != 0"
