"""Test incremental, snapshot, history and bitmask last-seen builds against a day-by-day reference."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from rollcall.days import NO_DAYS, DayRange
from rollcall.operators.activity import rolling_activity
from rollcall.operators.last_seen import (
    LastSeenRule,
    advance_state,
    build_history,
    build_snapshot,
)
from tests.helpers import assert_same_rows, day, make_dataframe

RULE = LastSeenRule("id", "pages >= 5", "seen", "browsed")
DAILY_SCHEMA = "submission_date DATE, id STRING, place STRING, pages BIGINT"
STATE_SCHEMA = f"{DAILY_SCHEMA}, seen BIGINT, browsed BIGINT"


def random_daily(start):
    rng, rows = random.Random(1), []
    for client_id in [None, *map(str, range(40))]:
        offset = rng.randrange(40)
        while offset < 100:
            values = rng.choice([None, "x", "y"]), rng.choice([None, 4, 4, 5])
            rows.append((start + timedelta(offset), client_id, *values))
            offset += rng.choice([1, 1, 2, 7, 27, 28, 29])
    return rows


def reference_last_seen(daily_rows, days):
    """Compute the expected last-seen rows by deriving each day's state from the previous day's."""
    state, rows = {}, []
    for run_date in DayRange(min(row[0] for row in daily_rows), days.last):
        state = {
            client_id: (
                *values,
                days_since_seen + 1,
                None if days_since_browsed in (None, 27) else days_since_browsed + 1,
            )
            for client_id, (
                *values,
                days_since_seen,
                days_since_browsed,
            ) in state.items()
            if days_since_seen < 27
        }
        for submission_date, client_id, place, pages in daily_rows:
            if submission_date == run_date and client_id is not None:
                days_since_browsed = (
                    0 if (pages or 0) >= 5 else state.get(client_id, [None])[-1]
                )
                state[client_id] = place, pages, 0, days_since_browsed
        if run_date in days:
            rows += [
                (run_date, client_id, *values) for client_id, values in state.items()
            ]
    return rows


def test_advance_state_carries_forward_and_upserts_clients(spark):
    daily_df = make_dataframe(
        spark, DAILY_SCHEMA, [(day(1), "b", "test", None), (day(1), "c", "test", None)]
    )
    state_df = make_dataframe(
        spark,
        STATE_SCHEMA,
        [(day(0), client_id, "prev", None, 0, None) for client_id in "ab"],
    )
    expected = [
        (day(1), "a", "prev", None, 1, None),
        (day(1), "b", "test", None, 0, None),
        (day(1), "c", "test", None, 0, None),
    ]
    assert_same_rows(advance_state(RULE, state_df, daily_df, day(1)), expected)


def test_empty_day_only_increments_and_expires_counters(spark):
    state_rows = [
        (day(0), "a", "x", 9, 26, 26),
        (day(0), "b", "x", 9, 27, 27),
        (day(0), "c", "x", 1, 0, 27),
    ]
    next_state_df = advance_state(
        RULE,
        make_dataframe(spark, STATE_SCHEMA, state_rows),
        make_dataframe(spark, DAILY_SCHEMA, []),
        day(1),
    )
    assert_same_rows(
        next_state_df, [(day(1), "a", "x", 9, 27, 27), (day(1), "c", "x", 1, 1, None)]
    )


def test_schema_evolution_supports_dotted_column_name(spark):
    daily_df = make_dataframe(
        spark, f"{DAILY_SCHEMA}, `odd.name` INT", [(day(1), "b", None, 5, 7)]
    )
    state_df = make_dataframe(spark, STATE_SCHEMA, [(day(0), "a", "x", 1, 0, None)])
    expected = [(day(1), "a", "x", 1, None, 1, None), (day(1), "b", None, 5, 7, 0, 0)]
    assert_same_rows(advance_state(RULE, state_df, daily_df, day(1)), expected)


def test_new_nested_field_is_null_for_carried_forward_clients(spark):
    daily_df = make_dataframe(spark, DAILY_SCHEMA, [(day(1), "b", "y", 1)])
    state_df = make_dataframe(spark, STATE_SCHEMA, [(day(0), "a", "x", 1, 0, None)])
    merged_df = advance_state(
        RULE,
        state_df.selectExpr("*", "struct(place) AS origin"),
        daily_df.selectExpr("*", "struct(7 AS added, place) AS origin"),
        day(1),
    )
    assert_same_rows(
        merged_df.select("id", "origin.*"), [("a", None, "x"), ("b", 7, "y")]
    )


@pytest.mark.parametrize(
    "days", [DayRange(day(0), day(130)), DayRange(day(45), day(50))], ids=str
)
def test_history_matches_reference(spark, days):
    rows = random_daily(day(0))
    assert_same_rows(
        build_history(RULE, make_dataframe(spark, DAILY_SCHEMA, rows), days),
        reference_last_seen(rows, days),
    )


def test_history_deduplicates_heavily_duplicated_input(spark):
    rows = random_daily(day(0))
    days = DayRange(day(20), day(110))
    duplicated_df = make_dataframe(
        spark, DAILY_SCHEMA, rows + rows[::3] + rows[-1:] * 6000
    )
    assert_same_rows(
        build_history(RULE, duplicated_df, days, has_copies=True),
        reference_last_seen(rows, days),
    )


@pytest.mark.parametrize("offset", [28, 57, 110])
def test_snapshot_and_advance_state_match_reference(spark, offset):
    rows, run_date = random_daily(day(0)), day(offset)
    daily_df = make_dataframe(spark, DAILY_SCHEMA, rows)
    expected = reference_last_seen(rows, DayRange.single(run_date))
    state_df = make_dataframe(
        spark,
        STATE_SCHEMA,
        reference_last_seen(rows, DayRange(day(offset - 2), day(offset + 1))),
    )
    assert_same_rows(build_snapshot(RULE, daily_df, run_date), expected)
    assert_same_rows(advance_state(RULE, state_df, daily_df, run_date), expected)


def test_date_based_state_matches_counter_based_state(spark):
    rule = replace(RULE, as_dates=True, not_carried=("pages",))
    rows = random_daily(day(0))
    daily_df = make_dataframe(spark, DAILY_SCHEMA, rows)
    expected = [
        (
            run_date,
            day(57 - days_since_seen),
            None if days_since_browsed is None else day(57 - days_since_browsed),
            client_id,
            place,
        )
        for run_date, client_id, place, _, days_since_seen, days_since_browsed in reference_last_seen(
            rows, DayRange.single(day(57))
        )
    ]
    assert_same_rows(
        advance_state(rule, build_snapshot(rule, daily_df, day(56)), daily_df, day(57)),
        expected,
    )


@pytest.mark.parametrize("start", [day(0), date(1969, 11, 1)], ids=str)
def test_rolling_activity_matches_reference_with_duplicates(spark, start):
    rows = random_daily(start)
    days = DayRange(start + timedelta(9), start + timedelta(130))
    daily_df = make_dataframe(spark, DAILY_SCHEMA, rows + rows[::3]).filter(
        "id IS NOT NULL"
    )
    activity_df = rolling_activity(
        daily_df, ["id"], days, ["place", "pages"], RULE.qualifies
    )
    assert_same_rows(
        activity_df.drop("seen_bits", "qualified_bits"), reference_last_seen(rows, days)
    )


def test_empty_date_range_returns_no_rows(spark):
    daily_df = make_dataframe(spark, DAILY_SCHEMA, random_daily(date(1969, 11, 1)))
    assert build_history(RULE, daily_df, NO_DAYS).isEmpty()
    assert rolling_activity(daily_df, ["id"], NO_DAYS).isEmpty()
