import itertools
from datetime import date

import pytest

from rollcall.days import (
    ALL_DAYS,
    NO_DAYS,
    DayRange,
    get_affected_ranges,
    merge_ranges,
    shift_date,
)
from tests.helpers import day, make_dataframe, collect_sorted


def span(start_offset, end_offset):
    return DayRange(day(start_offset), day(end_offset))


def test_without_matches_set_difference():
    ranges = [DayRange(day(a), day(b)) for a in range(6) for b in range(a - 1, 6)]
    for base_range, excluded_a, excluded_b in itertools.product(ranges, repeat=3):
        remaining = base_range.without([excluded_a, excluded_b])
        assert [d for subrange in remaining for d in subrange] == sorted(
            {*base_range} - {*excluded_a, *excluded_b}
        )
        assert remaining == merge_ranges(remaining)
    assert ALL_DAYS.without([ALL_DAYS]) == []


def test_range_bounds_are_inclusive():
    assert list(span(0, 2)) == [day(0), day(1), day(2)]
    assert day(2) in span(0, 2) and day(3) not in span(0, 2)


def test_intersection_returns_overlap_or_empty_range():
    assert span(0, 5) & span(4, 9) == span(4, 5)
    assert not span(0, 3) & span(4, 9)


def test_lookback_adds_27_days_and_preserves_empty_range():
    assert span(30, 40).with_lookback() == span(3, 40)
    assert not NO_DAYS.with_lookback()
    assert ALL_DAYS.with_lookback() == ALL_DAYS


def test_shift_date_clamps_to_min_and_max_date():
    assert (shift_date(date.min, -5), shift_date(date.max, 5)) == (date.min, date.max)


def test_chunks_align_to_range_start():
    assert span(0, 6).chunks(3) == [span(0, 2), span(3, 5), span(6, 6)]
    with pytest.raises(ValueError):
        span(0, 6).chunks(0)


def test_merges_overlapping_and_adjacent_ranges():
    ranges = [span(7, 8), span(0, 4), NO_DAYS, span(1, 2), span(5, 5)]
    assert merge_ranges(ranges) == [span(0, 5), span(7, 8)]


def test_affected_ranges_cover_each_day_and_next_27():
    assert get_affected_ranges([day(0), day(1), day(40)], until=day(50)) == [
        span(0, 28),
        span(40, 50),
    ]


def test_spanning_and_calendar(spark):
    df = make_dataframe(spark, "d DATE", [(day(3),), (None,), (day(1),)])
    assert collect_sorted(DayRange.spanning(df, "d").calendar(spark)) == [
        (d,) for d in span(1, 3)
    ]
    assert not DayRange.spanning(df.limit(0), "d")
