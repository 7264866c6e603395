"""Tests comparing operators with brute-force implementations on skewed inputs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from rollcall.days import DATE_COLUMN, DayRange, sql_date
from rollcall.operators.activity import rolling_activity
from rollcall.operators.asof import asof_join
from rollcall.operators.components import connected_components
from rollcall.operators.copies import deduplicate_hot_keys, deduplicate
from rollcall.operators.funnel import compute_funnel_progress
from rollcall.operators.modes import build_mode_vote, gathered_modes, tallied_modes
from rollcall.operators.ranking import exact_percentiles
from rollcall.operators.runs import merge_sessions
from rollcall.operators.skew import hot_key_predicate
from rollcall.plans.mobile import Mobile, client_days
from tests.helpers import (
    assert_same_rows,
    day,
    reference_rows,
    make_dataframe,
    collect_sorted,
)


@pytest.fixture
def rng():
    return random.Random(2)


def skewed_key(rng, num_keys=40):
    return "hot" if rng.random() < 0.4 else str(rng.randrange(num_keys))


def minute(offset):
    return datetime(2019, 3, 9, 23) + timedelta(minutes=offset)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.mark.parametrize("modes", [gathered_modes, tallied_modes])
def test_modes_break_ties_by_first_occurrence(spark, rng, modes):
    rows = [
        (
            skewed_key(rng, 90),
            order,
            rng.choice([None, "", "x"]),
            rng.choice([None, True, False]),
        )
        for order in rng.sample(range(500), 500)
    ]

    def compute_mode(values):
        return max((v for v in values if v is not None), key=values.count, default=None)

    expected = []
    for key, group_rows in group_by_key(rows).items():
        orders, texts, flags = zip(*sorted(group_rows))
        expected.append((key, sum(orders), compute_mode(texts), compute_mode(flags)))
    df = make_dataframe(spark, "key STRING, n BIGINT, text STRING, flag BOOLEAN", rows)
    votes_df = df.select("key", "n", build_mode_vote(["text", "flag"], order=df.n))
    assert_same_rows(modes(votes_df, ["key"], {"n": "sum"}), expected)


def test_hot_key_predicate_selects_hot_keys_unless_none_or_too_many(spark):
    df = make_dataframe(
        spark, "key STRING", [("a",)] * 4 + [(None,)] * 4 + [("b",)] * 3
    )
    hot_keys_df = df.filter(hot_key_predicate(df, ["key"], crowd_rows=3)).distinct()
    assert_same_rows(hot_keys_df, [("a",), (None,)])
    assert hot_key_predicate(df, ["key"], crowd_rows=4) is None
    assert (
        df.filter(hot_key_predicate(df, ["key"], crowd_rows=3, max_keys=1)).count()
        == 11
    )


def test_sampling_distinguishes_hot_keys_from_normal_keys(spark):
    df = spark.range(200_020).selectExpr(
        "if(id < 100020, id % 20, id % 100 + 20) AS key"
    )
    hot_keys_df = df.filter(hot_key_predicate(df, ["key"], crowd_rows=5000)).distinct()
    assert_same_rows(hot_keys_df, zip(range(20)))


@pytest.mark.parametrize("crowd_rows", [0, 2])
def test_client_days_hot_key_path_matches_reference(spark, odd_dir, crowd_rows):
    daily_df = client_days(Mobile(spark, odd_dir).pings(), crowd_rows=crowd_rows).drop(
        "pings"
    )
    assert_same_rows(daily_df, reference_rows(odd_dir, "mobile_clients_daily"))


@pytest.mark.parametrize("crowd_rows", [0, 100])
def test_hot_and_normal_keys_break_ties_identically_at_extreme_timestamps(
    spark, odd_dir, crowd_rows
):
    stack_values = "1L, TIMESTAMP_NTZ '200000-01-01', 'later', 2L, TIMESTAMP_NTZ '100000-01-01', 'first'"
    stack_columns = ("ingest_id", "ping_timestamp", "os")
    template_df = (
        Mobile(spark, odd_dir)
        .pings()
        .orderBy("ingest_id")
        .limit(1)
        .drop(*stack_columns)
    )
    pings_df = template_df.selectExpr(
        "*", f"stack(2, {stack_values}) AS ({', '.join(stack_columns)})"
    )
    daily_df = client_days(
        pings_df.withColumn("document_id", pings_df.os), ["os"], crowd_rows
    )
    assert_same_rows(daily_df.select("os"), [("first",)])


def test_skewed_dimensions_are_balanced_across_tasks(spark):
    session = spark.newSession()
    dimensions = list("abcdef")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    dimension_exprs = (f"if(id % 2 = 0, NULL, id) AS {name}" for name in dimensions)
    activity_df = session.range(4000).selectExpr(
        "id", f"{sql_date(day(0))} AS {DATE_COLUMN}", *dimension_exprs
    )
    users_df = rolling_activity(
        activity_df, ["id"], DayRange(day(0), day(9)), dimensions
    )
    grouped = users_df.selectExpr("*", "spark_partition_id() AS task").groupBy(
        DATE_COLUMN, "task", *dimensions
    )
    rows_per_task = [
        total for _, total in grouped.count().groupBy("task").sum("count").collect()
    ]
    assert len(rows_per_task) > 4 and max(rows_per_task) < 2 * median(rows_per_task)


def test_deduplicates_all_keys_or_only_hot_keys(spark):
    rows = [(1, "hot")] * 4 + [(2, "hot")] + [(1, None)] * 2
    df = make_dataframe(spark, "day INT, id STRING", rows)
    keys = ["id", "day"]
    assert_same_rows(deduplicate(df, keys), set(rows))
    assert_same_rows(deduplicate_hot_keys(df, keys, crowd_rows=2), rows[3:])
    assert_same_rows(deduplicate_hot_keys(df, keys, crowd_rows=5), rows)


def test_exact_percentiles(spark, rng):
    rows = [(skewed_key(rng, 9), rng.randrange(30)) for _ in range(300)]
    expected = []
    for key, group_rows in group_by_key(rows).items():
        values = sorted(value for (value,) in group_rows)
        count = len(group_rows)
        expected.append(
            (key, count, values[(count - 1) // 2], values[(count * 95 - 1) // 100])
        )
    df = make_dataframe(spark, "key STRING, value BIGINT", rows)
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", {"p50": 50, "p95": 95}), expected
    )


def test_asof_join_matches_across_time_buckets_within_max_age(spark, rng):
    def make_row(value):
        return (
            rng.choice([None, skewed_key(rng, 9)]),
            minute(15 * rng.randrange(200)),
            value,
        )

    facts = [make_row(rng.choice([None, "x", "y"])) for _ in range(500)]
    probes = [make_row(probe_id) for probe_id in range(400)]
    expected = []
    for key, time, probe_id in probes:
        candidates = [
            (time - fact_time, value, fact_time)
            for fact_key, fact_time, value in facts
            if key
            and fact_key == key
            and value
            and time - timedelta(hours=3) <= fact_time <= time
        ]
        expected.append((key, time, probe_id, *min(candidates, default=[None] * 3)[1:]))
    joined_df = asof_join(
        make_dataframe(spark, "key STRING, t TIMESTAMP_NTZ, number INT", probes),
        make_dataframe(spark, "key STRING, t TIMESTAMP_NTZ, place STRING", facts),
        key="key",
        time="t",
        value="place",
        max_age_seconds=3 * 3600,
    )
    assert_same_rows(joined_df, expected)


def test_funnel_requires_ordered_steps_within_conversion_window(spark, rng):
    rows = [
        (skewed_key(rng, 150), minute(rng.randrange(160) / 4), rng.choice("abcdx"))
        for _ in range(4000)
    ]
    expected = []
    for key, events in group_by_key(rows).items():
        step_times = []
        for step in "abcd":
            times = [time for time, event_type in events if event_type == step]
            if step_times:
                times = [
                    t
                    for t in times
                    if step_times[-1] <= t <= step_times[0] + timedelta(minutes=25)
                ]
            if not times:
                break
            step_times.append(min(times))
        if step_times:
            expected.append((key, step_times[0], len(step_times)))
    events = make_dataframe(spark, "key STRING, t TIMESTAMP_NTZ, kind STRING", rows)
    assert_same_rows(
        compute_funnel_progress(events, "key", "t", "kind", list("abcd"), 25 * 60),
        expected,
    )
    assert {steps for _, _, steps in expected} == {1, 2, 3, 4}


def test_incremental_sessionization_matches_single_pass(spark, rng):
    events = [(skewed_key(rng, 4), minute(10 * rng.randrange(300))) for _ in range(400)]
    expected = []
    for key, time in sorted(events):
        if (
            not expected
            or key != expected[-1][0]
            or time > expected[-1][2] + timedelta(minutes=30)
        ):
            expected.append([key, time, time, 0])
        expected[-1][2:] = time, expected[-1][3] + 1

    schema = "key STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT"
    first_batch_df, second_batch_df = (
        make_dataframe(spark, schema, [(key, time, time, 1) for key, time in batch])
        for batch in (events[:300], events[300:])
    )
    merged_df = merge_sessions(
        merge_sessions(first_batch_df, "key", 1800).unionByName(second_batch_df),
        "key",
        1800,
    )
    assert_same_rows(merged_df, expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1500)] * 2
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2000)]
    labels_df = connected_components(
        make_dataframe(spark, "a BIGINT, b BIGINT", chain + star + cycle)
    )
    components = group_by_key(collect_sorted(labels_df.select("component", "vertex")))
    actual = sorted(
        sorted(vertex for (vertex,) in group) for group in components.values()
    )
    assert actual == [list(range(301)), list(range(1000, 1500)), [2000, 2001, 2002]]
    assert all((label,) in group for label, group in components.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        make_dataframe(spark, "a STRING, b STRING", [("x", "x")])
    ).isEmpty()
