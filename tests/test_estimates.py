"""Test that approximate aggregates stay within their error bounds relative to exact results."""

import bisect
import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rollcall.reports import estimates
from tests.helpers import assert_same_rows, reference_rows, query, collect_sorted
from tests.made_up import DAYS, make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write synthetic tables whose ID and value cardinality exceeds every sketch's capacity."""
    data_dir = tmp_path_factory.mktemp("crowded")
    df = spark.range(400_000).selectExpr(
        "id AS ingest_id",
        "date_add(DATE '2019-02-01', int(id DIV 100000) * 5) AS submission_date_s3",
        "string(CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id % 150001 END)"
        " AS client_id",
        "'US' AS country",
        "4611686018427387904 + pmod(hash(id), 100000) AS sessions",
        "id % 7 - 1 AS durations",
        "bigint(NULL) AS flash_usage",
    )
    for table in ("core_pings", "desktop_daily"):
        df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.fixture(params=["odd_dir", "crowded_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact, scale):
    return abs(estimate - exact) <= (max(0.05 * scale, 2) if scale else 0)


def test_approx_mau_and_wau_are_within_tolerance(spark, source_dir):
    _, exact = query(
        source_dir,
        """SELECT submission_date_s3 + age::INTEGER AS day, country, count(DISTINCT client_id),
            count(DISTINCT client_id) FILTER (age < 7)
        FROM desktop_daily, range(28) ages(age)
        WHERE client_id IS NOT NULL AND day <= (SELECT max(submission_date_s3) FROM desktop_daily)
        GROUP BY ALL""",
    )
    actual = collect_sorted(estimates.approx_mau_sketches(spark, source_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in collect_sorted(exact)]
    for (*_, mau, wau), (*_, exact_mau, exact_wau) in zip(
        actual, collect_sorted(exact)
    ):
        assert close(mau, exact_mau, exact_mau) and close(wau, exact_wau, exact_wau)


def test_incremental_run_reuses_stored_sketches(
    spark, odd_dir, tmp_path, warehouse_dir
):
    run_date = DAYS[-1]
    full_df = estimates.approx_mau_sketches(spark, odd_dir, warehouse_dir=warehouse_dir)
    rows = [
        row
        for row in make_edge_case_tables()["desktop_daily"]
        if row["submission_date_s3"] == run_date
    ]
    single_day_dir = write_tables(tmp_path / "today", {"desktop_daily": rows})
    incremental_df = estimates.approx_mau_sketches(
        spark, single_day_dir, run_date, warehouse_dir
    )
    assert_same_rows(
        incremental_df, full_df.filter(full_df.submission_date == run_date)
    )


def test_approx_weekly_overlap_is_within_tolerance(spark, source_dir):
    clients_by_week = defaultdict(set)
    for day, client_id in reference_rows(source_dir, "mobile_pings", "day, client_id"):
        clients_by_week[day - timedelta(day.weekday())].add(client_id)
    actual = estimates.approx_weekly_overlap(spark, source_dir).collect()
    assert sorted(row[:2] for row in actual) == list(
        itertools.combinations(sorted(clients_by_week), 2)
    )
    for a, b, approx_union, approx_overlap in actual:
        union = len(clients_by_week[a] | clients_by_week[b])
        assert close(approx_union, union, union) and close(
            approx_overlap, len(clients_by_week[a] & clients_by_week[b]), union
        )
        assert 0 <= approx_overlap <= approx_union


def test_approx_quantiles_are_within_rank_error(spark, source_dir):
    actual = estimates.approx_cap_quantiles(spark, source_dir).collect()
    for measure in ("sessions", "durations", "flash_usage"):
        sql = f"SELECT min({measure}) FROM core_pings WHERE {measure} >= 0 GROUP BY ingest_id"
        values = sorted(value for (value,) in query(source_dir, sql)[1])
        rows = sorted(row[1:] for row in actual if row.measure_name == measure)
        assert [row[0] for row in rows] == ([500, 900, 990, 999] if values else [])
        for permille, count, above_cap, value in rows:
            assert (count, above_cap) == (len(values), sum(v > 100_000 for v in values))
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            tolerance = 0.0001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= permille * count / 1000
                <= max_rank + tolerance
            )


def test_approx_heavy_hitters_are_within_tolerance(spark, source_dir):
    sql = "SELECT lower(client_id) FROM core_pings WHERE client_id IS NOT NULL"
    counts = Counter(client_id for (client_id,) in query(source_dir, sql)[1])
    total = counts.total()
    actual = estimates.approx_heavy_clients(spark, source_dir).collect()
    assert {row.client_id for row in actual} >= {
        c for c, n in counts.items() if n >= total / 100
    }
    for client_id, pings, total_pings in actual:
        assert total_pings == total and counts[client_id] >= total / 200
        assert abs(pings - counts[client_id]) <= total / 200
