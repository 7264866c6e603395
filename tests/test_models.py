"""Model tests. Predictions are evaluated on held-out data."""

from datetime import date

import numpy as np
import pytest

from rollcall import models
from rollcall.days import shift_date
from rollcall.models.outliers import build_id_profiles
from rollcall.models.segments import FEATURES
from rollcall.plans.mobile import Mobile
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from tests.helpers import assert_same_rows, reference_rows
from tests.made_up import DAYS, write_tables


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def write_truncated_source(spark, source_dir, cutoff, output_dir):
    df = Inputs(spark, source_dir).read("desktop_daily")
    df.where(df[DELIVERY_DATE] <= cutoff).write.parquet(
        f"{output_dir}/desktop_daily.parquet"
    )
    return str(output_dir)


def test_churn_model_beats_recency_baseline_without_leakage(spark, large_dir, tmp_path):
    scores_df = models.desktop_churn_model(spark, large_dir)
    scores_pdf = scores_df.toPandas()
    baseline_auc = area_under_curve(scores_pdf.days_since_seen, scores_pdf.churned)
    assert (
        area_under_curve(scores_pdf.churn_probability, scores_pdf.churned)
        > baseline_auc + 0.01
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.05
    )
    history_only_df = models.desktop_churn_model(
        spark, write_truncated_source(spark, large_dir, date(2019, 4, 2), tmp_path)
    )
    assert_same_rows(history_only_df.drop("churned"), scores_df.drop("churned"))


def test_churn_labels_match_reference(spark, odd_dir):
    scores_df = models.desktop_churn_model(spark, odd_dir)
    expected = reference_rows(
        odd_dir,
        "desktop_days",
        """client_id, DATE '2019-04-02' - max(day) FILTER (day <= '2019-04-02') AS age,
        max(day) <= '2019-04-02'""",
        "GROUP BY client_id HAVING age <= 27",
    )
    assert_same_rows(scores_df.drop("churn_probability"), expected)
    assert scores_df.toPandas().churn_probability.between(0, 1).all()


def test_churn_probability_defaults_to_half_without_history(spark, odd_dir):
    scores_df = models.desktop_churn_model(spark, odd_dir, cutoff=DAYS[1])
    assert_same_rows(scores_df.select("churn_probability").distinct(), [(0.5,)])


def test_forecast_beats_mean_baseline_without_leakage(spark, large_dir, tmp_path):
    forecast_df = models.desktop_dau_forecast(spark, large_dir)
    forecast_pdf = forecast_df.toPandas()
    high_dau_pdf = forecast_pdf[
        forecast_pdf.groupby("country").actual_dau.transform("mean") >= 100
    ]
    errors = (
        high_dau_pdf[["forecast_dau", "baseline_dau"]]
        .sub(high_dau_pdf.actual_dau, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_dau < 0.7 * errors.baseline_dau
    history_dir = write_truncated_source(spark, large_dir, date(2019, 4, 16), tmp_path)
    history_only_df = models.desktop_dau_forecast(spark, history_dir)
    assert_same_rows(history_only_df.drop("actual_dau"), forecast_df.drop("actual_dau"))


def test_forecast_learns_weekday_seen_only_at_start_of_history(spark, tmp_path):
    cutoff = date(2019, 4, 16)
    dau = {shift_date(cutoff, -139): 9, cutoff: 2}
    rows = [
        {DELIVERY_DATE: day, "client_id": str(n)}
        for day in dau
        for n in range(dau[day])
    ]
    forecast_df = models.desktop_dau_forecast(
        spark, write_tables(tmp_path, {"desktop_daily": rows})
    )
    assert (
        forecast_df.where(forecast_df.forecast_date == shift_date(cutoff, 1))
        .first()
        .forecast_dau
        == 9
    )


def test_forecast_handles_sparse_history(spark, odd_dir):
    forecast_df = models.desktop_dau_forecast(spark, odd_dir)
    expected = reference_rows(
        odd_dir,
        "desktop_days",
        """country, DATE '2019-04-16' + n::INTEGER AS ahead, count(*) FILTER (day = ahead),
        count(*) FILTER (day BETWEEN '2019-03-20' AND '2019-04-16') / 28 AS mean""",
        ", range(1, 15) steps(n) GROUP BY country, n HAVING mean > 0",
    )
    assert_same_rows(forecast_df.drop("forecast_dau"), expected)
    assert forecast_df.toPandas().forecast_dau.between(0, 100).all()


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    clients_pdf = models.desktop_usage_segments(spark, large_dir).toPandas()
    points = clients_pdf[list(FEATURES)].to_numpy()
    centroids = clients_pdf.groupby("segment")[list(FEATURES)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == clients_pdf.segment).mean() >= 0.98
    assigned_sq_distances = sq_distances[np.arange(len(points)), clients_pdf.segment]
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segment_features_match_reference(spark, odd_dir):
    feature_exprs = f"count(*) / {len(DAYS)}, avg((isodow(day) > 5)::INTEGER), avg(visited::INTEGER)"
    expected = reference_rows(
        odd_dir, "desktop_days", f"client_id, {feature_exprs}", "GROUP BY client_id"
    )
    assert_same_rows(
        models.desktop_usage_segments(spark, odd_dir).drop("segment"), expected
    )


def test_identical_clients_form_one_segment(spark, tmp_path):
    rows = [{DELIVERY_DATE: DAYS[0], "client_id": client} for client in "abc"]
    segments_df = models.desktop_usage_segments(
        spark, write_tables(tmp_path, {"desktop_daily": rows})
    )
    assert_same_rows(segments_df.select("segment"), [(0,)] * 3)


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    # Synthetic pings: 300 normal clients, one that switches devices, and several anomaly types.
    def make_pings(client, count, devices=1, durations=60, days=1):
        return [
            {
                "client_id": client,
                DELIVERY_DATE: shift_date(DAYS[0], n * days // count),
                "device": f"model {n * devices // count}",
                "durations": durations,
            }
            for n in range(count)
        ]

    pings = [ping for i in range(300) for ping in make_pings(f"user {i}", 1 + i % 9)]
    pings += make_pings("new phone", 200, devices=2, days=50) + make_pings(
        "one slip", 1, durations=-1
    )
    pings += make_pings("clone", 30, devices=30) + make_pings(
        "slow clone", 30, devices=30, days=30
    )
    pings += make_pings("bot", 900) + make_pings("broken", 20, durations=-1)
    rows = [row | {"ingest_id": n} for n, row in enumerate(pings)]
    scores_df = models.pathological_client_scores(
        spark, write_tables(tmp_path, {"core_pings": rows})
    )
    assert dict(
        scores_df.where("is_candidate").select("client_id", "reason").collect()
    ) == {
        "clone": "cloned",
        "slow clone": "cloned",
        "bot": "automated",
        "broken": "corrupt",
    }


def test_cloned_score_grows_with_device_count_without_saturating(spark, tmp_path):
    # Synthetic pings: normal clients plus two cloned IDs that report a new device on every ping.
    devices = {
        "small": range(500),
        "large": range(20_000),
        **{str(n): [0, 0] for n in range(300)},
    }
    pings = [(client, str(device)) for client in devices for device in devices[client]]
    rows = [
        {"ingest_id": n, DELIVERY_DATE: DAYS[0], "client_id": client, "device": device}
        for n, (client, device) in enumerate(pings)
    ]
    source_dir = write_tables(tmp_path, {"core_pings": rows})
    profiles_df = build_id_profiles(Mobile(spark, source_dir).all_pings()).where(
        "device_changes > 0"
    )
    assert_same_rows(profiles_df.select("device_changes"), [(499,), (19_999,)])
    scores_df = models.pathological_client_scores(spark, source_dir).select(
        "client_id", "cloned_score"
    )
    scores = dict(scores_df.collect())
    assert scores["large"] > scores["small"] > scores["0"]


def test_client_with_most_pings_scores_highest_and_flag_rate_is_low(spark, large_dir):
    scores_pdf = models.pathological_client_scores(spark, large_dir).toPandas()
    assert scores_pdf.score.idxmax() == scores_pdf.pings.idxmax()
    assert 0 < scores_pdf.is_candidate.mean() < 0.01


def test_exclusion_impact_matches_candidate_share_of_daily_totals(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    candidates = (
        models.pathological_client_scores(spark, source_dir)
        .where("is_candidate")
        .collect()
    )
    excluded_expr = f"(client_id IN {[row.client_id for row in candidates]})::INTEGER"
    measures = ["1", "sessions", "durations"]
    sum_exprs = [
        f"sum({measure} * {factor})"
        for factor in ("1", excluded_expr)
        for measure in measures
    ]
    columns = ", ".join(["submission_date", *sum_exprs])
    expected = reference_rows(
        source_dir, "mobile_clients_daily", columns, "GROUP BY ALL"
    )
    assert candidates
    assert_same_rows(models.mobile_exclusion_impact(spark, source_dir), expected)


@pytest.mark.parametrize("name", models.__all__)
def test_models_run_on_empty_sources(spark, empty_dir, name):
    rows = getattr(models, name)(spark, empty_dir).collect()
    assert all(row.expected_clients == 0 for row in rows)
