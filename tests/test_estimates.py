"""Accuracy tests comparing estimates and models with exact results and held-out outcomes."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from clickmill.models.forecast import forecast_sessions
from clickmill.models.returns import predict_returns
from clickmill.models.robots import score_robots
from clickmill.models.timeout import fit_gap_mixture
from clickmill.plans import estimates
from clickmill.reports.estimates import sample_users
from clickmill.sources.datasets import load
from tests.samples import at, count_rows, create_clicks_df, make_df


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def clicks(data_dir) -> pd.DataFrame:
    """Return valid clicks sorted by timestamp, with ``time``, ``month`` and ``gap`` (seconds)."""
    clicks_pdf = (
        pd.read_parquet(f"{data_dir}/click_log.parquet")
        .dropna()
        .sort_values("click_timestamp")
    )
    clicks_pdf["time"] = clicks_pdf.click_timestamp.dt.tz_localize(None).dt.floor("s")
    clicks_pdf["month"] = clicks_pdf.time.dt.to_period("M").dt.start_time.dt.date
    clicks_pdf["gap"] = clicks_pdf.groupby("user_id").time.diff().dt.total_seconds()
    return clicks_pdf


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_approx_active_users_are_within_tolerance(spark, data_dir, clicks):
    exact = {("all", clicks.time.min().date()): clicks.user_id.nunique()}
    for grain in ("day", "week", "month"):
        user_counts = clicks.groupby(
            clicks.time.dt.to_period(grain[0].upper())
        ).user_id.nunique()
        exact |= {
            (grain, period.start_time.date()): count
            for period, count in user_counts.items()
        }
    estimated = {
        row[:2]: row[2]
        for row in estimates.approx_active_users(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir, clicks):
    gaps_by_month = {
        month: np.sort(gaps) for month, gaps in clicks.dropna().groupby("month").gap
    }
    rows = estimates.approx_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(gaps_by_month)
    for month, percentile, seconds, count in rows:
        min_rank = max(1, math.floor((percentile - 0.5) * count / 100))
        max_rank = min(count, math.ceil((percentile + 0.5) * count / 100))
        assert count == len(gaps_by_month[month])
        assert (
            gaps_by_month[month][min_rank - 1]
            <= seconds
            <= gaps_by_month[month][max_rank - 1]
        )


def test_heavy_hitters_are_detected_within_error_bounds(spark, data_dir, clicks):
    monthly_totals = clicks.groupby("month").size().to_dict()
    heavy_hitters = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_users(spark, data_dir).collect()
    }
    for (month, user), count in clicks.groupby(["month", "user_id"]).size().items():
        if (month, user) not in heavy_hitters:
            assert count < 0.002 * monthly_totals[month]
            continue
        estimate, total = heavy_hitters[month, user]
        assert total == monthly_totals[month]
        assert count >= 0.001 * total
        assert abs(estimate - count) <= math.ceil(0.001 * total)


def test_sampling_keeps_all_clicks_for_ten_percent_of_users(spark, data_dir, clicks):
    click_counts = Counter(clicks.user_id)
    sampled_counts = dict(
        count_rows(
            estimates.user_sample_sessions(spark, data_dir), "user_id", "clicks"
        ).keys()
    )
    assert (
        abs(len(sampled_counts) - len(click_counts) / 10)
        <= 1.5 * math.sqrt(len(click_counts)) + 1
    )
    assert sampled_counts == {user: click_counts[user] for user in sampled_counts}
    user_subset = sorted(click_counts)[::7]
    resampled_df = sample_users(
        create_clicks_df(spark, [(user, at(0)) for user in user_subset]), 0.1
    )
    assert {
        row.user_id for row in resampled_df.collect()
    } == sampled_counts.keys() & user_subset


def test_gap_mixture_recovers_true_parameters(spark):
    rng = np.random.default_rng(10)
    gaps = np.ceil(
        np.exp(np.concatenate([rng.normal(4, 1, 7000), rng.normal(10, 1.5, 3000)]))
    )
    click_rows = [
        (str(index), at(second))
        for index, gap in enumerate(gaps)
        for second in (0, 0.5, gap)
    ]
    within, between = fit_gap_mixture(create_clicks_df(spark, click_rows)).collect()
    assert within[:5] == pytest.approx(("within", 0.7, 4, 1, 10_000), abs=0.07)
    assert between[:5] == pytest.approx(("between", 0.3, 10, 1.5, 10_000), abs=0.07)
    density = sum(
        weight
        / (stddev * math.sqrt(math.tau))
        * np.exp(-(((np.log(gaps) - mean) / stddev) ** 2) / 2)
        for _, weight, mean, stddev, *_ in (within, between)
    )
    assert within.log_likelihood == pytest.approx(np.log(density).mean())


@pytest.mark.parametrize(("gaps", "components"), [(99, 0), (100, 2)])
def test_gap_mixture_enforces_minimum_sample_size_and_stddev(spark, gaps, components):
    rows = fit_gap_mixture(
        create_clicks_df(spark, [("u", at(60 * step)) for step in range(gaps + 1)])
    ).collect()
    assert [(row.sd_log, row.weight > 0) for row in rows] == [(0.5, True)] * components


def test_segments_have_lower_inertia_than_click_count_quintiles(spark, data_dir):
    users_pdf = (
        estimates.user_segments(spark, data_dir)
        .toPandas()
        .sort_values(["clicks", "user_id"])
    )
    log_features = np.log1p(users_pdf[["clicks", "sessions", "active_minutes"]])
    features = (log_features - log_features.mean()) / log_features.std()
    centroids = features.groupby(users_pdf.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == users_pdf.segment).mean() >= 0.95
    assert compute_inertia(users_pdf.segment) < compute_inertia(
        np.arange(len(users_pdf)) * 5 // len(users_pdf)
    )


def test_return_model_beats_constant_baseline_and_matches_recency_auc(spark, data_dir):
    users_pdf = estimates.user_return_prediction(spark, data_dir).toArrow().to_pandas()
    assert (
        (users_pdf.return_probability - users_pdf.returned) ** 2
    ).mean() < users_pdf.returned.var(ddof=0)
    recency_auc = area_under_curve(users_pdf.last_click, users_pdf.returned)
    assert (
        area_under_curve(users_pdf.return_probability, users_pdf.returned)
        >= recency_auc - 0.02
    )


def test_clicks_after_cutoff_do_not_leak_into_return_probabilities(spark, data_root):
    log_df = load(spark, str(data_root / "sf0.001"), "click_log")
    full_log_predictions, pre_cutoff_predictions = (
        {
            row.user_id: row.return_probability
            for row in predict_returns(df, date(2024, 3, 1)).collect()
        }
        for df in (log_df, log_df.where(log_df.click_timestamp < datetime(2024, 3, 1)))
    )
    assert full_log_predictions == pytest.approx(pre_cutoff_predictions)


def test_robot_scores_meet_auc_threshold_on_held_out_labels(spark, data_dir):
    scores_pdf = estimates.robot_user_scores(spark, data_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.label_set == "test"].merge(
        pd.read_parquet(f"{data_dir}/robot_labels.parquet")
    )
    assert scores_pdf.robot_score.between(0, 1).all()
    assert (
        area_under_curve(held_out_pdf.robot_score, held_out_pdf.is_robot.astype(bool))
        >= 0.85
    )


def test_held_out_labels_are_excluded_from_training(spark):
    clicks_df = create_clicks_df(
        spark,
        [
            (user, at(step * gap_seconds))
            for user, gap_seconds in zip("abcd", (1, 70, 5, 9))
            for step in range(9)
        ],
    )
    cutoff = date(2024, 4, 17)
    labels_df = make_df(
        spark,
        [("a", True, cutoff), ("b", False, cutoff), ("c", None, date(2024, 4, 1))],
        "robot_labels",
    )
    assert count_rows(
        score_robots(clicks_df, labels_df, cutoff), "label_set", "robot_score"
    ) == {
        ("test", 0.5): 2,
        ("none", 0.5): 2,
    }


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    forecast_start = date(2024, 3, 18)
    daily_counts = [
        (forecast_start + timedelta(day), 5000 if day == -9 else 100 + 10 * (day % 7))
        for day in range(-60, 13)
    ]
    forecast_df = forecast_sessions(
        make_df(spark, daily_counts, "session_date DATE, sessions BIGINT"),
        forecast_start,
    )
    assert sorted(forecast_df.collect()) == [
        (day, count, count) for day, count in daily_counts[60:]
    ] + [
        (date(2024, 3, 31), 160, 0),
    ]
