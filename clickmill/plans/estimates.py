"""Estimates, samples and models. These have no reference SQL, so their tests check accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.clicks import summarize_active_users
from clickmill.models.forecast import forecast_sessions
from clickmill.models.returns import predict_returns
from clickmill.models.robots import score_robots
from clickmill.models.segments import segment_users
from clickmill.models.timeout import fit_gap_mixture
from clickmill.operators.sessions import daily_activity, minute_activity
from clickmill.reports import estimates
from clickmill.reports.activity import sessions_per_day
from clickmill.reports.engagement import user_totals
from clickmill.sources.datasets import load
from clickmill.sources.scratch import create_scratch_folder

PREDICTION_CUTOFF = date(2024, 3, 18)
VERDICTS_HELD_OUT_FROM = date(2024, 4, 17)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week, month and overall from stored daily sketches."""
    return summarize_active_users(
        load(spark, data_dir, "click_log"), f"{create_scratch_folder(spark)}/sketches"
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the gap between a user's consecutive clicks."""
    return estimates.gap_quantiles(load(spark, data_dir, "click_log"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter users, with approximate click counts."""
    return estimates.heavy_users(load(spark, data_dir, "click_log"))


def user_sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals for a deterministic 10% sample of users."""
    return user_totals(
        minute_activity(estimates.sample_users(load(spark, data_dir, "click_log"), 0.1))
    )


def learned_session_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of the click gaps within and between sessions."""
    return fit_gap_mixture(load(spark, data_dir, "click_log"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by clicks, sessions and active time."""
    return segment_users(
        user_totals(minute_activity(load(spark, data_dir, "click_log")))
    )


def user_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of clicking in the two weeks after the cutoff."""
    return predict_returns(load(spark, data_dir, "click_log"), PREDICTION_CUTOFF)


def robot_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user as bot or human based on click timing."""
    labels_df = load(spark, data_dir, "robot_labels")
    return score_robots(
        load(spark, data_dir, "click_log"), labels_df, VERDICTS_HELD_OUT_FROM
    )


def daily_sessions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sessions for the two weeks after the cutoff, alongside the actual counts."""
    daily_df = sessions_per_day(daily_activity(load(spark, data_dir, "click_log")))
    return forecast_sessions(daily_df, PREDICTION_CUTOFF)
