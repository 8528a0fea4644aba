"""User retention prediction from click history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date
from clickmill.models.logistic import fit_logistic_regression
from clickmill.operators.sessions import TIME, USER, filter_valid_clicks
from clickmill.sources.scratch import materialize

# Aggregates over a user's active days, where ``age`` is the number of days before the cutoff.
_FEATURES = {
    "days_silent": "min(age)",
    "log_days_silent": "ln(min(age))",
    "log_days_known": "ln(max(age))",
    "share_of_time_silent": "min(age) / max(age)",
    "log_active_days": "ln(count(age))",
    "log_active_days_in_14": "log1p(count_if(age <= 14))",
    "log_active_days_in_42": "log1p(count_if(age <= 42))",
    "log_clicks": "ln(sum(IF(age IS NULL, 0, clicks)))",
}


def predict_returns(
    clicks: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each existing user's probability of clicking in the ``horizon_days`` from ``cutoff``.

    ``returned`` holds the actual outcome. The model is trained with the cutoff shifted back by one
    horizon, so all training labels precede ``cutoff``.
    """
    daily_activity = materialize(
        filter_valid_clicks(clicks)
        .groupBy(USER, utc_date(TIME).alias("click_date"))
        .agg(F.count("*").alias("clicks"), F.max(TIME).alias("last_click"))
    )
    training = _build_user_examples(
        daily_activity, cutoff - timedelta(days=horizon_days), horizon_days
    )
    probability = fit_logistic_regression(
        materialize(training), list(_FEATURES), "returned"
    )
    return _build_user_examples(daily_activity, cutoff, horizon_days).select(
        USER, "last_click", "returned", probability.alias("return_probability")
    )


def _build_user_examples(
    daily_activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff ``returned`` label for each existing user."""
    return (
        daily_activity.withColumn("ahead", F.datediff("click_date", F.lit(cutoff)))
        .filter(f"ahead < {horizon_days}")
        .withColumn("age", F.expr("IF(ahead < 0, -ahead, NULL)"))
        .groupBy(USER)
        .agg(
            F.expr("max(IF(ahead < 0, last_click, NULL)) AS last_click"),
            F.expr("any(ahead >= 0) AS returned"),
            *[
                F.expr(f"CAST({expr} AS DOUBLE) AS {name}")
                for name, expr in _FEATURES.items()
            ],
        )
        .filter("last_click IS NOT NULL")
    )
