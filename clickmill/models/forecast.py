"""Daily session count forecasting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_sessions(
    daily_sessions: DataFrame,
    first_date: date,
    horizon_days: int = 14,
    history_weeks: int = 6,
) -> DataFrame:
    """Return predicted and actual daily sessions from ``first_date``, given ``sessions_per_day``.

    Traffic has weekly seasonality, with occasional outliers from campaigns or holidays. The
    prediction is therefore a trimmed mean of the same weekday in recent weeks, dropping the minimum
    and maximum when there are at least three values. Days without sessions count as zero, except
    before the first day with sessions on that weekday.
    """
    observed = daily_sessions.select(
        F.datediff("session_date", F.lit(first_date)).alias("day"), "sessions"
    )
    calendar = daily_sessions.sparkSession.range(
        -7 * history_weeks, horizon_days
    ).selectExpr("CAST(id AS INT) AS day", "0 AS sessions")
    days = (
        observed.union(calendar).groupBy("day").agg(F.sum("sessions").alias("sessions"))
    )

    weekday_window = Window.partitionBy(F.expr("pmod(day, 7)"))
    has_history = F.sum("sessions").over(weekday_window.orderBy("day")) > 0
    recent = F.when(
        has_history & F.col("day").between(-7 * history_weeks, -1), F.col("sessions")
    )
    count, total, minimum, maximum = (
        agg_fn("recent").over(weekday_window)
        for agg_fn in (F.count, F.sum, F.min, F.max)
    )
    trimmed_mean = (total - minimum - maximum) / (count - 2)
    prediction = F.when(count >= 3, trimmed_mean).when(count > 0, total / count)
    return (
        days.withColumn("recent", recent)
        .withColumn("predicted_sessions", prediction.otherwise(0.0))
        .filter(F.col("day").between(0, horizon_days - 1))
        .select(
            F.date_add(F.lit(first_date), "day").alias("forecast_date"),
            "predicted_sessions",
            F.col("sessions").alias("actual_sessions"),
        )
    )
