"""Session counts and active time by calendar period.

Unless noted, ``activity`` may be the output of ``daily_activity`` (the cheapest option), the output
of ``minute_activity`` or the rows of a session table. The gap between two clicks is attributed to
the later click, so a gap that spans midnight counts toward the later date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import DAY, period_number
from clickmill.operators.session_rule import DEFAULT_RULE, SessionRule
from clickmill.operators.sessions import (
    DAILY_COLUMNS,
    TIME,
    USER,
    aggregate_clicks_by_minute,
    total_minutes_by_date,
)


def sessions_per_day(activity: DataFrame) -> DataFrame:
    """Count sessions by start date."""
    session_count_expr = "sessions" if _is_daily(activity) else "int(is_session_start)"
    return (
        activity.filter(f"{session_count_expr} > 0")
        .groupBy(F.col("click_date").alias("session_date"))
        .agg(F.expr(f"sum({session_count_expr}) AS sessions"))
    )


def clicks_per_session_day(minutes: DataFrame) -> DataFrame:
    """Count clicks per session and day of the month from ``minute_activity`` output."""
    return (
        minutes.groupBy(
            USER, "session_number", F.dayofmonth("click_date").alias("day_of_month")
        )
        .agg(F.sum("clicks").alias("clicks"))
        .select("day_of_month", "clicks")
    )


def user_time_per_day(activity: DataFrame) -> DataFrame:
    """Return each user's active minutes for each date on which they clicked."""
    if _is_daily(activity):
        return activity.select(USER, "click_date", "active_minutes")
    return _sum_active_minutes(activity, "click_date")


def user_time_per_month(activity: DataFrame) -> DataFrame:
    """Return each user's active minutes for each calendar month in which they clicked."""
    return _sum_active_minutes(
        activity.withColumn("month_start", F.trunc("click_date", "month")),
        "month_start",
    )


def user_time_by_period_number(activity: DataFrame) -> DataFrame:
    """Sum each user's active minutes by day of month and by month of year, in long format."""
    unpivoted = user_time_per_day(activity).selectExpr(
        "*",
        "stack(2, 'day', day(click_date), 'month', month(click_date)) AS (grain, period_number)",
    )
    return _sum_active_minutes(unpivoted, "grain", "period_number")


def standard_reports(activity: DataFrame) -> DataFrame:
    """Return daily session counts and per-user daily and monthly active minutes in long format.

    ``activity`` must contain sessionized rows with an ``is_session_start`` column.
    """
    daily_totals = activity.groupBy(USER, "click_date").agg(
        F.count_if("is_session_start").alias("sessions"),
        F.sum("active_minutes").alias("minutes"),
    )
    unpivot_expr = f"""stack(3,
        'sessions_per_day', NULL, click_date, nullif(sessions, 0),
        'user_time_per_day', {USER}, click_date, minutes,
        'user_time_per_month', {USER}, trunc(click_date, 'month'), minutes
    ) AS (report, {USER}, period, total)"""
    subtotals = daily_totals.selectExpr(unpivot_expr).filter("total IS NOT NULL")
    return subtotals.groupBy("report", USER, "period").agg(
        F.sum("total").alias("total")
    )


def top_users_per_month(activity: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top users by active minutes, with their share of the monthly total."""
    # The monthly total is included as a row with a null user, which always sorts first. Spark
    # applies the limit before the shuffle, so no task processes all of a month's users.
    totals = (
        user_time_per_month(activity)
        .groupingSets([["month_start", USER], ["month_start"]], "month_start", USER)
        .agg(F.sum("active_minutes").alias("active_minutes"))
    )
    month_window = Window.partitionBy("month_start").orderBy(
        F.desc("active_minutes"), USER
    )
    top_rows = totals.withColumn("row", F.row_number().over(month_window)).filter(
        f"row <= {places + 1}"
    )
    share = F.try_divide("active_minutes", F.first("active_minutes").over(month_window))
    return top_rows.select(
        "month_start",
        F.expr("row - 1 AS position"),
        USER,
        "active_minutes",
        share.alias("share"),
    ).filter("position > 0")


def late_click_restatement(
    clicks: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the users and dates whose metrics change when late-arriving clicks are included.

    A click is late if it is loaded after its event date ends. A single aggregation produces the
    before and after views of each minute, and only users with a late click are sessionized.
    """
    is_on_time = F.col("loaded_at") <= F.timestamp_seconds(
        (period_number(TIME, DAY) + 1) * DAY
    )
    on_time_ts = F.when(is_on_time, F.col(TIME))
    minutes = aggregate_clicks_by_minute(
        clicks, F.min(on_time_ts).alias("first"), F.max(on_time_ts).alias("last")
    )
    late_users = clicks.filter(~is_on_time).select(USER).distinct()
    views = minutes.join(late_users, USER, "left_semi").selectExpr(
        USER,
        """stack(2, 'before', first, last, 'after', first_click, last_click)
            AS (view, first_click, last_click)""",
    )
    return (
        total_minutes_by_date(
            views.filter("first_click IS NOT NULL"), rule, [USER, "view"]
        )
        .groupBy(USER, "click_date")
        .agg(
            F.expr("sum(IF(view = 'before', sessions, 0)) AS sessions_before"),
            F.expr("sum(IF(view = 'after', sessions, 0)) AS sessions_after"),
            F.expr("sum(IF(view = 'before', active_minutes, 0)) AS minutes_before"),
            F.expr("sum(IF(view = 'after', active_minutes, 0)) AS minutes_after"),
        )
        .filter("sessions_before != sessions_after OR minutes_before != minutes_after")
    )


def _is_daily(activity: DataFrame) -> bool:
    return activity.columns == DAILY_COLUMNS


def _sum_active_minutes(activity: DataFrame, *period_columns: str) -> DataFrame:
    return activity.groupBy(USER, *period_columns).agg(
        F.sum("active_minutes").alias("active_minutes")
    )
