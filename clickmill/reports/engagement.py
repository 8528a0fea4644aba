"""Session- and user-level reports. ``activity`` is the output of ``minute_activity``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    utc_date,
    utc_hour,
    whole_minutes,
)
from clickmill.operators.session_rule import DEFAULT_RULE, SessionRule
from clickmill.operators.sessions import USER, roll_up_sessions, format_session_id

SESSION_DOCUMENT_SCHEMA = """
    user_id STRING, month_start DATE,
    sessions ARRAY<STRUCT<
        session_id: STRING, session_start: TIMESTAMP_LTZ, session_end: TIMESTAMP_LTZ,
        clicks: BIGINT, active_minutes: BIGINT>>"""


def session_summary(activity: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per session with an ``end_reason`` of ``idle``, ``cap`` or ``last``.

    ``last`` marks the user's latest session.
    """
    next_start = F.lead("session_start").over(
        Window.partitionBy(USER).orderBy("session_number")
    )
    gap_minutes = whole_minutes(
        F.unix_seconds(next_start) - F.unix_seconds("session_end")
    )
    end_reason = f"IF(pause IS NULL, 'last', IF(pause > {rule.idle}, 'idle', 'cap'))"
    sessions = roll_up_sessions(activity).withColumn("pause", gap_minutes)
    return sessions.withColumn("end_reason", F.expr(end_reason)).drop("pause")


def monthly_session_documents(activity: DataFrame) -> DataFrame:
    """Collect sessions into a chronological ``sessions`` array per user and start month.

    The session limits enforce a minimum interval between session starts, so the array stays
    small even for the most active users.
    """
    fields = ["session_start", "session_end", "clicks", "active_minutes"]
    session = F.struct(
        format_session_id(USER, "session_number").alias("session_id"), *fields
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("session_number", session.alias("session")))
    )
    month = F.trunc(utc_date("session_start"), "month").alias("month_start")
    sessions = roll_up_sessions(activity)
    return sessions.groupBy(USER, month).agg(ordered["session"].alias("sessions"))


def daily_session_engagement(activity: DataFrame) -> DataFrame:
    """Compute users, bounce rate, clicks per session and median active time by start date."""
    sessions = roll_up_sessions(activity).withColumn(
        "session_date", utc_date("session_start")
    )
    # Count each user's first session of the day to avoid the shuffle of a distinct count.
    # The exact median is also cheap: it counts distinct values, which the length cap bounds.
    prev_date = F.lag("session_date").over(
        Window.partitionBy(USER).orderBy("session_number")
    )
    return (
        sessions.withColumn(
            "first_of_day", ~prev_date.eqNullSafe(F.col("session_date"))
        )
        .groupBy("session_date")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("first_of_day").alias("users"),
            F.expr("count_if(clicks = 1) / count(*) AS bounce_rate"),
            F.avg("clicks").alias("mean_clicks"),
            F.median("active_minutes").alias("median_active_minutes"),
        )
    )


def peak_concurrent_sessions(activity: DataFrame) -> DataFrame:
    """Return each date's peak concurrent sessions per minute and the first minute at that peak.

    Sessions are clipped to date boundaries and aggregated to a net change per minute, so the
    running total is over one day's minutes rather than over individual sessions.
    """
    deltas = _explode_session_periods(activity, DAY).selectExpr(
        "period",
        f"""stack(2,
            floor(greatest(opens, period * {DAY}) / {MINUTE}), 1,
            floor(least(closes, (period + 1) * {DAY} - 1) / {MINUTE}) + 1, -1
        ) AS (minute, change)""",
    )
    open_sessions = F.sum(F.sum("change")).over(
        Window.partitionBy("period").orderBy("minute")
    )
    return (
        deltas.groupBy("period", "minute")
        .agg(open_sessions.alias("open"))
        .groupBy(F.expr("date_from_unix_date(CAST(period AS INT)) AS peak_date"))
        .agg(
            F.max("open").alias("peak_sessions"),
            F.expr(
                f"timestamp_seconds(max_by(minute, (open, -minute)) * {MINUTE}) AS peak_minute"
            ),
        )
    )


def session_time_per_hour(activity: DataFrame) -> DataFrame:
    """Count the sessions overlapping each clock hour and sum their overlap in seconds."""
    overlaps = _explode_session_periods(activity, HOUR).selectExpr(
        f"timestamp_seconds(period * {HOUR}) AS hour_start",
        f"least(closes, (period + 1) * {HOUR}) - greatest(opens, period * {HOUR}) AS seconds",
    )
    return (
        overlaps.filter("seconds > 0")
        .groupBy("hour_start")
        .agg(F.count("*").alias("sessions"), F.sum("seconds").alias("session_seconds"))
    )


def user_totals(activity: DataFrame) -> DataFrame:
    """Return total clicks, sessions and active minutes per user."""
    return activity.groupBy(USER).agg(
        F.sum("clicks").alias("clicks"),
        F.count_if("is_session_start").alias("sessions"),
        F.sum("active_minutes").alias("active_minutes"),
    )


def user_engagement_profile(activity: DataFrame) -> DataFrame:
    """Return each user's lifetime, totals, longest daily streak and most common start hour."""
    hourly = activity.groupBy(
        USER, "click_date", utc_hour("first_click").alias("hour")
    ).agg(
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
        F.sum("clicks").alias("clicks"),
        F.count_if("is_session_start").alias("sessions"),
        F.sum("active_minutes").alias("active_minutes"),
    )
    # Gaps and islands: date minus dense rank is constant across a user's consecutive dates.
    streak_window = Window.partitionBy(USER, F.expr("date_sub(click_date, day_number)"))
    return (
        hourly.withColumn(
            "day_number",
            F.dense_rank().over(Window.partitionBy(USER).orderBy("click_date")),
        )
        .withColumn("streak_start", F.min("day_number").over(streak_window))
        .withColumn(
            "hour_sessions", F.sum("sessions").over(Window.partitionBy(USER, "hour"))
        )
        .groupBy(USER)
        .agg(
            F.min("first_click").alias("first_click"),
            F.max("last_click").alias("last_click"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("clicks", "sessions", "active_minutes")
            ],
            F.expr("CAST(max(day_number) AS BIGINT) AS active_days"),
            F.expr("max(day_number - streak_start + 1L) AS longest_streak"),
            F.expr("max_by(hour, (hour_sessions, -hour)) AS usual_hour"),
        )
    )


def _explode_session_periods(activity: DataFrame, period_seconds: int) -> DataFrame:
    """Explode sessions into one row per overlapping ``period``.

    ``opens`` and ``closes`` are the session's start and end in epoch seconds.
    """
    bounds = roll_up_sessions(activity).selectExpr(
        "unix_seconds(session_start) AS opens", "unix_seconds(session_end) AS closes"
    )
    periods = (
        f"sequence(floor(opens / {period_seconds}), floor(closes / {period_seconds}))"
    )
    return bounds.selectExpr("*", f"explode({periods}) AS period")
