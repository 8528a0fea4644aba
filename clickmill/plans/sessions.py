"""Sessionization and active time queries."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import sessions
from clickmill.operators.session_rule import SessionRule
from clickmill.operators.sessions import TIME, USER, daily_activity, minute_activity
from clickmill.plans.shared_sql import (
    CLICK_DATE,
    LABELLED_CLICKS,
    PARSED_CLICK_LINES,
    TOTAL_MINUTES,
    labelled_clicks_sql,
    epoch_seconds_sql,
    sessions_sql,
)
from clickmill.reports import activity, limits
from clickmill.reports.click_quality import merge_click_sources
from clickmill.sources.click_files import parse_click_lines
from clickmill.sources.datasets import load


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session ID to each click."""
    clicks = load(spark, data_dir, "click_log").select(USER, TIME)
    return sessions.sessionize(clicks).select(USER, TIME, "session_id")


SESSIONIZE_SQL = f"SELECT user_id, click_timestamp, session_id FROM {LABELLED_CLICKS}"


def active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its active minutes and the running total for its session."""
    sessionized = sessions.sessionize(
        load(spark, data_dir, "click_log").select(USER, TIME)
    )
    return sessionized.select(
        USER, TIME, "session_id", "active_minutes", "session_time"
    )


ACTIVE_TIME_SQL = f"""
SELECT user_id, click_timestamp, session_id, active_minutes,
    CAST(sum(active_minutes) OVER (PARTITION BY user_id, session_number ORDER BY place) AS BIGINT)
        AS session_time
FROM {LABELLED_CLICKS}"""


def session_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session ID with the user ID and session number it is built from."""
    session_starts = minute_activity(load(spark, data_dir, "click_log")).filter(
        "is_session_start"
    )
    session_id = sessions.format_session_id(USER, "session_number")
    return session_starts.select(USER, "session_number", session_id.alias("session_id"))


SESSION_LABEL_SQL = (
    f"SELECT DISTINCT user_id, session_number, session_id FROM {LABELLED_CLICKS}"
)


def sessionize_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks with the idle timeout and length cap measured in elapsed seconds."""
    clicks = load(spark, data_dir, "click_log").select(USER, TIME)
    sessionized = sessions.sessionize(clicks, SessionRule(wall_clock=True))
    return sessionized.select(USER, TIME, "session_id", "active_seconds")


SESSIONIZE_WALL_CLOCK_SQL = f"""
SELECT user_id, click_timestamp, session_id, active_minutes AS active_seconds
FROM {labelled_clicks_sql(idle=1800, cap=7200, unit=1)}"""


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by start date."""
    return activity.sessions_per_day(daily_activity(load(spark, data_dir, "click_log")))


SESSIONS_PER_DAY_SQL = f"""
SELECT click_date AS session_date, count(*) AS sessions
FROM {LABELLED_CLICKS} WHERE is_session_start GROUP BY ALL"""


def clicks_per_session_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per session and day of the month."""
    return activity.clicks_per_session_day(
        minute_activity(load(spark, data_dir, "click_log"))
    )


CLICKS_PER_SESSION_DAY_SQL = f"""
SELECT CAST(day(click_date) AS INT) AS day_of_month, count(*) AS clicks
FROM {LABELLED_CLICKS} GROUP BY user_id, session_number, day_of_month"""


def user_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active minutes per user and calendar date."""
    return activity.user_time_per_day(
        daily_activity(load(spark, data_dir, "click_log"))
    )


USER_TIME_PER_DAY_SQL = f"""
SELECT user_id, click_date, {TOTAL_MINUTES} FROM {LABELLED_CLICKS} GROUP BY ALL"""


def user_time_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active minutes per user and calendar month."""
    return activity.user_time_per_month(
        daily_activity(load(spark, data_dir, "click_log"))
    )


USER_TIME_PER_MONTH_SQL = f"""
SELECT user_id, CAST(date_trunc('month', click_date) AS DATE) AS month_start, {TOTAL_MINUTES}
FROM {LABELLED_CLICKS} GROUP BY ALL"""


def user_time_by_day_and_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's active minutes by day of the month and by month of the year."""
    return activity.user_time_by_period_number(
        daily_activity(load(spark, data_dir, "click_log"))
    )


USER_TIME_BY_DAY_AND_MONTH_NUMBER_SQL = f"""
WITH clicks AS MATERIALIZED {LABELLED_CLICKS}
SELECT user_id, 'day' AS grain, CAST(day(click_date) AS INT) AS period_number, {TOTAL_MINUTES}
FROM clicks GROUP BY ALL
UNION ALL
SELECT user_id, 'month', CAST(month(click_date) AS INT), {TOTAL_MINUTES} FROM clicks GROUP BY ALL"""


def top_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by active minutes for each month."""
    return activity.top_users_per_month(
        daily_activity(load(spark, data_dir, "click_log"))
    )


TOP_USERS_PER_MONTH_SQL = f"""
SELECT month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY active_minutes DESC, user_id) AS INT)
        AS position,
    user_id, active_minutes,
    active_minutes / nullif(sum(active_minutes) OVER (PARTITION BY month_start), 0) AS share
FROM ({USER_TIME_PER_MONTH_SQL}) QUALIFY position <= 10"""


def merged_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the deduplicated union of the typed log and the text files."""
    minutes = merge_click_sources(
        load(spark, data_dir, "click_log"),
        parse_click_lines(load(spark, data_dir, "click_lines")),
    )
    return sessions.roll_up_sessions(sessions.sessionize_minutes(minutes)).drop(
        "session_number"
    )


_MERGED_CLICKS = f"""(
    SELECT user_id, to_timestamp({epoch_seconds_sql(TIME)}) AS click_timestamp FROM click_log
    UNION SELECT user_id, click_timestamp FROM {PARSED_CLICK_LINES})"""

MERGED_CLICK_SESSIONS_SQL = f"""
SELECT user_id, session_start, session_end, clicks, active_minutes
FROM {sessions_sql(labelled_clicks_sql(_MERGED_CLICKS))}"""


def session_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session totals for each combination of three idle timeouts and three length caps."""
    return limits.session_limit_sweep(load(spark, data_dir, "click_log"))


SESSION_LIMIT_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT {idle} AS idle_limit, {cap} AS length_cap,
        count(*) FILTER (is_session_start) AS sessions,
        count(*) FILTER (is_session_start AND gap <= {idle}) AS cap_splits,
        CAST(coalesce(sum(active_minutes), 0) AS BIGINT) AS active_minutes
    FROM {labelled_clicks_sql(idle=idle, cap=cap)}"""
    for idle in (15, 30, 60)
    for cap in (60, 120, 240)
)


def late_click_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and dates whose metrics change when late-arriving clicks are included."""
    return activity.late_click_restatement(load(spark, data_dir, "click_log"))


_ON_TIME_CLICKS = f"""(
    SELECT * FROM click_log WHERE loaded_at AT TIME ZONE 'UTC' <= {CLICK_DATE} + 1)"""
_DAILY_METRICS = f"""
    user_id, click_date, count(*) FILTER (is_session_start) AS sessions, {TOTAL_MINUTES}"""

LATE_CLICK_RESTATEMENT_SQL = f"""
SELECT user_id, click_date,
    coalesce(early.sessions, 0) AS sessions_before, whole.sessions AS sessions_after,
    coalesce(early.active_minutes, 0) AS minutes_before, whole.active_minutes AS minutes_after
FROM (SELECT {_DAILY_METRICS} FROM {LABELLED_CLICKS} GROUP BY ALL) whole
LEFT JOIN (SELECT {_DAILY_METRICS} FROM {labelled_clicks_sql(_ON_TIME_CLICKS)} GROUP BY ALL) early
    USING (user_id, click_date)
WHERE sessions_before <> sessions_after OR minutes_before <> minutes_after"""
