"""User engagement queries: activity volume, session duration and retention."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.sessions import USER, minute_activity
from clickmill.plans.shared_sql import (
    CLICK_DATE,
    LABELLED_CLICKS,
    SESSIONS,
    TOTAL_MINUTES,
    VALID_CLICKS,
    epoch_seconds_sql,
)
from clickmill.reports import audience, engagement
from clickmill.sources.datasets import load


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the click log."""
    return load(spark, data_dir, "click_log").select(USER).distinct()


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM click_log"


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user."""
    return audience.clicks_per_user(load(spark, data_dir, "click_log"))


CLICKS_PER_USER_SQL = "SELECT user_id, count(*) AS clicks FROM click_log GROUP BY ALL"


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: start, end, click count, active time and end reason."""
    return engagement.session_summary(
        minute_activity(load(spark, data_dir, "click_log"))
    )


SESSION_SUMMARY_SQL = f"""
SELECT user_id, session_number, session_start, session_end, clicks, active_minutes,
    CASE WHEN lead(opening_gap) OVER history IS NULL THEN 'last'
        WHEN lead(opening_gap) OVER history > 30 THEN 'idle' ELSE 'cap' END AS end_reason
FROM {SESSIONS} WINDOW history AS (PARTITION BY user_id ORDER BY session_number)"""


def daily_session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily users, bounce rate, clicks per session and median active time."""
    return engagement.daily_session_engagement(
        minute_activity(load(spark, data_dir, "click_log"))
    )


DAILY_SESSION_ENGAGEMENT_SQL = f"""
SELECT session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (clicks = 1) / count(*) AS bounce_rate, avg(clicks) AS mean_clicks,
    CAST(median(active_minutes) AS DOUBLE) AS median_active_minutes
FROM {SESSIONS} GROUP BY ALL"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent session count and the minute it was first reached."""
    return engagement.peak_concurrent_sessions(
        minute_activity(load(spark, data_dir, "click_log"))
    )


_SESSION_BOUNDS = f"""(
    SELECT {epoch_seconds_sql("session_start")} AS opens, {epoch_seconds_sql("session_end")} AS closes
    FROM {SESSIONS})"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(open_minute // 1440 AS INT) AS peak_date, count(*) AS peak_sessions,
    to_timestamp(open_minute * 60) AS peak_minute
FROM (
    SELECT unnest(generate_series(opens // 60, closes // 60)) AS open_minute
    FROM {_SESSION_BOUNDS})
GROUP BY open_minute
QUALIFY row_number() OVER (PARTITION BY peak_date ORDER BY peak_sessions DESC, open_minute) = 1"""


def session_time_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum elapsed session time per clock hour, splitting sessions at hour boundaries."""
    return engagement.session_time_per_hour(
        minute_activity(load(spark, data_dir, "click_log"))
    )


SESSION_TIME_PER_HOUR_SQL = f"""
SELECT to_timestamp(start) AS hour_start, count(*) AS sessions,
    CAST(sum(least(closes, start + 3600) - greatest(opens, start)) AS BIGINT) AS session_seconds
FROM (SELECT *, unnest(range(opens // 3600 * 3600, closes, 3600)) AS start FROM {_SESSION_BOUNDS})
WHERE closes > opens GROUP BY start"""


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user: lifetime, volume, longest daily streak and most common start hour."""
    return engagement.user_engagement_profile(
        minute_activity(load(spark, data_dir, "click_log"))
    )


USER_ENGAGEMENT_PROFILE_SQL = f"""
WITH labelled AS MATERIALIZED {LABELLED_CLICKS},
streaks AS (
    SELECT user_id, count(*) AS days FROM (
        SELECT user_id,
            click_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY click_date) AS INT)
                AS streak
        FROM (SELECT DISTINCT user_id, click_date FROM labelled))
    GROUP BY user_id, streak
), hours AS (
    SELECT user_id, CAST(hour(click_timestamp AT TIME ZONE 'UTC') AS INT) AS usual_hour
    FROM labelled WHERE is_session_start GROUP BY user_id, usual_hour
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, usual_hour) = 1
)
SELECT * FROM (
    SELECT user_id, min(click_timestamp) AS first_click, max(click_timestamp) AS last_click,
        count(*) AS clicks, max(session_number) AS sessions, {TOTAL_MINUTES},
        count(DISTINCT click_date) AS active_days
    FROM labelled GROUP BY user_id)
JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY ALL) USING (user_id)
JOIN hours USING (user_id)"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose session count deviates from the recent median for the same weekday."""
    return audience.traffic_anomalies(load(spark, data_dir, "click_log"))


TRAFFIC_ANOMALIES_SQL = f"""
WITH daily AS MATERIALIZED (
    SELECT click_date AS session_date, count(*) FILTER (is_session_start) AS sessions
    FROM {LABELLED_CLICKS} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE
        AS session_date
    FROM daily
), judged AS (
    SELECT calendar.session_date, coalesce(any_value(daily.sessions), 0) AS sessions,
        CAST(median(past.sessions) AS DOUBLE) AS baseline
    FROM calendar LEFT JOIN daily USING (session_date)
    JOIN daily past ON calendar.session_date - past.session_date IN (7, 14, 21, 28)
    WHERE past.sessions > 0 GROUP BY calendar.session_date HAVING count(*) = 4
)
SELECT *, CASE WHEN sessions > baseline THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE abs(sessions - baseline) > baseline / 4"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for every date."""
    return audience.rolling_active_users(load(spark, data_dir, "click_log"))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH visits AS (SELECT DISTINCT user_id, {CLICK_DATE} AS visit FROM {VALID_CLICKS}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY)) AS DATE)
        AS report_date
    FROM visits
)
SELECT report_date, count(DISTINCT user_id) FILTER (visit = report_date) AS users_1d,
    count(DISTINCT user_id) FILTER (visit > report_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM calendar LEFT JOIN visits ON visit BETWEEN report_date - 29 AND report_date GROUP BY ALL"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return audience.weekly_cohort_retention(load(spark, data_dir, "click_log"))


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', {CLICK_DATE}) AS DATE) AS monday
    FROM {VALID_CLICKS}
), cohorts AS (
    SELECT user_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INT) AS weeks_since,
    count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, monday, cohort_users"""


def weekly_user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per week."""
    return audience.weekly_user_lifecycle(load(spark, data_dir, "click_log"))


WEEKLY_USER_LIFECYCLE_SQL = f"""
WITH weeks AS (
    SELECT user_id, CAST(date_trunc('week', {CLICK_DATE}) AS DATE) AS monday,
        min(monday) OVER (PARTITION BY user_id) AS joined
    FROM {VALID_CLICKS} GROUP BY user_id, monday
), expected AS (SELECT user_id, monday + 7 AS monday, true AS was_active FROM weeks)
SELECT monday AS week, count(*) FILTER (monday = joined) AS new_users,
    count(joined) FILTER (was_active) AS retained_users,
    count(*) FILTER (monday > joined AND was_active IS NULL) AS returned_users,
    count(*) FILTER (joined IS NULL) AS lapsed_users
FROM weeks FULL JOIN expected USING (user_id, monday)
WHERE monday <= (SELECT max(monday) FROM weeks) GROUP BY monday"""


def click_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 20 clicks within one minute."""
    return audience.click_burst_users(load(spark, data_dir, "click_log"))


CLICK_BURST_USERS_SQL = f"""
SELECT * FROM (
    SELECT user_id,
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(click_timestamp)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS peak_clicks,
        click_timestamp AS burst_start
    FROM (SELECT DISTINCT user_id, click_timestamp FROM {VALID_CLICKS}))
WHERE peak_clicks >= 20
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_clicks DESC, burst_start) = 1"""
