"""Sessionization, transition and funnel queries over the events table."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.session_rule import SessionRule
from clickmill.operators.sessions import USER, sessionize
from clickmill.plans.shared_sql import labelled_clicks_sql
from clickmill.reports import journeys
from clickmill.sources.datasets import load
from clickmill.sources.scratch import materialize

EVENT_RULE = SessionRule(idle_minutes=720, cap_minutes=1440)

_LABELLED_EVENTS = labelled_clicks_sql(
    "events", idle=720, cap=1440, time="ts", tiebreak="event_id"
)


def _load_sessionized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(
        load(spark, data_dir, "events"), EVENT_RULE, time="ts", tiebreak=["event_id"]
    )


def _materialize_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = _load_sessionized_events(spark, data_dir)
    return materialize(events_df.select("session_id", "ts", "event_id", "event_type"))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 12-hour idle timeout and a 24-hour cap on active time."""
    events_df = _load_sessionized_events(spark, data_dir)
    return events_df.select("event_id", USER, "ts", "session_id", "active_minutes")


SESSIONIZE_EVENTS_SQL = f"""
SELECT event_id, user_id, ts, session_id, active_minutes FROM {_LABELLED_EVENTS}"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types within sessions, including session starts."""
    return journeys.event_transitions(_materialize_session_events(spark, data_dir))


EVENT_TRANSITIONS_SQL = f"""
SELECT from_type, event_type AS to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM (
    SELECT event_type, lag(event_type) OVER (
        PARTITION BY session_id ORDER BY ts, event_id, event_type) AS from_type
    FROM {_LABELLED_EVENTS} WHERE event_type IS NOT NULL)
GROUP BY from_type, event_type"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the view, click, purchase funnel."""
    return journeys.session_funnel(
        _materialize_session_events(spark, data_dir), ["view", "click", "purchase"]
    )


SESSION_FUNNEL_SQL = f"""
WITH labelled AS MATERIALIZED {_LABELLED_EVENTS},
viewed AS (
    SELECT session_id, min(ts) AS since FROM labelled WHERE event_type = 'view' GROUP BY ALL
), clicked AS (
    SELECT session_id, min(ts) AS since FROM labelled JOIN viewed USING (session_id)
    WHERE event_type = 'click' AND ts > viewed.since GROUP BY ALL
), bought AS (
    SELECT DISTINCT session_id FROM labelled JOIN clicked USING (session_id)
    WHERE event_type = 'purchase' AND ts > since
)
SELECT 1 AS step, 'view' AS event_type, count(*) AS sessions FROM viewed
UNION ALL SELECT 2, 'click', count(*) FROM clicked
UNION ALL SELECT 3, 'purchase', count(*) FROM bought"""
