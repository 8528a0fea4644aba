"""Queries over each user's click and event history: gaps, ranks and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.dedup import dedup_by_key
from clickmill.operators.history import nth_clicks, with_gaps, with_rank
from clickmill.operators.sessions import TIME, USER
from clickmill.plans.shared_sql import VALID_CLICKS, epoch_seconds_sql
from clickmill.sources.datasets import load

_EVENT = ["event_id", USER, "ts"]

_ORDERED_EVENTS = """(
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS previous_click,
        rank() OVER (PARTITION BY user_id ORDER BY ts) AS click_rank
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)"""
_EVENT_GAP = f"({epoch_seconds_sql('ts')} - {epoch_seconds_sql('previous_click')})"


def _load_events_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_gaps(
        load(spark, data_dir, "events").select(*_EVENT),
        time="ts",
        tiebreak=["event_id"],
    )


def previous_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the timestamp of the user's previous event."""
    return _load_events_with_gaps(spark, data_dir).select(*_EVENT, "previous_click")


PREVIOUS_CLICK_SQL = (
    f"SELECT event_id, user_id, ts, previous_click FROM {_ORDERED_EVENTS}"
)


def gap_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the whole minutes since the user's previous event."""
    return _load_events_with_gaps(spark, data_dir).select(*_EVENT, "gap_minutes")


GAP_MINUTES_SQL = f"""
SELECT event_id, user_id, ts, CAST({_EVENT_GAP} // 60 AS INT) AS gap_minutes
FROM {_ORDERED_EVENTS}"""


def gap_minutes_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the fractional minutes since the user's previous event."""
    return _load_events_with_gaps(spark, data_dir).select(*_EVENT, "gap_fractional")


GAP_MINUTES_FRACTIONAL_SQL = f"""
SELECT event_id, user_id, ts, {_EVENT_GAP} / 60 AS gap_fractional FROM {_ORDERED_EVENTS}"""


def click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's events by timestamp."""
    return with_rank(load(spark, data_dir, "events").select(*_EVENT), time="ts")


CLICK_RANK_SQL = f"SELECT event_id, user_id, ts, click_rank FROM {_ORDERED_EVENTS}"


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with the user's previous click timestamp and the gap between them."""
    return with_gaps(load(spark, data_dir, "click_log").select(USER, TIME)).drop(
        "gap_seconds"
    )


CLICK_GAPS_SQL = f"""
SELECT user_id, click_timestamp, previous_click, CAST(pause // 60 AS INT) AS gap_minutes,
    pause / 60 AS gap_fractional
FROM (
    SELECT *,
        lag(click_timestamp) OVER (PARTITION BY user_id ORDER BY click_timestamp) AS previous_click,
        {epoch_seconds_sql(TIME)} - {epoch_seconds_sql("previous_click")} AS pause
    FROM {VALID_CLICKS})"""


def click_rank_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's epoch seconds and its rank in the user's history."""
    ranked_df = with_rank(load(spark, data_dir, "click_log").select(USER, TIME))
    return ranked_df.select(
        USER, F.unix_seconds(TIME).alias("epoch_seconds"), "click_rank"
    )


CLICK_RANK_EPOCH_SQL = f"""
SELECT user_id, {epoch_seconds_sql(TIME)} AS epoch_seconds,
    rank() OVER (PARTITION BY user_id ORDER BY click_timestamp) AS click_rank
FROM {VALID_CLICKS}"""


def nth_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first, third and hundredth click."""
    return nth_clicks(load(spark, data_dir, "click_log"), [1, 3, 100])


NTH_CLICK_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY click_timestamp) AS INT) AS n,
    click_timestamp
FROM {VALID_CLICKS} QUALIFY n IN (1, 3, 100)"""


def dedup_events_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by user and event type, keeping the full row with the lowest event ID."""
    order = [
        F.asc_nulls_last(column) for column in ("event_id", "ts", "value", "props")
    ]
    return dedup_by_key(load(spark, data_dir, "events"), [USER, "event_type"], order)


DEDUP_EVENTS_BY_KEY_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type ORDER BY event_id, ts, value, props) = 1"""
