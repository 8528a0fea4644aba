"""Tests that click streams match batch results across restarts and micro-batch replays."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickmill.streaming.active_users import track_active_users, ensure_window_table
from clickmill.streaming.batches import read_batches
from clickmill.streaming.clicks import read_click_stream
from clickmill.streaming.daily_time import (
    current_days,
    ensure_daily_time_table,
    track_daily_time,
)
from clickmill.streaming.sessions import FINISHED_SESSION_SCHEMA, emit_sessions
from tests import brute_force
from tests.samples import at, count_rows, make_df, generate_random_clicks
from tests.streams import FileStreamHarness, run_with_batch_replay

HOUR = timedelta(hours=1)
DAILY_METRIC_COLUMNS = ["user_id", "click_date", "sessions", "active_minutes"]


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def run_incremental_loads(feed, start_query):
    """Stream on-time, late and future-dated clicks in three loads.

    Yield the cumulative click log after each load.
    """
    rng = random.Random(9)
    hours_late = [0, 0.5, 1, 1, 1, 5, 23.9, 24, 70, -3]
    log = [
        (event_time, user, event_time + rng.choice(hours_late) * HOUR)
        for user, event_time in generate_random_clicks(seed=9)
    ]
    log = sorted(
        [*log, (None, "u", at(0)), (at(0), None, at(0))], key=lambda row: row[2]
    )
    for start, end in [(0, 500), (500, 1100), (1100, len(log))]:
        feed.publish(make_df(feed.spark, log[start:end], "click_log"))
        if start == 500:
            run_with_batch_replay(start_query)
        else:
            start_query().awaitTermination()
        yield log[:end]


def accepted(log):
    return [
        (user, event_time)
        for event_time, user, loaded_at in log
        if None not in (event_time, user)
        and event_time <= loaded_at < event_time + 24 * HOUR
    ]


def test_finalized_sessions_are_emitted_exactly_once(feed):
    clicks_df = read_click_stream(feed.spark, feed.source)
    output = feed.folder("sessions")
    quarantine = feed.folder("rejected")
    for log in run_incremental_loads(
        feed, lambda: emit_sessions(clicks_df, output, quarantine, feed.run)
    ):
        cutoff = max(event_time for _, event_time in accepted(log)) - 25 * HOUR
        finalized = [
            session
            for session in brute_force.sessions(accepted(log))
            if session[2] < cutoff
        ]
        assert count_rows(
            read_batches(feed.spark, output, FINISHED_SESSION_SCHEMA)
        ) == Counter(finalized)
    reason_counts = count_rows(read_batches(feed.spark, quarantine, "reason STRING"))
    assert finalized
    assert reason_counts.total() == len(log) - len(accepted(log))
    assert reason_counts.keys() == {("no_user",), ("no_time",), ("future",), ("late",)}


def test_daily_time_matches_batch_result_after_each_load(feed, table_name):
    clicks_df = read_click_stream(feed.spark, feed.source)
    report_table = ensure_daily_time_table(feed.spark, table_name)
    for log in run_incremental_loads(
        feed, lambda: track_daily_time(clicks_df, report_table, feed.run)
    ):
        metrics = count_rows(current_days(report_table.read()), *DAILY_METRIC_COLUMNS)
        assert metrics == brute_force.compute_daily_totals(
            (user, event_time) for event_time, user, _ in log
        )


def test_windows_count_distinct_users_across_batches(feed, table_name):
    clicks_df = read_click_stream(feed.spark, feed.source)
    table = ensure_window_table(feed.spark, table_name)
    for log in run_incremental_loads(
        feed, lambda: track_active_users(clicks_df, table, feed.run)
    ):
        users_by_window = defaultdict(list)
        for user, event_time in accepted(log):
            latest_window_start = event_time.replace(
                minute=event_time.minute // 15 * 15, second=0, microsecond=0
            )
            for slide_offset in range(4):
                users_by_window[latest_window_start - slide_offset * HOUR / 4].append(
                    user
                )
        expected = Counter(
            (start, len(users), len(set(users)))
            for start, users in users_by_window.items()
        )
        assert count_rows(table.read(), "window_start", "clicks", "users") == expected


def test_late_click_shifts_capped_sessions_without_reading_unaffected_partitions(
    feed, table_name
):
    clicks_df = read_click_stream(feed.spark, feed.source)
    report_table = ensure_daily_time_table(
        feed.spark, table_name, feed.folder("report")
    )
    day_seconds = 86_400
    continuous_clicks = [
        ("tab", at(second)) for second in range(0, 4 * day_seconds, 1500)
    ]
    loads = [
        [*continuous_clicks, ("tab", at(-60 * day_seconds))],
        [("tab", at(-1500)), ("tab", at(-400 * day_seconds))],
    ]
    for load in loads:
        feed.publish(
            make_df(
                feed.spark,
                [(event_time, user, at(0)) for user, event_time in load],
                "click_log",
            )
        )
        track_daily_time(clicks_df, report_table, feed.run).awaitTermination()
        # Deliberately corrupt the old partition's file so that reading it fails the test.
        [file] = (feed.root / "report").glob(
            f"*/period={at(-60 * day_seconds).date()}/part-*"
        )
        file.write_bytes(b"not parquet")
    readable_partitions = [
        name
        for name in report_table.partitions()
        if name != str(at(-60 * day_seconds).date())
    ]
    metrics = count_rows(
        current_days(report_table.read(readable_partitions)), *DAILY_METRIC_COLUMNS
    )
    assert metrics == brute_force.compute_daily_totals(continuous_clicks + loads[1])


def run_out_of_order_loads(feed, start_query):
    for event_time in (at(5 * 86_400), at(0)):
        feed.publish(make_df(feed.spark, [(event_time, "u", event_time)], "click_log"))
        start_query().awaitTermination()


def test_session_stream_quarantines_out_of_order_load(feed):
    clicks_df = read_click_stream(feed.spark, feed.source)
    quarantine = feed.folder("rejected")
    run_out_of_order_loads(
        feed, lambda: emit_sessions(clicks_df, feed.folder("out"), quarantine, feed.run)
    )
    assert count_rows(read_batches(feed.spark, quarantine, "reason STRING")) == {
        ("out_of_order",): 1
    }


def test_window_stream_fails_on_out_of_order_load(feed, table_name):
    clicks_df = read_click_stream(feed.spark, feed.source)
    table = ensure_window_table(feed.spark, table_name)
    with pytest.raises(StreamingQueryException, match="out of order"):
        run_out_of_order_loads(
            feed, lambda: track_active_users(clicks_df, table, feed.run)
        )
