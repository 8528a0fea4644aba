"""Tests for report edge cases that the sample tables do not cover."""

import bisect
from collections import Counter
from datetime import date

import pytest

from clickmill import minute_activity
from clickmill.reports import activity, audience, engagement, journeys
from tests.brute_force import group_click_times_by_user
from tests.samples import (
    at,
    count_rows,
    create_clicks_df,
    make_df,
    generate_random_clicks,
)

EVE = date(2024, 1, 31)
NEXT_DAY = date(2024, 2, 1)
MIDNIGHT_OFFSET_SECONDS = 7200


@pytest.mark.parametrize(("min_clicks", "seconds"), [(3, 60), (7, 10)])
def test_click_bursts_match_brute_force_sliding_window(
    spark, small_slices, min_clicks, seconds
):
    clicks = generate_random_clicks(seed=11) + [
        ("flood", at(59.9 + step / 1000)) for step in range(500)
    ]
    clicks += [("too slow", at(second)) for second in (0, 30, 60)]
    clicks += [("just in time", at(second)) for second in (30, 60, 89.999999)]
    expected = Counter()
    for user, times in group_click_times_by_user(set(clicks)).items():
        window_ends = [
            bisect.bisect_left(times, time + (at(seconds) - at(0))) for time in times
        ]
        counts = [end - start for start, end in enumerate(window_ends)]
        if max(counts) >= min_clicks:
            expected[user, max(counts), times[counts.index(max(counts))]] += 1
    bursts_df = audience.click_burst_users(
        create_clicks_df(spark, clicks), min_clicks, seconds
    )
    assert count_rows(bursts_df) == expected


def test_sessions_stay_open_across_midnight(spark):
    clicks = [
        ("a", MIDNIGHT_OFFSET_SECONDS - 90),
        ("a", MIDNIGHT_OFFSET_SECONDS + 70),
        ("b", MIDNIGHT_OFFSET_SECONDS - 30),
        ("b", MIDNIGHT_OFFSET_SECONDS),
    ]
    clicks += [
        ("c", MIDNIGHT_OFFSET_SECONDS + 119),
        ("d", MIDNIGHT_OFFSET_SECONDS + 120),
    ]
    minutes_df = minute_activity(
        create_clicks_df(spark, [(user, at(second)) for user, second in clicks])
    )
    assert count_rows(engagement.peak_concurrent_sessions(minutes_df)) == Counter(
        [
            (EVE, 2, at(MIDNIGHT_OFFSET_SECONDS - 60)),
            (NEXT_DAY, 2, at(MIDNIGHT_OFFSET_SECONDS)),
        ]
    )
    assert count_rows(engagement.session_time_per_hour(minutes_df)) == Counter(
        [
            (at(MIDNIGHT_OFFSET_SECONDS - 3600), 2, 120),
            (at(MIDNIGHT_OFFSET_SECONDS), 1, 70),
        ]
    )


def test_month_without_active_minutes_has_ranks_and_null_shares(spark):
    clicks = [
        ("b", at(0)),
        ("", at(0)),
        ("c", at(0)),
        ("z", at(MIDNIGHT_OFFSET_SECONDS)),
        ("z", at(MIDNIGHT_OFFSET_SECONDS + 60)),
    ]
    top_users_df = activity.top_users_per_month(
        minute_activity(create_clicks_df(spark, clicks)), places=2
    )
    assert count_rows(top_users_df, "position", "user_id", "share") == Counter(
        [(1, "", None), (2, "b", None), (1, "z", 1.0)]
    )


def test_clicks_loaded_exactly_at_midnight_are_not_late(spark):
    log_rows = [(at(second), "u", at(MIDNIGHT_OFFSET_SECONDS)) for second in (0, 3000)]
    log_rows += [
        (at(1500), "u", at(MIDNIGHT_OFFSET_SECONDS + 1e-6)),
        (at(0), "prompt", at(MIDNIGHT_OFFSET_SECONDS)),
    ]
    restated_df = activity.late_click_restatement(make_df(spark, log_rows, "click_log"))
    assert count_rows(restated_df) == {("u", EVE, 2, 1, 0, 50): 1}


def test_day_without_sessions_is_flagged_as_anomaly(spark):
    day_offsets = [0, 7, 14, 21, 29]
    clicks_df = create_clicks_df(
        spark, [("u", at(day * 86_400)) for day in day_offsets]
    )
    assert count_rows(audience.traffic_anomalies(clicks_df)) == {
        (date(2024, 2, 28), 0, 1.0, "low"): 1
    }


def test_funnel_and_transitions_respect_event_order(spark, small_slices):
    paths = {
        "whole": "axbc",
        "backwards": "cba",
        "skips": "ac",
        "long": "b" * 200 + "ab",
    }
    rows = [
        (session_id, at(position), position, event_type)
        for session_id, path in paths.items()
        for position, event_type in enumerate(path)
    ]
    rows.append(("whole", at(0.5), 9, None))
    events_df = make_df(
        spark, rows, "session_id STRING, ts TIMESTAMP, event_id INT, event_type STRING"
    )
    funnel_df = journeys.session_funnel(events_df, ["a", "b", "c"])
    assert count_rows(funnel_df) == Counter([(1, "a", 4), (2, "b", 2), (3, "c", 1)])
    expected_counts = Counter(
        pair for path in paths.values() for pair in zip([None, *path], path)
    )
    transitions_df = journeys.event_transitions(events_df).drop("share")
    assert count_rows(transitions_df) == Counter(
        (*pair, count) for pair, count in expected_counts.items()
    )
