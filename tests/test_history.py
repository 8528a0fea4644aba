"""Tests for gaps, ranks and nth clicks when high-volume users are split into slices."""

import itertools
from collections import Counter
from datetime import datetime

import pytest

from clickmill import nth_clicks, with_gaps, with_rank
from tests.brute_force import group_click_times_by_user, seconds_between
from tests.samples import (
    at,
    count_rows,
    create_clicks_df,
    make_df,
    generate_random_clicks,
)

CLICKS = [
    *generate_random_clicks(seed=4, clicks_each=80),
    (None, at(0)),
    ("rapid", None),
]


def test_gaps_handle_slice_boundaries_and_duplicates(spark, small_slices):
    expected = Counter()
    for user, timestamps in group_click_times_by_user(CLICKS).items():
        expected[user, timestamps[0], None, None, None, None] += 1
        for previous, current in itertools.pairwise(timestamps):
            seconds = seconds_between(previous, current)
            expected[user, current, previous, seconds, seconds // 60, seconds / 60] += 1
    assert count_rows(with_gaps(create_clicks_df(spark, CLICKS))) == expected


@pytest.mark.parametrize(
    "clicks", [CLICKS, [click for click in CLICKS if click[0] != "copied"]]
)
def test_ties_share_a_rank_and_skip_subsequent_ranks(spark, small_slices, clicks):
    expected = Counter(
        (user, timestamp, timestamps.index(timestamp) + 1)
        for user, timestamps in group_click_times_by_user(clicks).items()
        for timestamp in timestamps
    )
    assert count_rows(with_rank(create_clicks_df(spark, clicks))) == expected


@pytest.mark.parametrize("places", [[1, 3, 100], [2, 300, 301, 1100]])
def test_nth_clicks_assigns_distinct_positions_to_ties(spark, small_slices, places):
    expected = Counter(
        (user, n, timestamps[n - 1])
        for user, timestamps in group_click_times_by_user(CLICKS).items()
        for n in places
        if n <= len(timestamps)
    )
    assert count_rows(nth_clicks(create_clicks_df(spark, CLICKS), places)) == expected


def test_timestamp_ntz_gaps_ignore_session_time_zone_dst(spark):
    rows = [("u", datetime(2024, 3, 10, hour, 30)) for hour in range(5)]
    events_df = make_df(spark, rows, "user_id STRING, ts TIMESTAMP_NTZ")
    assert count_rows(with_gaps(events_df, time="ts"), "gap_minutes") == {
        (None,): 1,
        (60,): 4,
    }
