"""Sessionization tests against hand-computed results and a brute-force reference."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickmill import (
    SessionRule,
    daily_activity,
    minute_activity,
    roll_up_sessions,
    sessionize,
)
from clickmill.operators.timeline import SLICE, Timeline
from clickmill.reports import activity
from clickmill.reports.limits import session_limit_sweep
from tests import brute_force
from tests.samples import (
    at,
    count_rows,
    create_clicks_df,
    make_df,
    generate_random_clicks,
)

# Case name -> (click offsets in seconds, expected session numbers, expected active minutes).
EDGE_CASES = {
    "one click": ([0], [1], [0]),
    "idle limit is inclusive": ([0, 1800, 3659, 5519], [1, 1, 1, 2], [0, 30, 30, 0]),
    "cap restarts where it strikes": (
        range(0, 18001, 1800),
        [1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 3],
        [0, 30, 30, 30, 30, 0, 30, 30, 30, 30, 0],
    ),
    "short gaps add nothing": ([0, 59, 118, 177], [1, 1, 1, 1], [0, 0, 0, 0]),
    "cut gaps outlast two hours": (
        [0, 1859, 3718, 5577, 7436],
        [1] * 5,
        [0, 30, 30, 30, 30],
    ),
    "fractions go before subtracting": ([0.9, 1860.1], [1, 2], [0, 0]),
    "tie": ([0, 0, 600], [1, 1, 1], [0, 0, 10]),
    "tie at the cap splits once": (
        [0, 1800, 3600, 5400, 7200, 7260, 7260],
        [1, 1, 1, 1, 1, 2, 2],
        [0, 30, 30, 30, 30, 0, 0],
    ),
}

RULES = [
    SessionRule(),
    SessionRule(wall_clock=True),
    SessionRule(idle_minutes=30, cap_minutes=2),
    SessionRule(idle_minutes=3, cap_minutes=1, wall_clock=True),
]


def assert_labels_match_brute_force(spark, clicks, rule):
    sessionized_df = sessionize(create_clicks_df(spark, clicks), rule).drop(
        "session_id"
    )
    assert count_rows(sessionized_df) == Counter(brute_force.label(clicks, rule))


def test_sessions_and_reports_match_hand_computed_example(spark):
    times = ["11:00", "12:10", "13:00", "13:50", "14:40", "15:30", "16:20", "16:50"]
    clicks = [("u1", datetime.fromisoformat(f"2018-01-01 {time}")) for time in times]
    clicks += [("u2", datetime(2018, 1, day, 11)) for day in (1, 2)]
    clicks_df = create_clicks_df(spark, clicks)
    expected_ids = [f"u1-{number}" for number in (1, 2, 3, 4, 5, 6, 7, 7)] + [
        "u2-1",
        "u2-2",
    ]
    assert [
        row.session_id for row in sorted(sessionize(clicks_df).collect())
    ] == expected_ids

    minutes_df = minute_activity(clicks_df)
    jan_1 = date(2018, 1, 1)
    jan_2 = date(2018, 1, 2)
    assert count_rows(activity.sessions_per_day(minutes_df)) == Counter(
        [(jan_1, 8), (jan_2, 1)]
    )
    assert count_rows(activity.clicks_per_session_day(minutes_df)) == {
        (1, 1): 7,
        (1, 2): 1,
        (2, 1): 1,
    }
    assert count_rows(activity.user_time_per_day(minutes_df)) == Counter(
        [("u1", jan_1, 30), ("u2", jan_1, 0), ("u2", jan_2, 0)]
    )


def test_sessionize_overwrites_existing_session_columns(spark):
    sessionized_df = sessionize(create_clicks_df(spark, [("u", at(0)), ("u", at(600))]))
    resessionized_df = sessionize(sessionized_df, SessionRule(idle_minutes=5))
    assert resessionized_df.columns == sessionized_df.columns
    assert count_rows(resessionized_df, "session_id") == {("u-1",): 1, ("u-2",): 1}


def test_session_rule_edge_cases(spark):
    expected = Counter(
        (case, at(second), f"{case}-{number}", minutes)
        for case, columns in EDGE_CASES.items()
        for second, number, minutes in zip(*columns, strict=True)
    )
    clicks = [row[:2] for row in expected.elements()] + [(None, at(0)), ("tie", None)]
    sessionized_df = sessionize(create_clicks_df(spark, reversed(clicks)))
    assert (
        count_rows(
            sessionized_df, "user_id", "click_timestamp", "session_id", "active_minutes"
        )
        == expected
    )


@pytest.mark.parametrize("rule", RULES, ids=repr)
def test_sessionize_matches_brute_force_with_hot_keys_and_duplicates(
    spark, small_slices, rule
):
    assert_labels_match_brute_force(spark, generate_random_clicks(seed=rule.cap), rule)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
)
@given(
    gaps=st.lists(
        st.lists(st.integers(0, 400), min_size=20, max_size=60), min_size=3, max_size=6
    ),
    rule=st.builds(SessionRule, st.integers(1, 6), st.integers(1, 12), st.booleans()),
    start=st.sampled_from([0, -int(at(0).timestamp()) - 2000]),
)
def test_sessionize_matches_brute_force_on_generated_histories(
    spark, gaps, rule, start
):
    clicks = [
        (str(user), at(start + sum(user_gaps[:index])))
        for user, user_gaps in enumerate(gaps)
        for index in range(len(user_gaps))
    ]
    assert_labels_match_brute_force(spark, clicks, rule)


def test_timeline_splits_hot_keys_into_small_slices(spark, small_slices):
    clicks = generate_random_clicks(seed=1)
    timeline = Timeline.of(
        create_clicks_df(spark, clicks), "user_id", ["click_timestamp"]
    )
    assert {"rapid", "copied"} <= set(timeline.busy_keys)
    assert timeline.piles
    assert max(count_rows(timeline.rows, "user_id", SLICE).values()) < len(clicks) / 20


@pytest.mark.parametrize(
    "rule", [rule for rule in RULES if not rule.wall_clock], ids=repr
)
def test_minute_rollup_matches_click_level_sessions(spark, rule):
    clicks = generate_random_clicks(seed=2)
    sessions_df = roll_up_sessions(
        minute_activity(create_clicks_df(spark, clicks), rule)
    )
    assert count_rows(sessions_df.drop("session_number")) == Counter(
        brute_force.sessions(clicks, rule)
    )


@pytest.mark.parametrize(
    "rule", [rule for rule in RULES if not rule.wall_clock], ids=repr
)
def test_daily_activity_matches_brute_force_totals(spark, rule):
    clicks = generate_random_clicks(seed=5)
    daily_df = daily_activity(create_clicks_df(spark, clicks), rule)
    assert count_rows(daily_df) == brute_force.compute_daily_totals(clicks, rule)


@pytest.fixture
def never_idle(spark):
    """Yield weeks of continuous clicks, with each user's days spanning several small Arrow batches."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rng = random.Random(4)
    gaps_by_user = {
        "tab": [0, 7, 59, 60, 61, 179],
        "poll": [60, 1800],
        "rests": [900] * 200 + [4000],
    }
    spark.conf.set(conf_key, 7)
    yield [
        (user, at(second))
        for user, gap_choices in gaps_by_user.items()
        for second in accumulate(rng.choices(gap_choices, k=4000))
    ]
    spark.conf.unset(conf_key)


@pytest.mark.parametrize("rule", [*RULES[:2], SessionRule(1500, 4000)], ids=repr)
def test_session_state_propagates_across_days_of_continuous_activity(
    spark, never_idle, rule
):
    assert_labels_match_brute_force(spark, never_idle, rule)
    if not rule.wall_clock:
        clicks_df = create_clicks_df(spark, never_idle)
        expected = brute_force.sessions(never_idle, rule)
        sessions_df = roll_up_sessions(minute_activity(clicks_df, rule))
        assert count_rows(sessions_df.drop("session_number")) == Counter(expected)
        assert count_rows(
            daily_activity(clicks_df, rule)
        ) == brute_force.compute_daily_totals(never_idle, rule)
        [sweep_row] = session_limit_sweep(clicks_df, [rule.idle], [rule.cap]).collect()
        assert sweep_row.sessions == len(expected)
        assert sweep_row.active_minutes == sum(session[-1] for session in expected)


def test_dense_click_history_preserves_all_gaps(spark):
    gaps = random.Random(6).choices(
        [1, 2, 59, 60, 61, 1860], [900, 90, 4, 4, 4, 0.1], k=12_000
    )
    clicks = [("u", at(second)) for second in accumulate(gaps)]
    rule = SessionRule(30, 7)
    assert_labels_match_brute_force(spark, clicks, rule)
    [sweep_row] = session_limit_sweep(
        create_clicks_df(spark, clicks), [rule.idle], [rule.cap]
    ).collect()
    expected = brute_force.sessions(clicks, rule)
    assert sweep_row.sessions == len(expected)
    assert sweep_row.active_minutes == sum(session[-1] for session in expected)


def test_tiebreak_determines_which_event_gets_active_minutes(spark, small_slices):
    rows = [(0, 7, at(0), "kept")] + [
        (event_id, 7, at(600), "kept") for event_id in range(99, 0, -1)
    ]
    events_df = make_df(
        spark, rows, "event_id BIGINT, account BIGINT, ts TIMESTAMP_NTZ, state STRING"
    )
    sessionized_df = sessionize(
        events_df, user="account", time="ts", tiebreak=["event_id"]
    )
    expected = Counter((row[0], "kept", "7-1", 10 * (row[0] == 1)) for row in rows)
    assert (
        count_rows(sessionized_df, "event_id", "state", "session_id", "active_minutes")
        == expected
    )


def test_limit_sweep_matches_separate_run_per_limit_pair(spark):
    clicks = generate_random_clicks(seed=3)
    expected = Counter()
    for idle in (1, 30):
        uncapped_count = len(brute_force.sessions(clicks, SessionRule(idle, 10**9)))
        for cap in (2, 45, 120):
            sessions = brute_force.sessions(clicks, SessionRule(idle, cap))
            active_minutes = sum(session[-1] for session in sessions)
            expected[
                idle, cap, len(sessions), len(sessions) - uncapped_count, active_minutes
            ] += 1
    assert (
        count_rows(
            session_limit_sweep(create_clicks_df(spark, clicks), [1, 30], [2, 45, 120])
        )
        == expected
    )


def test_gap_across_midnight_is_attributed_to_later_date(spark):
    times = [datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 9, 10), at(6600), at(7800)]
    minutes_df = minute_activity(
        create_clicks_df(spark, [("u", time) for time in times])
    )
    jan_1 = date(2024, 1, 1)
    jan_31 = date(2024, 1, 31)
    feb_1 = date(2024, 2, 1)
    assert count_rows(activity.sessions_per_day(minutes_df)).keys() == {
        (jan_1, 1),
        (jan_31, 1),
    }
    assert count_rows(activity.user_time_per_month(minutes_df)).keys() == {
        ("u", jan_1, 10),
        ("u", feb_1, 20),
    }
    assert count_rows(
        activity.user_time_by_period_number(minutes_df).drop("user_id")
    ).keys() == {
        ("day", 1, 30),
        ("day", 31, 0),
        ("month", 1, 10),
        ("month", 2, 20),
    }


def test_invalid_or_unsupported_rules_raise_value_error(spark):
    with pytest.raises(ValueError, match="at least one minute"):
        SessionRule(cap_minutes=0)
    with pytest.raises(ValueError, match="wall-clock"):
        minute_activity(create_clicks_df(spark, []), SessionRule(wall_clock=True))
