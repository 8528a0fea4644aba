"""Test reports against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime

import pytest

from clickmill import minute_activity, roll_up_sessions
from clickmill.operators.sessions import sessionize_minutes
from clickmill.reports import audience, click_quality, engagement, people
from tests.samples import at, count_rows, create_clicks_df, make_df, create_lines_df


def january_timestamp(day: int, time: str = "12:00") -> datetime:
    """Return a timestamp in January 2024. January 1 is a Monday."""
    return datetime.fromisoformat(f"2024-01-{day:02d} {time}")


def january_date(day: int) -> date:
    return date(2024, 1, day)


def rows(df, *columns) -> list[tuple]:
    return sorted(count_rows(df, *columns).elements())


@pytest.fixture
def weeks(spark):
    """Return clicks covering a week boundary, two inactive weeks, and null users or timestamps."""
    clicks = [
        ("a", january_timestamp(7, "23:59:59")),
        ("a", january_timestamp(8, "00:00")),
        (None, january_timestamp(9)),
    ]
    return create_clicks_df(
        spark,
        [
            *clicks,
            ("b", january_timestamp(1)),
            ("b", january_timestamp(22)),
            ("c", None),
        ],
    )


def test_rolling_active_users_includes_dates_without_clicks(spark):
    clicks = [
        ("a", january_timestamp(1)),
        ("a", january_timestamp(2)),
        ("b", january_timestamp(1)),
        ("b", january_timestamp(5)),
    ]
    clicks_df = create_clicks_df(spark, [*clicks, (None, january_timestamp(9))])
    assert rows(audience.rolling_active_users(clicks_df, (1, 2))) == [
        (january_date(1), 2, 2),
        (january_date(2), 1, 2),
        (january_date(3), 0, 1),
        (january_date(4), 0, 0),
        (january_date(5), 1, 1),
    ]


def test_cohort_weeks_begin_on_monday(weeks):
    columns = [
        "cohort_week",
        "weeks_since",
        "active_users",
        "cohort_users",
        "retention",
    ]
    assert rows(audience.weekly_cohort_retention(weeks), *columns) == [
        (january_date(1), 0, 2, 2, 1.0),
        (january_date(1), 1, 1, 2, 0.5),
        (january_date(1), 3, 1, 2, 0.5),
    ]


def test_lifecycle_counts_new_retained_returned_and_lapsed_users(weeks):
    assert rows(audience.weekly_user_lifecycle(weeks)) == [
        (january_date(1), 2, 0, 0, 0),
        (january_date(8), 0, 1, 0, 1),
        (january_date(15), 0, 0, 0, 1),
        (january_date(22), 0, 0, 1, 0),
    ]


def test_engagement_profile_breaks_peak_hour_ties_by_earliest_hour(spark):
    timestamps = [
        january_timestamp(1, "09:50"),
        january_timestamp(1, "10:05"),
        january_timestamp(2, "20:00"),
    ]
    timestamps += [january_timestamp(3, "20:30"), january_timestamp(5, "09:00")]
    activity_df = minute_activity(
        create_clicks_df(spark, [("u", ts) for ts in timestamps])
    )
    assert rows(engagement.user_engagement_profile(activity_df)) == [
        ("u", timestamps[0], timestamps[-1], 5, 4, 15, 4, 3, 9)
    ]


def test_daily_engagement_groups_sessions_by_start_date(spark):
    clicks = [
        ("a", january_timestamp(1)),
        ("a", january_timestamp(1, "23:55")),
        ("a", january_timestamp(2, "00:04")),
    ]
    clicks += [
        ("b", january_timestamp(1)),
        ("b", january_timestamp(1)),
        ("c", january_timestamp(1)),
        ("c", january_timestamp(1, "12:03")),
    ]
    activity_df = minute_activity(create_clicks_df(spark, clicks))
    assert rows(engagement.daily_session_engagement(activity_df)) == [
        (january_date(1), 4, 3, 0.25, 1.75, 1.5)
    ]


def test_session_summary_assigns_cap_idle_and_last_end_reasons(spark):
    offsets_seconds = [0, 1800, 3600, 5400, 7200, 7200 + 1859, 7200 + 1859 + 1860]
    activity_df = minute_activity(
        create_clicks_df(spark, [("u", at(offset)) for offset in offsets_seconds])
    )
    summary_rows = rows(
        engagement.session_summary(activity_df),
        "session_number",
        "clicks",
        "end_reason",
    )
    assert summary_rows == [(1, 5, "cap"), (2, 1, "idle"), (3, 1, "last")]


def test_load_quality_and_lateness_coverage_at_24_hour_boundary(spark):
    click_log = [
        (january_timestamp(1), "u", january_timestamp(1)),
        (january_timestamp(1), "u", january_timestamp(2)),
        (None, None, january_timestamp(1)),
    ]
    click_log += [
        (january_timestamp(1, "11:59:59"), "u", january_timestamp(2)),
        (january_timestamp(3), "u", january_timestamp(2)),
    ]
    click_log = make_df(spark, click_log, "click_log")
    assert rows(click_quality.click_load_quality(click_log)) == [
        (january_date(1), 2, 1, 1, 0, 0, 0),
        (january_date(2), 3, 0, 0, 1, 1, 1),
    ]
    coverage_df = click_quality.lateness_coverage(click_log, (24, 25))
    assert rows(coverage_df) == [(24, 1, 2, 1 / 3), (25, 3, 0, 1)]


def test_deduplicates_clicks_across_collectors_within_the_same_second(spark):
    log_clicks_df = create_clicks_df(
        spark, [("u", at(0.2)), ("u", at(0.9)), ("u", at(600)), ("u", None)]
    )
    file_clicks_df = create_clicks_df(
        spark, [("u", at(0)), ("u", at(1)), ("U", at(7200))]
    )
    assert rows(click_quality.collector_overlap(log_clicks_df, file_clicks_df)) == [
        (january_date(31), 1, 1, 1),
        (date(2024, 2, 1), 0, 1, 0),
    ]
    session_minutes_df = sessionize_minutes(
        click_quality.merge_click_sources(log_clicks_df, file_clicks_df)
    )
    assert rows(roll_up_sessions(session_minutes_df).drop("session_number")) == [
        ("U", at(7200), at(7200), 1, 0),
        ("u", at(0), at(600), 3, 9),
    ]


def test_golden_record_uses_first_spelling_on_tie_and_last_non_null_location(spark):
    lines = [
        "Name,Age,Location",
        "Vim,7,Orl",
        "Vin,7,Tal",
        "Vin,7,",
        "Vim,7",
        "Vim,8,",
        ",7,Orl",
    ]
    assert rows(people.golden_records(create_lines_df(spark, lines))) == [
        (2, "Vim", "7", "Tal", 2, 4),
        (6, "Vim", "8", None, 1, 1),
    ]
