"""Audience reports: active users, retention, click bursts and traffic anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import MICROS_PER_SECOND, period_number, utc_date
from clickmill.operators.session_rule import DEFAULT_RULE, SessionRule
from clickmill.operators.sessions import TIME, USER, daily_activity, filter_valid_clicks
from clickmill.operators.timeline import Timeline
from clickmill.reports.activity import sessions_per_day
from clickmill.sources.scratch import materialize


def clicks_per_user(clicks: DataFrame) -> DataFrame:
    """Count rows per user. Rows with a null user form their own group."""
    return clicks.groupBy(USER).agg(F.count("*").alias("clicks"))


def rolling_active_users(
    clicks: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact active user counts per date for each trailing window in ``window_days``.

    Each visit only covers the dates before the user's next visit, so a user is counted once per
    date without a distinct count. Visits covering the same dates are aggregated before the explode.
    """
    visits = filter_valid_clicks(clicks).select(USER, utc_date(TIME).alias("visit"))
    next_visit = F.lead("visit").over(Window.partitionBy(USER).orderBy("visit"))
    visit_intervals = visits.distinct().select(
        "visit",
        F.least(F.datediff(next_visit, "visit"), F.lit(max(window_days))).alias("days"),
    )
    counts_by_age = (
        visit_intervals.groupBy("visit", "days")
        .count()
        .selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .selectExpr("date_add(visit, age) AS report_date", "age", "count")
    )
    date_spine = (
        visits.agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
        .selectExpr("first", "explode(sequence(0, datediff(last, first))) AS day")
        .selectExpr("date_add(first, day) AS report_date", "true AS in_calendar")
    )
    user_count_exprs = [
        F.expr(f"sum(IF(age < {days}, count, 0)) AS users_{days}d")
        for days in window_days
    ]
    return (
        counts_by_age.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(*user_count_exprs, F.max("in_calendar").alias("in_calendar"))
        .filter("in_calendar")
        .drop("in_calendar")
    )


def weekly_cohort_retention(clicks: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    return (
        _get_active_weeks(clicks)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(USER)))
        .groupBy(
            "cohort_week",
            F.expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def weekly_user_lifecycle(clicks: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed users per week.

    Retained users were also active the previous week, and returned users are active again after
    a gap. Lapsed users were active the previous week but not the current one. Weeks after the last
    click, and weeks in which all four counts are zero, are omitted.
    """
    user_window = Window.partitionBy(USER).orderBy("week")
    adjacent_weeks = {
        "before": F.lag("week").over(user_window),
        "after": F.lead("week").over(user_window),
    }
    transitions_expr = """stack(2,
        week, CASE WHEN before IS NULL THEN 'new' WHEN before = week - 7 THEN 'retained'
            ELSE 'returned' END,
        week + 7, IF(after <=> week + 7, NULL, 'lapsed')) AS (week, change)"""
    stages = ("new", "retained", "returned", "lapsed")
    return (
        _get_active_weeks(clicks)
        .withColumns(adjacent_weeks)
        .selectExpr(transitions_expr)
        .groupBy("week")
        .agg(
            *[
                F.count_if(F.col("change") == stage).alias(f"{stage}_users")
                for stage in stages
            ]
        )
        .filter(F.col("week") <= _get_latest_click_date(clicks))
    )


def click_burst_users(
    clicks: DataFrame, min_clicks: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Return users with a click burst, along with the size and start time of their largest one.

    A burst is at least ``min_clicks`` distinct click timestamps within ``window_seconds``. Clicks
    are first filtered to those that could be in any burst, then to those that could be in a burst
    as large as the user's busiest fixed period. Each remaining click emits an entry and an exit
    event for the sliding window, and a running sum gives the number of clicks in the window.
    """
    click_times = filter_valid_clicks(clicks).select(
        USER,
        period_number(TIME, window_seconds).alias("period"),
        F.unix_micros(TIME).alias("at"),
    )
    candidates = materialize(
        _filter_burst_candidates(click_times, F.lit(min_clicks)).distinct()
    )
    max_period_count = F.max("count").over(Window.partitionBy(USER))
    candidates = materialize(_filter_burst_candidates(candidates, max_period_count))

    entry_time_expr = f"at - {window_seconds * MICROS_PER_SECOND} + 1"
    window_events = candidates.selectExpr(
        USER, f"stack(2, {entry_time_expr}, false, at, true) AS (at, leaves)"
    )
    return (
        Timeline.of(window_events, USER, ["at", "leaves"])
        .with_sum_before("clicks", F.expr("IF(leaves, -1, 1)"))
        .finish()
        .filter(f"leaves AND clicks >= {min_clicks}")
        .groupBy(USER)
        .agg(
            F.max("clicks").alias("peak_clicks"),
            F.expr("timestamp_micros(max_by(at, (clicks, -at))) AS burst_start"),
        )
    )


def traffic_anomalies(
    clicks: DataFrame, tolerance: float = 0.25, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return dates whose session count deviates from the baseline by more than ``tolerance``.

    The baseline is the median for the same weekday over the previous four weeks, and ``tolerance``
    is a fraction of it. A date is evaluated only if all four of those days had sessions.
    """
    history = sessions_per_day(daily_activity(clicks, rule)).selectExpr(
        "*", "explode(sequence(0, 4)) AS weeks_ago"
    )
    return (
        history.withColumn("earlier", F.expr("IF(weeks_ago > 0, sessions, NULL)"))
        .groupBy(F.expr("date_add(session_date, 7 * weeks_ago) AS session_date"))
        .agg(
            F.expr("sum(IF(weeks_ago = 0, sessions, 0)) AS sessions"),
            F.expr("IF(count(earlier) = 4, median(earlier), NULL) AS baseline"),
        )
        .filter(F.col("session_date") <= _get_latest_click_date(clicks))
        .filter(F.expr("abs(sessions - baseline)") > F.col("baseline") * tolerance)
        .selectExpr("*", "IF(sessions > baseline, 'high', 'low') AS direction")
    )


def _get_active_weeks(clicks: DataFrame) -> DataFrame:
    week = F.trunc(utc_date(TIME), "week").alias("week")
    return filter_valid_clicks(clicks).select(USER, week).distinct()


def _get_latest_click_date(clicks: DataFrame) -> Column:
    return filter_valid_clicks(clicks).agg(utc_date(F.max(TIME))).scalar()


def _filter_burst_candidates(click_times: DataFrame, burst_size: Column) -> DataFrame:
    """Keep each user's clicks in or adjacent to periods with at least ``burst_size / 2`` clicks.

    A burst spans at most two consecutive periods, so one of them contains at least half its clicks.
    """
    period_counts = (
        click_times.groupBy(USER, "period").count().withColumn("size", burst_size)
    )
    candidate_periods = period_counts.filter("2 * count >= size").selectExpr(
        USER, "explode(sequence(period - 1, period + 1)) AS period"
    )
    # Materialize the periods so Spark knows their size and can broadcast them if they are small.
    return click_times.join(
        materialize(candidate_periods), [USER, "period"], "left_semi"
    )
