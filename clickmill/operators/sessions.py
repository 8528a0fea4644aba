"""Sessionization at click, minute and day granularity.

:func:`sessionize` labels every click. :func:`minute_activity` serves reports that do not need
click-level rows: only the first click of a minute can start a session or add a whole active minute,
so clicks are pre-aggregated by user and minute before the shuffle. :func:`daily_activity` serves
reports that need only daily totals, and skips labelling.

All three process each user's days in parallel using state propagated by ``session_days``, so long
histories do not cause skew. :func:`sessionize` also splits high-volume days into slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    period_number,
    utc_date,
)
from clickmill.operators.session_days import CLOSING_STATE, propagate_session_state
from clickmill.operators.session_rule import (
    DEFAULT_RULE,
    STATE,
    STATE_TYPE,
    CAP_SPLIT_POINTS,
    SessionRule,
    Step,
    apply_session_rule,
)
from clickmill.operators.sizing import repartition_by_keys
from clickmill.operators.timeline import Timeline

USER = "user_id"
TIME = "click_timestamp"
HAS_USER_AND_TIME = f"{USER} IS NOT NULL AND {TIME} IS NOT NULL"
DAILY_COLUMNS = [USER, "click_date", "sessions", "active_minutes"]

_CLICK_STEP = Step("_second", "_second")
_MINUTE_STEP = Step("unix_seconds(first_click)", "unix_seconds(last_click)")


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Return the clicks with a non-null user and timestamp."""
    return clicks.filter(HAS_USER_AND_TIME)


def format_session_id(user: str, session_number: str) -> Column:
    """Build a session id of the form ``<user>-<session_number>``."""
    return F.concat(
        F.col(user).cast("string"), F.lit("-"), F.col(session_number).cast("string")
    )


def sessionize(
    clicks: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    *,
    user: str = USER,
    time: str = TIME,
    tiebreak: Sequence[str] = (),
    resume: DataFrame | None = None,
) -> DataFrame:
    """Assign a session to every click with a non-null user and timestamp.

    Adds ``session_number``, ``session_id``, ``is_session_start``, the click's active time
    (``active_minutes``, or ``active_seconds`` for a wall-clock rule) and ``session_time``, the
    session's cumulative active time. Input columns with those names are replaced. Among tied
    clicks, only the first in ``tiebreak`` order can start a session or add active time. ``resume``
    holds the previous ``session_state`` for each user whose history these clicks continue.
    """
    label_cols = [
        "session_number",
        "session_id",
        "is_session_start",
        rule.active_column,
        "session_time",
    ]
    clicks = clicks.drop(*label_cols)
    timeline = Timeline.of(clicks, user, [time, *tiebreak])
    slice_cols = ["_day", *timeline.slice_key[1:]]
    keys = [user, *slice_cols]
    second = epoch_seconds(clicks, time)
    day = F.floor(second / DAY)
    is_large = timeline.tasks > 1
    # Add derived columns after the shuffle, since a scan task may buffer all its rows until then.
    steps = repartition_by_keys(
        timeline.rows, timeline.tasks, [user, day, *slice_cols[1:]]
    )
    steps = steps.withColumns({"_day": day, "_second": second})
    days = steps.groupBy(*keys).agg(
        F.sort_array(F.collect_set("_second")).alias("_seconds")
    )
    states = _compute_day_states(
        days, rule, [user], slice_cols, resume, tasks=timeline.tasks
    )
    # A hash join avoids sorting the clicks. The build side fits, as days never outnumber clicks.
    steps = steps.join(
        states.hint("shuffle_hash") if is_large else states, keys, "left"
    )
    labelled = timeline.with_rows(
        apply_session_rule(steps, _CLICK_STEP, rule, keys, timeline.order)
    ).finish(repeats={"is_session_start": F.lit(False), rule.active_column: F.lit(0)})
    labelled = labelled.withColumn(
        "session_id", format_session_id(user, "session_number")
    )
    return labelled.select(*clicks.columns, *label_cols)


def _compute_day_states(
    days: DataFrame,
    rule: SessionRule,
    keys: Sequence[str],
    order_by: Sequence[str],
    resume: DataFrame | None,
    output_cols: Sequence[str] = (STATE, CAP_SPLIT_POINTS),
    tasks: int = 1,
) -> DataFrame:
    if resume is None:
        days = days.withColumn(STATE, F.lit(None).cast(STATE_TYPE))
    else:
        days = days.join(resume, list(keys), "left")
    return propagate_session_state(days, keys, order_by, rule, tasks).select(
        *keys, *order_by, *output_cols
    )


def aggregate_clicks_by_minute(clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``first_click``, ``last_click``, ``clicks`` and ``extra_aggs`` per user and minute."""
    return (
        filter_valid_clicks(clicks)
        .groupBy(USER, period_number(TIME, MINUTE).alias("minute"))
        .agg(
            F.min(TIME).alias("first_click"),
            F.max(TIME).alias("last_click"),
            F.count("*").alias("clicks"),
            *extra_aggs,
        )
    )


def merge_minutes(minutes: DataFrame) -> DataFrame:
    """Merge rows from :func:`aggregate_clicks_by_minute` that share a user and minute."""
    return minutes.groupBy(USER, "minute").agg(
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
        F.sum("clicks").alias("clicks"),
    )


def group_minutes_by_date(minutes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect up to 1,440 ``_minutes`` and their boundary ``_seconds`` per key and date."""
    boundaries = "concat(_minutes.first_click, _minutes.last_click)"
    return (
        minutes.withColumn("click_date", utc_date("first_click"))
        .groupBy(*keys, "click_date")
        .agg(F.collect_list(F.struct(*minutes.drop(*keys).columns)).alias("_minutes"))
        .selectExpr(
            "*",
            f"sort_array(transform({boundaries}, at -> unix_seconds(at))) AS _seconds",
        )
    )


def sessionize_minutes(
    minutes: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    keys: Sequence[str] = (USER,),
    resume: DataFrame | None = None,
) -> DataFrame:
    """Add ``click_date``, ``session_number``, ``is_session_start`` and ``active_minutes``.

    ``keys`` may include extra non-null columns that partition a user's minutes into separate
    histories. ``resume`` holds a ``session_state`` for each history that these minutes continue.
    """
    _require_whole_minutes(rule)
    day_keys = [*keys, "click_date"]
    days = group_minutes_by_date(minutes, keys)
    states = _compute_day_states(days, rule, keys, ["click_date"], resume)
    steps = days.join(states, day_keys, "left").select(
        *day_keys, STATE, CAP_SPLIT_POINTS, F.inline("_minutes")
    )
    return apply_session_rule(steps, _MINUTE_STEP, rule, day_keys, ["first_click"])


def minute_activity(clicks: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate clicks by minute and sessionize them, as input for session-level reports."""
    return sessionize_minutes(aggregate_clicks_by_minute(clicks), rule)


def total_minutes_by_date(
    minutes: DataFrame, rule: SessionRule = DEFAULT_RULE, keys: Sequence[str] = (USER,)
) -> DataFrame:
    """Return the ``sessions`` started and total ``active_minutes`` per key and ``click_date``."""
    _require_whole_minutes(rule)
    days = group_minutes_by_date(
        minutes.select(*keys, "first_click", "last_click"), keys
    )
    totals = _compute_day_states(
        days, rule, keys, ["click_date"], None, ["sessions", "earned"]
    )
    return totals.withColumnRenamed("earned", "active_minutes")


def summarize_days(
    minutes: DataFrame, rule: SessionRule, keys: Sequence[str]
) -> DataFrame:
    """Return totals, ``first_second`` and the closing ``session_state`` per key and ``click_date``.

    Each row of ``minutes`` carries its history's initial ``session_state``, or null. The same
    minute may appear in multiple rows. Individual minutes are not labelled.
    """
    _require_whole_minutes(rule)
    boundaries = [
        F.collect_set(F.unix_seconds(name)) for name in ("first_click", "last_click")
    ]
    days = minutes.groupBy(*keys, "click_date").agg(
        F.sort_array(F.array_union(*boundaries)).alias("_seconds"),
        F.first(STATE).alias(STATE),
    )
    return propagate_session_state(days, keys, ["click_date"], rule).select(
        *keys,
        "click_date",
        "sessions",
        F.col("earned").alias("active_minutes"),
        "first_second",
        F.col(CLOSING_STATE).alias(STATE),
    )


def daily_activity(clicks: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return ``sessions`` and ``active_minutes`` for each user and ``click_date`` with a click."""
    return total_minutes_by_date(aggregate_clicks_by_minute(clicks), rule)


def _require_whole_minutes(rule: SessionRule) -> None:
    if rule.wall_clock:
        raise ValueError(
            "A wall-clock session can end inside a minute; use sessionize()"
        )


def roll_up_sessions(activity: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`minute_activity` to one row per session."""
    return activity.groupBy(USER, "session_number").agg(
        F.min("first_click").alias("session_start"),
        F.max("last_click").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.sum("active_minutes").alias("active_minutes"),
    )
