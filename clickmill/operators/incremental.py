"""Incremental sessionization: find the days that new clicks invalidate.

A small index with one row per user and date stores each day's time bounds and closing state. It
identifies the days affected by new or late-arriving clicks and the state to recompute them from,
which avoids scanning the full history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import DAY, MINUTE, utc_date
from clickmill.operators.session_rule import STATE, STATE_TYPE, SessionRule
from clickmill.operators.sessions import TIME, USER, filter_valid_clicks

USER_DAY = [USER, "click_date"]

USER_DAYS_SCHEMA = f"""
    user_id STRING, click_date DATE, sessions BIGINT, active_minutes BIGINT,
    first_second BIGINT, {STATE} {STATE_TYPE}"""

# Bits left in a long after the second of the day. Enough for the full timestamp range in seconds.
_COUNT_BITS = 46


def build_user_day_index(
    labelled: DataFrame, first_click_col: str, last_click_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build the index from labelled clicks or minutes, using the given columns as time bounds."""
    second = F.unix_seconds(last_click_col)
    counters = [
        _last_of_day(name, second).alias(name)
        for name in ("session_number", "session_time")
    ]
    return labelled.groupBy(*USER_DAY).agg(
        F.count_if("is_session_start").alias("sessions"),
        F.sum("active_minutes").alias("active_minutes"),
        F.unix_seconds(F.min(first_click_col)).alias("first_second"),
        F.struct(F.max(second).alias("last_second"), *counters).alias(STATE),
        *extra_aggs,
    )


def _last_of_day(counter_col: str, second: Column) -> Column:
    """Return an aggregate expression for a counter's value at the day's latest second.

    The second and counter are packed into one long, because ``max`` over a struct forces a sort.
    """
    packed = F.shiftleft(F.pmod(second, F.lit(DAY)), _COUNT_BITS) + F.col(counter_col)
    return F.max(packed).bitwiseAND((1 << _COUNT_BITS) - 1)


def day_bounds(clicks: DataFrame) -> DataFrame:
    """Return the ``first_second`` and ``last_second`` of the clicks per user and date."""
    return (
        filter_valid_clicks(clicks)
        .groupBy(USER, utc_date(TIME).alias("click_date"))
        .agg(
            F.unix_seconds(F.min(TIME)).alias("first_second"),
            F.unix_seconds(F.max(TIME)).alias("last_second"),
        )
    )


def find_stale_days(
    index: DataFrame, new_days: DataFrame, rule: SessionRule, renumber: bool
) -> DataFrame:
    """Return the user-days to recompute, each with its ``stretch`` and the stretch's initial state.

    ``new_days`` holds the :func:`day_bounds` of the new clicks. A stretch is a run of days with no
    idle timeout between them, and changes propagate only within it. Session numbers also shift
    across timeouts, so ``renumber`` marks all later days as stale. ``is_known`` flags days that
    are already in the index.
    """
    known_days = index.join(new_days, USER, "left_semi").select(
        *USER_DAY, "first_second", f"{STATE}.last_second", STATE
    )
    days = (
        known_days.unionByName(
            new_days.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .repartition(USER)
        .groupBy(*USER_DAY)
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.max(STATE).alias(STATE),
            F.max("is_new").alias("is_new"),
            F.bool_or(F.isnull("is_new")).alias("is_known"),
        )
    )
    user_window = Window.partitionBy(USER).orderBy("click_date")
    gap_seconds = F.col("first_second") - F.lag("last_second").over(user_window)
    after_break = (
        F.lit(False) if renumber else gap_seconds >= (rule.idle_minutes + 1) * MINUTE
    )
    stretch_window = Window.partitionBy(USER, "stretch").orderBy("click_date")
    return (
        days.withColumns(
            {"after_break": after_break, STATE: F.lag(STATE).over(user_window)}
        )
        .withColumn("stretch", F.count_if("after_break").over(user_window))
        .withColumn("is_stale", F.max("is_new").over(stretch_window))
        .filter("is_stale")
        .select(
            *USER_DAY,
            "stretch",
            "is_known",
            F.first(STATE).over(stretch_window).alias(STATE),
        )
    )
