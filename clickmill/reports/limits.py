"""Sensitivity of session metrics to the idle limit and the length cap."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE, utc_date
from clickmill.operators.session_days import aggregate_by_limits
from clickmill.operators.session_rule import STATE, STATE_TYPE
from clickmill.operators.sessions import TIME, USER, filter_valid_clicks


def session_limit_sweep(
    clicks: DataFrame,
    idle_limits: Sequence[int] = (15, 30, 60),
    length_caps: Sequence[int] = (60, 120, 240),
) -> DataFrame:
    """Compute total sessions, cap splits and active minutes for every limit pair in one scan.

    Individual clicks need no session id, so all pairs share one aggregate per user and date.
    """
    sorted_idle = sorted(set(idle_limits))
    sorted_caps = sorted(set(length_caps))
    user_days = (
        filter_valid_clicks(clicks)
        .withColumn("click_date", utc_date(TIME))
        .groupBy(USER, "click_date")
        .agg(F.sort_array(F.collect_set(F.unix_seconds(TIME))).alias("_seconds"))
        .withColumn(STATE, F.lit(None).cast(STATE_TYPE))
    )
    limit_pairs = clicks.sparkSession.range(1).select(
        F.explode(F.lit(sorted_idle)).alias("idle_limit"),
        F.explode(F.lit(sorted_caps)).alias("length_cap"),
    )
    return (
        aggregate_by_limits(
            user_days,
            [USER],
            ["click_date"],
            list(product(sorted_idle, sorted_caps)),
            MINUTE,
        )
        .withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in limit_pairs.dtypes}
        )
        .unionByName(limit_pairs, allowMissingColumns=True)
        .groupBy(*limit_pairs.columns)
        .agg(
            F.expr("nvl(sum(sessions), 0) AS sessions"),
            F.expr("nvl(sum(cap_splits), 0) AS cap_splits"),
            F.expr("nvl(sum(earned), 0) AS active_minutes"),
        )
    )
