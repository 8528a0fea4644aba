"""Approximate reports based on bounded-size sketches, and user-level sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date
from clickmill.operators.history import with_gaps
from clickmill.operators.sessions import TIME, USER, filter_valid_clicks

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
_USER_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# This many counters keep the count error below 0.025% of total clicks.
_MAX_TRACKED_USERS = 10_000
_SAMPLE_BUCKETS = 1_000_000


def daily_user_sketches(clicks: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of ``users`` for each date."""
    # Hash the ids first: the sketch ignores the empty string, which is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64(USER), _USER_SKETCH_BITS).alias("users")
    return (
        filter_valid_clicks(clicks)
        .groupBy(utc_date(TIME).alias("click_date"))
        .agg(sketch)
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month, and overall (grain ``all``)."""
    periods = sketches.selectExpr(
        "*",
        """stack(4, 'day', click_date, 'week', trunc(click_date, 'week'),
            'month', trunc(click_date, 'month'), 'all', NULL) AS (grain, period)""",
    )
    return (
        periods.groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(click_date)) AS period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .drop("period")
    )


def gap_quantiles(
    clicks: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds between a user's clicks, by the later click's month."""
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        with_gaps(clicks.select(USER, TIME))
        .filter("previous_click IS NOT NULL")
        .groupBy(F.trunc(utc_date(TIME), "month").alias("month_start"))
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("gap_seconds", fractions, _QUANTILE_ACCURACY)
            .cast("array<double>")
            .alias("gap_seconds"),
            F.count("*").alias("gap_count"),
        )
    )
    return monthly_quantiles.select(
        "month_start", F.inline(F.arrays_zip("percentile", "gap_seconds")), "gap_count"
    )


def heavy_users(clicks: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return users whose estimated share of a month's clicks is at least ``min_share``.

    Each task shuffles one frequent-items sketch per month instead of one row per user.
    """
    if min_share * _MAX_TRACKED_USERS < 5:
        raise ValueError(
            "The sketch cannot resolve so small a share; count exactly instead"
        )
    top_k_sql = (
        f"approx_top_k({USER}, {int(2 / min_share)}, {_MAX_TRACKED_USERS}) AS leaders"
    )
    return (
        filter_valid_clicks(clicks)
        .groupBy(F.trunc(utc_date(TIME), "month").alias("month_start"))
        .agg(F.expr(top_k_sql), F.count("*").alias("month_clicks"))
        .select(
            "month_start",
            F.inline("leaders").alias(USER, "approx_clicks"),
            "month_clicks",
        )
        .filter(F.col("approx_clicks") >= F.col("month_clicks") * min_share)
    )


def sample_users(
    clicks: DataFrame, fraction: float, seed: str = "user sample"
) -> DataFrame:
    """Return all clicks for a fraction of users, sampled deterministically by user id hash."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), USER), F.lit(_SAMPLE_BUCKETS))
    return clicks.filter(bucket < fraction * _SAMPLE_BUCKETS)
