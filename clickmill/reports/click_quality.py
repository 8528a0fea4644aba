"""Data quality checks for the click sources, and their reconciliation into one log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import HOUR, MICROS_PER_SECOND, micros_between, utc_date
from clickmill.operators.sessions import (
    HAS_USER_AND_TIME,
    TIME,
    USER,
    aggregate_clicks_by_minute,
    filter_valid_clicks,
)
from clickmill.sources.click_files import parse_click_lines


def validate_click_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add a ``status`` column: ``blank``, ``bad_time``, ``no_user`` or ``ok``."""
    status_expr = f"""CASE WHEN trim(line) = '' THEN 'blank' WHEN {TIME} IS NULL THEN 'bad_time'
        WHEN {USER} IS NULL THEN 'no_user' ELSE 'ok' END"""
    return parse_click_lines(lines).withColumn("status", F.expr(status_expr))


def merge_click_sources(log_clicks: DataFrame, file_clicks: DataFrame) -> DataFrame:
    """Aggregate clicks from both sources by minute, deduplicated by user and whole second.

    ``in_log`` and ``in_files`` are bitmasks of the seconds present in each source. Counting their
    set bits avoids the shuffle that a separate deduplication step would require.
    """
    truncated_ts = F.timestamp_seconds(F.unix_seconds(TIME)).alias(TIME)
    all_clicks = log_clicks.select(
        USER, truncated_ts, F.lit(True).alias("logged")
    ).union(file_clicks.select(USER, truncated_ts, F.lit(False)))
    bitmask_expr = f"shiftleft(1L, pmod(unix_seconds({TIME}), 60))"
    minutes = aggregate_clicks_by_minute(
        all_clicks,
        F.expr(f"bit_or(IF(logged, {bitmask_expr}, 0)) AS in_log"),
        F.expr(f"bit_or(IF(logged, 0, {bitmask_expr})) AS in_files"),
    )
    return minutes.withColumn(
        "clicks", F.expr("CAST(bit_count(in_log | in_files) AS BIGINT)")
    )


def collector_overlap(log_clicks: DataFrame, file_clicks: DataFrame) -> DataFrame:
    """Count distinct clicks per date found only in the log, only in the files, or in both."""
    return (
        merge_click_sources(log_clicks, file_clicks)
        .groupBy(utc_date("first_click").alias("click_date"))
        .agg(
            F.expr("sum(bit_count(in_log & ~in_files)) AS only_in_log"),
            F.expr("sum(bit_count(in_files & ~in_log)) AS only_in_files"),
            F.expr("sum(bit_count(in_log & in_files)) AS in_both"),
        )
    )


def lateness_coverage(
    clicks: DataFrame, lateness_hours: Sequence[int] = (1, 2, 6, 24, 72, 168)
) -> DataFrame:
    """Count the clicks a stream would accept and reject at each allowed lateness threshold.

    Clicks timestamped after their load time are excluded, since no threshold would accept them.
    """
    delay_micros = micros_between(TIME, "loaded_at")
    accepted_counts = [
        F.struct(
            F.lit(hours), F.count_if(delay_micros < hours * HOUR * MICROS_PER_SECOND)
        )
        for hours in lateness_hours
    ]
    return (
        filter_valid_clicks(clicks)
        .filter(delay_micros >= 0)
        .agg(F.array(accepted_counts).alias("allowances"), F.count("*").alias("clicks"))
        .selectExpr("inline(allowances) AS (lateness_hours, accepted)", "clicks")
        .selectExpr(
            "lateness_hours",
            "accepted",
            "clicks - accepted AS rejected",
            "try_divide(accepted, clicks) AS coverage",
        )
    )


def click_load_quality(clicks: DataFrame, late_hours: int = 24) -> DataFrame:
    """Count rows, nulls, late arrivals, future timestamps and duplicates per load date."""
    delay_micros = micros_between(TIME, "loaded_at")
    quality_counts = clicks.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(USER)).alias("null_users"),
        F.count_if(F.isnull(TIME)).alias("null_times"),
        F.count_if(delay_micros > late_hours * HOUR * MICROS_PER_SECOND).alias(
            "late_rows"
        ),
        F.count_if(delay_micros < 0).alias("future_rows"),
        F.count_if(F.expr(HAS_USER_AND_TIME)).alias("complete_rows"),
    )
    first_seen_counts = (
        filter_valid_clicks(clicks)
        .groupBy(USER, TIME)
        .agg(utc_date(F.min("loaded_at")).alias("load_date"))
        .groupBy("load_date")
        .agg(F.count("*").alias("originals"))
    )
    return (
        quality_counts.join(first_seen_counts, "load_date", "left")
        .withColumn("repeat_rows", F.expr("complete_rows - nvl(originals, 0)"))
        .drop("complete_rows", "originals")
    )
