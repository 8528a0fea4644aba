"""Data quality checks, ingestion and compaction for the click sources."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.clicks import compact_click_log, load_click_lines
from clickmill.operators.sessions import TIME, USER, filter_valid_clicks
from clickmill.plans.shared_sql import (
    CLICK_DATE,
    PARSED_CLICK_LINES,
    VALID_CLICKS,
    epoch_seconds_sql,
)
from clickmill.reports import click_quality
from clickmill.sources.click_files import parse_click_lines
from clickmill.sources.datasets import load
from clickmill.sources.folders import save_parquet
from clickmill.sources.scratch import create_scratch_folder, generate_scratch_name


def click_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, late arrivals, future timestamps and duplicates per load date."""
    return click_quality.click_load_quality(load(spark, data_dir, "click_log"))


CLICK_LOAD_QUALITY_SQL = """
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS row_count,
    count(*) - count(user_id) AS null_users, count(*) - count(click_timestamp) AS null_times,
    count(*) FILTER (loaded_at > click_timestamp + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (click_timestamp > loaded_at) AS future_rows,
    count(*) FILTER (arrival > 1 AND user_id IS NOT NULL AND click_timestamp IS NOT NULL)
        AS repeat_rows
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id, click_timestamp ORDER BY loaded_at) AS arrival
    FROM click_log)
GROUP BY ALL"""


def lateness_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of clicks a stream would accept at each allowed-lateness threshold."""
    return click_quality.lateness_coverage(load(spark, data_dir, "click_log"))


LATENESS_COVERAGE_SQL = f"""
SELECT lateness_hours,
    count(*) FILTER (loaded_at < click_timestamp + to_hours(lateness_hours)) AS accepted,
    count(*) - accepted AS rejected, accepted / count(*) AS coverage
FROM (SELECT *, unnest([1, 2, 6, 24, 72, 168]) AS lateness_hours FROM {VALID_CLICKS})
WHERE click_timestamp <= loaded_at GROUP BY lateness_hours"""


def collector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per date found only in the typed log, only in the text files, or in both."""
    file_clicks_df = parse_click_lines(load(spark, data_dir, "click_lines"))
    return click_quality.collector_overlap(
        load(spark, data_dir, "click_log"), file_clicks_df
    )


COLLECTOR_OVERLAP_SQL = f"""
SELECT click_date, count(*) FILTER (NOT in_files) AS only_in_log,
    count(*) FILTER (NOT in_log) AS only_in_files, count(*) FILTER (in_log AND in_files) AS in_both
FROM (
    SELECT {CLICK_DATE} AS click_date,
        count(loaded_at) > 0 AS in_log, count(line_no) > 0 AS in_files
    FROM (FROM click_log UNION ALL BY NAME FROM {PARSED_CLICK_LINES})
    WHERE user_id IS NOT NULL AND click_timestamp IS NOT NULL
    GROUP BY click_date, user_id, {epoch_seconds_sql(TIME)})
GROUP BY click_date"""


def click_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw click lines into ORC, quarantine invalid ones, and count both per file."""
    scratch_dir = create_scratch_folder(spark)
    lines_df = load(spark, data_dir, "click_lines")
    return load_click_lines(
        lines_df,
        generate_scratch_name("clicks"),
        f"{scratch_dir}/clicks",
        f"{scratch_dir}/quarantine",
    )


CLICK_LINES_LOAD_SQL = f"""
SELECT file_name,
    CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN click_timestamp IS NULL THEN 'bad_time'
        WHEN user_id IS NULL THEN 'no_user' ELSE 'ok' END AS status,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM {PARSED_CLICK_LINES} GROUP BY ALL"""


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid parsed clicks to a new Parquet directory and return the stored rows."""
    valid_df = filter_valid_clicks(
        parse_click_lines(load(spark, data_dir, "click_lines"))
    )
    return save_parquet(
        valid_df.select(TIME, USER), f"{create_scratch_folder(spark)}/clicks"
    )


SINK_PARQUET_SQL = f"""
SELECT click_timestamp, user_id FROM {PARSED_CLICK_LINES}
WHERE click_timestamp IS NOT NULL AND user_id IS NOT NULL"""


def click_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly loads into one deduplicated partition per click date."""
    scratch_dir = create_scratch_folder(spark)
    return compact_click_log(
        load(spark, data_dir, "click_log"),
        f"{scratch_dir}/clicks",
        f"{scratch_dir}/quarantine",
    )


CLICK_LOG_COMPACTION_SQL = f"""
SELECT user_id, click_timestamp, {CLICK_DATE} AS click_date, min(loaded_at) AS first_loaded_at,
    count(*) AS copies
FROM {VALID_CLICKS} GROUP BY ALL"""
