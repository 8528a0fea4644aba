"""Row-level projections and filters on the click data. None requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions import times
from clickmill.operators.sessions import TIME, USER
from clickmill.plans.shared_sql import CLICK_DATE, PARSED_CLICK_LINES, epoch_seconds_sql
from clickmill.sources.click_files import parse_click_lines
from clickmill.sources.datasets import load

SHARED_ACCOUNT = "guest"


def project_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each click's UTC date to the click log."""
    return load(spark, data_dir, "click_log").withColumn(
        "click_date", times.utc_date(TIME)
    )


PROJECT_DERIVE_SQL = f"SELECT *, {CLICK_DATE} AS click_date FROM click_log"


def rename_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``loaded_at`` from the click log and rename its columns to match the events table."""
    return load(spark, data_dir, "click_log").drop("loaded_at").toDF("ts", USER)


RENAME_DROP_SQL = "SELECT click_timestamp AS ts, user_id FROM click_log"


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the click log to the shared account."""
    return load(spark, data_dir, "click_log").filter(F.col(USER) == SHARED_ACCOUNT)


FILTER_EQUAL_SQL = f"SELECT * FROM click_log WHERE user_id = '{SHARED_ACCOUNT}'"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each raw click line, returning null if it is invalid."""
    return parse_click_lines(load(spark, data_dir, "click_lines")).select(
        "line_no", TIME
    )


PARSE_TIMESTAMP_SQL = f"SELECT line_no, click_timestamp FROM {PARSED_CLICK_LINES}"


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's timestamp to whole seconds since the Unix epoch."""
    events_df = load(spark, data_dir, "events")
    return events_df.select(
        "event_id", times.epoch_seconds(events_df, "ts").alias("epoch_seconds")
    )


EPOCH_SECONDS_SQL = (
    f"SELECT event_id, {epoch_seconds_sql('ts')} AS epoch_seconds FROM events"
)


def day_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of month and the month from each click's UTC date."""
    date = times.utc_date(TIME)
    return load(spark, data_dir, "click_log").select(
        USER,
        TIME,
        F.dayofmonth(date).alias("day_of_month"),
        F.month(date).alias("month_of_year"),
    )


DAY_AND_MONTH_SQL = f"""
SELECT user_id, click_timestamp, CAST(day({CLICK_DATE}) AS INT) AS day_of_month,
    CAST(month({CLICK_DATE}) AS INT) AS month_of_year
FROM click_log"""


def seconds_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each click's ingestion delay in whole minutes."""
    delay = times.whole_minutes(F.unix_seconds("loaded_at") - F.unix_seconds(TIME))
    return load(spark, data_dir, "click_log").select(
        USER, TIME, delay.alias("delay_minutes")
    )


SECONDS_TO_MINUTES_SQL = f"""
SELECT user_id, click_timestamp,
    CAST(trunc(({epoch_seconds_sql("loaded_at")} - {epoch_seconds_sql(TIME)}) / 60) AS BIGINT) AS delay_minutes
FROM click_log"""
