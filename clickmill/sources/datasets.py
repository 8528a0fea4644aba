"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

CLICK_SCHEMA = "click_timestamp TIMESTAMP_LTZ, user_id STRING"

RESTAURANT_SCHEMA = """
    restaurant_id STRING,
    address STRUCT<building: STRING, coord: ARRAY<DOUBLE>, street: STRING, zipcode: STRING>,
    borough STRING, cuisine STRING, name STRING"""

_NUMBERED_LINES_SCHEMA = "line_no BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "click_log": f"{CLICK_SCHEMA}, loaded_at TIMESTAMP_LTZ",
    "click_lines": _NUMBERED_LINES_SCHEMA,
    "robot_labels": "user_id STRING, is_robot BOOLEAN, reviewed_on DATE",
    "people_lines": _NUMBERED_LINES_SCHEMA,
    "restaurant_rows": """
        row_no BIGINT, restaurant_id STRING, building STRING, longitude DOUBLE, latitude DOUBLE,
        street STRING, zipcode STRING, borough STRING, cuisine STRING, name STRING,
        updated_at TIMESTAMP_LTZ""",
    "restaurant_docs": RESTAURANT_SCHEMA,
    "topic_messages": """
        topic STRING, partition_id BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_LTZ,
        msg_key STRING, msg_value STRING""",
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING""",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data with the declared schema of the named input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)
