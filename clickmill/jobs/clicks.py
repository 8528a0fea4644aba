"""Jobs on click files: loading, compaction, enrichment and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date
from clickmill.operators.session_rule import DEFAULT_RULE, SessionRule
from clickmill.operators.sessions import (
    HAS_USER_AND_TIME,
    TIME,
    USER,
    minute_activity,
    sessionize,
    filter_valid_clicks,
)
from clickmill.reports.click_quality import validate_click_lines
from clickmill.reports.engagement import monthly_session_documents
from clickmill.reports.estimates import active_users_from_sketches, daily_user_sketches
from clickmill.sources import filesystem
from clickmill.sources.click_files import register_orc_table
from clickmill.sources.documents import Collection
from clickmill.sources.folders import save_parquet
from clickmill.sources.scratch import materialize
from clickmill.sources.settings import with_small_reads


def enrich_clicks(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rule: SessionRule = DEFAULT_RULE,
    table_name: str = "orc_clicks",
) -> DataFrame:
    """Assign session IDs to the clicks in an ORC directory, write them as Parquet and return them.

    The input is registered as the external table ``table_name``. If the output already exists,
    ``FileExistsError`` is raised before anything is read or registered.
    """
    if filesystem.exists(spark, output_path):
        raise FileExistsError(f"The output {output_path} already exists")
    clicks_df = register_orc_table(spark, table_name, input_path)
    with with_small_reads(spark):
        return save_parquet(
            sessionize(clicks_df, rule).select(USER, TIME, "session_id"), output_path
        )


def export_sessions(
    clicks_df: DataFrame, collection: Collection, rule: SessionRule = DEFAULT_RULE
) -> None:
    """Overwrite a collection with one document of sessions per user and month."""
    collection.save(
        monthly_session_documents(minute_activity(clicks_df, rule)), "overwrite"
    )


def load_click_lines(
    lines_df: DataFrame, table_name: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Load valid lines into an ORC table and quarantine the rest; a rerun overwrites both.

    Returns the line count and first line number for each file and status.
    """
    line_if_invalid = F.expr("IF(status = 'ok', NULL, line)")
    validated_df = materialize(
        validate_click_lines(lines_df).withColumn("line", line_if_invalid)
    )
    validated_df.filter("status = 'ok'").select(TIME, USER).write.mode("overwrite").orc(
        output_path
    )
    register_orc_table(lines_df.sparkSession, table_name, output_path)
    rejected_df = validated_df.filter("status != 'ok'").select(
        *lines_df.columns, "status"
    )
    save_parquet(rejected_df, quarantine_path, "overwrite")
    return validated_df.groupBy("file_name", "status").agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def compact_click_log(
    clicks_df: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Deduplicate clicks, write them as Parquet partitioned by click date and return them.

    Rows missing a user or timestamp go to ``quarantine_path``. A rerun overwrites both outputs.
    """
    save_parquet(
        clicks_df.filter(f"NOT ({HAS_USER_AND_TIME})"), quarantine_path, "overwrite"
    )
    deduplicated_df = (
        filter_valid_clicks(clicks_df)
        .groupBy(USER, TIME)
        .agg(
            utc_date(TIME).alias("click_date"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.count("*").alias("copies"),
        )
    )
    return save_parquet(
        deduplicated_df, output_path, "overwrite", partition_by="click_date"
    )


def summarize_active_users(clicks_df: DataFrame, output_path: str) -> DataFrame:
    """Write daily user sketches and estimate active users per period from the sketches alone."""
    return active_users_from_sketches(
        save_parquet(daily_user_sketches(clicks_df), output_path, "overwrite")
    )
