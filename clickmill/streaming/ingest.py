"""Streaming ingestion of topics as JSON documents, raw payloads or deduplicated messages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.payloads import documents_or_raw
from clickmill.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from clickmill.sources.catalog import TableLayout, PartitionedTable
from clickmill.sources.documents import Collection, infer_schema
from clickmill.sources.messages import explode_documents
from clickmill.streaming.batches import (
    MicroBatch,
    Run,
    cached,
    for_each_batch,
    for_each_unread_batch,
)

PAYLOAD_SCHEMA = "payload STRING"

BATCH_LOG_SCHEMA = """
    batch_id BIGINT, messages BIGINT,
    offset_ranges ARRAY<STRUCT<
        topic: STRING, partition_id: BIGINT, first_offset: BIGINT, last_offset: BIGINT>>,
    inferred_schema STRING, newest_message TIMESTAMP_LTZ, lag_seconds DOUBLE"""

_DISTINCT_SCHEMA = """
    topic STRING, msg_key STRING, msg_time TIMESTAMP_LTZ, msg_value STRING, msg_date DATE,
    digest BINARY"""

# Messages that match on all of these columns are duplicates.
MESSAGE_DEDUP_KEY = ["topic", "msg_key", "msg_time", "msg_value"]
# Maximum time ranges in a scan filter. The first range is extended to cover all earlier periods.
_MAX_TIME_RANGES = 16


def extract_message_documents(messages: DataFrame) -> DataFrame:
    """Extract JSON documents from messages, in the format ``append_batch`` expects.

    Blank payloads are skipped. Any other payload that is not an object or an array of objects
    produces one document with the raw text in ``corrupt_record``.
    """
    documents = explode_documents(messages, documents_or_raw(F.col("msg_value")))
    return documents.select("document_id", "document", "line")


def ingest_documents(
    messages: DataFrame, collection: Collection, run: Run, batch_log: str | None = None
) -> StreamingQuery:
    """Append the messages' documents to a collection, inferring a schema for each batch.

    If a ``batch_log`` folder is given, each batch also logs its offset ranges, schema and lag.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(extract_message_documents(batch.rows)) as documents:
            schema = infer_schema(documents)
            if schema is not None:
                collection.append_batch(documents, schema, batch.name)
        if batch_log:
            batch.save(_build_batch_log_entry(batch, schema), batch_log)

    # Only the batch log rereads the messages, so skip counting and caching when it is disabled.
    start_query = for_each_batch if batch_log else for_each_unread_batch
    return start_query(messages, process_batch, run)


def archive_payloads(messages: DataFrame, output_path: str, run: Run) -> StreamingQuery:
    """Append each message's raw ``payload`` to a folder."""
    payloads = messages.selectExpr("msg_value AS payload")
    return for_each_batch(
        payloads, lambda batch: batch.save(batch.rows, output_path), run
    )


def ensure_distinct_message_table(
    spark: SparkSession, name: str, location: str | None = None, period: str = "day"
) -> PartitionedTable:
    """Get or create the sink table for :func:`dedup_messages`, partitioned by message time."""
    layout = TableLayout.by_period("msg_date", period, ["msg_time"]).with_tiers()
    return PartitionedTable.create(spark, name, _DISTINCT_SCHEMA, layout, location)


def dedup_messages(
    messages: DataFrame, table: PartitionedTable, run: Run
) -> StreamingQuery:
    """Append deduplicated messages to a table, regardless of how late a duplicate arrives.

    A watermark cannot bound the state for this, so batches are deduplicated against the sink.
    Duplicates share a timestamp, so a batch only checks stored digests within its time range for
    each period. Files are sorted by time, which lets the scan skip the rest.
    Replays are idempotent because their messages are already in the sink.
    """
    dedup_key = F.to_json(
        F.struct("topic", "msg_key", F.unix_micros("msg_time").alias("at"), "msg_value")
    )
    hashed_messages = messages.select(
        *MESSAGE_DEDUP_KEY,
        utc_date("msg_time").alias("msg_date"),
        F.unhex(F.sha2(dedup_key, 256)).alias("digest"),
    )

    def process_batch(batch: MicroBatch) -> None:
        existing = table.read(table.partitions_of(batch.rows)).filter(
            _build_time_range_filter(batch.rows, table)
        )
        # Filter the stored digests with a semi join first so Spark can broadcast a small batch.
        duplicates = existing.join(
            batch.rows.select("digest").distinct(), "digest", "left_semi"
        )
        table.append(
            batch.rows.dropDuplicates(["digest"]).join(
                duplicates, "digest", "left_anti"
            )
        )
        table.compact(batch.number + 1)

    return for_each_batch(hashed_messages, process_batch, run)


def _build_time_range_filter(messages: DataFrame, table: PartitionedTable) -> Column:
    """Build a ``msg_time`` filter covering all the messages, with one range per recent period."""
    micros = F.unix_micros("msg_time")
    ranges = messages.groupBy(F.expr(table.layout.expression)).agg(
        F.min(micros), F.max(micros)
    )
    ranges = sorted([start, end] for _, start, end in ranges.collect())
    latest_ranges = ranges[-_MAX_TIME_RANGES:]
    latest_ranges[0][0] = ranges[0][0]
    bounds = [
        [F.timestamp_micros(F.lit(bound)) for bound in span] for span in latest_ranges
    ]
    return reduce(or_, [F.col("msg_time").between(*span) for span in bounds])


def _build_batch_log_entry(batch: MicroBatch, schema: str | None) -> DataFrame:
    partition_stats = batch.rows.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("messages"),
        F.max("msg_time").alias("newest"),
    )
    offset_ranges = F.collect_list(
        F.struct("topic", "partition_id", "first_offset", "last_offset")
    )
    lag_seconds = (
        micros_between(F.max("newest"), F.current_timestamp()) / MICROS_PER_SECOND
    )
    return partition_stats.agg(
        F.lit(batch.number).cast("long").alias("batch_id"),
        F.sum("messages").alias("messages"),
        F.sort_array(offset_ranges).alias("offset_ranges"),
        F.lit(schema).cast("string").alias("inferred_schema"),
        F.max("newest").alias("newest_message"),
        lag_seconds.alias("lag_seconds"),
    )
