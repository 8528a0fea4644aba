"""Topic subscriptions backed by Kafka or by a folder of Kafka records."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.payloads import (
    accept_repeated_keys,
    document_line,
    documents_in,
    parse_payload,
)
from clickmill.sources import filesystem

KAFKA_SCHEME = "kafka://"

# Columns of Spark's Kafka source. Folder sources store the same columns as Parquet.
RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_LTZ"


def decode_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, decoding the key and value as UTF-8."""
    return records.selectExpr(
        "topic",
        "CAST(partition AS BIGINT) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS msg_value",
    )


def explode_documents(
    messages: DataFrame, documents: Column | None = None
) -> DataFrame:
    """Explode messages into one row per JSON object, or per element of ``documents`` if given.

    Adds the ``document``, its ``position`` in the message, its JSON ``line``, and a
    deterministic ``document_id`` that is stable across replays.
    """
    accept_repeated_keys(messages.sparkSession)
    payload = F.col("msg_value")
    if documents is None:
        documents = documents_in(parse_payload(payload))
    return messages.select(
        "*", F.posexplode(documents).alias("position", "document")
    ).select(
        "*",
        document_line(payload, F.col("document")).alias("line"),
        F.concat_ws(":", "topic", "partition_id", "msg_offset", "position").alias(
            "document_id"
        ),
    )


@dataclass(frozen=True)
class Subscription:
    """A subscription to topics at ``source``: ``kafka://host:port,...`` or a folder of records.

    ``start`` (``earliest`` or ``latest``) only applies to a new checkpoint; otherwise the stream
    resumes from the checkpoint. ``options`` are passed through to the Spark source.
    """

    source: str
    topics: Sequence[str]
    start: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError("A subscription starts at 'earliest' or 'latest'")

    def kafka_options(self) -> dict[str, str]:
        """Build the Kafka source options. Subscribes to all topics if ``topics`` is empty."""
        topic_options = (
            {"subscribe": ",".join(self.topics)}
            if self.topics
            else {"subscribePattern": ".*"}
        )
        return {
            "kafka.bootstrap.servers": self.source.removeprefix(KAFKA_SCHEME),
            **topic_options,
            "startingOffsets": self.start,
            **self.options,
        }

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the message stream for a query that uses the given checkpoint folder."""
        if self.source.startswith(KAFKA_SCHEME):
            # Without minPartitions, a high-volume topic partition would be read by a single task.
            reader = spark.readStream.option(
                "minPartitions", spark.sparkContext.defaultParallelism
            )
            return decode_records(reader.load(format="kafka", **self.kafka_options()))
        options = {"recursiveFileLookup": "true", **self.options}
        records = spark.readStream.load(
            self.source, "parquet", RECORD_SCHEMA, **options
        )
        if self.topics:
            records = records.filter(F.col("topic").isin(list(self.topics)))
        if self.start == "latest":
            records = self._without_backlog(records, checkpoint)
        return decode_records(records)

    def _without_backlog(self, records: DataFrame, checkpoint: str) -> DataFrame:
        """Skip records that predate the subscription, using a saved offset per topic partition."""
        spark = records.sparkSession

        def save_latest_offsets() -> str:
            reader = spark.read.schema(RECORD_SCHEMA).option(
                "recursiveFileLookup", "true"
            )
            backlog = reader.parquet(self.source).groupBy("topic", "partition")
            name = f"backlog-{uuid.uuid4().hex}"
            backlog.agg(F.max("offset").alias("backlog_end")).write.parquet(
                f"{checkpoint}/{name}"
            )
            return name

        offsets_folder = filesystem.read_or_compute(
            spark, f"{checkpoint}/joined_at", save_latest_offsets
        )
        end_offsets = spark.read.parquet(f"{checkpoint}/{offsets_folder}")
        joined_df = records.join(end_offsets, ["topic", "partition"], "left")
        return joined_df.filter("backlog_end IS NULL OR offset > backlog_end")
