"""Helpers for running streaming jobs in tests."""

from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.sources.messages import RECORD_SCHEMA, Subscription
from clickmill.streaming.batches import Run
from tests.samples import at, make_df, payload


class FileStreamHarness:
    """Manage the source, checkpoint and output directories of one streaming job."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.source = self.folder("source")
        self.run = Run(self.folder("checkpoint"), drain=True)
        self._offset = 0
        Path(self.source).mkdir()

    def folder(self, name: str) -> str:
        return str(self.root / name)

    def publish(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self.source)

    def send(
        self, values: Iterable, topic: str = "t", key: str = "key", second: float = 0
    ) -> None:
        """Publish messages with consecutive offsets, continuing from the previous call."""
        records = []
        for value in map(payload, values):
            encoded = None if value is None else value.encode()
            records.append((key.encode(), encoded, topic, 0, self._offset, at(second)))
            self._offset += 1
        self.publish(make_df(self.spark, records, RECORD_SCHEMA))

    def messages(self, start: str = "earliest", **options: str) -> DataFrame:
        subscription = Subscription(self.source, ["t"], start, options)
        return subscription.read(self.spark, self.run.checkpoint)


def run_with_batch_replay(start: Callable[[], StreamingQuery]) -> None:
    """Fail the query between writing and committing its first batch, then rerun it to completion."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_and_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start().awaitTermination()
    start().awaitTermination()
