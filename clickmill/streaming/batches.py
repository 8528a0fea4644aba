"""Helpers for micro-batch processing with ``foreachBatch``."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.sources import filesystem


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings. ``drain`` processes all available data and then stops."""

    checkpoint: str
    drain: bool = False
    interval: str = "2 seconds"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its ``name`` is stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    name: str

    def save(self, rows: DataFrame, folder: str) -> None:
        """Write rows to this batch's subfolder of ``folder``, overwriting it on replay."""
        rows.write.mode("overwrite").parquet(f"{folder}/{self.name}")


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handle`` on each non-empty batch, cached to avoid rereads."""

    def handle_if_nonempty(batch: MicroBatch) -> None:
        with cached(batch.rows):
            # Unlike isEmpty(), count() evaluates every partition, as stateful operators require.
            if batch.rows.count():
                handle(batch)

    return for_each_unread_batch(stream, handle_if_nonempty, run, output_mode)


def for_each_unread_batch(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes every batch, even if empty, uncached to ``handle`` to read once."""
    id_file = f"{run.checkpoint}/stream_id"
    stream_id = filesystem.read_or_compute(
        stream.sparkSession, id_file, lambda: uuid.uuid4().hex
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        handle(MicroBatch(rows, batch_id, f"batch-{batch_id:010d}-{stream_id}"))

    trigger = {"availableNow": True} if run.drain else {"processingTime": run.interval}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", run.checkpoint).start()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all batches saved in a folder, or return an empty DataFrame if there are none."""
    if not filesystem.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
