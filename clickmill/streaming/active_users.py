"""Click counts and exact distinct user counts over sliding windows of a click stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import HOUR, utc_date
from clickmill.operators.sessions import TIME, USER
from clickmill.sources.catalog import TableLayout, PartitionedTable
from clickmill.sources.journal import Journal
from clickmill.streaming.batches import MicroBatch, Run, for_each_batch
from clickmill.streaming.clicks import LATENESS_HOURS, rejection_reason


def ensure_window_table(
    spark: SparkSession, name: str, location: str | None = None, period: str = "month"
) -> PartitionedTable:
    """Get or create the metrics table for :func:`track_active_users`, with one row per window."""
    schema = "window_start TIMESTAMP_LTZ, window_date DATE, clicks BIGINT, users BIGINT"
    layout = TableLayout.by_period("window_date", period, ["window_start"])
    return PartitionedTable.create(spark, name, schema, layout, location)


def track_active_users(
    clicks: DataFrame,
    table: PartitionedTable,
    run: Run,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    lateness_hours: int = LATENESS_HOURS,
) -> StreamingQuery:
    """Continuously upsert ``clicks`` and ``users`` for each window, including open windows.

    The state store holds one row per window and user, plus a null-user row for each window's total.
    Rows are partially aggregated before the shuffle and evicted by the watermark. Each user is
    counted once, in the batch that creates their state row (where min and max batch time match).

    If an out-of-order load arrives after its windows have closed, the stream fails rather than
    letting the watermark silently drop the data.
    """
    valid_clicks = clicks.filter(rejection_reason(lateness_hours).isNull())
    updates = (
        valid_clicks.select(
            TIME,
            F.explode(F.array(USER, F.lit(None))).alias(USER),
            F.current_timestamp().alias("batch_time"),
        )
        .withWatermark(TIME, f"{lateness_hours} hours")
        .groupBy(F.window(TIME, length, slide), USER)
        .agg(
            F.count("*").alias("clicks"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter(f"{USER} IS NULL OR is_new")
        .select(
            F.col("window.start").alias("window_start"),
            utc_date("window.start").alias("window_date"),
            "clicks",
            F.expr(f"IF({USER} IS NULL, 0L, 1L) AS users"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        journal = Journal(table)
        journal.recover()
        if not journal.is_applied(batch.name):
            _require_open_windows(batch.rows, table, lateness_hours)
            metrics = batch.rows.filter(F.isnull(TIME)).drop(TIME)
            journal.merge(batch.name, metrics, _merge_window_metrics)

    with_event_times = updates.unionByName(
        valid_clicks.select(TIME), allowMissingColumns=True
    )
    return for_each_batch(with_event_times, process_batch, run, output_mode="update")


def _require_open_windows(
    clicks: DataFrame, table: PartitionedTable, lateness_hours: int
) -> None:
    max_window_start = table.read(table.partitions()[-1:]).agg(
        F.max(F.unix_seconds("window_start"))
    )
    min_event_time = clicks.agg(F.min(F.unix_seconds(TIME)))
    max_window_start = max_window_start.first()[0]
    min_event_time = min_event_time.first()[0]
    if (
        None not in (max_window_start, min_event_time)
        and min_event_time < max_window_start - lateness_hours * HOUR
    ):
        raise ValueError("A load arrived out of order, after its windows were closed")


def _merge_window_metrics(figures: DataFrame) -> DataFrame:
    """Merge metrics per window. Click counts are running totals, while user counts are deltas."""
    return figures.groupBy("window_start", "window_date").agg(
        F.max("clicks").alias("clicks"), F.sum("users").alias("users")
    )
