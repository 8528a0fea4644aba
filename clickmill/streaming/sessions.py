"""Sessionize a clickstream, emitting each session once no accepted click can change it.

Spark's session windows have no length cap, and a stateful function would receive all clicks for a
hot user key in one task. State is therefore stored in tables alongside the checkpoint. Each batch
appends its per-minute aggregates to a pending table. Once the watermark passes a minute, it is
finalized and sessionized exactly once, resuming from the single state row of each open session.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, period_number
from clickmill.operators.session_rule import (
    DEFAULT_RULE,
    STATE,
    SessionRule,
    closing_state,
)
from clickmill.operators.sessions import (
    TIME,
    USER,
    aggregate_clicks_by_minute,
    merge_minutes,
    roll_up_sessions,
    sessionize_minutes,
)
from clickmill.sources import filesystem
from clickmill.sources.catalog import TableLayout, PartitionedTable
from clickmill.sources.scratch import materialized
from clickmill.streaming.batches import MicroBatch, Run, for_each_batch
from clickmill.streaming.clicks import LATENESS_HOURS, rejection_reason

FINISHED_SESSION_SCHEMA = """
    user_id STRING, session_start TIMESTAMP_LTZ, session_end TIMESTAMP_LTZ, clicks BIGINT,
    active_minutes BIGINT"""

_PENDING_MINUTES_SCHEMA = """
    user_id STRING, minute BIGINT, first_click TIMESTAMP_LTZ, last_click TIMESTAMP_LTZ,
    clicks BIGINT, batch BIGINT"""
_MIN_EVENT_TIME = -(1 << 62)


def emit_sessions(
    clicks: DataFrame,
    output_path: str,
    quarantine_path: str,
    run: Run,
    rule: SessionRule = DEFAULT_RULE,
    lateness_hours: int = LATENESS_HOURS,
) -> StreamingQuery:
    """Append each finished session to ``output_path`` exactly once.

    A session is finished when the maximum accepted event time across all users exceeds its end by
    more than the allowed lateness plus the longer of one hour and the idle timeout. Rejected clicks
    go to ``quarantine_path``. A click that arrives after its minute has been finalized is
    quarantined as ``out_of_order``.
    """
    spark = clicks.sparkSession
    filesystem.require_unchanged_setting(
        spark, f"{run.checkpoint}/rule", repr((rule, lateness_hours))
    )
    pending_table = _ensure_pending_minutes_table(spark, run.checkpoint)
    emit_delay_seconds = lateness_hours * HOUR + max(
        HOUR, (rule.idle_minutes + 2) * MINUTE
    )

    def get_watermark_minute(max_event_time: int) -> int:
        return (max_event_time // MICROS_PER_SECOND - lateness_hours * HOUR) // MINUTE

    def process_batch(batch: MicroBatch) -> None:
        state_store = _SessionStateStore(
            spark, f"{run.checkpoint}/unfinished", batch.number
        )
        start_minute = get_watermark_minute(state_store.latest)
        late_reason = F.when(period_number(TIME, MINUTE) < start_minute, "out_of_order")
        flagged_df = batch.rows.withColumn("reason", F.coalesce("reason", late_reason))
        batch.save(flagged_df.filter("reason IS NOT NULL"), quarantine_path)
        accepted_df = flagged_df.filter("reason IS NULL")
        pending_table.append(
            aggregate_clicks_by_minute(accepted_df).withColumn(
                "batch", F.lit(batch.number)
            )
        )

        max_event_time_expr = F.greatest(
            F.max(F.unix_micros(TIME)), F.lit(state_store.latest)
        )
        max_event_time = accepted_df.agg(max_event_time_expr).first()[0]
        # Deduplicate before merging, because a replayed batch appends its aggregates again.
        finalized_df = pending_table.read().filter(
            F.col("minute").between(
                start_minute, get_watermark_minute(max_event_time) - 1
            )
        )
        minutes = merge_minutes(finalized_df.dropDuplicates([USER, "minute", "batch"]))
        with materialized(
            _extend_sessions(state_store.read(), minutes, rule)
        ) as sessions:
            is_finished = (
                F.unix_micros("session_end")
                < max_event_time - emit_delay_seconds * MICROS_PER_SECOND
            )
            batch.save(sessions.filter(is_finished), output_path)
            state_store.save(sessions.filter(~is_finished), max_event_time)
        pending_table.compact(
            batch.number + 1, lambda df: df.filter(F.col("minute") >= start_minute)
        )

    return for_each_batch(
        clicks.withColumn("reason", rejection_reason(lateness_hours)),
        process_batch,
        run,
    )


def _ensure_pending_minutes_table(
    spark: SparkSession, checkpoint: str
) -> PartitionedTable:
    """Return the table of pending per-minute aggregates, creating it if needed.

    Each tier is one directory, with files sorted by minute so that a batch scans only a few.
    """
    name = f"waiting_minutes_{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"
    layout = TableLayout(
        "division", "INT", "0", ["minute"], spread="minute DIV 60"
    ).with_tiers()
    return PartitionedTable.create(
        spark, name, _PENDING_MINUTES_SCHEMA, layout, f"{checkpoint}/waiting"
    )


def _extend_sessions(
    sessions: DataFrame, minutes: DataFrame, rule: SessionRule
) -> DataFrame:
    """Apply later per-minute aggregates, extending each user's last session or opening new ones."""
    latest_first_window = Window.partitionBy(USER).orderBy(F.desc("first_click"))
    existing_df = sessions.toDF(
        USER, "first_click", "last_click", "clicks", "active_minutes"
    )
    existing_df = existing_df.withColumn(
        "session_number", 1 - F.row_number().over(latest_first_window)
    )
    initial_state = existing_df.withColumn(
        "session_time", F.col("active_minutes")
    ).groupBy(USER)
    initial_state = initial_state.agg(
        closing_state(F.unix_seconds("last_click")).alias(STATE)
    )
    new_df = sessionize_minutes(minutes, rule, resume=initial_state).select(
        *existing_df.columns
    )
    return roll_up_sessions(existing_df.union(new_df)).drop("session_number")


class _SessionStateStore:
    """Double-buffered state store for open sessions.

    Each batch reads one directory and writes the other, so it can be replayed safely.
    ``latest`` is the maximum event time, in microseconds, accepted by earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_number: int) -> None:
        self._spark = spark
        self._batch_number = batch_number
        path_a, path_b = f"{folder}/a", f"{folder}/b"
        markers = {
            path: filesystem.read_text(spark, f"{path}/_batch")
            for path in (path_a, path_b)
        }
        commits = [
            (*json.loads(marker), path) for path, marker in markers.items() if marker
        ]
        prior_commits = [commit for commit in commits if commit[0] < batch_number]
        _, self.latest, self._previous = max(
            prior_commits, default=(None, _MIN_EVENT_TIME, None)
        )
        self._next = path_b if self._previous == path_a else path_a

    def read(self) -> DataFrame:
        """Return the open sessions saved by the previous batch."""
        if self._previous is None:
            return self._spark.createDataFrame([], FINISHED_SESSION_SCHEMA).limit(0)
        return self._spark.read.schema(FINISHED_SESSION_SCHEMA).parquet(self._previous)

    def save(self, sessions: DataFrame, max_event_time: int) -> None:
        """Save the open sessions and maximum event time for the next batch."""
        sessions.write.mode("overwrite").parquet(self._next)
        marker = json.dumps([self._batch_number, max_event_time])
        filesystem.write_text(self._spark, f"{self._next}/_batch", marker)
