"""Daily sessions and active time per user, exact even with arbitrarily late clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import DAY, MINUTE, utc_date
from clickmill.operators.dedup import dedup_by_key
from clickmill.operators.incremental import (
    USER_DAY,
    USER_DAYS_SCHEMA,
    day_bounds,
    find_stale_days,
)
from clickmill.operators.session_rule import DEFAULT_RULE, SessionRule
from clickmill.operators.sessions import (
    USER,
    aggregate_clicks_by_minute,
    summarize_days,
)
from clickmill.sources import filesystem
from clickmill.sources.catalog import TableLayout, PartitionedTable
from clickmill.sources.scratch import ScratchSpace
from clickmill.streaming.batches import MicroBatch, Run, for_each_batch

_MINUTES_SCHEMA = """
    user_id STRING, click_date DATE, minute BIGINT, first_click TIMESTAMP_LTZ,
    last_click TIMESTAMP_LTZ"""


def ensure_daily_time_table(
    spark: SparkSession, name: str, location: str | None = None, period: str = "day"
) -> PartitionedTable:
    """Get or create the report table for :func:`track_daily_time`.

    Every ``version`` of a user-day is retained until compaction; see :func:`current_days`.
    """
    layout = TableLayout.by_period("click_date", period, USER_DAY).with_tiers()
    schema = f"{USER_DAYS_SCHEMA}, version BIGINT"
    return PartitionedTable.create(spark, name, schema, layout, location)


def current_days(rows: DataFrame) -> DataFrame:
    """Deduplicate report rows, keeping the latest version of each user-day."""
    return dedup_by_key(rows, USER_DAY, [F.desc("version")])


def track_daily_time(
    clicks: DataFrame,
    report: PartitionedTable,
    run: Run,
    rule: SessionRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Append recomputed ``sessions`` and ``active_minutes`` for the days each batch may affect.

    Each minute's first and last click are stored in ``<report>_minutes``. Replays are safe: only
    the minimum and maximum of those are used, so the same days are recomputed with the same values.
    """
    history = report.companion("minutes", _MINUTES_SCHEMA, [USER, "minute"])
    filesystem.require_unchanged_setting(
        report.spark, f"{report.location}/_rule", repr(rule)
    )

    def process_batch(batch: MicroBatch) -> None:
        history.append(
            aggregate_clicks_by_minute(batch.rows).withColumn(
                "click_date", utc_date("first_click")
            )
        )
        with ScratchSpace() as scratch:
            new_days = scratch.store(day_bounds(batch.rows))
            stale_days = _find_stale_days(report, new_days, rule, scratch)
            report.append(_recompute_stale_days(report, history, stale_days, rule))
        history.compact(batch.number + 1)
        report.compact(batch.number + 1, current_days)

    return for_each_batch(clicks, process_batch, run)


def _find_stale_days(
    report: PartitionedTable,
    new_days: DataFrame,
    rule: SessionRule,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find stale user-days, reading later partitions only while activity continues into them."""
    existing_partitions = set(report.partitions())

    def get_nearby_partitions(days: DataFrame, before: int, after: int) -> set[str]:
        dates_expr = f"explode(transform(sequence(-{before}, {after}), n -> date_add(click_date, n)))"
        nearby_dates = (
            days.select("click_date")
            .distinct()
            .selectExpr(f"{dates_expr} AS click_date")
        )
        return existing_partitions.intersection(report.partitions_of(nearby_dates))

    idle_days = lookahead_days = rule.idle_minutes * MINUTE // DAY + 1
    partitions = get_nearby_partitions(new_days, idle_days, idle_days)
    while True:
        nearby_days = current_days(
            report.read(sorted(partitions)).join(new_days, USER, "left_semi")
        )
        stale_days = scratch.store(
            find_stale_days(nearby_days, new_days, rule, renumber=False)
        )
        if (
            partitions == existing_partitions
            or get_nearby_partitions(stale_days, 0, idle_days) <= partitions
        ):
            return stale_days
        lookahead_days *= 4
        partitions |= get_nearby_partitions(stale_days, 0, lookahead_days)
        scratch.free(stale_days)


def _recompute_stale_days(
    report: PartitionedTable,
    history: PartitionedTable,
    stale_days: DataFrame,
    rule: SessionRule,
) -> DataFrame:
    partitions = report.partitions_of(stale_days)
    minutes = history.read(partitions).join(stale_days, USER_DAY)
    recomputed_days = summarize_days(minutes, rule, [USER, "stretch"])
    latest_version = report.read(partitions).agg(F.max("version")).first()[0] or 0
    return recomputed_days.withColumn("version", F.lit(latest_version + 1))
