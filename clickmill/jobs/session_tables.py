"""Session tables: one row per click, with its session assignment and active time."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date
from clickmill.operators.incremental import (
    USER_DAY,
    USER_DAYS_SCHEMA,
    day_bounds,
    find_stale_days,
    build_user_day_index,
)
from clickmill.operators.session_rule import DEFAULT_RULE, STATE, SessionRule
from clickmill.operators.sessions import TIME, USER, sessionize, filter_valid_clicks
from clickmill.reports.activity import standard_reports
from clickmill.sources import filesystem
from clickmill.sources.catalog import (
    TableLayout,
    PartitionedTable,
    get_default_num_buckets,
)
from clickmill.sources.click_files import register_text_table
from clickmill.sources.journal import Journal, PartitionRewrite
from clickmill.sources.scratch import ScratchSpace, materialize, materialized
from clickmill.sources.settings import with_settings, with_small_reads

SESSION_SCHEMA = """
    user_id STRING, click_timestamp TIMESTAMP_LTZ, session_number BIGINT, session_id STRING,
    is_session_start BOOLEAN, active_minutes BIGINT, session_time BIGINT, click_date DATE"""

# By default Spark falls back to sort-based aggregation once a task sees 128 user-days.
# Sessionization tasks are small enough to hold far more in memory.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000"
}


def table_by_user(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    divisions: int | None = None,
) -> PartitionedTable:
    """Get or create a session table with users hashed into a fixed number of partitions."""
    layout = TableLayout.by_hash([USER], divisions or get_default_num_buckets(spark))
    layout = replace(layout, sort_by=[USER, TIME], spread="trunc(click_date, 'month')")
    return PartitionedTable.create(spark, name, SESSION_SCHEMA, layout, location)


def table_for_reports(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    buckets: int | None = None,
) -> PartitionedTable:
    """Get or create a session table partitioned by date and bucketed by user.

    This layout lets reports prune partitions by date and group by user without a shuffle.
    """
    buckets = buckets or max(1, get_default_num_buckets(spark) // 2)
    layout = TableLayout("click_date", "DATE", "click_date", [USER, TIME], buckets)
    return PartitionedTable.create(spark, name, SESSION_SCHEMA, layout, location)


def get_or_create_session_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    period: str = "day",
    divisions: int | None = None,
) -> PartitionedTable:
    """Get or create a session table partitioned by period and user hash.

    A merge rewrites each affected partition in full.
    """
    divisions = divisions or get_default_num_buckets(spark)
    layout = TableLayout.by_period("click_date", period, [USER, TIME], divisions)
    return PartitionedTable.create(spark, name, SESSION_SCHEMA, layout, location)


def reopen_table(
    spark: SparkSession, name: str, location: str | None = None
) -> PartitionedTable:
    """Open an existing session table of any layout, even if its catalog entry was lost."""
    return PartitionedTable.reopen(spark, name, SESSION_SCHEMA, location)


def build_session_rows(
    clicks: DataFrame, rule: SessionRule = DEFAULT_RULE, resume: DataFrame | None = None
) -> DataFrame:
    """Sessionize clicks into rows that match the session table schema."""
    if rule.wall_clock:
        raise ValueError("Session tables hold whole minutes")
    sessionized = sessionize(clicks.select(USER, TIME), rule, resume=resume)
    return sessionized.withColumn("click_date", utc_date(TIME))


def store_sessions(
    clicks: DataFrame, table: PartitionedTable, rule: SessionRule = DEFAULT_RULE
) -> None:
    """Overwrite the table with the sessionized clicks."""
    with with_small_reads(clicks.sparkSession):
        _size_table_for_clicks(table, clicks).overwrite(
            build_session_rows(clicks, rule)
        )


def analyze_click_files(
    source: str, table: PartitionedTable, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize text click files, overwrite the table, and return the standard reports.

    The files are registered as ``<table>_clicks``.
    """
    clicks = register_text_table(table.spark, f"{table.name}_clicks", source)
    with materialized(clicks) as parsed:
        store_sessions(parsed, table, rule)
    return standard_reports(table.read())


def append_session_batch(
    clicks: DataFrame, table: PartitionedTable, rule: SessionRule = DEFAULT_RULE
) -> None:
    """Sessionize one batch independently and append it. Its session numbers restart at 1."""
    with with_small_reads(clicks.sparkSession):
        _size_table_for_clicks(table, clicks).append(build_session_rows(clicks, rule))


def merge_load(
    new_clicks: DataFrame,
    load_id: str,
    table: PartitionedTable,
    rule: SessionRule = DEFAULT_RULE,
) -> bool:
    """Incrementally merge new and late-arriving clicks, with the same result as a full recompute.

    Only the users in the load are re-sessionized, starting from their first affected date, and
    only the partitions containing those dates are rewritten. They are found through the
    ``<table>_days`` index, which is read only in those users' hash partitions. The table may start
    empty or from :func:`store_sessions`, but not from appended batches. A click on an expired date
    raises ValueError. Returns False if ``load_id`` was already merged.
    """
    index = _get_day_index(table)
    journal = _build_journal(table, index)
    rule_file = f"{journal.folder}/rule"
    if not filesystem.exists(table.spark, rule_file):
        _rebuild_index(table, index)
    filesystem.require_unchanged_setting(table.spark, rule_file, repr(rule))

    journal.recover()
    if journal.is_applied(load_id):
        return False
    with ScratchSpace() as scratch:
        new_days = scratch.store(day_bounds(new_clicks))
        known_days = index.read_histories(new_days)
        if table.has_companion("expired"):
            expired = get_or_create_expired_table(table).read()
            last_expired_date = expired.agg(F.max("click_date")).scalar()
            if not new_days.filter(F.col("click_date") <= last_expired_date).isEmpty():
                raise ValueError(
                    f"Load {load_id} has clicks on dates that have expired"
                )
            known_days = known_days.unionByName(expired.drop("clicks"))
        stale_days = scratch.store(
            find_stale_days(known_days, new_days, rule, renumber=True)
        )
        # Skip entirely new days: they match no stored clicks and would only enlarge the joins.
        known_stale_days = scratch.store(
            stale_days.filter("is_known").select(*USER_DAY)
        )
        stored = table.read(table.partitions_of(stale_days))
        affected = stored.join(known_stale_days, USER_DAY, "left_semi").select(
            USER, TIME
        )
        resume = (
            stale_days.filter(f"{STATE} IS NOT NULL").select(USER, STATE).distinct()
        )
        clicks = scratch.store(affected.union(new_clicks.select(USER, TIME)))
        updated = build_session_rows(clicks, rule, resume)
        unaffected = stored.join(known_stale_days, USER_DAY, "left_anti").select(
            *updated.columns
        )
        with with_settings(table.spark, _HASH_AGGREGATE_CONF), with_small_reads(
            table.spark
        ):
            return journal.apply(
                load_id, lambda: PartitionRewrite(unaffected.union(updated))
            )


def purge_users(table: PartitionedTable, users: DataFrame) -> DataFrame:
    """Delete the given users' rows and return per-date totals after the deletion.

    Only partitions containing those rows are rewritten in the table, its index and its expired
    totals. Any interrupted changes are completed first.
    """
    index = _get_day_index(table) if table.has_companion("days") else None
    removed = _delete_users(table, _build_journal(table, index), users)
    if index:
        _delete_users(index, Journal(index), users)
    if table.has_companion("expired"):
        expired_table = get_or_create_expired_table(table)
        _delete_users(expired_table, Journal(expired_table), users)
    remaining = table.read().selectExpr(
        "click_date", "is_session_start", "active_minutes"
    )
    return (
        remaining.unionByName(
            removed.select("click_date", "count"), allowMissingColumns=True
        )
        .groupBy("click_date")
        .agg(
            F.expr("nvl(sum(count), 0) AS clicks_removed"),
            F.count("is_session_start").alias("clicks_kept"),
            F.count_if("is_session_start").alias("sessions_kept"),
            F.expr("nvl(sum(active_minutes), 0) AS minutes_kept"),
        )
    )


def get_or_create_expired_table(table: PartitionedTable) -> PartitionedTable:
    """Get or create ``<table>_expired``, which holds user-day aggregates of expired clicks."""
    return table.companion("expired", f"{USER_DAYS_SCHEMA}, clicks BIGINT", USER_DAY)


def expire_clicks(table: PartitionedTable, cutoff: date) -> None:
    """Replace clicks before ``cutoff`` with their totals per user and date.

    The totals include the end-of-day session state, so later merges can resume each user's
    sessions. They are written idempotently before the clicks are deleted, so an interrupted expiry
    is safe to rerun.
    """
    journal = _build_journal(
        table, _get_day_index(table) if table.has_companion("days") else None
    )
    journal.recover()
    is_expired = F.col("click_date") < cutoff
    expired_days = build_user_day_index(
        table.read().filter(is_expired), TIME, TIME, F.count("*").alias("clicks")
    )
    with materialized(expired_days) as days:
        partitions = table.partitions_of(days)
        change_id = f"expiry-{uuid.uuid4().hex}"
        if partitions:
            Journal(get_or_create_expired_table(table)).merge(
                change_id, days, lambda df: df.distinct()
            )
            remaining = table.read(partitions).filter(~is_expired)
            journal.apply(change_id, lambda: PartitionRewrite(remaining, partitions))


def monthly_totals(table: PartitionedTable) -> DataFrame:
    """Return clicks, sessions and active time per user and month, including expired totals."""
    expired = (
        get_or_create_expired_table(table).read().withColumnRenamed("clicks", "expired")
    )
    stored = build_user_day_index(
        table.read(), TIME, TIME, F.count("*").alias("stored")
    )
    return (
        stored.join(expired, USER_DAY, "left_anti")
        .unionByName(expired, allowMissingColumns=True)
        .groupBy(USER, F.trunc("click_date", "month").alias("month_start"))
        .agg(
            F.expr("nvl(sum(expired), 0) AS clicks_expired"),
            F.expr("nvl(sum(stored), 0) AS clicks_stored"),
            F.sum("sessions").alias("sessions"),
            F.sum("active_minutes").alias("active_minutes"),
            F.max(f"{STATE}.session_number").alias("last_session"),
        )
    )


def look_up_user(
    table: PartitionedTable, user_id: str, first_date: date, last_date: date
) -> DataFrame:
    """Return one user's rows in an inclusive date range, using partition pruning."""
    lookup_keys = table.spark.range((last_date - first_date).days + 1).select(
        F.lit(user_id).cast("string").alias(USER),
        F.date_add(F.lit(first_date), F.col("id").cast("int")).alias("click_date"),
    )
    df = table.read(table.partitions_of(lookup_keys))
    return df.filter(
        (F.col(USER) == user_id) & F.col("click_date").between(first_date, last_date)
    )


def _size_table_for_clicks(
    table: PartitionedTable, clicks: DataFrame
) -> PartitionedTable:
    """Size the write before sessionizing, since a click's file does not depend on its session."""
    return table.sized_for(
        filter_valid_clicks(clicks).withColumn("click_date", utc_date(TIME))
    )


def _get_day_index(table: PartitionedTable) -> PartitionedTable:
    return table.companion("days", USER_DAYS_SCHEMA, USER_DAY)


def _rebuild_index(table: PartitionedTable, index: PartitionedTable) -> None:
    """Rebuild the index. A full overwrite clears the table's journal but leaves a stale index."""
    if table.partitions() or index.partitions():
        index.overwrite(build_user_day_index(table.read(), TIME, TIME))


def _build_journal(table: PartitionedTable, index: PartitionedTable | None) -> Journal:
    if index is None:
        return Journal(table)
    return Journal(
        table,
        lambda df: index.overwrite_partitions(build_user_day_index(df, TIME, TIME)),
    )


def _delete_users(
    table: PartitionedTable, journal: Journal, users: DataFrame
) -> DataFrame:
    """Delete the users' rows and return the deleted row counts per user and date."""
    journal.recover()
    removed = materialize(
        table.read().groupBy(*USER_DAY).count().join(users, USER, "left_semi")
    )
    partitions = table.partitions_of(removed)
    if partitions:
        remaining = table.read(partitions).join(removed, USER_DAY, "left_anti")
        journal.apply(
            f"purge-{uuid.uuid4().hex}", lambda: PartitionRewrite(remaining, partitions)
        )
    for name in filesystem.list_names(table.spark, table.location):
        if name.startswith((".spark-staging", "_temporary")):
            raise FileExistsError(
                f"A killed write left rows in {table.location}/{name}; remove it"
            )
    return removed
