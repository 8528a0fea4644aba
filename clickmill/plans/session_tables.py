"""Building, maintaining and querying stored session tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs import deliveries, session_tables
from clickmill.jobs.clicks import export_sessions
from clickmill.operators.sessions import TIME, USER
from clickmill.plans.columns import SHARED_ACCOUNT
from clickmill.plans.shared_sql import (
    LABELLED_CLICKS,
    TOTAL_MINUTES,
    labelled_clicks_sql,
    sessions_sql,
)
from clickmill.reports.engagement import SESSION_DOCUMENT_SCHEMA
from clickmill.sources.catalog import PartitionedTable
from clickmill.sources.datasets import load
from clickmill.sources.documents import JsonFolder
from clickmill.sources.scratch import create_scratch_folder, generate_scratch_name

_SESSION_COLUMNS = [USER, TIME, "session_id", "active_minutes"]


def _build_session_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    table = session_tables.table_by_user(
        spark, generate_scratch_name("sessions"), create_scratch_folder(spark)
    )
    session_tables.store_sessions(load(spark, data_dir, "click_log"), table)
    return table


def stored_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessions to a catalog table, then query per-user totals with Spark SQL."""
    return spark.sql(
        """
        SELECT user_id, count_if(is_session_start) AS sessions,
            sum(active_minutes) AS active_minutes
        FROM IDENTIFIER(:name) GROUP BY user_id
        """,
        args={"name": _build_session_table(spark, data_dir).name},
    )


STORED_USER_TOTALS_SQL = f"""
SELECT user_id, max(session_number) AS sessions, {TOTAL_MINUTES}
FROM {LABELLED_CLICKS} GROUP BY ALL"""


def session_table_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessionized clicks to a table partitioned by date and bucketed by user."""
    table = session_tables.table_for_reports(
        spark, generate_scratch_name("sessions"), create_scratch_folder(spark)
    )
    session_tables.store_sessions(load(spark, data_dir, "click_log"), table)
    return table.read().select(
        "click_date", USER, TIME, "session_id", "is_session_start", "active_minutes"
    )


SESSION_TABLE_BUCKETED_SQL = f"""
SELECT click_date, user_id, click_timestamp, session_id, is_session_start, active_minutes
FROM {LABELLED_CLICKS}"""


def session_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each load month independently and append the results to one table."""
    table = session_tables.table_by_user(
        spark, generate_scratch_name("sessions"), create_scratch_folder(spark)
    )
    for batch in deliveries.split_by_month(
        load(spark, data_dir, "click_log"), "loaded_at"
    ):
        session_tables.append_session_batch(batch, table)
    return table.read().select(*_SESSION_COLUMNS)


# Prefix each user ID with its load month (YYYYMM) so batches are sessionized independently.
_CLICKS_BY_RUN = """(
    SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y%m') || user_id AS user_id, click_timestamp
    FROM click_log)"""

SESSION_TABLE_APPEND_SQL = f"""
SELECT substr(user_id, 7) AS user_id, click_timestamp,
    substr(session_id, 7) AS session_id, active_minutes
FROM {labelled_clicks_sql(_CLICKS_BY_RUN)}"""


def session_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session table in three batches, merging late clicks into stored sessions."""
    table_name = generate_scratch_name("sessions")
    folder = f"{create_scratch_folder(spark)}/sessions"
    table = session_tables.get_or_create_session_table(
        spark, table_name, folder, "month", divisions=2
    )
    batches = deliveries.split_by_quantile(
        load(spark, data_dir, "click_log"), "loaded_at", 3
    )
    for batch_index, batch in enumerate(batches):
        session_tables.merge_load(batch, f"backfill-{batch_index}", table)
    return table.read().select(*_SESSION_COLUMNS)


SESSION_TABLE_MERGE_SQL = f"SELECT {', '.join(_SESSION_COLUMNS)} FROM {LABELLED_CLICKS}"


def session_table_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete confirmed bots from the session table and restate the daily totals."""
    bots = load(spark, data_dir, "robot_labels").filter("is_robot")
    return session_tables.purge_users(_build_session_table(spark, data_dir), bots)


SESSION_TABLE_PURGE_SQL = f"""
SELECT click_date, count(*) FILTER (is_robot) AS clicks_removed,
    count(*) FILTER (is_robot IS NOT TRUE) AS clicks_kept,
    count(*) FILTER (is_robot IS NOT TRUE AND is_session_start) AS sessions_kept,
    CAST(sum(CASE WHEN is_robot THEN 0 ELSE active_minutes END) AS BIGINT) AS minutes_kept
FROM {LABELLED_CLICKS} LEFT JOIN robot_labels USING (user_id) GROUP BY ALL"""


def user_session_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table, then look up the shared account's clicks for February 2024."""
    table = _build_session_table(spark, data_dir)
    clicks = session_tables.look_up_user(
        table, SHARED_ACCOUNT, date(2024, 2, 1), date(2024, 2, 29)
    )
    return clicks.select(*_SESSION_COLUMNS)


USER_SESSION_LOOKUP_SQL = f"""
{SESSION_TABLE_MERGE_SQL}
WHERE user_id = '{SHARED_ACCOUNT}' AND click_date BETWEEN '2024-02-01' AND '2024-02-29'"""


def session_table_reopen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches, purge bots and read, reopening the table from its path at each step."""
    folder = f"{create_scratch_folder(spark)}/sessions"
    clicks = load(spark, data_dir, "click_log")
    before_cutoff = "loaded_at < TIMESTAMP '2024-02-01T00:00:00Z'"
    for batch in (clicks.filter(before_cutoff), clicks.filter(f"NOT {before_cutoff}")):
        table = session_tables.table_by_user(
            spark, generate_scratch_name("sessions"), folder
        )
        session_tables.append_session_batch(batch, table)

    def reopen_table() -> PartitionedTable:
        return session_tables.reopen_table(
            spark, generate_scratch_name("sessions"), folder
        )

    session_tables.purge_users(
        reopen_table(), load(spark, data_dir, "robot_labels").filter("is_robot")
    )
    return reopen_table().read().select(*_SESSION_COLUMNS)


_CLICKS_BY_HALF = """(
    SELECT IF(loaded_at < TIMESTAMPTZ '2024-02-01 00:00:00Z', 'a', 'b') || user_id AS user_id,
        click_timestamp
    FROM click_log WHERE user_id NOT IN (SELECT user_id FROM robot_labels WHERE is_robot))"""

SESSION_TABLE_REOPEN_JOB_SQL = f"""
SELECT substr(user_id, 2) AS user_id, click_timestamp,
    substr(session_id, 2) AS session_id, active_minutes
FROM {labelled_clicks_sql(_CLICKS_BY_HALF)}"""


def session_table_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clicks through February, expire the oldest, merge March and return monthly totals."""
    table_name = generate_scratch_name("sessions")
    folder = f"{create_scratch_folder(spark)}/sessions"
    table = session_tables.get_or_create_session_table(
        spark, table_name, folder, "month", divisions=2
    )
    clicks = load(spark, data_dir, "click_log")
    before_cutoff = f"{TIME} < TIMESTAMP '2024-03-01T00:00:00Z'"
    session_tables.store_sessions(clicks.filter(before_cutoff), table)
    session_tables.expire_clicks(table, date(2024, 1, 15))
    session_tables.merge_load(clicks.filter(f"NOT {before_cutoff}"), "march", table)
    return session_tables.monthly_totals(table)


SESSION_TABLE_RETENTION_JOB_SQL = f"""
SELECT user_id, CAST(date_trunc('month', click_date) AS DATE) AS month_start,
    count(*) FILTER (click_date < '2024-01-15') AS clicks_expired,
    count(*) FILTER (click_date >= '2024-01-15') AS clicks_stored,
    count(*) FILTER (is_session_start) AS sessions, {TOTAL_MINUTES},
    max(session_number) AS last_session
FROM {LABELLED_CLICKS} GROUP BY ALL"""


def export_session_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sessions as one document per user and month, then read the collection back."""
    collection = JsonFolder(f"{create_scratch_folder(spark)}/sessions")
    export_sessions(load(spark, data_dir, "click_log"), collection)
    return collection.read(spark, SESSION_DOCUMENT_SCHEMA)


EXPORT_SESSION_DOCUMENTS_JOB_SQL = f"""
SELECT user_id, CAST(date_trunc('month', session_start) AS DATE) AS month_start,
    list(struct_pack(session_id := user_id || '-' || session_number,
        session_start, session_end, clicks, active_minutes) ORDER BY session_number) AS sessions
FROM {sessions_sql(LABELLED_CLICKS)} GROUP BY ALL"""
