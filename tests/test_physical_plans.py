"""Assertions on the physical plan properties that matter at scale."""

import contextlib
import io
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickmill.jobs import session_tables
from clickmill.operators.incremental import build_user_day_index
from clickmill.plans import named_queries
from clickmill.reports.activity import user_time_per_day
from clickmill.sources.scratch import materialize
from tests.samples import at, create_clicks_df

# Sessionization query name -> (expected file scans, maximum shuffles).
SESSION_PLAN_COSTS = {
    "sessionize": (1, 2),
    "sessionize_wall_clock": (1, 2),
    "user_time_per_day": (1, 3),
    "user_time_by_day_and_month_number": (1, 4),
    "session_summary": (1, 5),
    "merged_click_sessions": (2, 4),
    "user_engagement_profile": (1, 4),
    "daily_session_engagement": (1, 6),
    "session_limit_sweep": (1, 4),
}


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def query_plan(spark, data_root):
    return lambda name: get_physical_plan(
        named_queries()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.fixture
def final_plan(spark, data_root):
    """Provide a function that returns a query's final AQE plan, where reused shuffles appear once."""

    def get_final_plan(name: str) -> str:
        result_df = named_queries()[name](spark, str(data_root / "sf0.001"))
        result_df.collect()
        return get_physical_plan(result_df).split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", SESSION_PLAN_COSTS)
def test_session_queries_scan_once_and_collect_per_day(final_plan, name):
    plan, (expected_scans, max_shuffles) = final_plan(name), SESSION_PLAN_COSTS[name]
    assert plan.count("FileScan") == expected_scans
    assert plan.count("- Exchange") <= max_shuffles
    assert "SinglePartition" not in plan and plan.count("MapInArrow") == 1
    collect_lines = [line for line in plan.splitlines() if "collect_" in line]
    assert collect_lines and all(
        "_day#" in line or "click_date#" in line for line in collect_lines
    )


@pytest.mark.parametrize(
    "name", ["sessions_per_day", "user_time_per_day", "user_time_per_month"]
)
def test_daily_totals_avoid_joins_and_windows(query_plan, name):
    plan = query_plan(name)
    assert "Join" not in plan and "Window" not in plan


def test_limit_sweep_shares_shuffles_across_all_limits(query_plan):
    upstream_plan = (
        query_plan("session_limit_sweep").split("MapInArrow")[1].split("FileScan")[0]
    )
    assert "Generate" not in upstream_plan and upstream_plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "name", ["nth_click", "dedup_events_by_key", "top_users_per_month"]
)
def test_window_group_limit_is_applied_before_shuffle(query_plan, name):
    limit_lines = [
        line for line in query_plan(name).splitlines() if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_lines)


def test_skew_handling_adds_no_extra_scan(final_plan, small_slices):
    [scan] = [
        line for line in final_plan("sessionize").splitlines() if "FileScan" in line
    ]
    assert "ReadSchema: struct<click_timestamp:timestamp,user_id:string>" in scan


def test_bucketed_table_avoids_shuffle_and_prunes_partitions(spark, table_name):
    table = session_tables.table_for_reports(spark, table_name)
    session_tables.store_sessions(
        create_clicks_df(spark, [("u", at(0)), ("v", at(86_400))]), table
    )
    assert "Exchange" not in get_physical_plan(user_time_per_day(table.read()))
    lookup_plan = get_physical_plan(
        session_tables.look_up_user(table, "u", date(2024, 1, 31), date(2024, 1, 31))
    )
    assert "PartitionFilters: []" not in lookup_plan
    assert "EqualTo(user_id,u)" in lookup_plan


def test_user_day_index_aggregates_without_sort(spark):
    clicks_df = create_clicks_df(
        spark, [("u", at(second)) for second in (0, 1800, 5000, 5120, 5120)]
    )
    sessionized_df = materialize(session_tables.build_session_rows(clicks_df))
    day_index_df = build_user_day_index(
        sessionized_df, "click_timestamp", "click_timestamp"
    )
    assert "Sort" not in get_physical_plan(day_index_df)
    assert tuple(day_index_df.first().session_state) == (at(5120).timestamp(), 2, 2)


@pytest.fixture
def small_partitions(spark):
    """Disable auto-broadcast joins and lower AQE thresholds so that a few KB count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_materialize_splits_skewed_join_when_grouping_by_join_key(
    spark, small_partitions
):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key", "id"
    )
    joined_df = skewed_df.join(spark.range(-1, 40_000).toDF("key"), "key")
    grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "key", "task"
    )
    task_counts_df = grouped.agg(F.count("*").alias("share"), F.max("id"))

    def get_hot_key_counts(df) -> list[int]:
        return [row.share for row in df.collect() if row.key == -1]

    original_conf = spark.conf.getAll
    hot_key_counts = get_hot_key_counts(materialize(task_counts_df))
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 10_000
    assert spark.conf.getAll == original_conf and get_hot_key_counts(
        task_counts_df
    ) == [30_000]


def test_merge_reads_only_partitions_of_affected_users(spark, table_name, tmp_path):
    table = session_tables.get_or_create_session_table(
        spark, table_name, f"{tmp_path}/table", divisions=4
    )
    clicks = [(f"u{n}", at(day * 86_400)) for n in range(12) for day in (0, 5)]
    session_tables.merge_load(create_clicks_df(spark, clicks), "first", table)
    user_partitions = table.partitions_of(table.read().filter("user_id = 'u0'"))
    files = tmp_path.glob("table*/period_division=*/*.parquet")
    unrelated_files = [
        file
        for file in files
        if file.parent.name.partition("=")[2] not in user_partitions
    ]
    assert {file.parts[-3] for file in unrelated_files} == {"table", "table_days"}
    for file in unrelated_files:
        # Corrupt the file so that the merge fails if it reads this partition.
        file.write_text("not Parquet")
    session_tables.merge_load(
        create_clicks_df(spark, [("u0", at(5 * 86_400 - 7200))]), "late", table
    )
    user_rows = (
        table.read(user_partitions)
        .filter("user_id = 'u0'")
        .orderBy("click_timestamp")
        .collect()
    )
    assert [row.session_number for row in user_rows] == [1, 2, 3]
