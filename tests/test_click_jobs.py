"""Tests for click batch jobs, including reruns and recovery from partial failures."""

import random
from collections import Counter
from datetime import date

import pytest

from clickmill import SessionRule
from clickmill.cli import main
from clickmill.jobs import deliveries, session_tables
from clickmill.jobs.clicks import compact_click_log, load_click_lines
from clickmill.sources.catalog import PartitionedTable
from tests import brute_force
from tests.samples import (
    at,
    count_rows,
    create_clicks_df,
    make_df,
    create_lines_df,
    generate_random_clicks,
)

SECONDS_PER_DAY = 86_400


def assert_table_matches_expected_sessions(table, clicks):
    columns = [
        name.replace("earned", "active_minutes") for name in brute_force.Click._fields
    ]
    assert count_rows(table.read(), *columns) == Counter(brute_force.label(clicks))


def test_enrich_writes_output_and_fails_if_it_already_exists(
    spark, tmp_path, table_name
):
    source = str(tmp_path / "orc")
    output = tmp_path / "enriched"
    create_clicks_df(
        spark, [("u", at(second)) for second in (0, 300, 600, 1000)]
    ).write.orc(source)
    command = ["enrich-clicks", source, str(output), "--input-table", table_name]
    main([*command, "--idle-minutes", "5", "--cap-minutes", "8"])
    files = sorted(output.iterdir())
    with pytest.raises(FileExistsError):
        main(command)
    assert sorted(output.iterdir()) == files
    assert count_rows(spark.read.parquet(str(output)), "session_id") == {
        ("u-1",): 2,
        ("u-2",): 1,
        ("u-3",): 1,
    }


def test_analytics_rerun_overwrites_table_and_writes_reports(
    spark, tmp_path, table_name
):
    source = tmp_path / "clicks"
    source.mkdir()
    (source / "a.txt").write_text(
        "2024-01-31T23:50:00Z,a/b=c\n2024-01-31T08:00:00Z,v\nnonsense\n"
    )
    main(["session-analytics", str(source), table_name])
    (source / "b.txt").write_text("2024-02-01T00:10:00Z,a/b=c\n")
    main(
        [
            "session-analytics",
            str(source),
            table_name,
            "--result",
            str(tmp_path / "reports"),
        ]
    )
    jan_1 = date(2024, 1, 1)
    jan_31 = date(2024, 1, 31)
    feb_1 = date(2024, 2, 1)
    assert spark.table(table_name).count() == 3
    assert count_rows(spark.read.parquet(str(tmp_path / "reports"))).keys() == {
        ("sessions_per_day", None, jan_31, 2),
        ("user_time_per_day", "v", jan_31, 0),
        ("user_time_per_day", "a/b=c", jan_31, 0),
        ("user_time_per_day", "a/b=c", feb_1, 20),
        ("user_time_per_month", "v", jan_1, 0),
        ("user_time_per_month", "a/b=c", jan_1, 0),
        ("user_time_per_month", "a/b=c", feb_1, 20),
    }


def test_appended_batches_number_sessions_independently(spark, table_name):
    table = session_tables.table_by_user(spark, table_name)
    for second in (0, 600):
        session_tables.append_session_batch(
            create_clicks_df(spark, [("u", at(second))]), table
        )
    assert count_rows(table.read(), "session_id", "active_minutes") == {("u-1", 0): 2}


def test_incremental_merges_match_full_run_after_interruption(
    spark, small_slices, table_name, monkeypatch
):
    rng = random.Random(8)
    clicks = sorted(
        generate_random_clicks(seed=8),
        key=lambda click: click[1].timestamp() + rng.expovariate(1 / 9000),
    )
    loads = [clicks[:700], clicks[700:1200], clicks[1200:]]
    table = session_tables.get_or_create_session_table(spark, table_name)
    original_overwrite = PartitionedTable.overwrite_partitions

    def fail_on_index_write(target, df):
        if target.name.endswith("_days"):
            raise InterruptedError
        original_overwrite(target, df)

    assert session_tables.merge_load(create_clicks_df(spark, loads[0]), "0", table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite_partitions", fail_on_index_write)
        session_tables.merge_load(create_clicks_df(spark, loads[1]), "1", table)
    merged = [
        session_tables.merge_load(create_clicks_df(spark, load), str(load_id), table)
        for load_id, load in enumerate(loads)
    ]
    assert merged == [False, False, True]
    assert_table_matches_expected_sessions(table, clicks)
    with pytest.raises(ValueError, match="were made with"):
        session_tables.merge_load(
            create_clicks_df(spark, []), "3", table, SessionRule(idle_minutes=5)
        )


def test_merge_renumbers_later_sessions_and_preserves_unaffected_files(
    spark, table_name
):
    initial_clicks = [
        ("u", at(0)),
        ("u", at(3000)),
        ("u", at(5 * SECONDS_PER_DAY)),
        ("v", at(2 * SECONDS_PER_DAY)),
        ("gone", at(9 * SECONDS_PER_DAY)),
    ]
    late_clicks = [("u", at(1500)), ("gone", at(10 * SECONDS_PER_DAY))]
    table = session_tables.get_or_create_session_table(spark, table_name)
    session_tables.merge_load(create_clicks_df(spark, initial_clicks), "first", table)
    files = count_rows(table.read().filter("user_id = 'v'"), "_metadata.file_path")
    session_tables.purge_users(table, make_df(spark, [("gone",)], "user_id STRING"))
    session_tables.merge_load(create_clicks_df(spark, late_clicks), "late", table)
    assert_table_matches_expected_sessions(table, initial_clicks[:-1] + late_clicks)
    assert (
        count_rows(table.read().filter("user_id = 'v'"), "_metadata.file_path") == files
    )


def test_merge_scans_input_only_twice(spark, table_name):
    clicks = [("u", at(0)), ("u", at(SECONDS_PER_DAY))]
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    table = session_tables.get_or_create_session_table(
        spark, table_name, period="month"
    )
    session_tables.store_sessions(create_clicks_df(spark, [("u", at(600))]), table)
    load_df = create_clicks_df(spark, clicks)
    session_tables.merge_load(
        load_df.mapInArrow(count_reads, load_df.schema), "load", table
    )
    assert rows_read.value == 2 * len(clicks)
    assert_table_matches_expected_sessions(table, [*clicks, ("u", at(600))])


def test_merge_resumes_after_full_overwrite(spark, table_name):
    stored_clicks = [("u", at(0)), ("u", at(3000))]
    late_clicks = [("u", at(1500))]
    table = session_tables.table_for_reports(spark, table_name)
    session_tables.merge_load(
        create_clicks_df(spark, [("u", at(-SECONDS_PER_DAY))]), "load", table
    )
    session_tables.store_sessions(create_clicks_df(spark, stored_clicks), table)
    assert session_tables.merge_load(
        create_clicks_df(spark, late_clicks), "load", table
    )
    assert_table_matches_expected_sessions(table, stored_clicks + late_clicks)


@pytest.mark.parametrize(
    "create", [session_tables.table_by_user, session_tables.table_for_reports]
)
def test_session_table_supports_overwrite_lookup_and_purge(
    spark, tmp_path, table_name, create
):
    clicks = [
        ("bot", at(0)),
        ("bot", at(3 * SECONDS_PER_DAY)),
        ("u", at(0)),
        ("u", at(120)),
        ("u", at(SECONDS_PER_DAY)),
        ("U", at(0)),
    ]
    table = create(spark, table_name, str(tmp_path))
    session_tables.store_sessions(
        create_clicks_df(spark, [("old", at(-9 * SECONDS_PER_DAY))]), table
    )
    session_tables.store_sessions(create_clicks_df(spark, clicks), table)
    assert_table_matches_expected_sessions(table, clicks)

    user_sessions_df = session_tables.look_up_user(
        table, "u", date(2024, 2, 1), date(2024, 2, 9)
    )
    assert count_rows(user_sessions_df, "session_id") == {("u-2",): 1}

    robots_df = make_df(spark, [("bot",), ("unknown",)], "user_id STRING")
    assert count_rows(session_tables.purge_users(table, robots_df)).keys() == {
        (date(2024, 1, 31), 1, 3, 2, 2),
        (date(2024, 2, 1), 0, 1, 1, 0),
        (date(2024, 2, 3), 1, 0, 0, 0),
    }
    files = sorted(map(str, tmp_path.rglob("*.parquet")))
    assert count_rows(spark.read.parquet(*files), "user_id") == {("u",): 3, ("U",): 1}
    session_tables.purge_users(table, robots_df)
    assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files


def test_load_click_lines_is_idempotent(spark, tmp_path, table_name):
    # Synthetic input: one valid line and three malformed ones.
    lines_df = create_lines_df(
        spark,
        ["2024-01-31T22:00:00Z,u", "  ", "yesterday,u", "2024-01-31T22:00:00Z,\\N"],
    )
    for _ in range(2):
        counts_df = load_click_lines(
            lines_df, table_name, str(tmp_path / "good"), str(tmp_path / "bad")
        )
    assert count_rows(spark.table(table_name)) == {(at(0), "u"): 1}
    assert count_rows(
        spark.read.parquet(str(tmp_path / "bad")), "line_no", "line", "status"
    ) == Counter(
        [
            (2, "  ", "blank"),
            (3, "yesterday,u", "bad_time"),
            (4, "2024-01-31T22:00:00Z,\\N", "no_user"),
        ]
    )
    assert count_rows(counts_df, "line_count") == {(1,): 4}


def test_compaction_partitions_late_clicks_by_event_date(spark, tmp_path):
    output = tmp_path / "clicks"
    quarantine = str(tmp_path / "bad")
    rows = [
        (at(0), "u", at(5 * SECONDS_PER_DAY)),
        (at(0), "u", at(SECONDS_PER_DAY)),
        (at(1e-6), "u", at(SECONDS_PER_DAY)),
        (None, "u", at(0)),
    ]
    compact_click_log(
        make_df(spark, [(at(-9 * SECONDS_PER_DAY), "old", at(0))], "click_log"),
        str(output),
        quarantine,
    )
    compacted_df = compact_click_log(
        make_df(spark, rows, "click_log"), str(output), quarantine
    )
    assert count_rows(compacted_df, "first_loaded_at", "copies").keys() == {
        (at(SECONDS_PER_DAY), 2),
        (at(SECONDS_PER_DAY), 1),
    }
    assert [partition_dir.name for partition_dir in output.glob("click_date=*")] == [
        "click_date=2024-01-31"
    ]
    assert spark.read.parquet(quarantine).count() == 1


@pytest.mark.parametrize(
    "seconds", [[], [5] * 4, [0, 0.5, 1, 7199.999999, 7200, 40 * SECONDS_PER_DAY]]
)
def test_splits_contain_each_row_once_in_time_order(spark, seconds):
    df = make_df(spark, [(at(second),) for second in seconds], "time TIMESTAMP")
    for splits in (
        deliveries.split_by_month(df, "time"),
        deliveries.split_by_quantile(df, "time", 3),
    ):
        assert [
            row.time for split_df in splits for row in sorted(split_df.collect())
        ] == list(map(at, seconds))
