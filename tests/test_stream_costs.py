"""Write amplification tests: streaming writes must scale with micro-batch size, not table size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from clickmill.sources import catalog
from clickmill.streaming import ingest, restaurants
from clickmill.streaming.batches import read_batches
from clickmill.streaming.clicks import read_click_stream
from clickmill.streaming.daily_time import (
    current_days,
    ensure_daily_time_table,
    track_daily_time,
)
from clickmill.streaming.sessions import FINISHED_SESSION_SCHEMA, emit_sessions
from tests import brute_force
from tests.samples import at, count_rows, make_df
from tests.streams import FileStreamHarness, run_with_batch_replay

NUM_BATCHES = 20
ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


@pytest.fixture
def small_tiers(monkeypatch):
    monkeypatch.setattr(catalog, "_TIER_APPENDS", 2)


def count_rows_per_file(feed) -> dict:
    """Return the row count of each Parquet file under the feed's root, excluding source files."""
    files = [
        file for file in feed.root.rglob("*.parquet") if "source" not in file.parts
    ]
    return {file: pq.read_metadata(file).num_rows for file in files}


def measure_rows_written(feed, start_query) -> int:
    existing_files = count_rows_per_file(feed)
    start_query().awaitTermination()
    return sum(
        row_count
        for file, row_count in count_rows_per_file(feed).items()
        if file not in existing_files
    )


def test_upsert_does_not_rewrite_existing_files_until_compaction(feed, table_name):
    table = restaurants.ensure_changelog_table(
        feed.spark, table_name, feed.folder("table"), divisions=2
    )
    seed_rows = [(f"r{number}", None, None, None, "Old") for number in range(2000)]
    restaurants.seed_collection(
        make_df(feed.spark, seed_rows, "restaurant_docs"), table
    )
    seed_files = count_rows_per_file(feed)

    def start_query():
        return restaurants.apply_changes(feed.messages(), table, feed.run)

    for batch in range(1, 8):
        updates = [
            {"restaurant_id": f"r{number}", "name": f"v{batch}"} for number in range(40)
        ]
        feed.send(updates, second=batch)
        assert measure_rows_written(feed, start_query) == 40
    assert seed_files.keys() <= count_rows_per_file(feed).keys()

    feed.send([None], key="r0", second=9)
    run_with_batch_replay(start_query)
    assert sum(count_rows_per_file(feed).values()) == 2000
    feed.send([{"restaurant_id": "r0", "name": "Late"}], second=8)
    assert measure_rows_written(feed, start_query) == 1
    assert count_rows(restaurants.get_current_restaurants(table), "name") == {
        ("v7",): 39,
        ("Old",): 1960,
    }


def test_deduplicated_messages_are_compacted(feed, table_name, small_tiers):
    table = ingest.ensure_distinct_message_table(
        feed.spark, table_name, feed.folder("table")
    )
    for batch in range(4):
        feed.send(["always", f"only {batch}"])
        run_with_batch_replay(
            lambda: ingest.dedup_messages(feed.messages(), table, feed.run)
        )
    assert list(count_rows_per_file(feed).values()) == [5]
    assert len(count_rows(table.read(), "msg_value")) == 5


def run_daily_loads(feed, start_query) -> tuple[list[tuple], list[int]]:
    """Process five equal-sized days of continuous activity; return clicks and rows written per batch."""
    clicks, rows_written = [], []
    for day in range(5):
        seconds = range(day * 86_400, (day + 1) * 86_400, 1200)
        batch_rows = [
            (at(second), user, at(second)) for second in seconds for user in "uvw"
        ]
        feed.publish(make_df(feed.spark, batch_rows, "click_log"))
        clicks += [(user, time) for time, user, _ in batch_rows]
        rows_written.append(measure_rows_written(feed, start_query))
    return clicks, rows_written


def test_daily_time_writes_only_changed_days(feed, table_name, small_tiers):
    stream_df = read_click_stream(feed.spark, feed.source)
    report_table = ensure_daily_time_table(
        feed.spark, table_name, feed.folder("report"), "month"
    )
    clicks, rows_written = run_daily_loads(
        feed, lambda: track_daily_time(stream_df, report_table, feed.run)
    )
    assert rows_written[0] == rows_written[2] == rows_written[4] == 3 * (72 + 2)
    daily_df = current_days(report_table.read()).select(
        "user_id", "click_date", "sessions", "active_minutes"
    )
    assert count_rows(daily_df) == brute_force.compute_daily_totals(clicks)


def test_daily_time_restatement_uses_one_join_and_no_window(
    feed, table_name, monkeypatch, capsys
):
    stream_df = read_click_stream(feed.spark, feed.source)
    report_table = ensure_daily_time_table(
        feed.spark, table_name, feed.folder("report")
    )
    original_append = catalog.PartitionedTable.append

    def explain_and_append(table, df):
        if table.name == report_table.name:
            df.explain()
        original_append(table, df)

    monkeypatch.setattr(catalog.PartitionedTable, "append", explain_and_append)
    feed.publish(
        make_df(feed.spark, [(at(s), "u", at(s)) for s in (0, 600)], "click_log")
    )
    track_daily_time(stream_df, report_table, feed.run).awaitTermination()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Window" not in plan
    assert count_rows(report_table.read(), "sessions", "active_minutes") == {(1, 10): 1}


def test_emit_sessions_writes_each_minute_once(feed, small_tiers):
    stream_df = read_click_stream(feed.spark, feed.source)
    output_path = feed.folder("sessions")
    quarantine_path = feed.folder("rejected")
    clicks, rows_written = run_daily_loads(
        feed, lambda: emit_sessions(stream_df, output_path, quarantine_path, feed.run)
    )
    assert max(rows_written[::2]) < 1.25 * 3 * 72
    cutoff = at(4 * 86_400 - 3600 - 1200)
    closed_sessions = [
        session for session in brute_force.sessions(clicks) if session[2] < cutoff
    ]
    assert count_rows(
        read_batches(feed.spark, output_path, FINISHED_SESSION_SCHEMA)
    ) == Counter(closed_sessions)


def measure_rows_written_per_batch(feed, start_query) -> tuple[list[int], list[int]]:
    """Process all input; return the rows written per regular batch and per compaction batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    seen_files = count_rows_per_file(feed)
    rows_written = []

    def counting_foreach_batch(writer, process_batch):
        def process_and_count(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            new_files = {
                file: count
                for file, count in count_rows_per_file(feed).items()
                if file not in seen_files
            }
            seen_files.update(new_files)
            rows_written.append(sum(new_files.values()))

        return original_foreach_batch(writer, process_and_count)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", counting_foreach_batch)
        start_query().awaitTermination()
    assert len(rows_written) == NUM_BATCHES
    return [
        count for batch_number, count in enumerate(rows_written, 1) if batch_number % 8
    ], rows_written[7::8]


def test_upsert_write_volume_is_independent_of_table_size(feed, table_name):
    table = restaurants.ensure_changelog_table(
        feed.spark, table_name, feed.folder("table"), divisions=2
    )
    for batch in range(NUM_BATCHES):
        feed.send(
            [{"restaurant_id": f"r{batch}-{n}", "name": "New"} for n in range(40)]
        )
    messages_df = feed.messages(**ONE_FILE_PER_TRIGGER)
    regular_counts, compaction_counts = measure_rows_written_per_batch(
        feed, lambda: restaurants.apply_changes(messages_df, table, feed.run)
    )
    assert set(regular_counts) == {40} and set(compaction_counts) == {8 * 40}
    assert restaurants.get_current_restaurants(table).count() == NUM_BATCHES * 40


def test_dedup_writes_only_new_messages_per_batch(feed, table_name):
    table = ingest.ensure_distinct_message_table(
        feed.spark, table_name, feed.folder("table")
    )
    for batch in range(NUM_BATCHES):
        feed.send([f"message {number}" for number in range(3 * (batch + 1))])
    messages_df = feed.messages(**ONE_FILE_PER_TRIGGER)
    regular_counts, compaction_counts = measure_rows_written_per_batch(
        feed, lambda: ingest.dedup_messages(messages_df, table, feed.run)
    )
    assert set(regular_counts) == {3} and set(compaction_counts) == {8 * 3}
    assert list(count_rows(table.read(), "msg_value").values()) == [1] * 3 * NUM_BATCHES


def publish_daily_loads(feed) -> list[tuple]:
    """Publish one batch per day for a continuously active user and return the clicks."""
    seconds_by_day = [
        range(day * 86_400, (day + 1) * 86_400, 1200) for day in range(NUM_BATCHES)
    ]
    for seconds in seconds_by_day:
        feed.publish(
            make_df(feed.spark, [(at(s), "u", at(s)) for s in seconds], "click_log")
        )
    return [("u", at(second)) for seconds in seconds_by_day for second in seconds]


def test_daily_time_write_volume_stays_bounded_under_continuous_activity(
    feed, table_name
):
    clicks = publish_daily_loads(feed)
    stream_df = read_click_stream(feed.spark, feed.source, **ONE_FILE_PER_TRIGGER)
    report_table = ensure_daily_time_table(
        feed.spark, table_name, feed.folder("report"), "month"
    )
    regular_counts, compaction_counts = measure_rows_written_per_batch(
        feed, lambda: track_daily_time(stream_df, report_table, feed.run)
    )
    assert set(regular_counts) == {72 + 2} and max(compaction_counts) <= 8 * (72 + 2)
    daily_df = current_days(report_table.read()).select(
        "user_id", "click_date", "sessions", "active_minutes"
    )
    assert count_rows(daily_df) == brute_force.compute_daily_totals(clicks)


def test_session_write_volume_stays_bounded_under_continuous_activity(feed):
    clicks = publish_daily_loads(feed)
    stream_df = read_click_stream(feed.spark, feed.source, **ONE_FILE_PER_TRIGGER)
    output_path = feed.folder("sessions")
    quarantine_path = feed.folder("rejected")
    regular_counts, compaction_counts = measure_rows_written_per_batch(
        feed, lambda: emit_sessions(stream_df, output_path, quarantine_path, feed.run)
    )
    assert max(regular_counts) < 1.25 * 72 and max(compaction_counts) < 3.25 * 72
    cutoff = at((NUM_BATCHES - 1) * 86_400 - 3600 - 1200)
    closed_sessions = [
        session for session in brute_force.sessions(clicks) if session[2] < cutoff
    ]
    assert count_rows(
        read_batches(feed.spark, output_path, FINISHED_SESSION_SCHEMA)
    ) == Counter(closed_sessions)
