"""Tests for message streams across restarts and micro-batch replays."""

import json
from collections import Counter
from pathlib import Path

import pytest

from clickmill.cli import main
from clickmill.sources.documents import ConnectorCollection, JsonFolder
from clickmill.streaming import ingest, restaurants
from clickmill.streaming.batches import Run, read_batches
from tests.samples import at, count_rows, make_df
from tests.streams import FileStreamHarness, run_with_batch_replay

# Synthetic payload, deliberately truncated.
TRUNCATED_JSON = '{"name": "Vi'


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def read_json_documents(directory: str) -> list[dict]:
    files = sorted(Path(directory).glob("batch-*/part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_ingest_handles_schema_drift_across_restarts(feed):
    collection = JsonFolder(feed.folder("documents"))
    log_dir = feed.folder("log")

    def start_query():
        return ingest.ingest_documents(feed.messages(), collection, feed.run, log_dir)

    drifted_doc = {"a": "one", "A": None, "b": {"c": [1, 2.5]}}
    feed.send([{"a": 1}, '\n{\r\n  "a": 1\n}\n'])
    feed.send([{"other": "topic"}], topic="u")
    run_with_batch_replay(start_query)
    feed.send([None, "", " \n", []])
    start_query().awaitTermination()
    feed.send([[drifted_doc, {}], TRUNCATED_JSON, "503"])
    start_query().awaitTermination()

    corrupt_records = [{"corrupt_record": TRUNCATED_JSON}, {"corrupt_record": "503"}]
    assert read_json_documents(collection.path) == [
        {"a": 1},
        {"a": 1},
        drifted_doc,
        {},
        *corrupt_records,
    ]
    assert len(list(Path(collection.path).iterdir())) == 2
    entries = (
        read_batches(feed.spark, log_dir, ingest.BATCH_LOG_SCHEMA)
        .orderBy("batch_id")
        .collect()
    )
    assert [entry.messages for entry in entries] == [2, 4, 3]
    assert entries[0].inferred_schema == "STRUCT<a: BIGINT>"
    assert entries[2].offset_ranges == [("t", 0, 7, 9)]
    assert entries[2].lag_seconds > 0


def test_ingested_fields_are_read_with_consistent_types_across_batches(feed):
    collection = JsonFolder(feed.folder("documents"))
    assert collection.read_untyped(feed.spark).isEmpty()
    for zipcode, rating in [(501, 4), ("00501", 4.5)]:
        feed.send(
            [{"Name": "Other", "address": {"zipcode": zipcode}, "rating": rating}]
        )
        ingest.ingest_documents(
            feed.messages(), collection, feed.run
        ).awaitTermination()
    restaurants_df = restaurants.select_restaurant_fields(
        collection.read_untyped(feed.spark)
    )
    expected = [(None, "501", 4.0), (None, "00501", 4.5)]
    assert count_rows(restaurants_df, "name", "zipcode", "rating") == Counter(expected)


def test_connector_receives_typed_rows_with_stable_ids(feed):
    output = feed.folder("documents")
    collection = ConnectorCollection("parquet", {"path": output})
    feed.send([[{"n": 1, "zip": 501}, {"n": 2.5, "zip": "00501", "_id": "own"}]])
    run_with_batch_replay(
        lambda: ingest.ingest_documents(feed.messages(), collection, feed.run)
    )
    row_counts = count_rows(feed.spark.read.parquet(output), "_id", "n", "zip")
    assert row_counts == {("t:0:0:0", 1.0, "501"): 2, ("own", 2.5, "00501"): 2}


def test_running_stream_processes_new_messages(feed):
    collection = JsonFolder(feed.folder("documents"))
    query = ingest.ingest_documents(
        feed.messages(), collection, Run(feed.run.checkpoint)
    )
    try:
        feed.send([{"a": 1}])
        # The first call may return after a trigger that polled before the message arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert read_json_documents(collection.path) == [{"a": 1}]


def test_two_streams_can_append_to_one_collection(feed):
    feed.send([{"a": 1}])
    command = [
        "stream-documents",
        feed.source,
        feed.folder("documents"),
        "--start",
        "earliest",
        "--drain",
    ]
    for checkpoint in ("first", "second"):
        main([*command, "--topics", "t", "--checkpoint", feed.folder(checkpoint)])
    assert read_json_documents(feed.folder("documents")) == [{"a": 1}] * 2


def test_starting_from_latest_offsets_skips_only_initial_backlog(feed):
    def start_query():
        return ingest.archive_payloads(
            feed.messages("latest"), feed.folder("payloads"), feed.run
        )

    feed.send(["backlog"])
    start_query().awaitTermination()
    feed.send(["while stopped", None], second=-100)
    run_with_batch_replay(start_query)
    payloads_df = read_batches(
        feed.spark, feed.folder("payloads"), ingest.PAYLOAD_SCHEMA
    )
    assert count_rows(payloads_df) == Counter([("while stopped",), (None,)])


def test_messages_are_deduplicated_across_restarts(feed, table_name):
    table = ingest.ensure_distinct_message_table(feed.spark, table_name)
    feed.send(["a", "a", None, ""])
    feed.send(["a"], second=400 * 86_400)
    run_with_batch_replay(
        lambda: ingest.dedup_messages(feed.messages(), table, feed.run)
    )
    feed.send(["a", None, "A"])
    feed.send(["a"], second=1e-6)
    ingest.dedup_messages(feed.messages(), table, feed.run).awaitTermination()
    assert count_rows(table.read(), "msg_value") == {
        ("a",): 3,
        (None,): 1,
        ("",): 1,
        ("A",): 1,
    }


def test_valid_and_invalid_messages_are_routed_exactly_once(feed):
    valid_doc = {"restaurant_id": "r1", "name": "Vim"}
    collection = JsonFolder(feed.folder("documents"))
    dead_letter_dir = feed.folder("dead")
    receipts_dir = feed.folder("receipts")
    feed.send([[valid_doc, valid_doc], [], [valid_doc, {}], TRUNCATED_JSON])
    run_with_batch_replay(
        lambda: restaurants.route_messages(
            feed.messages(), collection, dead_letter_dir, receipts_dir, feed.run
        )
    )
    assert read_json_documents(collection.path) == [valid_doc, valid_doc]
    dead_letters_df = read_batches(
        feed.spark, dead_letter_dir, restaurants.DEAD_LETTER_SCHEMA
    )
    assert count_rows(dead_letters_df, "msg_offset", "msg_value") == Counter(
        [(2, json.dumps([valid_doc, {}])), (3, TRUNCATED_JSON)]
    )
    receipts_df = read_batches(feed.spark, receipts_dir, restaurants.RECEIPT_SCHEMA)
    assert count_rows(receipts_df, "status", "documents") == Counter(
        [("ok", 2), ("ok", 0), ("missing_field", 0), ("bad_json", 0)]
    )


def test_late_upsert_does_not_restore_deleted_document(feed, table_name):
    table = restaurants.ensure_changelog_table(feed.spark, table_name)
    seed_rows = [
        (key, {"zipcode": "00501"}, "Orl", None, "Old")
        for key in ("kept", "deleted", "edited")
    ]

    def start_query():
        restaurants.seed_collection(
            make_df(feed.spark, seed_rows, "restaurant_docs"), table
        )
        return restaurants.apply_changes(feed.messages(), table, feed.run)

    feed.send([None], key="deleted", second=10)
    updates = [
        {"restaurant_id": "edited", "name": "First"},
        {"restaurant_id": "edited", "address": {"zipcode": 501}},
    ]
    feed.send([updates, {"restaurant_id": 7}, TRUNCATED_JSON], second=10)
    run_with_batch_replay(start_query)
    feed.send(
        [
            {"restaurant_id": key, "name": "Late"}
            for key in ("deleted", "edited", "new")
        ],
        second=5,
    )
    start_query().awaitTermination()
    assert count_rows(
        restaurants.get_current_restaurants(table).drop("cuisine")
    ).keys() == {
        ("kept", "Old", "Orl", "00501", None),
        ("edited", None, None, "501", at(10)),
        ("new", "Late", None, None, at(5)),
    }
