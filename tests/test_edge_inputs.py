"""Tests for parsing valid edge-case input. All payloads and IDs are synthetic."""

import pytest
from clickmill.sources.click_files import read_csv
from clickmill.sources.documents import JsonFolder, parse_json
from clickmill.streaming import ingest, restaurants
from tests.samples import count_rows
from tests.streams import FileStreamHarness

DUPLICATE_KEY_PAYLOADS = [
    '{"restaurant_id":"a","name":"first","name":"x"}',
    '{"restaurant_id":"b","name":"x","extra":{"k":1,"k":2}}',
]
EXPECTED_NAME_COUNTS = {("a", "x"): 1, ("b", "x"): 1}


@pytest.fixture
def fresh(spark):
    """Return a new SparkSession isolated from JSON parser settings changed by earlier tests."""
    return spark.newSession()


@pytest.mark.parametrize("checked", [False, True])
def test_streams_store_objects_with_duplicate_keys(fresh, tmp_path, checked):
    feed = FileStreamHarness(fresh, tmp_path)
    collection = JsonFolder(feed.folder("documents"))
    output_dirs = map(feed.folder, "ab")
    feed.send(DUPLICATE_KEY_PAYLOADS)
    if checked:
        query = restaurants.route_messages(
            feed.messages(), collection, *output_dirs, feed.run
        )
    else:
        query = ingest.ingest_documents(feed.messages(), collection, feed.run)
    query.awaitTermination()
    stored_df = restaurants.select_restaurant_fields(
        collection.read_untyped(fresh.newSession())
    )
    assert count_rows(stored_df, "restaurant_id", "name") == EXPECTED_NAME_COUNTS


def test_upserts_apply_objects_with_duplicate_keys(fresh, tmp_path, table_name):
    feed = FileStreamHarness(fresh, tmp_path)
    table = restaurants.ensure_changelog_table(fresh, table_name)
    feed.send(DUPLICATE_KEY_PAYLOADS)
    restaurants.apply_changes(feed.messages(), table, feed.run).awaitTermination()
    assert (
        count_rows(restaurants.get_current_restaurants(table), "restaurant_id", "name")
        == EXPECTED_NAME_COUNTS
    )


def test_large_numbers_keep_precision_and_non_numeric_ratings_are_null(spark, tmp_path):
    digits = "1234567890" * 4
    lines = [f'{{"address":{{"zipcode":{digits}}},"rating":true}}', '{"rating":4}']
    (tmp_path / "documents.json").write_text("\n".join(lines))
    restaurants_df = restaurants.select_restaurant_fields(
        JsonFolder(str(tmp_path)).read_untyped(spark)
    )
    assert count_rows(restaurants_df, "zipcode", "rating").keys() == {
        (digits, None),
        (None, 4.0),
    }


@pytest.mark.parametrize("ids", [["007", "7", "0042"], []])
def test_csv_reads_ids_as_strings_and_empty_time_columns_as_timestamps(
    spark, tmp_path, ids
):
    lines = [f"2024-01-31T22:00:00Z,{user},,3" for user in ids]
    header = "click_timestamp,user_id,loaded_at,tabs"
    (tmp_path / "clicks.csv").write_text("\n".join([header, *lines]))
    clicks_df = read_csv(spark, str(tmp_path))
    expected_types = ["timestamp", "string", "timestamp", "int" if ids else "string"]
    assert clicks_df.dtypes == list(zip(header.split(","), expected_types))
    assert [row.user_id for row in clicks_df.collect()] == ids
