"""Tests for file readers, catalog tables and the journal."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickmill.sources import click_files, filesystem, text_files
from clickmill.sources.catalog import TableLayout, PartitionedTable
from clickmill.sources.documents import ConnectorCollection, JsonFolder, open_collection
from clickmill.sources.journal import Journal, PartitionRewrite
from clickmill.sources.messages import Subscription
from clickmill.sources.scratch import materialized, create_scratch_folder
from tests.samples import count_rows, create_clicks_df, make_df

NOON = datetime(2024, 2, 29, 12)


def test_text_table_parses_valid_fields_and_nulls_invalid_ones(
    spark, tmp_path, table_name
):
    # Synthetic lines, most of them deliberately malformed.
    expected_by_line = {
        "2024-02-29T12:00:00Z, u1 ,extra": (NOON, " u1 "),
        '2024-02-29T12:00:00Z,"a,b"': (NOON, '"a'),
        "2024-02-29T12:00:00Z,\\N": (NOON, None),
        "2024-02-29T12:00:00Z": (NOON, None),
        "2024-02-30T12:00:00Z,u2": (None, "u2"),
        "2024-02-29T24:00:00Z,u3": (None, "u3"),
        "2024-02-29T12:00:60Z,u4": (None, "u4"),
        "2024-02-29t12:00:00z,u5": (None, "u5"),
        "2024-02-29T12:00:00.5Z,u6": (None, "u6"),
        "2024-02-29T12:00:00Z ,u7": (None, "u7"),
        "click_timestamp,user_id": (None, "user_id"),
    }
    source_dir = tmp_path / "it's here"
    source_dir.mkdir()
    (source_dir / "clicks.txt").write_text(
        "\n".join([*expected_by_line, "", "2024-02-29T12:00:00Z;u8", ","])
    )
    for _ in range(2):
        click_files.register_text_table(spark, table_name, str(source_dir))
        assert count_rows(spark.sql(f"SELECT * FROM {table_name}")) == Counter(
            expected_by_line.values()
        )


def test_orc_table_includes_files_added_after_first_registration(
    spark, tmp_path, table_name
):
    clicks_df = create_clicks_df(spark, [("u", NOON), (None, None)])
    for copies in (1, 2):
        clicks_df.write.mode("append").orc(str(tmp_path))
        expected = {(NOON, "u"): copies, (None, None): copies}
        assert count_rows(click_files.read_orc(spark, str(tmp_path))) == expected
        assert (
            count_rows(click_files.register_orc_table(spark, table_name, str(tmp_path)))
            == expected
        )


def test_register_table_rejects_conflicting_or_missing_location(
    spark, tmp_path, table_name
):
    (tmp_path / "other").mkdir()
    click_files.register_orc_table(spark, table_name, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="already stands for"):
        click_files.register_orc_table(spark, table_name, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        click_files.register_orc_table(spark, table_name, str(tmp_path / "missing"))


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('at,who,n\n2024-02-29T12:00:00Z," a,""b"" ",1\n')
    (tmp_path / "b.csv").write_text("at,who,n\n,007,2\n,,3\n")
    df = click_files.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("at", "timestamp"), ("who", "string"), ("n", "int")]
    assert count_rows(df).keys() == {
        (NOON, ' a,"b" ', 1),
        (None, "007", 2),
        (None, None, 3),
    }


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    (tmp_path / "a 0.txt").write_text("")
    (tmp_path / "a 1.txt").write_text("\n".join(lines[:1000]))
    (tmp_path / "b.txt").write_text("\n".join(lines[1000:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = text_files.read_lines(session, str(tmp_path)).orderBy("place")
    assert [row.line for row in lines_df.collect()] == lines
    assert text_files.first_line(session, str(tmp_path)) == lines[0]


def test_scratch_data_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark).startswith(checkpoint_dir)
    with materialized(spark.range(5)) as df:
        scratch_file = df.inputFiles()[0]
        assert df.count() == 5
    assert not filesystem.exists(spark, scratch_file)


def test_uri_scheme_selects_connector():
    # The hostnames and bucket name are placeholders.
    subscription = Subscription(
        "kafka://a:9092,b:9092", ["x", "y"], options={"kafka.group.id": "g"}
    )
    assert subscription.kafka_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "x,y",
        "startingOffsets": "latest",
        "kafka.group.id": "g",
    }
    assert open_collection(
        "mongodb://host.example", {"database": "d"}
    ) == ConnectorCollection(
        "mongodb", {"connection.uri": "mongodb://host.example", "database": "d"}
    )
    assert open_collection("s3a://bucket/documents") == JsonFolder(
        "s3a://bucket/documents"
    )


@pytest.fixture
def counters(spark, tmp_path, table_name):
    layout = TableLayout("division", "INT", "key % 3", ["key"])
    table = PartitionedTable.create(
        spark, table_name, "key INT, total BIGINT", layout, str(tmp_path)
    )
    table.append(counts(spark, 0, 1, 2))
    return table


def counts(spark, *keys):
    return make_df(spark, [(key, 1) for key in keys], "key INT, total BIGINT")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_journal_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, counters
):
    unaffected_files = counters.read(["2"]).select("_metadata.file_path").collect()
    assert Journal(counters).merge("a/b c", counts(spark, 0, 4), add_up)
    assert not Journal(counters).merge("a/b c", counts(spark, 0, 4), add_up)
    assert count_rows(counters.read(), "key", "total") == Counter(
        [(0, 2), (1, 1), (2, 1), (4, 1)]
    )
    assert (
        counters.read(["2"]).select("_metadata.file_path").collect() == unaffected_files
    )


def test_journal_recovers_partial_commit_on_next_change(spark, counters, monkeypatch):
    def fail_mid_overwrite(table, rows):
        table.empty_partition("0")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite_partitions", fail_mid_overwrite)
        Journal(counters).apply(
            "first", lambda: PartitionRewrite(counts(spark, 0, 3), may_empty=["0", "1"])
        )
    Journal(counters).merge("second", counts(spark, 0), add_up)
    assert Journal(counters).is_applied("first")
    assert count_rows(counters.read(), "key", "total") == Counter(
        [(0, 2), (2, 1), (3, 1)]
    )


def test_recreated_table_reuses_existing_data_and_layout(spark, counters):
    counters.overwrite(counts(spark, 4, 5))
    spark.sql(f"DROP TABLE {counters.name}")
    schema = "key INT, total BIGINT"
    other_layout = TableLayout("division", "INT", "key % 2")
    recreated_table = PartitionedTable.create(
        spark, counters.name, schema, other_layout, counters.location
    )
    Journal(recreated_table).merge("change", counts(spark, 4), add_up)
    assert count_rows(recreated_table.read(), "key", "total") == Counter(
        [(4, 2), (5, 1)]
    )
