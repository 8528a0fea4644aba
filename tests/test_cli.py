"""End-to-end tests for the CLI subcommands, chained as a user would run them."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark.sql import SparkSession

from clickmill.cli import main
from clickmill.operators.sessions import filter_valid_clicks
from clickmill.sources.datasets import load
from tests.samples import at, count_rows, make_df
from tests.streams import FileStreamHarness

PARQUET_FORMAT_ARG = " --format parquet"


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, data_dir, tmp_path, table_name):
    """Return a function that runs a CLI command after substituting {data}, {out} and {table}."""

    def run_command(command: str) -> None:
        main(
            [
                arg.format(data=data_dir, out=tmp_path, table=table_name)
                for arg in command.split()
            ]
        )

    return run_command


@pytest.fixture
def rows_in(spark, tmp_path):
    def count_output_rows(folder: str, file_format: str = "parquet") -> int:
        return spark.read.load(
            str(tmp_path / folder), file_format, recursiveFileLookup=True
        ).count()

    return count_output_rows


@pytest.mark.parametrize(
    "store",
    [
        "store-sessions {out}/clicks {table} --buckets 2",
        "append-sessions {out}/clicks {table} --divisions 2",
        "merge-sessions {out}/clicks load-1 {table} --period week --location {out}/table",
    ],
)
def test_store_purge_and_look_up_sessions(spark, run, tmp_path, table_name, store):
    clicks = [
        (at(second), user, at(999)) for user in ("u", "bot") for second in (0, 600)
    ]
    make_df(spark, clicks, "click_log").write.parquet(f"{tmp_path}/clicks")
    make_df(spark, [("bot", True, at(0).date())], "robot_labels").write.parquet(
        f"{tmp_path}/labels"
    )
    run(store + " --idle-minutes 5")
    run("purge-robots {out}/labels {table}")
    run("look-up-user {table} u 2024-01-01 2024-01-31 --result {out}/found")
    assert spark.table(table_name).count() == 2
    assert count_rows(spark.read.parquet(f"{tmp_path}/found"), "session_id") == {
        ("u-1",): 1,
        ("u-2",): 1,
    }


@pytest.mark.parametrize("location", ["", " --location {out}/table"])
def test_each_command_reregisters_table_from_its_location(
    spark, run, tmp_path, table_name, location
):
    clicks = [(at(0), user, at(999)) for user in ("u", "bot")]
    make_df(spark, clicks, "click_log").write.parquet(f"{tmp_path}/clicks")
    make_df(spark, [("bot", True, at(0).date())], "robot_labels").write.parquet(
        f"{tmp_path}/labels"
    )
    for command in (
        "append-sessions {out}/clicks {table} --divisions 3",
        "append-sessions {out}/clicks {table}",
        "purge-robots {out}/labels {table}",
        "look-up-user {table} u 2024-01-01 2024-01-31 --result {out}/found",
        "expire-sessions {table} 2024-02-01 --result {out}/months",
    ):
        run(command + location)
        # Drop the catalog entry but keep the files, to simulate a new process without a metastore.
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{tmp_path}/nowhere'")
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect():
            spark.sql(
                f"ALTER TABLE {table_name} PARTITION ({row.partition})"
                f" SET LOCATION '{tmp_path}/nowhere'"
            )
        spark.sql(f"DROP TABLE {table_name}")
    assert count_rows(spark.read.parquet(f"{tmp_path}/found"), "session_id") == {
        ("u-1",): 2
    }
    monthly_df = spark.read.parquet(f"{tmp_path}/months")
    assert count_rows(monthly_df, "user_id", "clicks_expired", "clicks_stored") == {
        ("u", 2, 0): 1
    }


def run_as_applications(lines: list[str], folder: str) -> None:
    """Run each command in a separate Spark application that starts with an empty catalog."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.checkpoint.dir": f"{folder}/scratch",
    }
    for command in lines:
        with SparkSession.builder.master("local[2]").config(
            map=spark_conf
        ).getOrCreate() as spark:
            assert not spark.catalog.tableExists("visits")
            main([arg.format(out=folder) for arg in command.split()])


def test_separate_applications_share_table_without_metastore(spark, tmp_path):
    clicks = [(at(0), user, at(999)) for user in ("u", "bot")]
    make_df(spark, clicks, "click_log").write.parquet(f"{tmp_path}/clicks")
    make_df(spark, [("bot", True, at(0).date())], "robot_labels").write.parquet(
        f"{tmp_path}/labels"
    )
    commands = [
        "append-sessions {out}/clicks visits --divisions 3",
        "append-sessions {out}/clicks visits",
        "look-up-user visits bot 2024-01-01 2024-01-31 --result {out}/found",
        "purge-robots {out}/labels visits",
    ]
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_as_applications, commands, str(tmp_path)).result()
    assert count_rows(spark.read.parquet(f"{tmp_path}/found"), "session_id") == {
        ("bot-1",): 2
    }
    assert count_rows(
        spark.read.parquet(f"{tmp_path}/warehouse/visits"), "session_id"
    ) == {("u-1",): 2}


def test_loaders_read_directories_of_text_files(spark, run, tmp_path, table_name):
    # Synthetic click and people records, including some malformed lines.
    files = {
        "clicks/a b+c.txt": "2024-01-31T22:00:00Z,u\n\nyesterday,u\n",
        "people/b.csv": "Name,Age,Location\nVim,7,Tal\nVim,old,Tal\n",
        "people/a.csv": "Name,Age,Location\nVim,7,Orl\n",
        "later/a.csv": "Vim,7,Zed\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    run("load-click-lines {out}/clicks {table}_clicks {out}/good {out}/bad")
    run("load-people {out}/people {table}_typed {out}/typed {out}/untyped")
    run("upsert-people {out}/people first {table}")
    run("upsert-people {out}/later second {table}")
    rejected_df = spark.read.parquet(f"{tmp_path}/bad", f"{tmp_path}/untyped")
    expected_locations = {("a b+c.txt", 2), ("a b+c.txt", 3), ("b.csv", 3)}
    assert (
        count_rows(rejected_df, "file_name", "line_in_file").keys()
        == expected_locations
    )
    upserted_df = spark.table(table_name).filter("age = '7'")
    assert count_rows(upserted_df, "first.line", "last.line", "line_count") == {
        ("Vim,7,Orl", "Vim,7,Zed", 3): 1
    }


def test_click_loads_account_for_every_row(spark, run, rows_in, data_dir):
    run(
        "load-click-lines {data}/click_lines.parquet {table} {out}/good {out}/bad"
        + PARQUET_FORMAT_ARG
    )
    assert (
        rows_in("good", "orc") + rows_in("bad")
        == load(spark, data_dir, "click_lines").count()
    )
    run("compact-clicks {data}/click_log.parquet {out}/compact {out}/aside")
    click_log_df = load(spark, data_dir, "click_log")
    assert (
        rows_in("aside")
        == click_log_df.count() - filter_valid_clicks(click_log_df).count()
    )


def test_people_job_row_counts_match_named_queries(spark, run, rows_in, table_name):
    run("query drop_header {data} --result {out}/records")
    run("query dedup_by_key {data} --result {out}/keys")
    run(
        "load-people {data}/people_lines.parquet {table}_typed {out}/good {out}/bad"
        + PARQUET_FORMAT_ARG
    )
    run("upsert-people {data}/people_lines.parquet first {table}" + PARQUET_FORMAT_ARG)
    assert rows_in("good") + rows_in("bad") == rows_in("records")
    assert spark.table(table_name).count() == rows_in("keys")


def test_restaurant_jobs_account_for_every_row(
    spark, run, rows_in, data_dir, table_name
):
    restaurants_df = load(spark, data_dir, "restaurant_rows")
    run("validate-restaurants {data}/restaurant_rows.parquet {out}/clean {out}/bad")
    run("sync-restaurants {data}/restaurant_rows.parquet {table}")
    assert rows_in("clean", "json") + rows_in("bad") == restaurants_df.count()
    assert (
        spark.table(table_name).count()
        == restaurants_df.select("restaurant_id").dropna().distinct().count()
    )


def test_message_streams(spark, run, rows_in, tmp_path, data_dir, table_name):
    FileStreamHarness(spark, tmp_path).send(
        [{"restaurant_id": "new", "name": "Vim"}] * 2 + [{}]
    )
    common_args = (
        "{out}/source --start earliest --drain --source-option maxFilesPerTrigger=5"
    )
    for job, job_args in {
        "stream-payloads": "{out}/payloads",
        "stream-distinct-messages": "{table}",
        "stream-checked-restaurants": "{out}/good {out}/dead {out}/receipts",
        "stream-restaurant-changes": "{table}_live --seed {data}/restaurant_docs.parquet",
    }.items():
        run(f"{job} {common_args} --checkpoint {{out}}/{job} {job_args}")
    assert [rows_in("payloads"), rows_in("good", "json"), rows_in("dead")] == [3, 2, 1]
    assert spark.table(table_name).count() == 2
    seed_row_count = load(spark, data_dir, "restaurant_docs").count()
    assert spark.table(f"{table_name}_live").count() == seed_row_count + 1


def test_click_streams(spark, run, rows_in, tmp_path, table_name):
    clicks = [
        (at(second), user, at(second))
        for second, user in [(0, "u"), (9, None), (1e6, "u")]
    ]
    FileStreamHarness(spark, tmp_path).publish(make_df(spark, clicks, "click_log"))
    for job, job_args in {
        "stream-sessions": "{out}/sessions {out}/rejected",
        "stream-daily-time": "{table}",
        "stream-active-users": "{table}_windows",
    }.items():
        run(f"{job} {{out}}/source {job_args} --drain --checkpoint {{out}}/{job}")
    assert [rows_in("sessions"), rows_in("rejected")] == [1, 1]
    assert spark.table(table_name).count() == 2
    assert spark.table(f"{table_name}_windows").count() == 8


def test_jobs_refuse_to_overwrite_input_or_unrelated_data(run, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(SystemExit, match="input may not lie in the output"):
        run("compact-clicks {out}/loads {out} {out}-rejected")
    with pytest.raises(FileExistsError, match="notes.txt"):
        run("store-sessions {data}/click_log.parquet {table} --location {out}")
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
