"""Ingest folders of raw click and people files, reporting the outcome of every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.jobs.clicks import load_click_lines
from clickmill.jobs.people import (
    load_people_records,
    get_or_create_people_table,
    upsert_people,
)
from clickmill.reports.click_quality import validate_click_lines
from clickmill.sources.text_files import read_numbered_lines

_SOURCE_LINE_COLUMNS = ["file_name", "line_in_file", "line"]


def load_text_folders(
    spark: SparkSession, click_dir: str, people_dir: str, name: str, output_dir: str
) -> DataFrame:
    """Load both folders and return each line's ``outcome``: loaded, quarantined or header.

    Creates the tables ``<name>_clicks``, ``<name>_people`` and ``<name>_people_by_key``, plus a
    quarantine for each source, all under ``output_dir``. Reruns do not create duplicates.
    """
    clicks = read_numbered_lines(spark, click_dir)
    load_click_lines(
        clicks, f"{name}_clicks", f"{output_dir}/clicks", f"{output_dir}/bad_clicks"
    )

    people = read_numbered_lines(spark, people_dir)
    people_path = f"{output_dir}/people"
    quarantine_path = f"{output_dir}/bad_people"
    records = load_people_records(
        people, f"{name}_people", people_path, quarantine_path
    )
    people_by_key = get_or_create_people_table(
        spark, f"{name}_people_by_key", f"{output_dir}/people_by_key"
    )
    upsert_people(people, "first-load", people_by_key)

    outcome = "IF(status IS NULL, 'header', IF(status = 'ok', 'loaded', 'quarantined')) AS outcome"
    validated_by_source = {
        "clicks": validate_click_lines(clicks),
        "people": people.join(records.select("line_no", "status"), "line_no", "left"),
    }
    click_lines, people_lines = (
        lines.select(
            F.lit(source).alias("source"), *_SOURCE_LINE_COLUMNS, F.expr(outcome)
        )
        for source, lines in validated_by_source.items()
    )
    return click_lines.union(people_lines)
