"""Deduplication of comma-delimited person records, keyed by name and age.

``lines`` has a unique ``line_no``, a ``file_name`` and the raw ``line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.fields import (
    csv_field,
    is_csv_record,
    normalize_name,
    normalize_number,
    raw_field,
)
from clickmill.operators.components import with_connected_components
from clickmill.operators.dedup import with_duplicate_stats
from clickmill.operators.spelling import one_edit_links
from clickmill.sources.scratch import materialize
from clickmill.sources.settings import with_small_reads

KEY_COLUMNS = ["name", "age"]


def get_header(lines: DataFrame) -> DataFrame:
    """Return a single row with the first ``line``, which is null if the input is empty."""
    return lines.agg(F.min_by("line", "line_no").alias("line"))


def drop_header(lines: DataFrame) -> DataFrame:
    """Remove the header line and any repeats of it."""
    return lines.filter(F.col("line") != get_header(lines).scalar())


def with_key_columns(lines: DataFrame) -> DataFrame:
    """Add ``name`` and ``age`` from the first two fields as raw text, without quote handling."""
    return lines.withColumns(
        {name: raw_field("line", index) for index, name in enumerate(KEY_COLUMNS)}
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines as quoted CSV and set ``status`` to ``malformed``, ``incomplete`` or ``ok``."""
    line = F.col("line")
    name, age, location = (csv_field(line, index, width=3) for index in range(3))
    status = (
        F.when(~is_csv_record(line, width=3), "malformed")
        .when(F.expr("name IS NULL OR age IS NULL"), "incomplete")
        .otherwise("ok")
    )
    return (
        drop_header(lines)
        .withColumns({"name": name, "age": age, "location": location})
        .withColumn(
            "age", F.expr(r"IF(age RLIKE r'^[0-9]{1,3}\z', CAST(age AS INT), NULL)")
        )
        .withColumn("status", status)
    )


def dedup_normalized(lines: DataFrame) -> DataFrame:
    """Return the first line and the line count for each normalized key.

    Keys are compared ignoring case, spacing, Unicode form and leading zeros.
    """
    name = normalize_name(F.col("name"))
    age = normalize_number(F.coalesce("age", F.lit("")))
    return (
        with_key_columns(drop_header(lines))
        .withColumns({"name": name, "age": age})
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min(F.struct("line_no", "line")).alias("first"),
            F.count("*").alias("line_count"),
        )
        .select("first.*", "line_count")
    )


def duplicate_report(lines: DataFrame) -> DataFrame:
    """List duplicate lines and compare each to the first line with the same key."""
    location = F.coalesce(raw_field("line", 2), F.lit(""))
    records = with_key_columns(drop_header(lines)).withColumn("location", location)
    first_record = F.min(F.struct("line_no", "file_name", "location")).alias("kept")
    return (
        with_duplicate_stats(records, KEY_COLUMNS, "line_no", [first_record])
        .filter("line_no > kept.line_no")
        .selectExpr(
            "line_no",
            *KEY_COLUMNS,
            "kept.line_no AS kept_line_no",
            "file_name = kept.file_name AS same_file",
            "location != kept.location AS location_differs",
        )
    )


def near_duplicate_groups(lines: DataFrame) -> DataFrame:
    """Transitively group keys with the same age and lowercased names within edit distance 1."""
    return _group_similar_keys(lines).drop("node")


def golden_records(lines: DataFrame) -> DataFrame:
    """Return the most frequent spelling and last known location for each near-duplicate group.

    Ties between spellings are broken by first occurrence.
    """
    location = raw_field("line", 2)
    known_location = F.when(
        location != "", F.struct("line_no", location.alias("location"))
    )
    keys = _group_similar_keys(
        lines, F.count("*").alias("lines"), F.max(known_location).alias("last_known")
    )
    return keys.groupBy("group_id").agg(
        F.expr("max_by(name, (lines, -node)) AS name"),
        F.min("age").alias("age"),
        F.expr("max(last_known).location AS location"),
        F.count("*").alias("spellings"),
        F.sum("lines").alias("line_count"),
    )


def _group_similar_keys(lines: DataFrame, *aggregations: Column) -> DataFrame:
    """Return each complete key with its first line number (``node``), aggregates and group id."""
    with with_small_reads(lines.sparkSession):
        keys = materialize(
            with_key_columns(drop_header(lines))
            .filter("name != '' AND age != ''")
            .groupBy(*KEY_COLUMNS)
            .agg(F.min("line_no").alias("node"), *aggregations)
        )
        edges = one_edit_links(
            keys.selectExpr("node", "age AS block", "lower(name) AS text")
        )
        return with_connected_components(keys, "node", edges)
