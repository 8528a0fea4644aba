"""Queries that parse and deduplicate the people files."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.fields import raw_field
from clickmill.jobs import deliveries
from clickmill.jobs.people import (
    load_people_records,
    get_or_create_people_table,
    read_people,
    upsert_people,
)
from clickmill.operators import dedup
from clickmill.plans.shared_sql import PEOPLE_RECORDS, connected_components_sql
from clickmill.reports import people
from clickmill.sources.datasets import load
from clickmill.sources.scratch import create_scratch_folder, generate_scratch_name


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all header lines, including repeated ones."""
    return people.drop_header(load(spark, data_dir, "people_lines"))


DROP_HEADER_SQL = f"SELECT line_no, file_name, line FROM {PEOPLE_RECORDS}"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's first three raw fields, returning null for missing ones."""
    fields = [
        raw_field("line", index).alias(name)
        for index, name in enumerate([*people.KEY_COLUMNS, "location"])
    ]
    return load(spark, data_dir, "people_lines").select("line_no", *fields)


SPLIT_FIELDS_SQL = """
SELECT line_no, fields[1] AS name, fields[2] AS age, fields[3] AS location
FROM (SELECT line_no, string_split(line, ',') AS fields FROM people_lines)"""


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's key columns (name and age) with its raw line."""
    return people.with_key_columns(drop_header(spark, data_dir)).select(
        *people.KEY_COLUMNS, "line"
    )


EXTRACT_KEY_SQL = f"SELECT name, age, line FROM {PEOPLE_RECORDS}"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by name and age, keeping the first record with its file name and line number."""
    return dedup.dedup_by_key(
        people.with_key_columns(drop_header(spark, data_dir)),
        people.KEY_COLUMNS,
        ["line_no"],
    )


DEDUP_BY_KEY_SQL = f"""
SELECT * FROM {PEOPLE_RECORDS} QUALIFY line_no = min(line_no) OVER (PARTITION BY name, age)"""


def dedup_people_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by name and age, ignoring case, spacing, Unicode form and leading zeros."""
    return people.dedup_normalized(load(spark, data_dir, "people_lines"))


DEDUP_PEOPLE_NORMALIZED_SQL = rf"""
SELECT min(line_no) AS line_no, arg_min(line, line_no) AS line, count(*) AS line_count
FROM {PEOPLE_RECORDS}
GROUP BY regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g'),
    regexp_replace(trim(coalesce(age, ''), ' '), '^0*([0-9]+)$', '\1')"""


def people_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line dropped by deduplication and the line retained for its key."""
    return people.duplicate_report(load(spark, data_dir, "people_lines"))


PEOPLE_DUPLICATE_REPORT_SQL = f"""
SELECT line_no, name, age, first(line_no) OVER same_key AS kept_line_no,
    file_name = first(file_name) OVER same_key AS same_file,
    split_part(line, ',', 3) <> split_part(first(line) OVER same_key, ',', 3) AS location_differs
FROM {PEOPLE_RECORDS} WINDOW same_key AS (PARTITION BY name, age ORDER BY line_no)
QUALIFY line_no > kept_line_no"""


def people_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records with the same age into connected components of fuzzy name matches."""
    return people.near_duplicate_groups(load(spark, data_dir, "people_lines"))


_PEOPLE_KEY_NODES = f"""(
    SELECT name, age, lower(name) AS text, min(line_no) AS node
    FROM {PEOPLE_RECORDS} WHERE name <> '' AND age <> '' GROUP BY ALL)"""

# DuckDB's edit distance counts bytes, not characters, so it only prefilters candidate pairs.
_NAME_MATCH_CONDITION = """
    one.age = other.age AND CASE WHEN levenshtein(one.text, other.text) <= 4 THEN list_bool_or([
        left(one.text, n) = left(other.text, n) AND list_has_any(
            [substr(one.text, n + 1), substr(one.text, n + 2)],
            [substr(other.text, n + 1), substr(other.text, n + 2)])
        FOR n IN range(length(one.text) + 1)]) END"""

PEOPLE_NEAR_DUPLICATE_GROUPS_SQL = f"""
SELECT name, age, group_id, group_size FROM {connected_components_sql(_PEOPLE_KEY_NODES, _NAME_MATCH_CONDITION)}"""


def people_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge near-duplicate records into one golden record per person."""
    return people.golden_records(load(spark, data_dir, "people_lines"))


PEOPLE_GOLDEN_RECORDS_SQL = f"""
SELECT group_id, first(name ORDER BY uses DESC, line_no) AS name, age,
    max_by(location, line_no) FILTER (location <> '') AS location,
    group_size AS spellings, count(*) AS line_count
FROM (
    SELECT *, split_part(line, ',', 3) AS location, count(*) OVER (PARTITION BY name, age) AS uses
    FROM {PEOPLE_RECORDS})
JOIN ({PEOPLE_NEAR_DUPLICATE_GROUPS_SQL}) USING (name, age)
GROUP BY group_id, age, group_size"""


def people_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines as quoted CSV into a typed table and return each line's status."""
    scratch_dir = create_scratch_folder(spark)
    lines_df = load(spark, data_dir, "people_lines")
    return load_people_records(
        lines_df,
        generate_scratch_name("people"),
        f"{scratch_dir}/people",
        f"{scratch_dir}/quarantine",
    )


_CSV_RECORD = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 3) + "$"
_CSV_FIELDS = ", ".join(
    f"regexp_extract(line, '{_CSV_RECORD}', {group})" for group in (1, 2, 3)
)

PEOPLE_CSV_RECORDS_SQL = f"""
SELECT * EXCLUDE (well_formed),
    CASE WHEN NOT well_formed THEN 'malformed' WHEN name IS NULL OR age IS NULL THEN 'incomplete'
        ELSE 'ok' END AS status
FROM (
    SELECT line_no, fields[1] AS name,
        CASE WHEN regexp_full_match(fields[2], '[0-9]{{1,3}}')
            THEN CAST(fields[2] AS INT) END AS age,
        fields[3] AS location, regexp_matches(line, '{_CSV_RECORD}') AS well_formed
    FROM (
        SELECT line_no, line,
            list_transform([{_CSV_FIELDS}], lambda field:
                nullif(replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), '')) AS fields
        FROM {PEOPLE_RECORDS}))"""


def people_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the people table by upserting the lines in three batches."""
    table = get_or_create_people_table(
        spark, generate_scratch_name("people"), create_scratch_folder(spark)
    )
    batches = deliveries.split_by_quantile(
        load(spark, data_dir, "people_lines"), "line_no", 3
    )
    for batch_index, batch_df in enumerate(batches):
        upsert_people(batch_df, f"backfill-{batch_index}", table)
    return read_people(table)


PEOPLE_TABLE_UPSERT_SQL = f"""
SELECT name, age, arg_min(line, line_no) AS first_line, arg_max(line, line_no) AS last_line,
    count(*) AS line_count
FROM {PEOPLE_RECORDS} GROUP BY ALL"""
