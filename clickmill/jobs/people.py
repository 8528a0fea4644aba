"""Jobs that deduplicate, load and upsert people records from comma-delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.dedup import dedup_by_key
from clickmill.reports.people import (
    KEY_COLUMNS,
    get_header,
    parse_records,
    with_key_columns,
)
from clickmill.sources import filesystem
from clickmill.sources.catalog import (
    TableLayout,
    PartitionedTable,
    get_default_num_buckets,
    quote_table_name,
)
from clickmill.sources.folders import save_parquet
from clickmill.sources.journal import Journal
from clickmill.sources.scratch import materialize
from clickmill.sources.text_files import first_line, read_lines

_PEOPLE_SCHEMA = """
    name STRING, age STRING, first STRUCT<line_no: BIGINT, line: STRING>,
    last STRUCT<line_no: BIGINT, line: STRING>, line_count BIGINT"""


def dedup_people_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Deduplicate lines by name and age, keeping the first; write them as text and return them.

    The first line of the first file is the header, and every occurrence of it is dropped.
    """
    records_df = read_lines(spark, input_path).filter(
        F.col("line") != first_line(spark, input_path)
    )
    dedup_by_key(with_key_columns(records_df), KEY_COLUMNS, ["place"]).select(
        "line"
    ).write.text(output_path)
    return with_key_columns(spark.read.text(output_path).toDF("line")).select(
        *KEY_COLUMNS, "line"
    )


def load_people_records(
    lines_df: DataFrame, table_name: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Load valid CSV records into a typed table and quarantine the remaining lines.

    A rerun overwrites both outputs. Returns the parsed fields and status of every line.
    """
    line_if_invalid = F.expr("IF(status = 'ok', NULL, line)")
    records_df = materialize(
        parse_records(lines_df).withColumn("line", line_if_invalid)
    )
    output_columns = ["line_no", "name", "age", "location"]
    location = filesystem.qualify_path(lines_df.sparkSession, output_path)
    valid_df = records_df.filter("status = 'ok'").select(*output_columns)
    valid_df.write.saveAsTable(
        quote_table_name(table_name), "parquet", "overwrite", path=location
    )
    rejected_df = records_df.filter("status != 'ok'").select(
        *lines_df.columns, "status"
    )
    save_parquet(rejected_df, quarantine_path, "overwrite")
    return records_df.select(*output_columns, "status")


def get_or_create_people_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    num_buckets: int | None = None,
) -> PartitionedTable:
    """Return the people table (one row per name and age), creating it if it does not exist."""
    layout = TableLayout.by_hash(
        KEY_COLUMNS, num_buckets or get_default_num_buckets(spark)
    )
    return PartitionedTable.create(spark, name, _PEOPLE_SCHEMA, layout, location)


def upsert_people(lines_df: DataFrame, batch_id: str, table: PartitionedTable) -> bool:
    """Upsert a batch by name and age; return False if the batch was already applied.

    The header is the first line of the first batch, and is persisted with the table.
    """
    journal = Journal(table)
    header = filesystem.read_or_compute(
        table.spark,
        f"{journal.folder}/header",
        lambda: get_header(lines_df).first().line,
    )
    records_df = with_key_columns(lines_df.filter(F.col("line") != header)).selectExpr(
        *KEY_COLUMNS,
        "struct(line_no, line) AS first",
        "first AS last",
        "1L AS line_count",
    )
    return journal.merge(batch_id, records_df, _aggregate_by_key)


def offset_line_numbers(lines_df: DataFrame, table: PartitionedTable) -> DataFrame:
    """Offset a batch's 1-based line numbers by the highest line number in the table."""
    Journal(table).recover()
    max_line_no = table.read().agg(F.max("last.line_no")).first()[0] or 0
    return lines_df.withColumn("line_no", F.col("line_no") + max_line_no)


def read_people(table: PartitionedTable) -> DataFrame:
    """Return the first line, last line and line count for each key."""
    return table.read().selectExpr(
        *KEY_COLUMNS, "first.line AS first_line", "last.line AS last_line", "line_count"
    )


def _aggregate_by_key(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY_COLUMNS).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("line_count").alias("line_count"),
    )
