"""Read click files in place: ORC, headerless text and CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from clickmill.functions.fields import CLICK_TIME_PATTERN, click_columns_sql
from clickmill.sources import filesystem
from clickmill.sources.catalog import describe_table, quote_table_name
from clickmill.sources.datasets import CLICK_SCHEMA, SCHEMAS

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "timestampFormat": CLICK_TIME_PATTERN,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC click files with the declared click schema."""
    return spark.read.schema(CLICK_SCHEMA).orc(path)


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from the values.

    ``user_id`` stays a string even if all ids are numeric, and the log's time columns are
    timestamps even if entirely null. Quoted fields may contain line breaks, so each file is read
    by a single task. If none do, pass ``multiLine="false"`` to let Spark split large files.
    """
    read_options = {**CSV_DIALECT, "multiLine": "true", **options}
    inferred = spark.read.options(**read_options).csv(path, inferSchema=True)
    types = {column.name: column.dataType for column in inferred.schema}
    for declared in StructType.fromDDL(SCHEMAS["click_log"]):
        if declared.name not in types or types[declared.name] == declared.dataType:
            continue
        if (
            declared.dataType == StringType()
            or inferred.dropna(subset=declared.name).isEmpty()
        ):
            types[declared.name] = declared.dataType
    schema = StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
    return spark.read.options(**read_options).csv(path, schema)


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Add ``click_timestamp`` and ``user_id`` parsed from ``line``; unparseable values are null."""
    return lines.selectExpr("*", *click_columns_sql("line"))


def register_orc_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register an external table over ORC click files, if absent, and return it."""
    _register_external(spark, name, CLICK_SCHEMA, "orc", path)
    return spark.table(quote_table_name(name))


def register_text_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register headerless ``time,user`` files as a typed table, if absent, and return it.

    ``<name>_lines`` is the external table of raw lines, and ``name`` is a typed view over it.
    Lines with neither a parseable timestamp nor a user are filtered out.
    """
    raw_table = f"{name}_lines"
    _register_external(spark, raw_table, "value STRING", "text", path)
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {quote_table_name(name)} AS
        SELECT * FROM (SELECT {", ".join(click_columns_sql("value"))} FROM {quote_table_name(raw_table)})
        WHERE click_timestamp IS NOT NULL OR user_id IS NOT NULL
    """)
    return spark.table(quote_table_name(name))


def _register_external(
    spark: SparkSession, name: str, schema: str, file_format: str, path: str
) -> None:
    location = filesystem.qualify_path(spark, path)
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"No click files at {location}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} ({schema})"
        f" USING {file_format} LOCATION :folder",
        args={"folder": location},
    )
    registered_location = describe_table(spark, name)["location"]
    if filesystem.qualify_path(spark, registered_location) != location:
        raise ValueError(
            f"Table {name} already stands for {registered_location}, not {location}"
        )
    spark.catalog.refreshTable(quote_table_name(name))
