"""Document collections stored as JSON Lines folders or accessed through a Spark connector."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.payloads import accept_repeated_keys, documents_or_raw
from clickmill.sources import filesystem

_CONNECTOR_SCHEMES = ("mongodb://", "mongodb+srv://")
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Matches a quoted field name, an unquoted field name or a type name in a variant schema string.
_SCHEMA_TOKEN = re.compile(r"`[^`]*`|\w+:|(?P<type>[A-Z]+)(\(\d+,\d+\))?")
# Column types for variant types with no direct equivalent. Mixed and unknown types map to STRING.
_COLUMN_TYPES = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VARIANT": "STRING",
    "VOID": "STRING",
}


def infer_schema(documents: DataFrame) -> str | None:
    """Infer the merged DDL schema of the ``document`` column, or None if there are no documents."""
    variant_schema = documents.agg(F.schema_of_variant_agg("document")).first()[0]
    if variant_schema == "VOID":
        return None
    return _SCHEMA_TOKEN.sub(
        lambda m: _COLUMN_TYPES.get(m["type"], m[0]), variant_schema
    )


def parse_documents(documents: DataFrame, schema: str, *keep_cols: str) -> DataFrame:
    """Cast documents to ``schema`` and return ``keep_cols`` followed by the document fields."""
    document_struct = F.try_variant_get("document", "$", schema).alias("document")
    return documents.select(*keep_cols, document_struct).select(
        *keep_cols, "document.*"
    )


def parse_json(df: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    """Parse a JSON string column into one row per object, inferring the schema from all objects."""
    accept_repeated_keys(df.sparkSession)
    documents = df.select(
        *keep_cols, F.explode(documents_or_raw(F.col(column))).alias("document")
    )
    return parse_documents(documents, infer_schema(documents) or "STRUCT<>", *keep_cols)


@dataclass(frozen=True)
class JsonFolder:
    """A collection stored as a folder of JSON Lines files."""

    path: str

    def save(self, df: DataFrame, mode: str) -> None:
        """Write one document per row; ``mode`` is ``overwrite`` or ``append``."""
        df.write.mode(mode).json(
            self.path, ignoreNullFields=False, timestampFormat=_TIMESTAMP_FORMAT
        )

    def append_batch(self, documents: DataFrame, schema: str, batch_name: str) -> None:
        """Write a micro-batch and its schema to a per-batch folder, overwritten on replay."""
        folder = f"{self.path}/{batch_name}"
        documents.select("line").write.mode("overwrite").text(folder)
        filesystem.write_text(documents.sparkSession, f"{folder}/_schema", schema)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all documents with the given schema."""
        return spark.read.json(self.path, schema, recursiveFileLookup=True)

    def read_untyped(self, spark: SparkSession) -> DataFrame:
        """Read all documents without a schema, as a variant ``document`` and a JSON ``line``."""
        if not filesystem.exists(spark, self.path):
            return spark.createDataFrame([], "document VARIANT, line STRING")
        accept_repeated_keys(spark)
        lines = spark.read.text(self.path, recursiveFileLookup=True)
        return lines.selectExpr("try_parse_json(value) AS document", "value AS line")


@dataclass(frozen=True)
class ConnectorCollection:
    """A collection accessed through a Spark data source, such as the MongoDB connector."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def save(self, df: DataFrame, mode: str) -> None:
        """Write one document per row; ``mode`` is ``overwrite`` or ``append``."""
        df.write.format(self.source).options(**self.options).mode(mode).save()

    def append_batch(self, documents: DataFrame, schema: str, batch_name: str) -> None:
        """Append a micro-batch as typed rows.

        A missing ``_id`` defaults to ``document_id``, which makes replays idempotent for stores
        that upsert by ``_id``.
        """
        # Use the batch name as a temporary ID column name to avoid colliding with a document field.
        renamed_df = documents.withColumnRenamed("document_id", batch_name)
        df = parse_documents(renamed_df, schema, batch_name)
        source_id = F.col("_id").cast("string") if "_id" in df.columns else F.lit(None)
        self.save(
            df.withColumn("_id", F.coalesce(source_id, batch_name)).drop(batch_name),
            "append",
        )


Collection = JsonFolder | ConnectorCollection


def open_collection(uri: str, options: Mapping[str, str] | None = None) -> Collection:
    """Open the collection at a MongoDB URI or folder path. Only MongoDB accepts ``options``."""
    if uri.startswith(_CONNECTOR_SCHEMES):
        return ConnectorCollection(
            "mongodb", {"connection.uri": uri, **(options or {})}
        )
    if options:
        raise ValueError("A folder takes no connection options")
    return JsonFolder(uri)
