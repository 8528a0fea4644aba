"""Validate restaurant messages against their schema and apply them to the collection."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions import payloads
from clickmill.operators.dedup import dedup_by_key
from clickmill.reports.messages import CHANGE_ORDER
from clickmill.reports.restaurants import ID
from clickmill.sources import filesystem
from clickmill.sources.catalog import (
    TableLayout,
    PartitionedTable,
    get_default_num_buckets,
)
from clickmill.sources.documents import Collection, infer_schema
from clickmill.sources.messages import explode_documents
from clickmill.streaming.batches import MicroBatch, Run, for_each_batch

_MESSAGE_OFFSET_SCHEMA = "topic STRING, partition_id BIGINT, msg_offset BIGINT"
RECEIPT_SCHEMA = f"{_MESSAGE_OFFSET_SCHEMA}, status STRING, documents BIGINT"
DEAD_LETTER_SCHEMA = f"{_MESSAGE_OFFSET_SCHEMA}, msg_value STRING, status STRING"

# The declared schema: required non-empty string fields, and the JSON types of optional fields.
_REQUIRED_FIELDS = (ID, "name")
_OPTIONAL_FIELDS = {
    "borough": payloads.is_string,
    "cuisine": payloads.is_string,
    "address": payloads.is_object,
    "address.building": payloads.is_string,
    "address.coord": payloads.is_number_array,
    "address.street": payloads.is_string,
    "address.zipcode": payloads.is_string,
}

_LISTING_FIELD_PATHS = {
    "name": "name",
    "borough": "borough",
    "cuisine": "cuisine",
    "zipcode": "address.zipcode",
}

_CHANGELOG_SCHEMA = """
    restaurant_id STRING, document STRING,
    msg_time TIMESTAMP_LTZ, partition_id BIGINT, msg_offset BIGINT, position INT"""


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add each message's parsed ``objects`` and ``status`` (the first failed check, or ``ok``)."""

    def is_missing_required_field(document: Column) -> Column:
        required_values = [
            F.nvl(payloads.string_field(document, name), F.lit(""))
            for name in _REQUIRED_FIELDS
        ]
        return reduce(or_, [value == "" for value in required_values])

    def has_type_mismatch(document: Column) -> Column:
        type_mismatches = [
            ~has_type(document, path) & payloads.has_value(document, path)
            for path, has_type in _OPTIONAL_FIELDS.items()
        ]
        return reduce(or_, type_mismatches)

    payloads.accept_repeated_keys(messages.sparkSession)
    status = (
        F.when(payloads.is_blank(F.col("msg_value")), "empty")
        .when(F.isnull("payload"), "bad_json")
        .when(F.isnull("objects"), "bad_shape")
        .when(F.exists("objects", is_missing_required_field), "missing_field")
        .when(F.exists("objects", has_type_mismatch), "bad_type")
        .otherwise("ok")
    )
    return (
        messages.withColumn("payload", payloads.parse_payload(F.col("msg_value")))
        .withColumn("objects", payloads.documents_in(F.col("payload")))
        .withColumn("status", status)
        .drop("payload")
    )


def route_messages(
    messages: DataFrame,
    collection: Collection,
    dead_letter_path: str,
    receipt_path: str,
    run: Run,
) -> StreamingQuery:
    """Append documents from valid messages to the collection.

    Invalid messages go to ``dead_letter_path``. Every message also gets a receipt in
    ``receipt_path`` with its status and the number of documents stored.
    """
    offset_columns = ["topic", "partition_id", "msg_offset"]

    def process_batch(batch: MicroBatch) -> None:
        documents = explode_documents(
            batch.rows.filter("status = 'ok'"), F.col("objects")
        )
        schema = infer_schema(documents)
        if schema is not None:
            collection.append_batch(documents, schema, batch.name)
        batch.save(
            batch.rows.filter("status != 'ok'").select(
                *offset_columns, "msg_value", "status"
            ),
            dead_letter_path,
        )
        count_expr = "IF(status = 'ok', size(objects), 0L) AS documents"
        batch.save(
            batch.rows.selectExpr(*offset_columns, "status", count_expr), receipt_path
        )

    return for_each_batch(validate_messages(messages), process_batch, run)


def ensure_changelog_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    divisions: int | None = None,
) -> PartitionedTable:
    """Return the changelog table that :func:`apply_changes` maintains, creating it if needed.

    Each row holds an id, its JSON ``document`` and the ordering columns of its source message. The
    latest change per id wins. A delete is a tombstone with a null document, retained indefinitely
    so that an older, late-arriving message cannot restore the id.
    """
    layout = TableLayout.by_hash(
        [ID], divisions or get_default_num_buckets(spark)
    ).with_tiers()
    return PartitionedTable.create(spark, name, _CHANGELOG_SCHEMA, layout, location)


def seed_collection(documents: DataFrame, table: PartitionedTable) -> None:
    """Load the initial documents once. Any message overrides them, regardless of its timestamp."""
    serialized_df = documents.select(ID, F.to_json(F.struct("*")).alias("document"))
    seed_df = serialized_df.withColumns(
        {column: F.lit(None) for column in CHANGE_ORDER}
    )
    marker_path = f"{table.location}/_seeded"
    if not filesystem.exists(table.spark, marker_path):
        table.append(seed_df)
        filesystem.write_text(table.spark, marker_path)


def apply_changes(
    messages: DataFrame, table: PartitionedTable, run: Run
) -> StreamingQuery:
    """Upsert documents by id, and delete the key of each tombstone (null-payload) message.

    Each batch appends only its own latest change per id, so replaying a batch is safe.
    Compaction drops superseded changes as the table's tiers merge.
    """

    def process_batch(batch: MicroBatch) -> None:
        upserts = explode_documents(batch.rows).select(
            payloads.string_field(F.col("document"), ID).alias(ID),
            F.col("line").alias("document"),
            *CHANGE_ORDER,
        )
        deletes = batch.rows.filter("msg_value IS NULL").selectExpr(
            "*", f"msg_key AS {ID}", "NULL AS document", "0 AS position"
        )
        changes = upserts.union(deletes.select(*upserts.columns)).dropna(subset=ID)
        table.append(_get_latest_changes(changes))
        table.compact(batch.number + 1, _get_latest_changes)

    return for_each_batch(messages, process_batch, run)


def get_current_restaurants(table: PartitionedTable) -> DataFrame:
    """Return the listing fields and ``changed_at`` timestamp of each non-deleted restaurant."""
    payloads.accept_repeated_keys(table.spark)
    current_df = _get_latest_changes(table.read()).filter("document IS NOT NULL")
    current_df = current_df.withColumn("parsed", F.parse_json("document"))
    fields = [
        payloads.text_field(F.col("parsed"), path, F.col("document")).alias(name)
        for name, path in _LISTING_FIELD_PATHS.items()
    ]
    return current_df.select(ID, *fields, F.col("msg_time").alias("changed_at"))


def select_restaurant_fields(documents: DataFrame) -> DataFrame:
    """Extract the main restaurant fields from schemaless documents. Missing fields are null."""

    def extract_field(path: str) -> Column:
        exact_text = payloads.text_field(F.col("document"), path, F.col("line"))
        return F.coalesce(
            exact_text, F.try_variant_get("document", f"$.{path}", "string")
        )

    return documents.select(
        extract_field(ID).alias(ID),
        *[
            extract_field(path).alias(name)
            for name, path in _LISTING_FIELD_PATHS.items()
        ],
        payloads.number_field(F.col("document"), "rating").alias("rating"),
        extract_field(payloads.CORRUPT_RECORD).alias(payloads.CORRUPT_RECORD),
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return dedup_by_key(
        changes, [ID], [F.desc_nulls_last(column) for column in CHANGE_ORDER]
    )
