"""Jobs that load a flat restaurant extract into a document collection."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmill.reports.restaurants import (
    ID,
    diff_documents,
    nest_rows,
    with_finite_coordinates,
    with_validation_errors,
)
from clickmill.sources.catalog import (
    TableLayout,
    PartitionedTable,
    get_default_num_buckets,
)
from clickmill.sources.datasets import RESTAURANT_SCHEMA
from clickmill.sources.documents import Collection
from clickmill.sources.folders import save_parquet
from clickmill.sources.journal import Journal, PartitionRewrite
from clickmill.sources.scratch import materialize

PREVIEW_SIZE = 20


def export_restaurants(extract_df: DataFrame, collection: Collection) -> None:
    """Convert the extract to documents, show a preview and overwrite the collection."""
    documents_df = nest_rows(with_finite_coordinates(extract_df))
    documents_df.show(PREVIEW_SIZE)
    collection.save(documents_df, "overwrite")


def append_restaurants(extract_df: DataFrame, collection: Collection) -> None:
    """Append one document per row, without deduplicating against existing documents."""
    collection.save(nest_rows(with_finite_coordinates(extract_df)), "append")


def validate_restaurants(
    extract_df: DataFrame, collection: Collection, quarantine_path: str
) -> DataFrame:
    """Overwrite the collection with valid rows, quarantine the rest and return their errors."""
    validated_df = materialize(with_validation_errors(extract_df))
    rejected_df = save_parquet(
        validated_df.filter("size(problems) > 0"), quarantine_path, "overwrite"
    )
    collection.save(nest_rows(validated_df.filter("size(problems) = 0")), "overwrite")
    return rejected_df.selectExpr("row_no", "explode(problems) AS problem", ID)


def get_or_create_restaurant_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    num_buckets: int | None = None,
) -> PartitionedTable:
    """Return the table mirroring the collection (one document per ID), creating it if needed."""
    layout = TableLayout.by_hash([ID], num_buckets or get_default_num_buckets(spark))
    return PartitionedTable.create(spark, name, RESTAURANT_SCHEMA, layout, location)


def sync_restaurants(extract_df: DataFrame, table: PartitionedTable) -> DataFrame:
    """Insert, update and delete documents to match the extract; return the action for each ID."""
    journal = Journal(table)
    journal.recover()
    diff_df = materialize(diff_documents(table.read(), extract_df))
    changes_df = diff_df.filter("action != 'keep'")
    partitions = table.partitions_of(changes_df)
    if partitions:
        unchanged_df = table.read(partitions).join(changes_df, ID, "left_anti")
        upserts_df = nest_rows(
            changes_df.filter("action != 'delete'").select(ID, "new.*")
        )
        synced_df = unchanged_df.select(*upserts_df.columns).union(upserts_df)
        journal.apply(
            f"sync-{uuid.uuid4().hex}", lambda: PartitionRewrite(synced_df, partitions)
        )
    return diff_df.drop("new")
