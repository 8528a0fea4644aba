"""Convert, validate and compare restaurant listings as flat extract rows and nested documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.geo import finite_or_null, is_valid_position
from clickmill.operators.components import with_connected_components
from clickmill.operators.dedup import dedup_by_key, with_duplicate_stats
from clickmill.operators.proximity import proximity_links
from clickmill.sources.datasets import RESTAURANT_SCHEMA

ID = "restaurant_id"
COMPARED_FIELDS = (
    "borough",
    "building",
    "cuisine",
    "latitude",
    "longitude",
    "name",
    "street",
    "zipcode",
)


def nest_rows(rows: DataFrame) -> DataFrame:
    """Convert extract rows to nested documents. ``address.coord`` is [longitude, latitude]."""
    address = "struct(building, array(longitude, latitude) AS coord, street, zipcode) AS address"
    return rows.selectExpr("*", address).to(StructType.fromDDL(RESTAURANT_SCHEMA))


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten documents into rows, the inverse of :func:`nest_rows`. Missing fields are null."""
    return documents.selectExpr(
        ID,
        "address.building",
        "get(address.coord, 0) AS longitude",
        "get(address.coord, 1) AS latitude",
        "address.street",
        "address.zipcode",
        "borough",
        "cuisine",
        "name",
    )


def with_finite_coordinates(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite coordinates in flat rows with null."""
    return rows.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("longitude", "latitude")}
    )


def preview(documents: DataFrame, limit: int = 20) -> DataFrame:
    """Return the documents with the smallest ids, numbered by ``position``, without a full sort."""
    top_n = documents.orderBy(ID).limit(limit)
    ordered = top_n.agg(
        F.expr(f"sort_array(collect_list(struct({ID}, struct(*) AS row))) AS rows")
    )
    return ordered.select(F.posexplode("rows.row")).selectExpr(
        "pos + 1 AS position", "col.*"
    )


def with_validation_errors(rows: DataFrame) -> DataFrame:
    """Add a ``problems`` array naming the validation checks that each extract row fails."""
    failures = {
        "no_id": F.expr(f"nvl({ID}, '') = ''"),
        "repeated_id": F.expr(f"{ID} != '' AND key_rows > 1"),
        "no_name": F.expr("nvl(trim(name), '') = ''"),
        "bad_zipcode": F.expr(r"nvl(zipcode, '') NOT RLIKE r'^[0-9]{5}\z'"),
        "bad_coord": ~is_valid_position(F.col("longitude"), F.col("latitude")),
    }
    errors = F.array_compact(
        F.array([F.when(failed, name) for name, failed in failures.items()])
    )
    return with_duplicate_stats(rows, [ID], "row_no").select(
        *rows.columns, errors.alias("problems")
    )


def get_latest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest extract row for each non-null id, breaking ties by highest ``row_no``."""
    newest_first = [F.desc_nulls_last("updated_at"), F.desc("row_no")]
    return dedup_by_key(rows.filter(F.col(ID).isNotNull()), [ID], newest_first)


def diff_documents(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the ``action`` needed for each id to sync the documents with an extract.

    The result also has ``changed_fields`` for updates and the extract's values in struct ``new``.
    """
    fields = F.struct(*COMPARED_FIELDS)
    existing = flatten(documents).select(ID, fields.alias("old"))
    incoming = get_latest_rows(rows).select(ID, fields.alias("new"))
    action = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        WHEN old = new THEN 'keep' ELSE 'update' END"""
    changed_fields = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_FIELDS
    )
    return existing.join(incoming, ID, "full").selectExpr(
        ID,
        f"{action} AS action",
        f"IF(action = 'update', concat_ws(',', {changed_fields}), '') AS changed_fields",
        "new",
    )


def find_duplicate_groups(documents: DataFrame, max_metres: float = 100) -> DataFrame:
    """Transitively group documents that share a name and are at most ``max_metres`` apart."""
    points = (
        flatten(documents)
        .selectExpr(
            f"{ID} AS node", "lower(trim(name)) AS block", "longitude", "latitude"
        )
        .filter("block != ''")
        .filter(is_valid_position(F.col("longitude"), F.col("latitude")))
    )
    return with_connected_components(
        documents.select(ID), ID, proximity_links(points, max_metres)
    )
