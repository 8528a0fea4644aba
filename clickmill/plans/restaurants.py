"""Queries over the restaurant extract and document collection."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs import restaurants as jobs
from clickmill.plans.shared_sql import connected_components_sql
from clickmill.reports import restaurants
from clickmill.sources.datasets import RESTAURANT_SCHEMA, load
from clickmill.sources.documents import JsonFolder
from clickmill.sources.scratch import create_scratch_folder, generate_scratch_name

_NESTED_COLUMNS = """restaurant_id,
    struct_pack(building, coord := [longitude, latitude], street, zipcode) AS address,
    borough, cuisine, name"""

_FLAT_DOCUMENTS = """(
    SELECT restaurant_id, address.building, address.coord[1] AS longitude,
        address.coord[2] AS latitude, address.street, address.zipcode, borough, cuisine, name
    FROM restaurant_docs)"""

_FINITE_COORDINATES = """CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude"""


def _copy_collection(spark: SparkSession, data_dir: str) -> JsonFolder:
    collection = JsonFolder(f"{create_scratch_folder(spark)}/restaurants")
    collection.save(load(spark, data_dir, "restaurant_docs"), "append")
    return collection


def nest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert flat extract rows to nested documents."""
    return restaurants.nest_rows(load(spark, data_dir, "restaurant_rows"))


NEST_DOCUMENTS_SQL = f"SELECT {_NESTED_COLUMNS} FROM restaurant_rows"


def restaurants_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 documents with the smallest IDs as a deterministic preview."""
    return restaurants.preview(load(spark, data_dir, "restaurant_docs"))


RESTAURANTS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY restaurant_id) AS INT) AS position, *
FROM restaurant_docs QUALIFY position <= 20"""


def export_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the collection with the extract and read it back."""
    collection = _copy_collection(spark, data_dir)
    jobs.export_restaurants(load(spark, data_dir, "restaurant_rows"), collection)
    return collection.read(spark, RESTAURANT_SCHEMA)


EXPORT_RESTAURANTS_JOB_SQL = f"""
SELECT {_NESTED_COLUMNS} FROM (SELECT * REPLACE ({_FINITE_COORDINATES}) FROM restaurant_rows)"""


def restaurants_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract to a copy of the collection and return each restaurant's location."""
    collection = _copy_collection(spark, data_dir)
    jobs.append_restaurants(load(spark, data_dir, "restaurant_rows"), collection)
    flattened = restaurants.flatten(collection.read(spark, RESTAURANT_SCHEMA))
    return restaurants.with_finite_coordinates(flattened).select(
        restaurants.ID, "name", "zipcode", "longitude", "latitude"
    )


RESTAURANTS_APPEND_SQL = f"""
SELECT restaurant_id, name, zipcode, {_FINITE_COORDINATES}
FROM (FROM {_FLAT_DOCUMENTS} UNION ALL BY NAME FROM restaurant_rows)"""


def restaurant_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid extract rows as documents and return validation errors for the rest."""
    folder = create_scratch_folder(spark)
    extract = load(spark, data_dir, "restaurant_rows")
    return jobs.validate_restaurants(
        extract, JsonFolder(f"{folder}/restaurants"), f"{folder}/quarantine"
    )


RESTAURANT_VALIDATION_SQL = """
SELECT * FROM (
    SELECT row_no, unnest([
        CASE WHEN coalesce(restaurant_id, '') = '' THEN 'no_id' END,
        CASE WHEN restaurant_id <> '' AND id_rows > 1 THEN 'repeated_id' END,
        CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_name' END,
        CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') IS NOT TRUE THEN 'bad_zipcode' END,
        CASE WHEN (abs(longitude) <= 180 AND abs(latitude) <= 90
            AND (longitude <> 0 OR latitude <> 0)) IS NOT TRUE THEN 'bad_coord' END]) AS problem,
        restaurant_id
    FROM (SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS id_rows FROM restaurant_rows))
WHERE problem IS NOT NULL"""


def restaurant_collection_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the collection with the extract and report the changes."""
    table = jobs.get_or_create_restaurant_table(
        spark, generate_scratch_name("restaurants"), create_scratch_folder(spark)
    )
    table.append(load(spark, data_dir, "restaurant_docs"))
    return jobs.sync_restaurants(load(spark, data_dir, "restaurant_rows"), table)


_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN held.{field} IS DISTINCT FROM sent.{field} THEN '{field}' END"
    for field in restaurants.COMPARED_FIELDS
)

RESTAURANT_COLLECTION_SYNC_SQL = f"""
WITH sent AS (
    SELECT * FROM restaurant_rows WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id ORDER BY updated_at DESC NULLS LAST, row_no DESC) = 1
)
SELECT restaurant_id,
    CASE WHEN held.restaurant_id IS NULL THEN 'insert' WHEN sent.restaurant_id IS NULL THEN 'delete'
        WHEN concat_ws(',', {_DIFFERING_FIELDS}) = '' THEN 'keep' ELSE 'update' END AS action,
    CASE WHEN action = 'update' THEN concat_ws(',', {_DIFFERING_FIELDS}) ELSE '' END
        AS changed_fields
FROM {_FLAT_DOCUMENTS} held FULL JOIN sent USING (restaurant_id)"""


def restaurant_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that describe the same restaurant under different IDs."""
    return restaurants.find_duplicate_groups(load(spark, data_dir, "restaurant_docs"))


_RESTAURANT_NODES = f"""(
    SELECT restaurant_id AS node, radians(longitude) AS east, radians(latitude) AS north,
        CASE WHEN abs(longitude) <= 180 AND abs(latitude) <= 90 AND (east <> 0 OR north <> 0)
            THEN nullif(lower(trim(name, ' ')), '') END AS name
    FROM {_FLAT_DOCUMENTS})"""

_RESTAURANT_MATCH_CONDITION = """
    one.name = other.name AND pow(sin((one.north - other.north) / 2), 2)
        + cos(one.north) * cos(other.north) * pow(sin((one.east - other.east) / 2), 2)
        <= pow(sin(100 / 6371000 / 2), 2)"""

RESTAURANT_DUPLICATE_GROUPS_SQL = f"""
SELECT node AS restaurant_id, group_id, group_size FROM {connected_components_sql(_RESTAURANT_NODES, _RESTAURANT_MATCH_CONDITION)}"""
