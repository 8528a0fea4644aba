"""Shared DataFrame helpers for passthrough columns, exact duplicates and duplicate groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.components import components
from clickmill.operators.dedup import with_duplicate_stats
from clickmill.sources.scratch import ScratchSpace, materialize

WORD = r"[^\x20\x09-\x0D]+"
TEXT_KEY = "text_key STRUCT<hash: BIGINT, crc: BIGINT>"

_SALTS = 1024
_BROADCAST_ROWS = 100_000


class PassthroughColumns:
    """Temporarily renames the columns an operator does not read to avoid name collisions."""

    def __init__(self, rows: DataFrame, *input_cols: str) -> None:
        self._names = rows.columns
        self._working = [
            (
                name
                if name in input_cols and self._names.index(name) == index
                else f"_carried_{index}"
            )
            for index, name in enumerate(self._names)
        ]
        self.rows = rows.toDF(*self._working)

    def restore(self, result: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original names and append ``output_cols``, replacing same-named columns."""
        passthrough_cols = [
            F.col(working_name).alias(name)
            for working_name, name in zip(self._working, self._names)
            if name.lower() not in output_cols
        ]
        return result.select(*passthrough_cols, *output_cols)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_key() -> Column:
    """Return a 96-bit text fingerprint, used to process exact duplicates only once."""
    text = F.coalesce("text", F.lit(""))
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(text).alias("crc")).alias(
        "text_key"
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``text_key`` with its ``text`` and smallest id as ``first_id``."""
    return docs.groupBy(text_key()).agg(
        F.min("doc_id").cast("long").alias("first_id"),
        F.first(sanitize_text()).alias("text"),
    )


class SaltedJoiner:
    """Joins results computed once per distinct key back to all rows with that key.

    Keys may be heavily skewed, so rows are salted by id and each key's result is replicated once
    per salt in use.
    """

    def __init__(self, rows: DataFrame, key: str, id_col: str) -> None:
        self._key = key
        self._rows = rows.withColumn("salt", F.pmod(F.hash(id_col), F.lit(_SALTS)))
        self._census = self._rows.groupBy(key).agg(
            F.count("*").alias("copies"),
            F.min(id_col).cast("long").alias("first_id"),
            F.collect_set("salt").alias("salt"),
        )

    def receive(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` to the rows, adding each key's ``copies`` and ``first_id``."""
        key_results = self._census.join(results, self._key, "left")
        salted = materialize(key_results.withColumn("salt", F.explode("salt")))
        return self._rows.join(salted, [self._key, "salt"], "left").drop("salt")


def join_to_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join results with one row per ``text_key`` to the documents using :class:`SaltedJoiner`."""
    return SaltedJoiner(docs.select("*", text_key()), "text_key", "doc_id").receive(
        results
    )


def join_lookup_table(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table with unique keys to potentially skewed rows.

    The table is broadcast if its row count is small. Otherwise both sides are shuffled, and
    adaptive query execution splits the skewed partitions.
    """
    should_broadcast = table.count() <= _BROADCAST_ROWS
    return rows.join(
        F.broadcast(table) if should_broadcast else table, list(join_keys), how
    )


def with_group_representatives(
    nodes: DataFrame, edges: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``leads_group`` marks one representative per component: the node with that id, with ties broken
    by the smallest ``key``.
    """
    labelled = nodes.join(components(edges, scratch), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", key)
    members = with_duplicate_stats(
        labelled, ["component"], "node", [F.min(sort_key).alias("leader")]
    )
    representative = F.coalesce("leader", sort_key)
    return members.select(
        *nodes.columns,
        representative["first_id"].alias("component_id"),
        (representative[key] == F.col(key)).alias("leads_group"),
    )
