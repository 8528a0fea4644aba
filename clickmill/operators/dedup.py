"""Deduplication by key, using exact, null-safe key equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 4096


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep one complete row per key: the first by ``order_by``, or an arbitrary one if omitted.

    In both cases, each input partition shuffles at most one row per key.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_duplicate_stats(
    df: DataFrame, keys: Sequence[str], id_col: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Add the per-key count ``key_rows`` and any aliased ``aggregates`` to duplicate-key rows.

    The new columns are null for unique keys. A window would send all rows of a hot key to one task,
    so the stats are aggregated first, replicated for each salt present in the key's rows, and
    joined back on the key plus a salt derived from ``id_col``.
    """
    salted = df.withColumns(
        {"_key": F.struct(*keys), "_salt": F.pmod(F.hash(id_col), F.lit(_SALT_BUCKETS))}
    )
    duplicate_stats = (
        salted.groupBy("_key")
        .agg(
            F.count("*").alias("key_rows"),
            F.collect_set("_salt").alias("_salt"),
            *aggregates
        )
        .filter("key_rows > 1")
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(duplicate_stats, ["_key", "_salt"], "left").drop("_key", "_salt")
