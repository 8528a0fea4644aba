"""Context managers that temporarily override Spark session settings."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

READ_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# When sorted or buffered for a shuffle, narrow rows take 10-20x their on-disk size.
_READ_TASK_BYTES = "16m"


@contextmanager
def with_settings(
    spark: SparkSession, values: Mapping[str, str | bool]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_size_limit(
    spark: SparkSession, key: str, limit: str
) -> AbstractContextManager[None]:
    """Cap a size setting at ``limit`` within a ``with`` block. A smaller value is unchanged."""
    return with_settings(
        spark, {key: min(spark.conf.get(key), limit, key=_parse_byte_size)}
    )


def with_small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input splits within a ``with`` block, for tasks that buffer all their input."""
    return with_size_limit(spark, READ_BYTES_SETTING, _READ_TASK_BYTES)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
