"""Helpers for building small test inputs. All users, people and restaurants are synthetic."""

import json
import random
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.sources.datasets import SCHEMAS

START = datetime(2024, 1, 31, 22)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which is two hours before a month boundary."""
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def create_clicks_df(spark: SparkSession, clicks: Iterable[tuple]) -> DataFrame:
    return make_df(spark, clicks, "user_id STRING, click_timestamp TIMESTAMP")


def create_lines_df(
    spark: SparkSession, lines: Iterable[str], first: int = 1
) -> DataFrame:
    """Create a DataFrame of lines numbered from ``first``, with up to five lines per file."""
    rows = [
        (line_number, f"part-{line_number // 5}", line)
        for line_number, line in enumerate(lines, first)
    ]
    return make_df(spark, reversed(rows), "people_lines")


def payload(value) -> str | None:
    """Serialize lists and dictionaries to JSON; return other values unchanged."""
    return json.dumps(value) if isinstance(value, (dict, list)) else value


def create_messages_df(spark: SparkSession, payloads: Iterable) -> DataFrame:
    """Create a DataFrame of messages in a single topic partition, timestamped one second apart."""
    rows = [
        ("t", 0, offset, at(offset), None, payload(value))
        for offset, value in enumerate(payloads)
    ]
    return make_df(spark, rows, "topic_messages")


def generate_random_clicks(
    seed: int, num_users: int = 8, clicks_each: int = 40
) -> list[tuple]:
    """Generate shuffled (user, timestamp) pairs with gaps clustered around the session thresholds.

    Three extra users cover edge cases: one who never exceeds the idle timeout, one who clicks many
    times a minute, and one with a single click duplicated hundreds of times.
    """
    rng = random.Random(seed)
    short_gaps = [0, 0, 0.4, 1, 30, 59, 59.7, 60, 61, 119, 600, 1799, 1800]
    user_profiles = {
        f"user{index}": ([*short_gaps, 1801, 1859, 1860, 90_000], clicks_each)
        for index in range(num_users)
    }
    user_profiles |= {
        "": (short_gaps, 4 * clicks_each),
        "rapid": ([0, 0.3, 0.3, 1, 7, 20, 45, 200], 15 * clicks_each),
        "copied": ([600, 1800], clicks_each // 2),
    }
    clicks = []
    for user, (gaps, num_clicks) in user_profiles.items():
        elapsed_seconds = rng.uniform(0, 3600)
        for _ in range(num_clicks):
            elapsed_seconds += rng.choice(gaps)
            clicks.append((user, at(elapsed_seconds)))
    clicks += [clicks[-rng.randint(1, clicks_each // 2)]] * 5 * clicks_each
    rng.shuffle(clicks)
    return clicks
