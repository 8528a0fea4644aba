"""Partition sizing based on row counts.

Adaptive query execution (AQE) sizes partitions by compressed shuffle bytes. Narrow rows compress so
well that a default-sized partition holds millions of them, and grows to many times its shuffle size
once a task adds columns and sorts it.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.clickmill.taskRows"

_DEFAULT_TASK_ROWS = 500_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that bounds rows per task: either 1 or a multiple of the core count."""
    tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    cores = spark.sparkContext.defaultParallelism
    return 1 if tasks <= 1 else math.ceil(tasks / cores) * cores


def repartition_by_keys(
    df: DataFrame, tasks: int, keys: Sequence[Column | str]
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions. Spark chooses if ``tasks`` is 1."""
    # AQE does not coalesce partitions when their number is explicit.
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def repartition_by_group_size(
    df: DataFrame, tasks: int, group: Column, counts: Mapping[int, int]
) -> DataFrame:
    """Bin-pack groups into about ``tasks`` partitions, combining small and splitting large ones.

    ``counts`` maps each value of ``group`` to its expected row count. It affects only partition
    assignment and never filters rows.
    """
    target_rows = math.ceil(sum(counts.values()) / tasks)
    assignments, last_id, capacity = [], -1, 0
    for value, count in sorted(counts.items()):
        num_splits = math.ceil(count / target_rows)
        first_id = last_id
        if count > capacity:
            first_id = last_id + 1
            last_id = last_id + num_splits
            capacity = target_rows
        capacity -= math.ceil(count / num_splits)
        assignments.append({"_group": value, "_first": first_id, "_pieces": num_splits})
    assignments = df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    # Salt with the source partition id, because hashing cannot separate identical rows.
    partition_id = F.col("_first") + F.spark_partition_id() % F.col("_pieces")
    return (
        df.join(F.broadcast(assignments), group == F.col("_group"), "left")
        .select(*df.columns, partition_id.cast("int").alias("_task"))
        .repartitionById(last_id + 1, "_task")
        .drop("_task")
    )
