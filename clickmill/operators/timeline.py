"""Ordered window functions that spread skewed keys across multiple tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. A timeline samples its rows
first and range-partitions skewed keys into consecutive *slices* of about equal size. Windows
then run per (key, slice), still in one shuffle, and values needed from other slices come from a
broadcast table with one row per slice. Without skewed keys the plan is a plain window.

Range boundaries cannot separate identical rows, so duplicate-heavy slices are collapsed to counts
before the shuffle and expanded again, across the cluster, by :meth:`Timeline.finish`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickmill.operators.sizing import estimate_task_count

SLICE = "_slice"
UNSLICED = -1
MIN_SLICE_ROWS_SETTING = "spark.clickmill.minSliceRows"

_COPIES = "_copies"
_DEFAULT_MIN_SLICE_ROWS = 100_000
_SLICES_PER_TASK = 8
# These two cap the sample, the boundary list and every broadcast table, regardless of input size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32
_MICROSECOND_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with :meth:`of`; get the result with :meth:`finish`.

    ``tasks`` is the task count needed to keep the rows per task bounded. ``busy_keys`` holds the
    skewed keys, and ``piles`` the IDs of the slices whose duplicates are collapsed to counts.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]
    tasks: int = 1
    busy_keys: Sequence = ()
    piles: Sequence[int] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Timeline:
        """Assign rows to slices, dropping those whose key or first ordering column is null.

        Like a global sort, this eagerly counts and samples ``df``; materialize expensive input
        first. The sample affects only partitioning, never the result.
        """
        row_count = df.count()
        num_tasks = estimate_task_count(df.sparkSession, row_count)
        df = df.filter(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
        sort_key = F.struct(key, *order)
        boundaries = _sample_slice_boundaries(df, key, sort_key, row_count)
        if not boundaries:
            return cls(df, key, order, num_tasks)

        skewed_keys = list(dict.fromkeys(boundary[key] for boundary in boundaries))
        df = _with_slice(df, F.col(key).isin(skewed_keys), sort_key, boundaries)
        collapsed_slices = [
            i + 1
            for i in range(1, len(boundaries))
            if boundaries[i] == boundaries[i - 1]
        ]
        if collapsed_slices:
            # The explode stops predicate pushdown from inlining the binary search in slice filters.
            df = df.withColumn(SLICE, F.explode(F.array(SLICE)))
            is_collapsed = F.col(SLICE).isin(collapsed_slices)
            counts_df = (
                df.filter(is_collapsed)
                .groupBy(*df.columns)
                .agg(F.count("*").alias(_COPIES))
            )
            df = (
                df.filter(~is_collapsed)
                .withColumn(_COPIES, F.lit(1))
                .unionByName(counts_df)
            )
        return cls(df, key, order, num_tasks, skewed_keys, collapsed_slices)

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice."""
        return [self.key, SLICE] if self.busy_keys else [self.key]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of each slice."""
        return Window.partitionBy(*self.slice_key).orderBy(*self.order)

    @property
    def slices(self) -> WindowSpec:
        """The ordered window over each key's slices, for tables with one row per slice."""
        return Window.partitionBy(self.key).orderBy(SLICE)

    @property
    def is_busy(self) -> Column:
        """Whether a row's key is skewed. As a filter, this is pushed down to the scan."""
        return F.col(self.key).isin(list(self.busy_keys))

    def with_rows(self, df: DataFrame) -> Timeline:
        """Return a copy with the same slices over a filtered or extended form of :attr:`rows`."""
        return replace(self, rows=df)

    def with_previous(self, name: str, column: str) -> Timeline:
        """Add the previous row's value of ``column``, which must not contain nulls."""
        last = (
            F.max(column)
            if column == self.order[0]
            else F.max_by(column, F.struct(*self.order))
        )
        df = self._carry(name, last, F.lag(name).over(self.slices))
        previous_value = F.coalesce(F.lag(column).over(self.window), name)
        return self.with_rows(df.withColumn(name, previous_value))

    def with_next(self, name: str) -> Timeline:
        """Add the next row's value of the first ordering column."""
        df = self._carry(name, F.min(self.order[0]), F.lead(name).over(self.slices))
        next_value = F.coalesce(F.lead(self.order[0]).over(self.window), name)
        return self.with_rows(df.withColumn(name, next_value))

    def with_sum_before(self, name: str, value: Column) -> Timeline:
        """Add the running sum of ``value`` per key, excluding the current row.

        Collapsed duplicates get the sum for their first occurrence.
        """
        value = value * F.col(_COPIES) if self.piles else value
        slice_sum = F.zeroifnull(F.sum(value).over(_preceding_rows(self.window)))
        df = self._carry_sum(name, value)
        return self.with_rows(df.withColumn(name, F.col(name) + slice_sum))

    def with_rank(self, name: str) -> Timeline:
        """Add each row's 1-based rank within its key. Ties share a rank, as in SQL ``RANK``."""
        if self.piles:
            counts_df = self.with_sum_before(name, F.lit(1)).rows
            tie_window = Window.partitionBy(*self.slice_key, *self.order)
            return self.with_rows(
                counts_df.withColumn(name, F.min(name).over(tie_window) + 1)
            )
        df = self._carry_sum(name, F.lit(1))
        return self.with_rows(
            df.withColumn(name, F.col(name) + F.rank().over(self.window))
        )

    def finish(self, repeats: Mapping[str, Column] | None = None) -> DataFrame:
        """Expand collapsed duplicates and return the rows without internal columns.

        ``repeats`` overrides column values for each duplicate after the first occurrence.
        """
        if not self.piles:
            return self.rows.drop(SLICE)
        spark = self.rows.sparkSession
        chunk_size = _min_slice_rows(spark)
        is_collapsed = F.col(SLICE).isin(list(self.piles))
        chunk_start = F.expr(f"explode(sequence(0L, {_COPIES} - 1, {chunk_size}L))")
        copy_id = F.expr(
            f"explode(sequence(_chunk, least(_chunk + {chunk_size}, {_COPIES}) - 1))"
        )
        overrides = {
            name: F.when(F.col("_copy") > 0, value).otherwise(F.col(name))
            for name, value in (repeats or {}).items()
        }
        expanded_df = (
            self.rows.filter(is_collapsed)
            .withColumn("_chunk", chunk_start)
            .repartition(
                max(_task_count(spark), self.tasks), self.key, *self.order, "_chunk"
            )
            .withColumn("_copy", copy_id)
            .withColumns(overrides)
            .drop("_chunk", "_copy")
        )
        return (
            self.rows.filter(~is_collapsed)
            .unionByName(expanded_df)
            .drop(SLICE, _COPIES)
        )

    def _carry(self, name: str, agg_expr: Column, window_expr: Column) -> DataFrame:
        """Propagate per-slice aggregates between the slices of each skewed key.

        Aggregate each slice as ``name``, apply ``window_expr`` across slices, and broadcast-join
        the result back to the rows.
        """
        if not self.busy_keys:
            return self.rows.withColumn(name, F.lit(None))
        agg_df = (
            self.rows.filter(self.is_busy)
            .groupBy(self.slice_key)
            .agg(agg_expr.alias(name))
        )
        lookup_df = agg_df.withColumn(name, window_expr)
        joined_df = self.rows.join(F.broadcast(lookup_df), self.slice_key, "left")
        return joined_df.select(*self.rows.columns, name)

    def _carry_sum(self, name: str, value: Column) -> DataFrame:
        df = self._carry(
            name, F.sum(value), F.sum(name).over(_preceding_rows(self.slices))
        )
        return df.withColumn(name, F.zeroifnull(name).cast("long"))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def _task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _sample_slice_boundaries(
    df: DataFrame, key: str, sort_key: Column, row_count: int
) -> list[dict]:
    """Sample evenly spaced boundaries, keeping those where one key spans the preceding interval."""
    spark = df.sparkSession
    target_slices = min(
        _MAX_SLICES,
        _SLICES_PER_TASK
        * max(_task_count(spark), estimate_task_count(spark, row_count)),
    )
    rows_per_slice = max(_min_slice_rows(spark), row_count // target_slices + 1)
    if row_count <= rows_per_slice:
        return []
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.sample(step / rows_per_slice, seed=0).agg(
        F.sort_array(F.collect_list(sort_key)).alias("positions")
    )
    boundaries = F.filter(
        "positions",
        lambda x, i: (i % step == 0) & (F.get("positions", i - step)[key] == x[key]),
    )
    return json.loads(
        sample_df.select(F.to_json(boundaries, _MICROSECOND_JSON)).first()[0]
    )


def _with_slice(
    df: DataFrame, is_skewed: Column, sort_key: Column, boundaries: list[dict]
) -> DataFrame:
    """Assign each row of a skewed key a slice ID: the number of boundaries <= its sort key.

    The binary search is unrolled into one projection per level so that the generated code
    compiles. Each level needs only the boundaries that the search can probe at that depth.
    """
    boundaries_type = ArrayType(df.select(sort_key).schema[0].dataType)
    df = df.withColumn(SLICE, F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        stride = 1 << power
        pivots_json = json.dumps(boundaries[stride - 1 :: 2 * stride])
        pivots = F.from_json(F.lit(pivots_json), boundaries_type, _MICROSECOND_JSON)
        next_bit = F.when(is_skewed & (F.get(pivots, SLICE) <= sort_key), 1).otherwise(
            0
        )
        df = df.withColumn(SLICE, F.col(SLICE) * 2 + next_bit)
    return df.withColumn(SLICE, F.when(is_skewed, F.col(SLICE)).otherwise(UNSLICED))
