"""Partitioned Parquet tables in Spark's catalog."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.sizing import repartition_by_group_size, estimate_task_count
from clickmill.sources import filesystem
from clickmill.sources.settings import with_size_limit

PERIODS = ("day", "week", "month")
DIVISIONS_SETTING = "spark.clickmill.divisions"
WRITE_BYTES_SETTING = "spark.clickmill.writeTaskBytes"

_LAYOUT_PROPERTY = "clickmill.layout"
_TIER = "tier"
# Number of appends to a tier that are compacted into a single append to the next tier.
_TIER_APPENDS = 8
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Write tasks sort their rows, which expand to about ten times their shuffle size.
_WRITE_TASK_BYTES = "24m"


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the configured default number of hash buckets for new tables, or 8 if unset."""
    return int(spark.conf.get(DIVISIONS_SETTING, "8"))


def quote_table_name(name: str) -> str:
    """Quote a table name, optionally database-qualified, for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table_name(name)} AS JSON").first()[0]
    )


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, bucketing and sort order.

    The partition ``column`` is computed from each row by the SQL ``expression``. Files are sorted
    by ``sort_by``, and if ``buckets`` is set they are bucketed by the first of those columns.
    Rows that differ in the SQL expression ``spread`` may be written by different tasks.
    A ``tiered`` table handles many small appends by grouping them into age tiers for compaction.
    """

    column: str
    column_type: str
    expression: str
    sort_by: Sequence[str] = ()
    buckets: int | None = None
    spread: str | None = None
    tiered: bool = False

    @classmethod
    def by_hash(cls, keys: Sequence[str], divisions: int) -> TableLayout:
        """Hash-partition by ``keys`` into a fixed number of partitions, at any key cardinality."""
        expression = f"CAST(pmod(xxhash64({', '.join(keys)}), {divisions}) AS INT)"
        return cls("division", "INT", expression, keys)

    @classmethod
    def by_period(
        cls,
        date_column: str,
        period: str,
        sort_by: Sequence[str] = (),
        divisions: int = 1,
    ) -> TableLayout:
        """Partition by day, week or month, and optionally by a hash of the first sort key."""
        if period not in PERIODS:
            raise ValueError(f"The period must be one of {PERIODS}")
        start = date_column if period == "day" else f"trunc({date_column}, '{period}')"
        if divisions == 1:
            return cls("period", "DATE", start, sort_by)
        hash_sql = cls.by_hash(sort_by[:1], divisions).expression
        return cls(
            "period_division", "STRING", f"concat_ws('_', {start}, {hash_sql})", sort_by
        )

    def with_tiers(self) -> TableLayout:
        """Return a copy of this layout with tiering enabled, for streaming appends."""
        return replace(self, tiered=True)

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        return [_TIER, self.column] if self.tiered else [self.column]

    @property
    def within_folder(self) -> str | None:
        """The SQL that splits a partition across write tasks: the bucket id or ``spread``."""
        return (
            f"pmod(hash({self.sort_by[0]}), {self.buckets})"
            if self.buckets
            else self.spread
        )

    @property
    def group(self) -> Column:
        """A hash shared by rows that should ideally be written to the same file."""
        return F.xxhash64(
            *[F.expr(key) for key in (self.expression, self.within_folder) if key]
        )

    def division_of(self, partition: str) -> str:
        """Return the hash bucket part of a partition value, or an empty string if it has none."""
        return partition.rpartition("_")[2] if self.column.endswith("division") else ""

    @classmethod
    def from_json(cls, text: str) -> TableLayout:
        """Deserialize a layout produced by :meth:`to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the layout to JSON for storage with its table."""
        return json.dumps(asdict(self))

    def table_definition(self, schema: str) -> str:
        """Build the column, format, partitioning and bucketing clauses of ``CREATE TABLE``."""
        if self.expression != self.column:
            schema = f"{schema}, {self.column} {self.column_type}"
        if self.tiered:
            schema = f"{schema}, {_TIER} INT"
        partitioning = ", ".join(self.partition_columns)
        ddl = f"({schema}) USING parquet PARTITIONED BY ({partitioning})"
        if self.buckets:
            ddl += (
                f" CLUSTERED BY ({self.sort_by[0]}) SORTED BY ({', '.join(self.sort_by)})"
                f" INTO {self.buckets} BUCKETS"
            )
        return ddl


@dataclass(frozen=True)
class PartitionedTable:
    """A catalog table that stores its :class:`TableLayout` in its table properties."""

    spark: SparkSession
    name: str
    columns: Sequence[str]
    layout: TableLayout
    location: str
    expected_rows: Mapping[int, int] = field(default_factory=dict, repr=False)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        layout: TableLayout,
        location: str | None = None,
    ) -> PartitionedTable:
        """Create the table if it does not exist, and open it. Existing data keeps its layout.

        A computed partition column is added to ``schema``. ``location`` defaults to a path in the
        warehouse. A table left there by an earlier run with another catalog is re-registered.
        """
        if spark.catalog.tableExists(quote_table_name(name)):
            return cls.open(spark, name)
        sql_args = {"layout": layout.to_json()}
        path = location or _get_warehouse_path(spark, name)
        stored_layout = _load_layout(spark, path)
        if location or stored_layout:
            _require_only_partitions(
                spark, path, (stored_layout or layout).partition_columns[0]
            )
            sql_args["location"] = filesystem.qualify_path(spark, path)
            sql_args["layout"] = _persist_layout(spark, path, layout)
        ddl = TableLayout.from_json(sql_args["layout"]).table_definition(schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} {ddl}"
            f" {'LOCATION :location' if 'location' in sql_args else ''}"
            f" TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)",
            args=sql_args,
        )
        table = cls.open(spark, name)
        if any("=" in entry for entry in filesystem.list_names(spark, table.location)):
            spark.catalog.recoverPartitions(quote_table_name(name))
        _persist_layout(spark, table.location, table.layout)
        return table

    @classmethod
    def reopen(
        cls, spark: SparkSession, name: str, schema: str, location: str | None = None
    ) -> PartitionedTable:
        """Open an existing table, re-registering it from its directory if not in the catalog."""
        if spark.catalog.tableExists(quote_table_name(name)):
            return cls.open(spark, name)
        path = location or _get_warehouse_path(spark, name)
        layout = _load_layout(spark, path)
        if layout is None:
            raise FileNotFoundError(
                f"There is no table {name}, in the catalog or at {path}"
            )
        return cls.create(spark, name, schema, layout, path)

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> PartitionedTable:
        """Open a table created by :meth:`create`."""
        metadata = describe_table(spark, name)
        layout_json = metadata.get("table_properties", {}).get(_LAYOUT_PROPERTY)
        if layout_json is None:
            raise ValueError(f"Table {name} has no property {_LAYOUT_PROPERTY}")
        columns = [column["name"] for column in metadata["columns"]]
        return cls(
            spark,
            name,
            columns,
            TableLayout.from_json(layout_json),
            metadata["location"],
        )

    def companion(
        self, suffix: str, schema: str, sort_by: Sequence[str]
    ) -> PartitionedTable:
        """Get or create ``<name>_<suffix>`` in a sibling directory, with the same partitioning."""
        layout = replace(self.layout, sort_by=sort_by, buckets=None)
        location = f"{self.location}_{suffix}"
        return self.create(
            self.spark, f"{self.name}_{suffix}", schema, layout, location
        )

    def has_companion(self, suffix: str) -> bool:
        """Return whether :meth:`companion` created the table, in this run or an earlier one."""
        return filesystem.exists(self.spark, f"{self.location}_{suffix}")

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Refresh and read the table, optionally pruned to the given partitions."""
        self.spark.catalog.refreshTable(quote_table_name(self.name))
        rows = self.spark.table(quote_table_name(self.name))
        if partitions is None:
            return rows
        values = [F.lit(value).cast(self.layout.column_type) for value in partitions]
        return rows.filter(F.col(self.layout.column).isin(values))

    def partitions(self) -> list[str]:
        """List the partition values registered in the catalog."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {quote_table_name(self.name)}"
        ).collect()
        return sorted({row.partition.rsplit("=", 1)[1] for row in partition_rows})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition values of ``rows``, bounded by the table's partition count."""
        values = rows.selectExpr(f"{self.layout.expression} AS value").distinct()
        return sorted(str(row.value) for row in values.collect())

    def read_histories(self, rows: DataFrame) -> DataFrame:
        """Read the hash buckets that contain the keys of ``rows``, across all periods."""
        bucket_of = self.layout.division_of
        target_buckets = set(map(bucket_of, self.partitions_of(rows)))
        existing = self.partitions()
        selected = [
            partition
            for partition in existing
            if bucket_of(partition) in target_buckets
        ]
        return self.read(None if selected == existing else selected)

    def sized_for(self, rows: DataFrame) -> PartitionedTable:
        """Return a table handle that bounds write tasks by row count, using counts from ``rows``.

        By default tasks are sized by compressed bytes, which does not bound the number of similar
        rows. This counts ``rows`` eagerly and needs only the columns the layout is computed from.
        """
        counts = rows.groupBy(self.layout.group).count().collect()
        return replace(self, expected_rows=dict(counts))

    def append(self, rows: DataFrame, tier: int = 0) -> None:
        """Append rows without modifying existing files."""
        clause = (
            f"PARTITION ({_TIER} = {tier}, {self.layout.column})"
            if self.layout.tiered
            else ""
        )
        self._insert("INTO", clause, self._arranged(rows))

    def compact(
        self,
        num_appends: int,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact tiers that are full after ``num_appends`` appends, applying ``reduce_fn``.

        Each full tier is merged into the next, so rewrites per row and the file count grow only
        logarithmically with the table. If interrupted, repeat the same call to resume.
        """
        tier = 0
        while num_appends and num_appends % _TIER_APPENDS == 0:
            rows = self.read()
            source, target = (
                rows.filter(F.col(_TIER) == n).drop(_TIER) for n in (tier, tier + 1)
            )
            self.append(
                reduce_fn(source).select(*target.columns).subtract(target), tier + 1
            )
            self._empty(_TIER, tier)
            num_appends, tier = num_appends // _TIER_APPENDS, tier + 1

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._insert(
            "OVERWRITE",
            "WITH (partitionOverwriteMode = 'static')",
            self._arranged(rows),
        )
        _persist_layout(self.spark, self.location, self.layout)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._insert(
            "OVERWRITE",
            "WITH (partitionOverwriteMode = 'dynamic')",
            self._arranged(rows),
        )

    def empty_partition(self, partition: str) -> None:
        """Truncate a single partition."""
        self._empty(self.layout.column, partition)

    def _empty(self, column: str, value: str | int) -> None:
        names = self.layout.partition_columns
        partition_spec = ", ".join(
            f"{name} = :value" if name == column else name for name in names
        )
        clause = (
            f"WITH (partitionOverwriteMode = 'static') PARTITION ({partition_spec})"
        )
        empty_df = self.spark.createDataFrame(
            [], self.read().drop(column).schema
        ).limit(0)
        self._insert("OVERWRITE", clause, empty_df, value=str(value))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition for a few sorted files per partition, splitting large ones across tasks."""
        layout = self.layout
        rows = rows.withColumn(layout.column, F.expr(layout.expression))
        num_tasks = estimate_task_count(
            rows.sparkSession, sum(self.expected_rows.values())
        )
        if num_tasks > 1:
            rows = repartition_by_group_size(
                rows, num_tasks, layout.group, self.expected_rows
            )
        elif layout.within_folder:
            rows = rows.withColumn("_spread", F.expr(layout.within_folder))
            rows = rows.hint("rebalance", layout.column, "_spread")
        else:
            rows = rows.hint("rebalance", layout.column)
        rows = rows.select(*[name for name in self.columns if name != _TIER])
        # Spark already sorts bucketed tables on write.
        return (
            rows
            if layout.buckets
            else rows.sortWithinPartitions(layout.column, *layout.sort_by)
        )

    def _insert(self, mode: str, clause: str, rows: DataFrame, **sql_args: str) -> None:
        statement = f"INSERT {mode} {quote_table_name(self.name)} {clause} SELECT * FROM {{rows}}"
        spark = rows.sparkSession
        task_bytes = spark.conf.get(WRITE_BYTES_SETTING, _WRITE_TASK_BYTES)
        with with_size_limit(spark, _TASK_BYTES_SETTING, task_bytes):
            spark.sql(statement, args=sql_args, rows=rows)


def _require_only_partitions(spark: SparkSession, location: str, column: str) -> None:
    """Reject a location containing unrelated files, which a table overwrite would delete."""
    for entry in filesystem.list_names(spark, location):
        if not entry.startswith(("_", ".", f"{column}=")):
            raise FileExistsError(
                f"{location} holds {entry}, which is no part of such a table"
            )


def _get_warehouse_path(spark: SparkSession, name: str) -> str:
    database, _, table = name.rpartition(".")
    db_location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{db_location}/{table.lower()}"


def _load_layout(spark: SparkSession, location: str) -> TableLayout | None:
    text = filesystem.read_text(spark, f"{location}/_layout")
    return None if text is None else TableLayout.from_json(text)


def _persist_layout(spark: SparkSession, location: str, layout: TableLayout) -> str:
    """Write the layout to a sidecar file if none exists, and return the stored JSON.

    The sidecar file lets a new catalog entry recover the layout.
    """
    return filesystem.read_or_compute(spark, f"{location}/_layout", layout.to_json)
