"""Write-ahead journal for exactly-once changes to a partitioned table, even if a job fails.

Overwriting multiple partitions is not atomic, and a change computed from a partially written table
would lose or duplicate rows. New partition contents are therefore staged first, under ``_journal``
in the table's folder. Publishing staged data is idempotent, and the next run retries it if it finds
a change that was staged but never marked as applied.
Every change uses the same staging folder and clears it afterwards, so no stale copy of a row
remains after the next change. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickmill.sources import filesystem
from clickmill.sources.catalog import PartitionedTable


class PartitionRewrite(NamedTuple):
    """Full replacement data for a set of partitions. Those in ``may_empty`` may end up empty."""

    rows: DataFrame
    may_empty: Sequence[str] = ()


class Journal:
    """Applies named changes to a table. The ``on_publish`` callback updates any derived data."""

    def __init__(
        self,
        table: PartitionedTable,
        on_publish: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self.folder = f"{table.location}/_journal"
        self._aside = f"{self.folder}/pending"
        self._table = table
        self._spark = table.spark
        self._on_publish = on_publish

    def is_applied(self, change: str) -> bool:
        """Return whether the change has been fully applied to the table."""
        return filesystem.exists(self._spark, self._record(change))

    def apply(
        self, change: str, prepare_rewrite: Callable[[], PartitionRewrite]
    ) -> bool:
        """Apply a change unless already applied, and return whether this call computed it."""
        self.recover()
        if self.is_applied(change):
            return False
        rewrite = prepare_rewrite()
        # Staged data is unsorted and short-lived, so dictionary encoding is not worth the cost.
        writer = rewrite.rows.write.option("parquet.enable.dictionary", False)
        writer.mode("overwrite").parquet(self._aside)
        plan = {
            "change": change,
            "schema": rewrite.rows.schema.jsonValue(),
            "may_empty": list(rewrite.may_empty),
        }
        filesystem.write_text(self._spark, f"{self._aside}/_plan", json.dumps(plan))
        self.recover()
        return True

    def merge(
        self, change: str, updates: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Upsert ``updates``; ``combine`` reduces them and their partitions to one row per key."""

        def prepare_rewrite() -> PartitionRewrite:
            existing = self._table.read(self._table.partitions_of(updates))
            return PartitionRewrite(
                combine(existing.select(*updates.columns).unionByName(updates))
            )

        return self.apply(change, prepare_rewrite)

    def recover(self) -> None:
        """Publish the pending change if it was fully staged, then clear the staging folder."""
        staged_files = filesystem.list_names(self._spark, self._aside)
        if not staged_files or "_empty" in staged_files:
            return
        plan = json.loads(
            filesystem.read_text(self._spark, f"{self._aside}/_plan") or "null"
        )
        if plan and not self.is_applied(plan["change"]):
            self._publish(**plan)
        self._spark.sql("SELECT '' LIMIT 0").write.mode("overwrite").text(self._aside)
        filesystem.write_text(self._spark, f"{self._aside}/_empty")

    def _publish(self, change: str, schema: dict, may_empty: list[str]) -> None:
        staged_df = self._spark.read.schema(StructType.fromJson(schema)).parquet(
            self._aside
        )
        self._table.overwrite_partitions(staged_df)
        if may_empty:
            for partition in set(may_empty) - set(self._table.partitions_of(staged_df)):
                self._table.empty_partition(partition)
        if self._on_publish:
            self._on_publish(staged_df)
        filesystem.write_text(self._spark, self._record(change))

    def _record(self, change: str) -> str:
        return f"{self.folder}/applied/change={quote(change, safe='')}"
