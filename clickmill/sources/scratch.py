"""Intermediate results materialized on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.filesystem import ManagedFolder
from clickmill.sources.folders import save_parquet
from clickmill.sources.settings import with_settings

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_WRITE_SETTINGS = (
    # Shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # By default, Spark skips skew join optimization if it adds a shuffle to a later aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = ManagedFolder(spark, _get_shared_folder(spark), f"clickmill-{label}")
    folder.remove_on_exit()
    return folder.path


def generate_scratch_name(prefix: str) -> str:
    """Generate a catalog object name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table."""
    return _write(rows, create_scratch_folder(rows.sparkSession))


class ScratchSpace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and return it with its lineage truncated."""
        spark = rows.sparkSession
        folder = ManagedFolder(spark, _get_shared_folder(spark), "clickmill-scratch")
        try:
            table = _write(rows, folder.path)
        except BaseException:
            folder.remove()
            raise
        self._folders[table] = folder
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete scratch tables early, once no downstream step reads them."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but cleans up after the ``with`` block, for long-running jobs."""
    with ScratchSpace() as scratch:
        yield scratch.store(rows)


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to Parquet with ``_WRITE_SETTINGS`` temporarily enabled, and read them back."""
    with with_settings(rows.sparkSession, dict.fromkeys(_WRITE_SETTINGS, True)):
        return save_parquet(rows, f"{folder}/rows")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
