"""Helpers for marker files and listings on any Hadoop-compatible file system (HDFS, S3, local)."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the file or folder at ``draft`` to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"Could not create {path}")


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], str | None]
) -> str | None:
    """Return the text cached at ``path``. On a miss, compute it and cache it unless it is None."""
    text = read_text(spark, path)
    if text is None:
        text = compute()
        if text is not None:
            write_text(spark, path, text)
    return text


def require_unchanged_setting(spark: SparkSession, path: str, setting: str) -> None:
    """Save a setting on first use and raise ValueError if a later value differs."""
    saved_setting = read_or_compute(spark, path, lambda: setting)
    if saved_setting != setting:
        raise ValueError(
            f"The stored results were made with {saved_setting}, not {setting}"
        )


class ManagedFolder:
    """A uniquely named folder created by this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
