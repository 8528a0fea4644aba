"""Text file readers that track the original line order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a ``place`` sort key: file path, then position in the file.

    The monotonically increasing ID only orders lines within a split, so task retries are safe.
    """
    sort_key = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        F.col("value").alias("line"), sort_key.alias("place")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``line_in_file`` and global ``line_no``.

    Both numbers are 1-based, and files are sorted by name in code point order. Only per-split line
    counts are sorted, so a large file is numbered with the same parallelism as it is read.
    """
    lines = materialize(read_lines(spark, path).select("place.*", "line"))
    file_name_expr = (
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name"
    )
    splits = lines.groupBy("file", "split").agg(
        F.min("row").alias("first"), F.count("*").alias("lines"), F.expr(file_name_expr)
    )
    global_window = Window.orderBy("file_name", "file", "split")
    offsets = {
        name: F.sum("lines").over(window) - F.expr("lines + first - 1")
        for name, window in {
            "overall": global_window,
            "in_file": global_window.partitionBy("file"),
        }.items()
    }
    return lines.join(
        materialize(splits.withColumns(offsets)), ["file", "split"]
    ).selectExpr(
        "row + overall AS line_no", "file_name", "row + in_file AS line_in_file", "line"
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first non-empty file, without scanning the remaining files."""
    lines = spark.read.text(path)
    for file in sorted(lines.inputFiles()):
        file_lines = lines.filter(F.col("_metadata.file_path") == _normalize_uri(file))
        row = file_lines.filter("_metadata.file_block_start = 0").first()
        if row is not None:
            return row.value
    if not lines.isEmpty():
        raise RuntimeError(f"Could not tell which file in {path} comes first")
    return None


def _normalize_uri(uri: str) -> str:
    """Drop the empty authority in a listed URI (``file:///a``) to match metadata (``file:/a``)."""
    return uri.replace(":///", ":/", 1)
