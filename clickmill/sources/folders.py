"""Results saved as plain Parquet folders."""

from pyspark.sql import DataFrame


def save_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. ``overwrite`` replaces every partition."""
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, partition_by
    )
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df
