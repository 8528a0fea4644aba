"""Split a historical table into batches for a sequential backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date


def split_by_month(df: DataFrame, timestamp_column: str) -> list[DataFrame]:
    """Return one batch per UTC month, oldest first. The timestamp column must be non-null."""
    micros = F.unix_micros(timestamp_column)
    month_bounds_df = df.groupBy(F.trunc(utc_date(timestamp_column), "month")).agg(
        F.min(micros), F.max(micros)
    )
    return [
        df.filter(
            F.col(timestamp_column).between(
                F.timestamp_micros(F.lit(min_micros)),
                F.timestamp_micros(F.lit(max_micros)),
            )
        )
        for _, min_micros, max_micros in sorted(month_bounds_df.collect())
    ]


def split_by_quantile(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into ``num_batches`` ordered batches at approximate quantiles of ``column``.

    The column must hold non-null numbers or timestamps. Equal values stay in the same batch.
    """
    column_type = df.schema[column].dataType
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = df.agg(
        F.percentile_approx(F.col(column).cast("long"), probabilities)
    ).first()[0]
    batches, remaining_df = [], df
    for quantile in quantiles or []:
        within_upper_bound = F.col(column) <= F.lit(quantile).cast(column_type)
        batches.append(remaining_df.filter(within_upper_bound))
        remaining_df = df.filter(~within_upper_bound)
    return [*batches, remaining_df]
