"""Click stream source and validation, including late-arrival checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from clickmill.operators.sessions import TIME, USER
from clickmill.sources.datasets import SCHEMAS

LATENESS_HOURS = 24


def read_click_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream Parquet click loads from a folder. Loads must arrive in ``loaded_at`` order."""
    options = {"recursiveFileLookup": "true", **options}
    return spark.readStream.load(folder, "parquet", SCHEMAS["click_log"], **options)


def rejection_reason(lateness_hours: int) -> Column:
    """Return a column with each click's rejection reason, or null if the click is valid.

    Lateness is measured against the click's own ``loaded_at``, independent of batch boundaries.
    This also ensures no accepted click is ``lateness_hours`` older than a previously accepted one.
    """
    delay_micros = micros_between(TIME, "loaded_at")
    return (
        F.when(F.isnull(USER), "no_user")
        .when(delay_micros.isNull(), "no_time")
        .when(delay_micros < 0, "future")
        .when(delay_micros >= lateness_hours * HOUR * MICROS_PER_SECOND, "late")
    )
