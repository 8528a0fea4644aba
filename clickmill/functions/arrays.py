"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, using a Hillis-Steele scan."""

    def add_shifted(acc: Column, step: Column) -> Column:
        return let(
            F.pow(2, step).cast("int"),
            lambda offset: F.transform(
                acc,
                lambda total, index: total + F.zeroifnull(F.get(acc, index - offset)),
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)

    return let(numbers, scan)
