"""Monetary totals, rounding and ratios.

Monetary amounts are summed as decimals, so totals do not depend on partitioning. Ratios are doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.schemas import TOTAL_TYPE


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(amount if where is None else F.when(where, amount)))


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round half to even by scaling, rounding and unscaling in double precision, matching NumPy.

    ``bround`` rounds the decimal representation of a double instead, which differs on some ties.
    Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def round_to_whole_units(amount: Column) -> Column:
    """Round a decimal total to whole units, half to even, and cast to double."""
    return F.bround(amount, 0).cast("double")


def clamp_or_zero(ratio: Column, bound: float) -> Column:
    """Clamp a ratio to ``[-bound, bound]``, treating null as 0."""
    return F.greatest(
        F.lit(-bound), F.least(F.lit(bound), F.coalesce(ratio, F.lit(0.0)))
    )


def log_bucket(value: Column, buckets_per_log_unit: int) -> Column:
    """Return the logarithmic bucket index of a value.

    The index is monotonically non-decreasing, 0 has its own bucket, and the bucket count grows
    logarithmically with the largest amount, which suits heavy-tailed revenue.
    """
    value = value.cast("double")
    return (
        F.signum(value) * F.ceil(F.log1p(F.abs(value)) * buckets_per_log_unit)
    ).cast("int")


def signed_log(value: Column) -> Column:
    """Apply a signed log transform. The small offsets keep it defined at 0."""
    return F.log(F.abs(value) + 0.001) * F.signum(value + 0.0001)


def row_sum(values: Column, sql_type: str = "double") -> Column:
    """Sum the elements of an array as ``sql_type``, ignoring nulls."""
    zero = F.lit(0).cast(sql_type)
    return F.aggregate(
        values, zero, lambda acc, value: (acc + F.coalesce(value, zero)).cast(sql_type)
    )


def aggregate_bias_loss(predicted: Column, actual: Column) -> Column:
    """Return the absolute relative error of the predicted total, in which errors of opposite sign cancel.

    Falls back to the sum of absolute errors when the actual total is 0.
    """
    actual_total = F.sum(actual).cast("double")
    relative_error = F.abs(F.try_divide(F.sum(predicted) - actual_total, actual_total))
    return F.coalesce(
        relative_error, F.sum(F.abs(predicted - actual.cast("double"))), F.lit(0.0)
    )
