"""Null-aware arithmetic. No expression here yields NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    # Adding 0 normalizes -0.0 to 0.0; otherwise -0.0 would count as a separate category.
    return null_to_zero(F.try_add(F.try_divide(numerator, denominator), F.lit(0)))


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts exactly and cast to double, returning 0 if there are no values."""
    return null_to_zero(F.sum(amount).cast("double"))
