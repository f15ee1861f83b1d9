"""Numeric expressions with consistent missing-value handling and no division-by-zero errors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, rint, try_divide, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from orderlens.functions.columns import ColumnOrName, column, quoted

# Relative tolerance for treating values as constant, since means of a constant differ by floating-point error.
SUMMATION_TOLERANCE = 1e-12


def number(name: str) -> Column:
    """Cast the named column to double, replacing NaN with null."""
    return expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def number_or_zero(name: str) -> Column:
    """Cast the named column to double, replacing null and NaN with 0."""
    return expr(_number_or_zero_sql(name))


def present_value(field: StructField) -> Column:
    """Normalize missing values to null in a column of any type. NaN counts as missing; an empty string does not."""
    return (
        number(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else column(field.name)
    )


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def round_half_even(value: ColumnOrName, digits: int | None) -> Column:
    """Round half to even as NumPy does: scale, round to an integer and scale back. ``None`` disables rounding."""
    return (
        column(value)
        if digits is None
        else rint(column(value) * 10.0**digits) / 10.0**digits
    )


def round_mean(value: ColumnOrName, digits: int | None) -> Column:
    """Round like ``round_half_even``, for a value whose floating-point error depends on summation order.

    The error is rounded away first, so exact ties round to even regardless of partitioning.
    """
    return (
        column(value)
        if digits is None
        else rint(round_half_even(column(value) * 10.0**digits, 6)) / 10.0**digits
    )


def ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, digits: int | None = None
) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return round_half_even(try_divide(dividend, divisor), digits)


def proportion(
    count: ColumnOrName, total: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``count / total``, scaling before dividing so that exact ties round correctly."""
    if digits is None:
        return try_divide(count, total)
    return rint(try_divide(column(count) * 10.0**digits, total)) / 10.0**digits


def percent(
    count: ColumnOrName, total: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is zero."""
    return proportion(column(count) * 100.0, total, digits)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip values to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


# The next two functions generate SQL, because building hundreds of terms with the Column API takes seconds.


def weighted_sum(names: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the named columns, treating missing values as 0."""
    terms = [
        f"{_number_or_zero_sql(name)} * {float(weight)}D"
        for name, weight in zip(names, weights, strict=True)
    ]
    return expr(" + ".join(["0D", *terms]))


def squared_distances(name: str, centers: Sequence[Sequence[float]]) -> Column:
    """Return an array of squared Euclidean distances from the named array column to each of the ``centers``."""

    def squared_distance_sql(center: Sequence[float]) -> str:
        deltas = (
            f"({quoted(name)}[{axis}] - {float(coordinate)}D)"
            for axis, coordinate in enumerate(center)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return array(*(expr(squared_distance_sql(center)) for center in centers))


def _number_or_zero_sql(name: str) -> str:
    return f"nanvl(coalesce(CAST({quoted(name)} AS DOUBLE), 0D), 0D)"
