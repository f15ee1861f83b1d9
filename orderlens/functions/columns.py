"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, from_json, lit, try_element_at, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a literal column name to a Column. Column inputs are returned unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None``."""
    return lit(None).cast("double") if value is None else lit(float(value))


def string_array(values: Iterable[str]) -> Column:
    """Return a literal array of strings."""
    return literal_array(list(values), "array<string>")


def literal_array(values: list, data_type: str) -> Column:
    """Return an array that Spark constant-folds. Unlike ``lit``, it is typed when empty and fast to build when long."""
    return from_json(lit(json.dumps(values)), data_type)


def count_leading(
    array: Column, predicate: Callable[[Column], Column], max_length: int
) -> Column:
    """Count the elements that satisfy ``predicate`` using binary search. All matching elements must come first."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            predicate(try_element_at(array, count + step)), count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(max_length.bit_length()))]
    return aggregate(literal_array(steps, "array<int>"), lit(0), advance)


def alias_columns(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key, for use in ``select`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS {quoted(name)}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def stack(rows: Sequence[Sequence[object]], names: str) -> Column:
    """Expand each input row into ``len(rows)`` rows. Values are columns or literals; ``names`` is comma-separated."""
    return F.stack(lit(len(rows)), *map(lit, chain(*rows))).alias(*names.split(", "))
