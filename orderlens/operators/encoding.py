"""One-hot encoding with a fitted vocabulary, so that training data and later batches share the same schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_position,
    array_repeat,
    concat,
    get,
    lit,
    nullif,
    when,
    zeroifnull,
)

from orderlens.functions.columns import column, literal_array, quoted, string_array
from orderlens.functions.numbers import flag

MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of categorical columns, sorted by code point. Each value defines one indicator."""

    values: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_indicators: int = MAX_INDICATORS
    ) -> "Vocabulary":
        """Collect all distinct non-null values. Raise instead of truncating if they exceed ``max_indicators``."""
        if not columns:
            return cls({})
        unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
            "value IS NOT NULL"
        )
        categories = (
            unpivoted.distinct().orderBy("value").limit(max_indicators + 1).collect()
        )
        if len(categories) > max_indicators:
            raise ValueError(
                f"{list(columns)} hold over {max_indicators} distinct values; is one an identifier?"
            )
        return cls(
            {
                name: [
                    value for column_name, value in categories if column_name == name
                ]
                for name in columns
            }
        )

    @property
    def names(self) -> list[str]:
        """All indicators in layout order, named like ``product_Kettle``."""
        return [
            f"{name}_{value}"
            for name, values in self.values.items()
            for value in values
        ]

    def set_names(self) -> Column:
        """Return the names of each row's active indicators (those equal to 1)."""
        names = string_array(self.names)
        return array_compact(
            array(*(get(names, position) for position in self._positions))
        )

    def set_positions(self) -> Column:
        """Return the 0-based layout positions of each row's active indicators."""
        return array_compact(array(*self._positions)).cast("array<bigint>")

    def count_unseen(self) -> Column:
        """Count each row's non-null values that were not seen during fitting."""
        return sum(
            flag(column(name).isNotNull() & (self._places[name] == 0))
            for name in self.values
        )

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Sum the weights of each row's active indicators, given one weight per indicator."""
        weight_array = literal_array(list(weights), "array<double>")
        return sum(
            (zeroifnull(get(weight_array, position)) for position in self._positions),
            lit(0.0),
        )

    def indicator_arrays(self) -> list[Column]:
        """Return a one-hot array of doubles per column. The expressions stay small for any vocabulary size."""
        return [
            _one_hot(self._places[name], len(values))
            for name, values in self.values.items()
        ]

    def places(self) -> list[Column]:
        """Return each column's 1-based category index, or 0 for a null or unseen value."""
        return list(self._places.values())

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with one 0/1 column per indicator, appended in layout order.

        Spark column names are case-insensitive, so names that collide when case is ignored get a suffix:
        ``product_Kettle`` is followed by ``product_kettle__2``.
        """
        passthrough = [name for name in df.columns if name not in self.values]
        indexed = df.withColumns(self._places)
        indicators = [
            f"CAST({quoted(name)} = {index} AS INT)"
            for name, values in self.values.items()
            for index in range(1, len(values) + 1)
        ]
        return indexed.selectExpr(*map(quoted, passthrough), *indicators).toDF(
            *_make_names_unique([*passthrough, *self.names])
        )

    @cached_property
    def _places(self) -> dict[str, Column]:
        """The 1-based category index for each column, or 0 for a null or unseen value."""
        return {
            name: zeroifnull(array_position(string_array(values), column(name))).cast(
                "int"
            )
            for name, values in self.values.items()
        }

    @cached_property
    def _positions(self) -> list[Column]:
        """The layout position of each column's active indicator, or null if there is none."""
        positions, offset = [], 0
        for name, values in self.values.items():
            positions.append(nullif(self._places[name], lit(0)) + (offset - 1))
            offset += len(values)
        return positions


class FeatureEncoding(NamedTuple):
    """Compact vector format: numeric features, then one index per categorical column (cardinalities in ``sizes``)."""

    n_numbers: int
    sizes: tuple[int, ...] = ()

    @property
    def width(self) -> int:
        return self.n_numbers + sum(self.sizes)

    def vector(self, name: str) -> Column:
        """Expand the named column of compact vectors into dense, one-hot encoded vectors."""
        compact = column(name)
        indicators = (
            _one_hot(compact[i].cast("int"), size)
            for i, size in enumerate(self.sizes, self.n_numbers)
        )
        return concat(F.slice(compact, 1, self.n_numbers), *indicators)

    def matrix(self, compact: np.ndarray) -> np.ndarray:
        """Expand a matrix of compact vectors into a dense matrix. Any extra columns stay at the end."""
        dense = np.zeros(
            (len(compact), compact.shape[1] + sum(self.sizes) - len(self.sizes))
        )
        offset = self.n_numbers
        dense[:, :offset], dense[:, self.width :] = (
            compact[:, :offset],
            compact[:, offset + len(self.sizes) :],
        )
        for i, size in enumerate(self.sizes, self.n_numbers):
            rows = np.flatnonzero(compact[:, i])
            dense[rows, offset - 1 + compact[rows, i].astype(int)] = 1.0
            offset += size
        return dense


def _one_hot(index: Column, size: int) -> Column:
    zero = lit(0.0)
    encoded = array_insert(array_repeat(zero, size - 1), index, lit(1.0))
    return when(index > 0, encoded).otherwise(array_repeat(zero, size))


def _make_names_unique(names: Sequence[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in used_names:
            suffix += 1
            candidate = f"{name}__{suffix}"
        used_names[candidate.casefold()] = candidate
    return list(used_names.values())
