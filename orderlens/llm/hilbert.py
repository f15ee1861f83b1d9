"""Compute the Hilbert curve index of a grid cell as a Spark SQL expression.

The curve is modeled as a finite state machine (Hamilton, "Compact Hilbert Indices", 2006). Each step reads one bit of
every coordinate. The state is the curve's entry corner and exit axis in the current cube.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, getbit, lit, sequence, struct

from orderlens.functions.columns import alias_columns, literal_array

MAX_DIMENSIONS = 6


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index for coordinates in ``[0, 2**bits)``. Consecutive indices map to adjacent cells."""
    if not (0 < len(coords) <= MAX_DIMENSIONS and 0 < bits * len(coords) < 64):
        raise ValueError(
            f"The curve takes 1 to {MAX_DIMENSIONS} dimensions, with 1 to 63 bits in all."
        )
    n_corners = 2 ** len(coords)
    digits, next_states = (
        literal_array(table, "array<int>") for table in _build_state_tables(len(coords))
    )

    def get_corner(acc: Column, level: Column) -> Column:
        return sum(
            getbit(acc.cells[axis], level).cast("int") * 2**axis
            for axis in range(len(coords))
        )

    def descend(acc: Column, level: Column) -> Column:
        table_index = acc.state * n_corners + get_corner(acc, level)
        index = acc["index"] * n_corners + get(digits, table_index)
        return struct(
            *alias_columns(
                {
                    "cells": acc.cells,
                    "index": index,
                    "state": get(next_states, table_index),
                }
            )
        )

    # Store the coordinates in the accumulator, since expressions in the merge function are re-evaluated at every step.
    initial_acc = struct(
        *alias_columns({"cells": array(*coords), "index": "0L", "state": "0"})
    )
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_acc, descend)["index"]


def _build_state_tables(n_axes: int) -> tuple[list[int], list[int]]:
    """Build lookup tables that map (state, sub-cube) to the sub-cube's order along the curve and the next state."""
    n_corners = 2**n_axes
    digits = [0] * (n_corners**2 * n_axes)
    next_states = [0] * (n_corners**2 * n_axes)

    def rotated_gray_code(value: int, shift: int) -> int:
        shifted = (value ^ value >> 1) << shift
        return (shifted | shifted >> n_axes) % n_corners

    for state in range(n_corners * n_axes):
        entry, axis = divmod(state, n_axes)
        for digit in range(n_corners):
            subcube_entry = rotated_gray_code(max(digit - 1, 0) // 2 * 2, axis + 1)
            odd_digit = (digit - 1) | 1
            subcube_axis = (
                (odd_digit ^ (odd_digit + 1)).bit_length() - 1 if digit else 0
            )
            table_index = state * n_corners + (
                rotated_gray_code(digit, axis + 1) ^ entry
            )
            digits[table_index] = digit
            next_states[table_index] = (entry ^ subcube_entry) * n_axes + (
                axis + subcube_axis + 1
            ) % n_axes
    return digits, next_states
