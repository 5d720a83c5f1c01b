"""Assign values to ranges defined by their lower bounds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when

from fairlake.functions.literals import constant


def range_start(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the ascending ``lower_bounds`` for the largest bound <= ``value``.

    Falls back to the first bound if none qualifies.
    """
    bounds_array = constant(list(lower_bounds), "array<long>")
    steps = constant(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step) <= value, index + step).otherwise(
            index
        )

    return get(bounds_array, aggregate(steps, lit(0), advance_index))
