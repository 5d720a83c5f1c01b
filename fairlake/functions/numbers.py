"""Indicators, conditional aggregates and deterministic random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def indicator(column: Column, positive_value: object) -> Column:
    """Return 1 where ``column`` equals ``positive_value`` and 0 otherwise, including for nulls."""
    return column.eqNullSafe(positive_value).cast("long")


def sum_where(condition: Column, value: Column | int) -> Column:
    """Sum ``value`` over a group's rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def fraction_where(condition: Column, among: Column | None = None) -> Column:
    """Return the fraction of a group's rows matching ``condition``.

    If ``among`` is given, only rows matching it are counted. Returns null if the denominator is 0.
    """
    if among is None:
        return try_divide(count_if(condition), count("*"))
    return try_divide(count_if(condition & among), count_if(among))


def random_sort_key(key_col: str, seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit sort key determined only by the row key, seed and salt.

    Values are stable across task retries and independent across salts. The hash is one-to-one on
    64-bit integers, so unique integer keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key_col)


def random_uniform(key_col: str, seed: int, salt: str) -> Column:
    """Map :func:`random_sort_key` to a uniform value in [0, 1)."""
    return shiftrightunsigned(random_sort_key(key_col, seed, salt), 11) / float(2**53)
