"""Stratum sizes and exact rank cutoffs, computed without sorting or shuffling the input rows.

A stratum is one combination of values in a few low-cardinality columns, such as the label. Strata
are few and one may hold most of the table, so ranking rows with a window function would run in
only a handful of tasks. Instead, the key at a target rank is found by histogram refinement: each
pass counts rows in about a thousand key ranges and narrows the search to the range containing the
rank. The result is a comparison against a literal, which is cheap to evaluate downstream.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, when

from fairlake.operators.bounded import collect_up_to
from fairlake.session import checkpoint

MAX_STRATA = 256
RANGE_BITS = 10

Stratum = tuple


class TooManyStrataError(ValueError):
    """Raised when the stratification columns produce more than ``MAX_STRATA`` strata."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"{', '.join(columns)} form more than {MAX_STRATA} strata")


def in_stratum(columns: Sequence[str], stratum: Stratum) -> Column:
    """Return a null-safe predicate matching the rows in ``stratum``."""
    conditions = (
        col(name).eqNullSafe(value)
        for name, value in zip(columns, stratum, strict=True)
    )
    return reduce(and_, conditions, lit(True))


def lookup_by_stratum(
    columns: Sequence[str], values: Mapping[Stratum, object]
) -> Column:
    """Look up each row's stratum in ``values``, returning null if it is missing."""
    cases = (
        when(in_stratum(columns, stratum), value) for stratum, value in values.items()
    )
    return coalesce(*cases, lit(None))


def aggregate_by_stratum(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> dict[Stratum, tuple]:
    """Compute ``agg_exprs`` for each stratum in ``df`` and collect the results to the driver."""
    rows = collect_up_to(df.groupBy(*columns).agg(*agg_exprs), MAX_STRATA)
    if rows is None:
        raise TooManyStrataError(columns)
    return {row[: len(columns)]: row[len(columns) :] for row in rows}


def sort_strata(strata: Iterable[Stratum]) -> list[Stratum]:
    """Sort strata in ascending order, nulls first."""
    return sorted(
        strata, key=lambda stratum: [(value is not None, value) for value in stratum]
    )


class _KeyRange(NamedTuple):
    """A histogram bucket: the minimum key, maximum key and row count of a contiguous key range."""

    low: int
    high: int
    rows: int


def _locate_rank(ranges: Iterable[_KeyRange], rank: int) -> tuple[_KeyRange, int]:
    """Return the range containing ``rank`` and the relative rank within that range.

    The range collapses to a single key once the exact key is known.
    """
    for bucket in sorted(ranges):
        if rank in (1, bucket.rows):
            key = bucket.low if rank == 1 else bucket.high
            return _KeyRange(key, key, 1), 1
        if rank < bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise ValueError(
        "a quota exceeds its stratum, or the rows changed between two passes"
    )


class OrderedStrata:
    """The strata of ``df``, each ordered by a ``key`` of unique, non-null integers."""

    def __init__(self, df: DataFrame, columns: Sequence[str], key: Column):
        self._columns = list(columns)
        self._key = key.cast("long")
        self._keys = df.select(*columns, self._key.alias("_key"))
        self._ranges = self._count_ranges(self._keys, key_bits=64, spans=MAX_STRATA)
        self.sizes: dict[Stratum, int] = {
            stratum: sum(bucket.rows for bucket in self._ranges[stratum])
            for stratum in sort_strata(self._ranges)
        }

    def leading(self, *quotas: Mapping[Stratum, int]) -> list[Column]:
        """Return one predicate per quota, matching each stratum's first ``quota[stratum]`` rows.

        All quotas share the same passes over the keys.
        """
        quotas = [
            {stratum: rank for stratum, rank in quota.items() if rank}
            for quota in quotas
        ]
        keys = self._keys_at({target for quota in quotas for target in quota.items()})
        cutoffs = (
            {target[0]: keys[target] for target in quota.items()} for quota in quotas
        )
        return [
            (self._key <= lookup_by_stratum(self._columns, cutoff)).eqNullSafe(True)
            for cutoff in cutoffs
        ]

    def _keys_at(
        self, targets: set[tuple[Stratum, int]]
    ) -> dict[tuple[Stratum, int], int]:
        """Find the key for each ``(stratum, rank)`` pair. Ranks are 1-based."""
        positions = {
            target: _locate_rank(self._ranges[target[0]], target[1])
            for target in targets
        }
        keys = self._keys
        rows_scanned = sum(self.sizes.values())
        while pending := {
            target: pos for target, pos in positions.items() if pos[0].low < pos[0].high
        }:
            spans = {(stratum, span) for (stratum, _), (span, _) in pending.items()}
            candidates = keys.filter(
                reduce(or_, (self._within(*span) for span in spans))
            )
            candidate_count = sum(span.rows for _, span in spans)
            expect_more_passes = candidate_count > len(spans) << RANGE_BITS
            if expect_more_passes and 10 * candidate_count < rows_scanned:
                keys = candidates = checkpoint(candidates)
                rows_scanned = candidate_count
            key_bits = max((span.high - span.low).bit_length() for _, span in spans)
            ranges = self._count_ranges(candidates, key_bits, len(spans))
            for target, (span, rank) in pending.items():
                subranges = (
                    bucket
                    for bucket in ranges[target[0]]
                    if span.low <= bucket.low <= span.high
                )
                positions[target] = _locate_rank(subranges, rank)
        return {target: span.low for target, (span, _) in positions.items()}

    def _within(self, stratum: Stratum, span: _KeyRange) -> Column:
        return col("_key").between(span.low, span.high) & in_stratum(
            self._columns, stratum
        )

    def _count_ranges(
        self, keys: DataFrame, key_bits: int, spans: int
    ) -> dict[Stratum, list[_KeyRange]]:
        """Build per-stratum histograms over ``spans`` key ranges, each up to ``key_bits`` wide."""
        bucket_id = shiftright("_key", max(0, key_bits - RANGE_BITS))
        counts = keys.groupBy(*self._columns, bucket_id).agg(
            F.min("_key"), F.max("_key"), count("*")
        )
        rows = collect_up_to(counts, spans * (2**RANGE_BITS + 1))
        ranges = defaultdict(list)
        for row in rows or []:
            ranges[row[: len(self._columns)]].append(_KeyRange(*row[-3:]))
        if rows is None or len(ranges) > MAX_STRATA:
            raise TooManyStrataError(self._columns)
        return ranges
