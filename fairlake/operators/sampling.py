"""Train/test splits, cross-validation folds and resampling.

Each sampling decision is a column expression that depends only on the row's own values. It is
therefore deterministic across row orderings, partitionings and task retries, and needs no shuffle.
``key`` always names a column of unique, non-null integers.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from fairlake.functions.numbers import random_uniform, random_sort_key
from fairlake.operators.strata import (
    OrderedStrata,
    Stratum,
    lookup_by_stratum,
    aggregate_by_stratum,
)
from fairlake.session import shuffle_partitions

SEED = 42
FOLDS = 5
TEST_FRACTION = 0.2

# Rows that need more copies than this are replicated across partitions to avoid task skew.
MAX_COPIES_IN_PLACE = 32


def _sample_size(row_count: int, fraction: float) -> int:
    """Return ``ceil(row_count * fraction)``, treating ``fraction`` as an exact decimal."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies from 0 to 1, unlike {fraction}")
    return math.ceil(row_count * Fraction(str(fraction)))


def allocate_proportionally(
    sample_size: int, sizes: Mapping[Stratum, int]
) -> dict[Stratum, int]:
    """Allocate ``sample_size`` across strata in proportion to ``sizes``.

    Uses the largest remainder method, breaking ties in favor of the earlier stratum.
    """
    total = sum(sizes.values())
    quota = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: -(sample_size * sizes[stratum] % total)
    )
    for stratum in by_remainder[: sample_size - sum(quota.values())]:
        quota[stratum] += 1
    return quota


def held_out(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return a mask for a stratified random holdout of ``fraction`` of the rows, rounded up."""
    order = OrderedStrata(df, strata, random_sort_key(key, seed, "split"))
    sample_size = _sample_size(sum(order.sizes.values()), fraction)
    return order.leading(allocate_proportionally(sample_size, order.sizes))[0]


def assign_stratified_folds(
    df: DataFrame, key: str, strata: Sequence[str], num_folds: int = FOLDS
) -> Column:
    """Return a zero-based fold index, splitting each stratum into contiguous ascending key ranges.

    Within a stratum, fold sizes differ by at most one, and the larger folds come first.
    """
    if num_folds < 2:
        raise ValueError("there must be at least two folds")
    order = OrderedStrata(df, strata, col(key))

    def get_fold_offsets(fold: int) -> dict[Stratum, int]:
        sizes = order.sizes.items()
        return {
            stratum: fold * (n // num_folds) + min(fold, n % num_folds)
            for stratum, n in sizes
        }

    before_fold_masks = order.leading(*map(get_fold_offsets, range(1, num_folds)))
    return sum((~is_before_fold).cast("long") for is_before_fold in before_fold_masks)


def nested_sample_masks(
    df: DataFrame, key: str, fractions: Sequence[float], seed: int = SEED
) -> list[Column]:
    """Return a random sample mask for each fraction, with sample sizes rounded up.

    The samples are nested: each one contains all the smaller ones.
    """
    order = OrderedStrata(df, [], random_sort_key(key, seed, "draw"))
    row_count = sum(order.sizes.values())
    return order.leading(
        *({(): _sample_size(row_count, fraction)} for fraction in fractions)
    )


def undersampling_mask(
    key: str, cohort: Column, keep_probability: float, seed: int = SEED
) -> Column:
    """Return a mask that samples ``cohort`` rows with ``keep_probability`` and keeps all others."""
    return ~cohort.eqNullSafe(True) | (
        random_uniform(key, seed, "undersample") < keep_probability
    )


def undersample(
    df: DataFrame, key: str, cohort: Column, keep_probability: float, seed: int = SEED
) -> DataFrame:
    """Sample each row in ``cohort`` with ``keep_probability`` and keep all other rows."""
    return df.filter(undersampling_mask(key, cohort, keep_probability, seed))


def _oversampling_count_expr(order: OrderedStrata, strata: Sequence[str]) -> Column:
    target_size = max(order.sizes.values(), default=0)
    base_copies = {
        stratum: target_size // size for stratum, size in order.sizes.items()
    }
    (has_extra_copy,) = order.leading(
        {stratum: target_size % size for stratum, size in order.sizes.items()}
    )
    return lookup_by_stratum(strata, base_copies).cast("long") + has_extra_copy.cast(
        "long"
    )


def oversampling_counts(
    df: DataFrame, key: str, strata: Sequence[str], seed: int = SEED
) -> Column:
    """Return the per-row copy count that makes every stratum exactly as large as the largest.

    Within a stratum, counts differ by at most one, and extra copies are assigned at random.
    """
    order = OrderedStrata(df, strata, random_sort_key(key, seed, "oversample"))
    return _oversampling_count_expr(order, strata)


def oversample(
    df: DataFrame, key: str, strata: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Replicate rows according to :func:`oversampling_counts`, adding a zero-based ``copy_no``."""
    order = OrderedStrata(df, strata, random_sort_key(key, seed, "oversample"))
    with_counts_df = df.withColumn("_copies", _oversampling_count_expr(order, strata))
    first_copy = lit(0).cast("long")
    last_copy = col("_copies") - 1
    sizes = order.sizes.values() or [1]
    max_copies = math.ceil(max(sizes) / min(sizes))
    if max_copies <= MAX_COPIES_IN_PLACE:
        return with_counts_df.withColumn(
            "copy_no", explode(sequence(first_copy, last_copy))
        ).drop("_copies")

    # Generate copies in chunks to keep both the array of offsets and each chunk's array small.
    chunk_size = max(MAX_COPIES_IN_PLACE, math.isqrt(max_copies))
    chunks_df = with_counts_df.withColumn(
        "_start", explode(sequence(first_copy, last_copy, lit(chunk_size)))
    )
    is_skewed = col("_copies") > MAX_COPIES_IN_PLACE
    repartitioned_df = chunks_df.filter(is_skewed).repartition(
        shuffle_partitions(df.sparkSession), key, "_start"
    )
    copy_numbers = sequence(
        "_start", least(col("_start") + (chunk_size - 1), last_copy)
    )
    oversampled_df = (
        chunks_df.filter(~is_skewed)
        .unionByName(repartitioned_df)
        .withColumn("copy_no", explode(copy_numbers))
    )
    return oversampled_df.drop("_copies", "_start")


def compute_stratum_weights(sizes: Mapping[Stratum, int]) -> dict[Stratum, float]:
    """Return the row weight for each non-empty stratum that gives all of them equal total weight.

    Summed over all rows, the weights equal the row count.
    """
    non_empty_sizes = {stratum: size for stratum, size in sizes.items() if size}
    total = sum(non_empty_sizes.values())
    return {
        stratum: total / (len(non_empty_sizes) * size)
        for stratum, size in non_empty_sizes.items()
    }


def balancing_weight(
    df: DataFrame, strata: Sequence[str], group_by: Sequence[str] = ()
) -> Column:
    """Return a sample weight column that balances ``strata`` within each ``group_by`` group."""
    columns = [*group_by, *strata]
    sizes_by_group: dict[Stratum, dict[Stratum, int]] = {}
    for stratum, (size,) in aggregate_by_stratum(df, columns, count("*")).items():
        sizes_by_group.setdefault(stratum[: len(group_by)], {})[stratum] = size
    weights = {}
    for sizes in sizes_by_group.values():
        weights |= compute_stratum_weights(sizes)
    return lookup_by_stratum(columns, weights).cast("double")
