"""Join and union helpers, including salted joins for skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fairlake.session import shuffle_partitions

# Sampling fraction for hot key detection, and the minimum sampled row count for a hot key.
SAMPLE_SHARE = 0.01
MIN_SAMPLED_ROWS = 20
# Any key ranked beyond this limit has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000


def union_named_frames(
    name_col: str, dfs_by_name: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames, tagging each row with its source name in a leading ``name_col``.

    Columns missing from a DataFrame are filled with nulls.
    """
    tagged_dfs = (
        df.select(lit(name).alias(name_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def join_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Full outer join features and labels on ``key``, keeping unmatched rows from both sides."""
    return features.join(labels, key, "full")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values estimated to fill over half an average shuffle partition each.

    The result only affects how a join is partitioned, never its output.
    """
    sample_df = df.select(key).dropna().sample(SAMPLE_SHARE, seed=0)
    counts_df = sample_df.rollup(key).agg(F.count("*").alias("_rows"))
    counts_df = counts_df.filter(col("_rows") >= MIN_SAMPLED_ROWS)
    top_counts = dict(
        counts_df.orderBy(desc("_rows")).limit(MAX_HOT_KEYS + 1).collect()
    )
    threshold = top_counts.pop(None, 0) / (2 * shuffle_partitions(df.sparkSession))
    return [value for value, count in top_counts.items() if count > threshold]


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: str,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting only ``hot_keys``.

    A hot key's fact rows are distributed across partitions by a hash of ``spread_by``, and its
    lookup row is replicated for each salt. All other rows are shuffled once, as in a regular join.
    If there are hot keys, ``partitions`` is passed to :func:`variable_salted_join`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if not hot_keys:
        return fact_df.join(lookup_df, key, how)
    hot_key_buckets = shuffle_partitions(fact_df.sparkSession) * 4
    salt_buckets = when(col(key).isin(*hot_keys), hot_key_buckets).otherwise(1)
    return variable_salted_join(
        fact_df, lookup_df, key, salt_buckets, spread_by, how, partitions
    )


def variable_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_buckets: Column,
    spread_by: str,
    how: str,
    partitions: int | None = None,
) -> DataFrame:
    """Perform a salted inner or left join, where ``salt_buckets`` is a function of the join key.

    Setting ``partitions`` fixes the partition count and stops Spark coalescing small partitions.
    """
    salted_df = fact_df.withColumn(
        "_salt", pmod(xxhash64(spread_by), salt_buckets).cast("int")
    )
    if partitions:
        salted_df = salted_df.repartition(partitions, key, "_salt")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to a DataFrame with one row per group, using null-safe key equality."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(groups.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], few_groups: bool = False, **totals: Column
) -> DataFrame:
    """Join group aggregates onto each row. A window would put the whole group in one task.

    Set ``few_groups`` to broadcast the aggregates; the group count must not grow with the data.
    """
    totals_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return join_groups(df, broadcast(totals_df) if few_groups else totals_df, keys)
