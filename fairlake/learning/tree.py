"""Small, interpretable, class-weighted decision trees with exact splits, one per group of rows.

Unlike a forest's trees, these evaluate every value of every feature and compare impurities as exact
fractions. Each level runs one aggregation over the distinct rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from fairlake.operators.bounded import collect_up_to, create_local_dataframe
from fairlake.operators.joins import join_groups, with_group_totals
from fairlake.operators.running import OrderedGroups
from fairlake.operators.strata import lookup_by_stratum, aggregate_by_stratum
from fairlake.schema import LONG, STRING, build_schema
from fairlake.session import checkpoint

ROOT = 1
MAX_DEPTH = 8

# If a level has more candidate splits than this, they are prefiltered on the executors to those
# whose floating-point impurity is within the tolerance of their node's best.
CANDIDATE_LIMIT = 20_000
TOLERANCE = 1e-13


class _Counts(NamedTuple):
    """Row counts for the negative (``low``) and positive (``high``) classes."""

    low: int
    high: int

    def without(self, other: "_Counts") -> "_Counts":
        return _Counts(self.low - other.low, self.high - other.high)


class _Split(NamedTuple):
    """A split that sends values up to and including ``threshold`` left. Field order breaks ties."""

    feature: int
    threshold: int
    left: _Counts


@dataclass
class _Tree:
    """A binary tree keyed by node ID, where node k has children 2k and 2k + 1."""

    counts: dict[int, _Counts]
    splits: dict[int, _Split]

    def impurity(self, counts: _Counts) -> Fraction:
        """Return ab / (a + b), where a and b are the node's fractions of the two class totals."""
        root = self.counts[ROOT]
        return Fraction(
            counts.low * counts.high,
            counts.low * root.high + counts.high * root.low or 1,
        )

    def consider(self, node: int, split: _Split) -> None:
        """Accept ``split`` if it reduces the node's impurity and beats the current best split."""
        parent_counts = self.counts[node]

        def sort_key(candidate: _Split) -> tuple:
            child_counts = candidate.left, parent_counts.without(candidate.left)
            return sum(map(self.impurity, child_counts)), candidate

        best_key = (
            sort_key(self.splits[node])
            if node in self.splits
            else (self.impurity(parent_counts),)
        )
        if sort_key(split) < best_key:
            self.splits[node] = split
            self.counts[2 * node], self.counts[2 * node + 1] = (
                split.left,
                parent_counts.without(split.left),
            )

    def leaf(self, features: Sequence[str], node: int = ROOT) -> Column:
        """Build an expression that maps each row to its leaf node ID."""
        if node not in self.splits:
            return lit(node).cast("long")
        feature, threshold, _ = self.splits[node]
        left_branch = when(
            col(features[feature]) <= threshold, self.leaf(features, 2 * node)
        )
        return left_branch.otherwise(self.leaf(features, 2 * node + 1))


def grow_trees(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label_col: str,
    depth: int = 4,
    candidate_limit: int = CANDIDATE_LIMIT,
) -> DataFrame:
    """Fit one tree per value of the low-cardinality ``group_col`` and return one row per node.

    ``features`` must be non-null integer columns. Ties are broken by feature order, then by the
    lower threshold. Leaves have a null ``feature_name`` and ``threshold``.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"a readable tree is at most {MAX_DEPTH} splits deep")
    is_positive = col(label_col) == 1
    distinct_df = df.groupBy(group_col, *features)
    distinct_df = distinct_df.agg(
        count_if(~is_positive).alias("low"), count_if(is_positive).alias("high")
    )
    distinct_df = checkpoint(distinct_df)
    agg_exprs = F.sum("low").alias("low"), F.sum("high").alias("high")
    root_counts = aggregate_by_stratum(distinct_df, [group_col], *agg_exprs)
    trees = {
        group: _Tree({ROOT: _Counts(*counts)}, {})
        for (group,), counts in root_counts.items()
    }

    exploded_features = posexplode(array(*features)).alias("feature", "value")
    for level in range(depth if trees else 0):
        leaf_id = lookup_by_stratum(
            [group_col],
            {(group,): tree.leaf(features) for group, tree in trees.items()},
        )
        histogram_df = (
            distinct_df.withColumn("node", leaf_id)
            .filter(col("node") >= 2**level)
            .select(group_col, "node", "low", "high", exploded_features)
            .groupBy(group_col, "node", "feature", "value")
            .agg(*agg_exprs)
        )
        histogram_rows = collect_up_to(histogram_df, candidate_limit)
        candidates = (
            _shortlist_splits(histogram_df, group_col, trees)
            if histogram_rows is None
            else _enumerate_splits(histogram_rows)
        )
        for group, node, split in candidates:
            trees[group].consider(node, split)

    def describe_node(tree: _Tree, node: int) -> tuple:
        split = tree.splits.get(node)
        counts = tree.counts[node]
        rule = (features[split.feature], split.threshold) if split else (None, None)
        return node, *rule, counts.low + counts.high, counts.high

    node_rows = [
        (group, *describe_node(tree, k))
        for group, tree in trees.items()
        for k in tree.counts
    ]
    schema = build_schema(
        **{group_col: df.schema[group_col].dataType},
        node=LONG,
        feature_name=STRING,
        threshold=LONG,
        row_count=LONG,
        high_rows=LONG,
    )
    return create_local_dataframe(df.sparkSession, node_rows, schema)


def _enumerate_splits(histogram_rows: Sequence) -> Iterator[tuple]:
    left_counts = defaultdict(lambda: _Counts(0, 0))
    for group, node, feature, value, low, high in sorted(
        histogram_rows, key=lambda row: row.value
    ):
        previous = left_counts[group, node, feature]
        left_counts[group, node, feature] = _Counts(
            previous.low + low, previous.high + high
        )
        yield group, node, _Split(feature, value, left_counts[group, node, feature])


def _shortlist_splits(
    histogram_df: DataFrame, group_col: str, trees: dict
) -> Iterator[tuple]:
    """Yield impurity-reducing splits within floating-point tolerance of their node's best."""
    node_counts = [
        (group, node, *counts, *tree.counts[ROOT])
        for group, tree in trees.items()
        for node, counts in tree.counts.items()
    ]
    long_fields = dict.fromkeys(
        ["node", "node_low", "node_high", "root_low", "root_high"], LONG
    )
    schema = build_schema(
        **{group_col: histogram_df.schema[group_col].dataType}, **long_fields
    )
    # Safe to broadcast: one row per node, bounded by the limits on depth and strata.
    nodes_df = broadcast(
        create_local_dataframe(histogram_df.sparkSession, node_counts, schema)
    )

    def impurity(low: Column, high: Column) -> Column:
        a = try_divide(low, "root_low")
        b = try_divide(high, "root_high")
        return try_divide(a * b, a + b)

    low, high = col("left_low"), col("left_high")
    node_low = col("node_low")
    node_high = col("node_high")
    changes_class_ratio = (
        low.cast("decimal(19,0)") * node_high != high.cast("decimal(19,0)") * node_low
    )
    splits_df = (
        OrderedGroups.of(histogram_df, [group_col, "node", "feature"], ["value"])
        .with_running_sum("left_low", col("low"))
        .with_running_sum("left_high", col("high"))
        .rows()
        .transform(join_groups, nodes_df, [group_col, "node"])
        .filter(changes_class_ratio)
        .withColumn(
            "cost", impurity(low, high) + impurity(node_low - low, node_high - high)
        )
        .transform(
            with_group_totals, [group_col, "node"], few_groups=True, best=F.min("cost")
        )
        .filter(col("cost") <= col("best") * (1 + TOLERANCE))
    )
    for row in splits_df.toLocalIterator():
        left_counts = _Counts(row.left_low, row.left_high)
        yield row[group_col], row.node, _Split(row.feature, row.value, left_counts)
