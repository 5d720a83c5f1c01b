"""Batch training of random forests in a few shared passes over the data.

A study fits several forests and a search a hundred, all on subsets of one table. Fitted separately,
each would take one pass per level. Instead, the table is deduplicated once, keeping each row's
count in every training set, and one job per level then covers every tree of every forest. Only the
selected splits are collected to the driver.

A forest depends on the rows and the seed, not on row order, file layout or cluster size.
Rows outside its training set do not affect it.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    posexplode,
    zeroifnull,
)

from fairlake.learning.forest import DECISION_THRESHOLD, Forest
from fairlake.learning.kernels import (
    LEAF,
    TreeRouter,
    rank_candidate_splits,
    bin_features,
)
from fairlake.learning.levels import (
    BinnedBlocks,
    TreeLevel,
    SamplingConfig,
    PartialForest,
)
from fairlake.learning.settings import BASELINE_SETTINGS, ForestSettings, ColumnRoles
from fairlake.operators.bounded import collect_up_to
from fairlake.operators.features import is_complete
from fairlake.operators.sampling import SEED, compute_stratum_weights
from fairlake.operators.strata import (
    Stratum,
    sort_strata,
    lookup_by_stratum,
    aggregate_by_stratum,
)
from fairlake.session import checkpoint, run_concurrently

# Each distinct feature value gets a bin, and the bin edges are sent to every task. Exceeding this
# total across all features raises an error.
MAX_VALUES = 2**20
# Maximum total leaves in forests trained together, which bounds the data sent to and collected from
# tasks. Larger requests are trained in batches.
MAX_LEAVES = 2**23
# Number of splits in the row sort key, which packs one bit per split into a long.
ORDER_CUTS = 62

FitRequest = tuple[Hashable, ForestSettings]


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """The row selection, sample weighting and excluded features used to train a forest.

    ``copies`` is a row filter or a per-row count; by default each row counts once. Every
    combination of values in ``balance`` gets the same total weight; it defaults to the label, and
    an empty sequence disables weighting. Features in ``withheld`` are never used for splits.
    """

    copies: Column | None = None
    balance: Sequence[str] | None = None
    withheld: Sequence[str] = ()


class _StrataStats(NamedTuple):
    """The observed strata (label column first) and their row counts per training set."""

    columns: list[str]
    values: list[Stratum]
    sizes: np.ndarray
    distinct_rows: int

    def weights(self, training_set: int, balance: Sequence[str] | None) -> np.ndarray:
        """Return the weight that one row of each stratum contributes to each class."""
        col_indices = (
            [0]
            if balance is None
            else [self.columns.index(column) for column in balance]
        )
        group_keys = [tuple(stratum[i] for i in col_indices) for stratum in self.values]
        sizes = defaultdict(int)
        for key, size in zip(group_keys, self.sizes[training_set].tolist()):
            sizes[key] += size
        weights = compute_stratum_weights(sizes)
        has_label = np.array(
            [[stratum[0] == label for stratum in self.values] for label in (0, 1)]
        )
        return has_label * np.array([weights.get(key, 0.0) for key in group_keys])


class _FeatureStats(NamedTuple):
    """Each feature's bin edges, plus its mean and standard deviation per training set.

    ``labels`` holds each feature's distinct row counts by label and bin.
    """

    edges: list[np.ndarray]
    means: np.ndarray
    deviations: np.ndarray
    labels: list[np.ndarray]

    def order(self, names: Sequence[str]) -> Column:
        """Build a sort key that clusters rows which most trees route to the same nodes."""
        escaped_names = [name.replace("`", "``") for name in names]
        bit_exprs = (
            f"if(double(`{escaped_names[feature]}`) > double('{self.edges[feature][cut]}'), {2**bit}L, 0L)"
            for bit, (feature, cut) in enumerate(
                reversed(rank_candidate_splits(self.labels, ORDER_CUTS))
            )
        )
        return F.expr(" | ".join(bit_exprs) or "0L")


class ForestTrainer:
    """Prepares complete, labelled rows once, then fits forests on the named ``training_sets``."""

    def __init__(
        self,
        rows: DataFrame,
        roles: ColumnRoles,
        training_sets: Mapping[Hashable, TrainingSet],
        seed: int = SEED,
    ):
        self._sets, self._seed = dict(training_sets), seed
        self._numbers = {name: i for i, name in enumerate(training_sets)}
        self._signature = rows.select(*roles.features).schema
        balance_cols = (
            column for spec in training_sets.values() for column in spec.balance or ()
        )
        stratum_cols = list(dict.fromkeys([roles.label, *balance_cols]))
        dedup_cols = list(dict.fromkeys([*roles.features, *stratum_cols]))

        if roles.precision_bits is not None:
            rows = rows.withColumns(
                {f: _round_up(f, roles.precision_bits) for f in roles.features}
            )
        distinct_df = _count_distinct_rows(
            rows, dedup_cols, list(training_sets.values())
        )
        count_cols = distinct_df.columns[len(dedup_cols) :]
        self._strata, self._features = run_concurrently(
            rows.sparkSession,
            lambda: _compute_strata_stats(distinct_df, roles, stratum_cols, count_cols),
            lambda: _compute_feature_stats(distinct_df, roles, count_cols),
        )
        stratum_indices = {stratum: i for i, stratum in enumerate(self._strata.values)}
        self._blocks = BinnedBlocks(
            distinct_df,
            dedup_cols,
            edges=dict(zip(roles.features, self._features.edges)),
            stratum=lookup_by_stratum(stratum_cols, stratum_indices),
            order=self._features.order(roles.features),
            copies=count_cols,
            rows=self._strata.distinct_rows,
        )

    def rows_in(self, name: Hashable) -> int:
        """Return the row count of a training set, including duplicates."""
        return int(self._strata.sizes[self._numbers[name]].sum())

    def fit(self, requests: Sequence[FitRequest]) -> list[Forest]:
        """Fit one forest per (training set name, settings) pair."""
        if sum(settings.leaves for _, settings in requests) <= MAX_LEAVES:
            return self._grow(requests)
        if len(requests) == 1:
            raise ValueError(f"a forest may have at most {MAX_LEAVES} leaves")
        midpoint = len(requests) // 2
        return self.fit(requests[:midpoint]) + self.fit(requests[midpoint:])

    def held_out_counts(
        self, fitted: Sequence[tuple[Hashable, Forest]], whole: Hashable
    ) -> np.ndarray:
        """Return held-out confusion matrices, indexed by forest, label and prediction.

        ``fitted`` holds (training set name, forest) pairs. Each set is a subset of ``whole``, and
        its forest scores the rest. Rows are already deduplicated and binned, so none are shuffled.
        """
        models = [
            (
                self._numbers[name],
                forest.thresholds,
                forest.cuts,
                forest.leaf_probabilities(),
            )
            for name, forest in fitted
        ]
        labels = np.array([stratum[0] for stratum in self._strata.values], int)
        count_outcomes = partial(_count_held_out, models, self._numbers[whole], labels)
        return self._blocks.totals(count_outcomes).reshape(len(fitted), 2, 2)

    def _grow(self, requests: Sequence[FitRequest]) -> list[Forest]:
        partial_forests, leaves = map(
            list, zip(*(self._plant(*request) for request in requests))
        )
        bin_counts = list(map(len, self._features.edges))
        num_strata = len(self._strata.values)
        for depth in range(max(settings.max_depth for _, settings in requests)):
            active = {
                i: forest
                for i, forest in enumerate(partial_forests)
                if depth < forest.settings.max_depth
            }
            splits = self._blocks.best_splits(
                TreeLevel(depth, self._seed, bin_counts, num_strata, active)
            )
            for index, partial_forest in active.items():
                forest_splits = splits[1:, splits[0] == index]
                partial_forests[index], leaves[index] = _add_level(
                    partial_forest, leaves[index], forest_splits
                )
        names = (name for name, _ in requests)
        return list(map(self._finish, names, partial_forests, leaves))

    def _plant(
        self, name: Hashable, settings: ForestSettings
    ) -> tuple[PartialForest, np.ndarray]:
        """Initialise a forest of root-only trees and return it with the roots' class weights."""
        if not self.rows_in(name):
            raise ValueError(f"the training set {name!r} has no rows")
        set_index = self._numbers[name]
        spec = self._sets[name]
        num_trees = settings.n_estimators
        excluded = set(map(self._signature.names.index, spec.withheld))
        features = tuple(sorted(set(range(len(self._signature))) - excluded))
        sampling_config = SamplingConfig(
            set_index, settings.bootstrap, features, settings.candidates(len(features))
        )
        weights = self._strata.weights(set_index, spec.balance)
        cuts = np.empty((num_trees, 0), np.int32)
        splittable = np.ones((num_trees, 1), bool)
        root_weights = np.tile(
            weights @ self._strata.sizes[set_index], (num_trees, 1, 1)
        )
        return (
            PartialForest(sampling_config, settings, weights, cuts, splittable),
            root_weights,
        )

    def _finish(
        self, name: Hashable, partial_forest: PartialForest, leaves: np.ndarray
    ) -> Forest:
        bin_edges, means, stddevs, _ = self._features
        means, stddevs = means[self._numbers[name]], stddevs[self._numbers[name]]
        return Forest(
            partial_forest.settings,
            train_rows=self.rows_in(name),
            signature=self._signature,
            means=means,
            deviations=stddevs,
            thresholds=[
                (edges - mean) / scale
                for edges, mean, scale in zip(bin_edges, means, stddevs)
            ],
            cuts=partial_forest.cuts,
            leaves=leaves,
        )


def _round_up(feature: str, precision_bits: int) -> Column:
    """Round the feature toward positive infinity to ``precision_bits`` significant bits."""
    if not 1 <= precision_bits <= 52:
        raise ValueError("precision_bits must lie from 1 to 52")
    value = col(feature).cast("double")
    step = F.pow(2.0, floor(log2(F.abs(value))) + 1 - precision_bits)
    return coalesce(ceil(value / step) * step, value)


def _count_distinct_rows(
    rows: DataFrame, dedup_cols: list[str], training_sets: list[TrainingSet]
) -> DataFrame:
    """Return the deduplicated ``dedup_cols``, followed by one count column per training set."""
    count_exprs = {
        f"_copies_{i}": lit(True) if spec.copies is None else spec.copies
        for i, spec in enumerate(training_sets)
    }
    agg_exprs = (
        zeroifnull(F.sum(expr.cast("long"))).alias(name)
        for name, expr in count_exprs.items()
    )
    return checkpoint(
        rows.groupBy(*dedup_cols).agg(*agg_exprs).filter(sum(map(col, count_exprs)) > 0)
    )


def _compute_strata_stats(
    distinct_df: DataFrame, roles: ColumnRoles, columns: list[str], copies: list[str]
) -> _StrataStats:
    is_valid = is_complete(roles.features) & col(roles.label).isin(0, 1)
    agg_exprs = count("*"), count_if(is_valid), *map(F.sum, copies)
    totals = aggregate_by_stratum(distinct_df, columns, *agg_exprs)
    if not totals:
        raise ValueError("there are no rows to train on")
    strata = sort_strata(totals)
    counts = np.array([totals[stratum] for stratum in strata]).T
    distinct_count, valid_count = counts[:2].sum(axis=1).tolist()
    if valid_count < distinct_count:
        raise ValueError("training rows must have every feature and a label of 0 or 1")
    return _StrataStats(columns, strata, counts[2:], distinct_count)


def _compute_feature_stats(
    distinct_df: DataFrame, roles: ColumnRoles, copies: list[str]
) -> _FeatureStats:
    feature_array = array(*roles.features).cast("array<double>")
    is_positive = (col(roles.label) == 1).alias("is_high")
    values_df = distinct_df.select(
        *copies, is_positive, posexplode(feature_array).alias("feature", "value")
    )
    agg_exprs = count_if(~col("is_high")), count_if("is_high"), *map(F.sum, copies)
    values_df = values_df.dropna().groupBy("feature", "value").agg(*agg_exprs)
    histogram_rows = collect_up_to(values_df, MAX_VALUES)
    if histogram_rows is None:
        raise ValueError(
            f"the features have over {MAX_VALUES} values; set Roles.precision_bits"
        )
    histograms = np.array(sorted(histogram_rows), float).reshape(-1, 4 + len(copies))
    edges = []
    means = []
    variances = []
    label_counts = []
    for feature in range(len(roles.features)):
        histogram = histograms[histograms[:, 0] == feature]
        bin_values = histogram[:, 1]
        proportions = histogram[:, 4:] / np.maximum(histogram[:, 4:].sum(axis=0), 1)
        label_counts.append(histogram[:, 2:4].T)
        # The last bin has no upper bound.
        edges.append(np.append(bin_values[:-1], np.inf))
        means.append(bin_values @ proportions)
        variances.append(
            ((bin_values[:, None] - means[-1]) ** 2 * proportions).sum(axis=0)
        )
    is_constant = np.isclose(np.sqrt(variances), 0, atol=1e-12 * np.abs(means))
    stddevs = np.sqrt(np.where(is_constant, 1, variances)).T
    return _FeatureStats(edges, np.transpose(means), stddevs, label_counts)


def _add_level(
    partial_forest: PartialForest, leaves: np.ndarray, splits: np.ndarray
) -> tuple[PartialForest, np.ndarray]:
    """Apply ``splits`` and return the updated trees and leaf weights. Unsplit nodes stay leaves."""
    (tree, position, cut), child_counts = splits[:3], np.split(splits[3:], 2)
    cuts = np.full(partial_forest.growing.shape, LEAF, np.int32)
    cuts[tree, position] = cut
    leaves = np.hstack([leaves, np.zeros_like(leaves)])
    splittable = np.zeros(leaves.shape[:2], bool)
    for child, stratum_counts in zip(
        (position, position + cuts.shape[1]), child_counts
    ):
        weights = np.einsum("ls,sn->nl", partial_forest.weights, stratum_counts)
        leaves[tree, child] = weights
        splittable[tree, child] = weights.all(axis=1)
    return (
        partial_forest._replace(
            cuts=np.hstack([partial_forest.cuts, cuts]), growing=splittable
        ),
        leaves,
    )


def _count_held_out(
    models: Sequence[tuple],
    whole: int,
    labels: np.ndarray,
    bins: np.ndarray,
    stratum: np.ndarray,
    copies: np.ndarray,
) -> np.ndarray:
    """Compute partial :meth:`ForestTrainer.held_out_counts` in a task, given labels by stratum."""
    counts = np.zeros((len(models), 2, 2), np.int64)
    routed_set = None
    for confusion_matrix, (training_set, thresholds, cuts, leaves) in zip(
        counts, models
    ):
        if training_set != routed_set:
            routed_set = training_set
            held_out_copies = copies[whole] - copies[training_set]
            row_indices = np.flatnonzero(held_out_copies)
            label = labels.take(stratum.take(row_indices))
            weight = held_out_copies.take(row_indices).astype(np.int64)
            # Scaling can round two values to the same float, so the forest can't distinguish them.
            scaled = [
                edges.take(column.take(row_indices))
                for edges, column in zip(thresholds, bins)
            ]
            router = TreeRouter(
                bin_features(scaled, thresholds), list(map(len, thresholds))
            )
        if len(row_indices):
            predicted_positive = (
                router.mean_over_trees(cuts, leaves) > DECISION_THRESHOLD
            )
            np.add.at(confusion_matrix.ravel(), 2 * label + predicted_positive, weight)
    return counts


def fit_forests(
    rows: DataFrame,
    roles: ColumnRoles,
    training_sets: Mapping[Hashable, TrainingSet],
    settings: ForestSettings = BASELINE_SETTINGS,
    seed: int = SEED,
) -> dict[Hashable, Forest]:
    """Fit one forest per named training set, all with the same hyperparameters."""
    trainer = ForestTrainer(rows, roles, training_sets, seed)
    return dict(
        zip(training_sets, trainer.fit([(name, settings) for name in training_sets]))
    )


def fit_forest(
    rows: DataFrame,
    roles: ColumnRoles,
    settings: ForestSettings = BASELINE_SETTINGS,
    seed: int = SEED,
) -> Forest:
    """Fit a forest on all ``rows`` with balanced class weights."""
    return fit_forests(rows, roles, {"all": TrainingSet()}, settings, seed)["all"]
