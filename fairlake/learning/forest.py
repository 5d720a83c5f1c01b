"""Fitted random forest model, including feature scaling and prediction expressions."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fairlake.learning.kernels import (
    LEAF,
    TreeRouter,
    impurity,
    level_slice,
    bin_features,
)
from fairlake.learning.settings import ForestSettings
from fairlake.operators import metrics
from fairlake.operators.features import is_complete
from fairlake.operators.profiling import value_counts
from fairlake.schema import require_schema

DECISION_THRESHOLD = 0.5


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted scaler and tree ensemble. Model size depends on the settings and feature values.

    ``signature`` is the input schema. Features are standardized with ``means`` and ``deviations``,
    then binned by ``thresholds``. ``cuts`` stores the splits in the layout defined in ``kernels``.
    ``leaves`` stores the weighted training count of each class, by tree and last-level position.
    """

    settings: ForestSettings
    train_rows: int
    signature: StructType
    means: np.ndarray
    deviations: np.ndarray
    thresholds: Sequence[np.ndarray]
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add positive-class ``probability`` and ``prediction`` columns, null if any feature is null.

        Supports streaming DataFrames. Raises if ``df`` doesn't match the model signature.
        """
        require_schema(df, self.signature, "the model's input")
        probability = when(is_complete(self.signature.names), probabilities([self])[0])
        scored_df = df.withColumn(f"{prefix}probability", probability)
        return scored_df.withColumn(
            f"{prefix}prediction", predict_label(col(f"{prefix}probability"))
        )

    def leaf_probabilities(self) -> np.ndarray:
        """Return positive-class probabilities, indexed by tree and last-level position."""
        return _shares(self.leaves)[..., 1].copy()

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease, averaged over trees with splits."""
        gains = np.zeros((len(self.cuts), len(self.signature) + 1))
        tree_indices = np.arange(len(self.cuts))[:, None]
        for level in range(self.settings.max_depth):
            left, right = np.split(self._impurity(level + 1), 2, axis=1)
            gain = np.maximum(self._impurity(level) - left - right, 0)
            np.add.at(gains, (tree_indices, self._split_features(level)), gain)
        normalized_gains = _shares(_shares(gains[:, :-1]).sum(axis=0))
        return dict(zip(self.signature.names, normalized_gains.tolist()))

    def base_probability(self) -> float:
        """Return the prior: the positive-class probability at the root, averaged over trees."""
        return float(_shares(self._weights(0))[..., 1].mean())

    def contributions(self) -> Column:
        """Return per-feature contributions relative to :meth:`base_probability`.

        The probability change at each split on a row's decision path is attributed to the split
        feature (Palczewska et al., "Interpreting Random Forest Classification Models Using a
        Feature Contribution Method", 2014). Contributions sum to the predicted probability minus
        the base probability. Features must be non-null.
        """
        one_hot = np.eye(len(self.signature) + 1)[:, :-1]
        path_contribs = np.zeros((len(self.cuts), 1, len(self.signature)))
        for level in range(self.settings.max_depth):
            parent_prob, child_prob = (
                _shares(self._weights(depth))[..., 1] for depth in (level, level + 1)
            )
            feature_mask = one_hot[np.tile(self._split_features(level), 2)]
            path_contribs = (
                np.tile(path_contribs, (1, 2, 1))
                + feature_mask * (child_prob - np.tile(parent_prob, 2))[..., None]
            )
        return _average_leaf_values([self], [path_contribs])

    def _weights(self, level: int) -> np.ndarray:
        """Return the weighted class counts for each node at ``level``."""
        return self.leaves.reshape(len(self.cuts), -1, 2**level, 2).sum(axis=1)

    def _impurity(self, level: int) -> np.ndarray:
        weights = self._weights(level)
        return impurity(weights[..., 0], weights[..., 1], self.settings.criterion)

    def _split_features(self, level: int) -> np.ndarray:
        """Return the split feature index per node at ``level``; leaves get the last index + 1."""
        cuts = self.cuts[:, level_slice(level)]
        end_offsets = np.cumsum(
            [len(feature_thresholds) for feature_thresholds in self.thresholds]
        )
        return np.where(
            cuts == LEAF, len(end_offsets), end_offsets.searchsorted(cuts, side="right")
        )


def predict_label(probability: Column) -> Column:
    """Convert a probability to a binary label using the decision threshold."""
    return (probability > DECISION_THRESHOLD).cast("long")


def probabilities(forests: Sequence[Forest]) -> Column:
    """Return an array with one positive-class probability per forest.

    The forests must share a signature, and features must be non-null.
    """
    return _average_leaf_values(
        forests, [forest.leaf_probabilities()[..., None] for forest in forests]
    )


def compute_confusion_counts(
    forests: Mapping[Hashable, Forest],
    model_col: str,
    df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion matrix counts per forest and group, with forest names in ``model_col``.

    Features must be non-null. Duplicate rows get the same prediction, so each distinct row is
    scored only once.
    """
    signature = next(iter(forests.values())).signature
    require_schema(df, signature, "the models' input")
    distinct_df = value_counts(
        df, list(dict.fromkeys([*signature.names, label_col, *by])), "_rows"
    )
    probability_by_model = map_from_arrays(
        lit(list(forests)), probabilities(list(forests.values()))
    )
    scored_df = distinct_df.select(
        *by,
        "_rows",
        col(label_col).alias("label"),
        explode(probability_by_model).alias(model_col, "probability"),
    )
    scored_df = scored_df.withColumn("prediction", predict_label(col("probability")))
    return metrics.outcomes(scored_df, [model_col, *by], weight=col("_rows"))


def _shares(weights: np.ndarray) -> np.ndarray:
    total = weights.sum(axis=-1, keepdims=True)
    return weights / np.where(total > 0, total, 1)


def _average_leaf_values(
    forests: Sequence[Forest], leaf_values: Sequence[np.ndarray]
) -> Column:
    """Average a row's leaf value vectors over each forest's trees and concatenate the results."""
    models = [
        (forest.means, forest.deviations, forest.thresholds, forest.cuts, values)
        for forest, values in zip(forests, leaf_values)
    ]

    @pandas_udf("array<double>")
    def leaf_means_udf(features_pdf: pd.DataFrame) -> pd.Series:
        feature_matrix = features_pdf.to_numpy(float)
        outputs = []
        for means, deviations, thresholds, cuts, values in models:
            bins = bin_features(((feature_matrix - means) / deviations).T, thresholds)
            outputs.append(
                TreeRouter(bins, list(map(len, thresholds))).mean_over_trees(
                    cuts, values
                )
            )
        return pd.Series(list(np.hstack(outputs)))

    return leaf_means_udf(struct(*forests[0].signature.names))
