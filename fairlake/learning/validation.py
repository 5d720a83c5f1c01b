"""Stratified cross-validation of random forest hyperparameters."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairlake.learning.forest import Forest
from fairlake.learning.settings import ForestSettings, ColumnRoles
from fairlake.learning.training import ForestTrainer, TrainingSet
from fairlake.operators import metrics
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.sampling import FOLDS, SEED, assign_stratified_folds
from fairlake.schema import LONG, build_schema

ALL_ROWS = "all"
HELD_OUT_SCHEMA = build_schema(
    **dict.fromkeys(["fold", "candidate", "label", "prediction", "rows"], LONG)
)


class CrossValidation:
    """Prepares folds once and reuses them for every hyperparameter candidate.

    Each fold's forest computes its scaling and class weights from the other folds only.
    """

    def __init__(
        self, rows: DataFrame, roles: ColumnRoles, folds: int = FOLDS, seed: int = SEED
    ):
        rows = rows.withColumn(
            "_fold", assign_stratified_folds(rows, roles.key, [roles.label], folds)
        )
        self._spark = rows.sparkSession
        self.folds = range(folds)
        training_sets = {fold: TrainingSet(col("_fold") != fold) for fold in self.folds}
        self._trainer = ForestTrainer(
            rows, roles, {**training_sets, ALL_ROWS: TrainingSet()}, seed
        )
        if self.train_rows(self.folds[-1]) == self.train_rows():
            raise ValueError(f"no label has enough rows to fill {folds} folds")

    def train_rows(self, fold: int | str = ALL_ROWS) -> int:
        """Return the training row count for ``fold``, or the total row count by default."""
        return self._trainer.rows_in(fold)

    def outcomes(self, candidates: Sequence[ForestSettings]) -> DataFrame:
        """Return held-out confusion counts per ``fold`` and ``candidate`` (its list index)."""
        requests = [(fold, settings) for fold in self.folds for settings in candidates]
        forests = self._trainer.fit(requests)
        fitted = [(fold, forest) for (fold, _), forest in zip(requests, forests)]
        counts = self._trainer.held_out_counts(fitted, ALL_ROWS).reshape(
            len(self.folds), -1, 2, 2
        )
        count_rows = [(*index, int(count)) for index, count in np.ndenumerate(counts)]
        counts_df = create_local_dataframe(self._spark, count_rows, HELD_OUT_SCHEMA)
        return metrics.outcomes(counts_df, ["fold", "candidate"], weight=col("rows"))

    def accuracies(self, candidates: Sequence[ForestSettings]) -> list[float]:
        """Return each candidate's unweighted mean held-out accuracy across folds."""
        accuracy_df = self.outcomes(candidates).select(
            "candidate", "fold", metrics.accuracy()
        )
        scores = {
            (candidate, fold): accuracy
            for candidate, fold, accuracy in accuracy_df.collect()
        }
        return [
            sum(scores[candidate, fold] for fold in self.folds) / len(self.folds)
            for candidate in range(len(candidates))
        ]

    def refit(self, settings: ForestSettings) -> Forest:
        """Fit a forest on the rows of all folds."""
        return self._trainer.fit([(ALL_ROWS, settings)])[0]
