"""Column roles, random forest hyperparameters and the hyperparameter search space."""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

# Trees are stored as full binary trees, so their size doubles with each level.
MAX_DEPTH = 12

MAX_FEATURES_RULES = {"sqrt": math.sqrt, "log2": math.log2}
CRITERIA = ("gini", "entropy")


class ColumnRoles(NamedTuple):
    """The names of the row key, numeric feature and 0/1 label columns.

    Forests can split between any two values of a feature. Setting ``precision_bits`` quantises
    thresholds to that many significant bits, which is faster for high-cardinality features.
    """

    key: str
    features: Sequence[str]
    label: str
    precision_bits: int | None = None


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults match the baseline model.

    ``max_features`` is the number of candidate features per split, or the name of a rule for it.
    ``min_samples_split`` and ``min_samples_leaf`` include repeated rows in the tree's sample.
    """

    n_estimators: int = 50
    max_depth: int = 8
    max_features: int | str = 3
    bootstrap: bool = True
    criterion: str = "gini"
    min_samples_split: int = 2
    min_samples_leaf: int = 1

    def __post_init__(self):
        is_count = isinstance(self.max_features, int) and self.max_features >= 1
        checks = {
            "n_estimators": self.n_estimators >= 1,
            "max_depth": 1 <= self.max_depth <= MAX_DEPTH,
            "max_features": is_count or self.max_features in MAX_FEATURES_RULES,
            "criterion": self.criterion in CRITERIA,
            "min_samples_split": self.min_samples_split >= 2,
            "min_samples_leaf": self.min_samples_leaf >= 1,
        }
        for name, is_valid in checks.items():
            if not is_valid:
                raise ValueError(f"{name} can't be {getattr(self, name)!r}")

    @property
    def leaves(self) -> int:
        """The maximum number of leaves in the forest."""
        return self.n_estimators * 2**self.max_depth

    def candidates(self, num_features: int) -> int:
        """Return the number of candidate features per split, out of ``num_features``."""
        rule = MAX_FEATURES_RULES.get(self.max_features)
        return (
            max(1, int(rule(num_features)))
            if rule
            else min(num_features, self.max_features)
        )


BASELINE_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class SearchSpace:
    """The candidate values for each hyperparameter."""

    n_estimators: Sequence[int] = range(50, 301)
    max_depth: Sequence[int] = range(1, 11)
    max_features: Sequence[str] = ("sqrt", "log2")
    bootstrap: Sequence[bool] = (True, False)
    criterion: Sequence[str] = CRITERIA
    min_samples_split: Sequence[int] = range(2, 11)
    min_samples_leaf: Sequence[int] = range(1, 11)

    def draw(self, trial: int, seed: int) -> ForestSettings:
        """Sample hyperparameters uniformly. The result is deterministic per trial and seed."""
        rng = random.Random(f"{seed}:{trial}")
        return ForestSettings(
            **{name: rng.choice(values) for name, values in asdict(self).items()}
        )

    def contains(self) -> Column:
        """Return a predicate for run-log rows whose hyperparameters all lie in the search space."""

        def is_allowed(name: str, values: Sequence) -> Column:
            if isinstance(values, range) and values.step == 1:
                return col(name).between(values[0], values[-1])
            return col(name).isin(*values)

        return reduce(and_, (is_allowed(*setting) for setting in asdict(self).items()))
