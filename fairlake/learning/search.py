"""Resumable random search over random forest hyperparameters.

Random trials are independent of each other's results (Bergstra and Bengio, "Random Search for
Hyper-Parameter Optimization", 2012), so many can be trained in the same passes over the data.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

from fairlake.learning.settings import ForestSettings, ColumnRoles, SearchSpace
from fairlake.learning.store import save_model
from fairlake.learning.tracking import Run, SearchTracker
from fairlake.learning.validation import CrossValidation
from fairlake.operators.sampling import FOLDS, SEED
from fairlake.operators.trials import TRIALS_PER_SEARCH
from fairlake.sources.folders import signature
from fairlake.sources.lake import Lake


@dataclass(frozen=True)
class SearchConfig:
    """Search options. Trials are logged per batch (wave); an interruption loses at most a batch."""

    trials: int = TRIALS_PER_SEARCH
    folds: int = FOLDS
    space: SearchSpace = SearchSpace()
    seed: int = SEED
    trials_per_wave: int = 5


class SearchResult(NamedTuple):
    """The run-log rows, best trial and refitted model path of a completed search."""

    run: Run
    trials: DataFrame
    best_trial: int
    cv_accuracy: float
    model_path: str


def tune(
    lake: Lake,
    rows: DataFrame,
    roles: ColumnRoles,
    experiment: str,
    run_name: str = "Default",
    search: SearchConfig = SearchConfig(),
) -> SearchResult:
    """Score the trials by cross-validated accuracy, then refit the best on all rows and save it.

    If the same search on the same data was interrupted, only its remaining trials are run.
    """
    tracker = SearchTracker(lake)
    run = tracker.open(experiment, run_name, _fingerprint(rows, roles, search))
    scores = dict(tracker.trials_of(run).select("trial", "cv_accuracy").collect())
    trial_settings = {
        trial: search.space.draw(trial, search.seed) for trial in range(search.trials)
    }
    pending = {
        trial: settings
        for trial, settings in trial_settings.items()
        if trial not in scores
    }

    cv = CrossValidation(rows, roles, search.folds, search.seed)
    for batch in _batch_trials(pending, search.trials_per_wave):
        scores |= zip(batch, cv.accuracies([trial_settings[trial] for trial in batch]))
        tracker.log_trials(
            run, {trial: (trial_settings[trial], scores[trial]) for trial in batch}
        )

    best_trial = max(trial_settings, key=lambda trial: (scores[trial], -trial))
    forest = cv.refit(trial_settings[best_trial])
    path = save_model(forest, lake.folder("models", run.run_id), rows, roles.key)
    tracker.close(run, path)
    return SearchResult(
        run, tracker.trials_of(run), best_trial, scores[best_trial], path
    )


def _fingerprint(rows: DataFrame, roles: ColumnRoles, search: SearchConfig) -> str:
    """Return a fingerprint that changes whenever logged and new scores would not be comparable."""
    checksum = bit_xor(xxhash64(roles.key, *roles.features, roles.label))
    data_summary = rows.agg(count("*"), checksum).first()
    return signature(
        *data_summary, roles.precision_bits, search.folds, search.space, search.seed
    )


def _batch_trials(
    trials: Mapping[int, ForestSettings], batch_size: int
) -> Iterator[list[int]]:
    """Yield batches of trial numbers, grouped by bootstrap setting and ordered deepest first.

    Trials that draw the same samples share most of their aggregation work. Similar depths are
    batched together because a batch takes as many passes as its deepest trial.
    """
    by_depth = sorted(trials, key=lambda trial: -trials[trial].max_depth)
    for bootstrap in (True, False):
        group = [trial for trial in by_depth if trials[trial].bootstrap == bootstrap]
        for start in range(0, len(group), batch_size):
            yield group[start : start + batch_size]
