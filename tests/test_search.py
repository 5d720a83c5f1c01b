from dataclasses import asdict
from unittest import mock

import pytest

from fairlake.census import model
from fairlake.learning.search import SearchConfig, tune
from fairlake.learning.settings import SearchSpace
from fairlake.learning.store import load_input_examples, load_model
from fairlake.learning.tracking import SearchTracker
from fairlake.learning.validation import CrossValidation
from fairlake.operators import trials
from tests.support import TINY, assert_same_rows, stopping

SEARCH_SPACE = SearchSpace(n_estimators=range(3, 9), max_depth=range(1, 4))
QUICK_SEARCH = SearchConfig(trials=5, folds=2, space=SEARCH_SPACE, trials_per_wave=2)


@pytest.fixture(scope="module")
def rows(spark):
    return model.examples(spark, TINY)


def run_quick_search(lake, train_df):
    return tune(
        lake, train_df, model.INCOME_COLUMN_ROLES, "tests", "Quick", QUICK_SEARCH
    )


def test_sampling_covers_search_space_and_is_deterministic():
    space = SearchSpace()
    samples = [space.draw(trial, seed=42) for trial in range(5000)]
    for name, values in asdict(space).items():
        assert {getattr(settings, name) for settings in samples} == set(values)
    assert samples[7] == space.draw(7, seed=42) != space.draw(7, seed=43)


def test_best_logged_trial_is_refitted_on_all_rows_and_saved(spark, lake, rows):
    result = run_quick_search(lake, rows)
    (best,) = trials.best_trials(SearchTracker(lake).trials.read()).collect()
    assert (best.experiment, best.run_name, best.scored_trials) == ("tests", "Quick", 5)
    assert (best.trial, best.cv_accuracy) == (result.best_trial, result.cv_accuracy)
    saved_model = load_model(spark, result.model_path)
    assert saved_model.settings == SEARCH_SPACE.draw(best.trial, QUICK_SEARCH.seed)
    assert saved_model.train_rows == rows.count()
    assert load_input_examples(spark, result.model_path).count() == 5


def test_resumed_search_runs_only_missing_trials(open_lake, rows):
    baseline = run_quick_search(open_lake(), rows)
    with stopping(SearchTracker, "log_trials", call=2, after=True):
        run_quick_search(open_lake(), rows)
    logged_count = (
        SearchTracker(open_lake()).trials.read().count() - QUICK_SEARCH.trials
    )
    assert 0 < logged_count < QUICK_SEARCH.trials

    original_accuracies = CrossValidation.accuracies
    with mock.patch.object(
        CrossValidation, "accuracies", autospec=True, side_effect=original_accuracies
    ) as spy:
        resumed = run_quick_search(open_lake(), rows)
    assert (
        sum(len(call.args[1]) for call in spy.call_args_list)
        == QUICK_SEARCH.trials - logged_count
    )
    assert resumed.run.run_id != baseline.run.run_id
    assert SearchTracker(open_lake()).trials.read().count() == 2 * QUICK_SEARCH.trials
    id_columns = "run_id", "trial_run_id"
    assert_same_rows(
        resumed.trials.drop(*id_columns), baseline.trials.drop(*id_columns)
    )


def test_interrupted_search_is_not_resumed_on_different_data(open_lake, rows):
    with stopping(SearchTracker, "close", call=1):
        run_quick_search(open_lake(), rows)
    run_quick_search(open_lake(), rows.filter("row_id > 10"))
    assert SearchTracker(open_lake()).trials.read().count() == 2 * QUICK_SEARCH.trials
