"""Tests for jobs that reuse artifacts saved to the lake by an experiment, search or refit."""

import threading
from unittest import mock

import pytest

from fairlake import Lake
from fairlake.census import layers, rules, views
from fairlake.census.model import resolve_model_path
from fairlake.census.schemas import read_input
from fairlake.learning.search import SearchConfig
from fairlake.learning.settings import SearchSpace
from fairlake.learning.store import load_model
from fairlake.plans import studies, training
from tests.support import SMALL, TINY, assert_same_rows

QUICK_SEARCH = SearchConfig(
    trials=3, folds=2, space=SearchSpace(range(5, 9), range(2, 5), bootstrap=[True])
)


@pytest.fixture(scope="module")
def finished(spark):
    """Return a lake with one completed experiment, and that experiment's runs keyed by name."""
    lake = Lake.scratch(spark)
    studies.cohort_reports(spark, TINY, lake, QUICK_SEARCH)
    return lake, {
        run.run_name: run for run in lake.table("reports", "bias_runs").read().collect()
    }


def test_stored_reports_match_manually_computed_metrics(spark, finished):
    lake, runs = finished
    with mock.patch.object(studies, "tune", side_effect=AssertionError("tuned again")):
        reports = studies.cohort_reports(spark, TINY, lake, QUICK_SEARCH).collect()
        with pytest.raises(AssertionError, match="tuned again"):
            studies.cohort_reports(spark, SMALL, lake, QUICK_SEARCH)
    cohort = views.build_complete_gold_rows(spark, TINY).where(
        rules.evaluation_cohort()
    )
    for name, run in runs.items():
        predictions = (
            load_model(spark, run.model_path).predict(cohort).toPandas().prediction
        )
        row_count = len(predictions)
        true_positives = predictions.sum()
        entries = {row.entry: row[2:] for row in reports if row.run_name == name}
        scores = (
            float(true_positives > 0),
            true_positives / row_count,
            2 * true_positives / (row_count + true_positives),
        )
        assert entries["1"] == pytest.approx(
            (*scores, row_count, row_count - true_positives, true_positives)
        )
        assert entries["accuracy"][3:] == (row_count, None, None)
        assert entries.get("0") == ((0,) * 6 if true_positives < row_count else None)


def test_best_trials_match_saved_models(spark, finished):
    lake, runs = finished
    best_trials = studies.experiment_winners(spark, TINY, lake, QUICK_SEARCH).collect()
    assert sorted(best.run_name for best in best_trials) == ["Biased", "Unbiased"]
    for best in best_trials:
        run = runs[best.run_name]
        scores = best.trial_scores
        saved_model = load_model(spark, run.model_path)
        assert best.scored_trials == len(scores) == QUICK_SEARCH.trials
        assert (best.cv_accuracy, best.trial) == (
            run.cv_accuracy,
            scores.index(max(scores)),
        )
        assert (best.train_rows, best.max_depth) == (
            saved_model.train_rows,
            saved_model.settings.max_depth,
        )


def test_model_is_resolved_by_run_id_or_path_and_must_exist(spark, finished):
    lake, runs = finished
    run = runs["Biased"]
    by_id = training.score_with_saved_model(spark, TINY, lake, run.run_id)
    by_path = training.score_table(spark, TINY, model=run.model_path)
    assert_same_rows(by_id.select(*by_path.columns), by_path)
    with pytest.raises(FileNotFoundError, match="no model"):
        training.score_table(spark, TINY, lake, "unknown")


def test_tuned_and_refitted_models_both_score_all_records(spark, lake):
    scored = training.score_with_saved_model(spark, TINY, lake, search=QUICK_SEARCH)
    model_stats = {
        row[0]: row[1:]
        for row in scored.groupBy("model_name", "max_depth").count().collect()
    }
    record_count = read_input(spark, TINY, "census_features").count()
    refit_model = load_model(
        spark, resolve_model_path(lake, TINY, training.BEST_ON_RECORD)
    )
    assert model_stats["refit"] == (refit_model.settings.max_depth, record_count)
    assert (
        model_stats["tuned"][0] in QUICK_SEARCH.space.max_depth
        and model_stats["tuned"][1] == record_count
    )


def test_refit_and_search_run_concurrently(spark, lake, monkeypatch):
    start_barrier = threading.Barrier(2, timeout=120)

    def wrap_with_barrier(job):
        def wrapper(*args, **kwargs):
            start_barrier.wait()
            return job(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(training, "tune", wrap_with_barrier(training.tune))
    monkeypatch.setattr(
        training, "refit_and_save", wrap_with_barrier(training.refit_and_save)
    )
    scored = training.score_with_saved_model(spark, TINY, lake, search=QUICK_SEARCH)
    assert {row.model_name for row in scored.collect()} == {"tuned", "refit"}


def test_retraining_on_revisions_changes_few_predictions(spark, lake):
    metrics = training.retrain_on_revisions(spark, SMALL, lake).toPandas()
    metrics = metrics.set_index(["model_version", "sex"]).sort_index()
    revised = layers.get_layer_table(lake, "gold", "full").read().dropna()
    assert set(metrics.train_rows["before"]) == {
        views.build_complete_gold_rows(spark, SMALL).count()
    }
    assert set(metrics.train_rows["after"]) == {revised.count()}
    predicted_high_by_both = metrics.true_high + metrics.false_high - metrics.only_high
    assert predicted_high_by_both["before"].equals(predicted_high_by_both["after"])
    assert (metrics.accuracy > 0.72).all() and (
        metrics.true_high > 0.6 * metrics.test_high
    ).all()
    assert (metrics.only_high < 0.1 * metrics.test_rows).all()
