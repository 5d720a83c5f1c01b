"""Model quality tests for the random forest training jobs, run with their production settings."""

import math
from dataclasses import asdict

import pytest
from pyspark.sql.functions import col

from fairlake.census import rules, views
from fairlake.census.schemas import FEATURES, read_input
from fairlake.learning.settings import SearchSpace
from fairlake.learning.tracking import SearchTracker
from fairlake.plans import searches_sql, streams, studies, training
from tests.support import MEDIUM, SMALL, assert_same_rows, run_sql, write_input


@pytest.fixture(scope="module")
def gold(spark):
    return views.build_complete_gold_rows(spark, SMALL).toPandas()


def expected_holdout_size(gold) -> int:
    return math.ceil(len(gold) / 5)


def compute_recall_by_class(scored):
    return (scored.prediction == scored.label).groupby(scored.label).mean()


def test_baseline_meets_recall_threshold_for_each_class(spark, gold):
    scored = training.train_forest(spark, SMALL).toPandas()
    assert len(scored) == scored.row_id.nunique() == expected_holdout_size(gold)
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability > 0.5) == (scored.prediction == 1)).all()
    assert (compute_recall_by_class(scored) > 0.7).all()


def test_cross_validation(spark, gold):
    folds = training.cross_validate(spark, SMALL).toPandas()
    assert sorted(folds.fold) == [0, 1, 2, 3, 4]
    assert (folds.test_rows.sum(), folds.test_high.sum()) == (
        len(gold),
        gold.income.sum(),
    )
    assert (folds.train_rows + folds.test_rows == len(gold)).all()
    assert (folds.correct_high / folds.test_high > 0.7).all()
    assert (folds.correct_low / (folds.test_rows - folds.test_high) > 0.7).all()
    assert folds.cv_accuracy.tolist() == pytest.approx([folds.accuracy.mean()] * 5)


def test_full_hyperparameter_search(spark):
    trials = (
        training.tune_forest(spark, SMALL).toPandas().set_index("trial").sort_index()
    )
    assert list(trials.index) == list(range(20))
    for name, values in asdict(SearchSpace()).items():
        assert trials[name].isin(values).all()
    assert list(trials.index[trials.is_best]) == [trials.cv_accuracy.idxmax()]
    assert 0.77 < trials.cv_accuracy.max() < 0.9


def test_refit_uses_best_logged_hyperparameters(spark, gold):
    best_trial_sql = f"""
        SELECT trial_run_id FROM ({searches_sql.RUN_LOG})
        WHERE run_status = 'FINISHED' AND n_estimators BETWEEN 50 AND 300
            AND max_depth BETWEEN 1 AND 10 AND max_features IN ('sqrt', 'log2')
            AND bootstrap IS NOT NULL AND criterion IN ('gini', 'entropy')
            AND min_samples_split BETWEEN 2 AND 10 AND min_samples_leaf BETWEEN 1 AND 10
        ORDER BY cv_accuracy DESC NULLS LAST, trial, trial_run_id LIMIT 1"""
    (result,) = training.refit_and_save(spark, SMALL).collect()
    assert [result.trial_run_id] == run_sql(SMALL, best_trial_sql)[0].to_pylist()
    assert (result.train_rows, result.reload_mismatches) == (len(gold), 0)
    assert min(result.recall_low, result.recall_high) > 0.7


def test_refit_is_skipped_without_logged_trials(spark, tmp_path):
    for name in ("experiment_runs", "run_params", "run_metrics"):
        write_input(tmp_path, name, [])
    assert training.refit_and_save(spark, str(tmp_path)).isEmpty()


def test_batch_and_streaming_predictions_match_and_meet_recall_threshold(
    spark, open_lake
):
    predictions = training.score_table(spark, SMALL, open_lake())
    assert_same_rows(
        streams.stream_score_records(spark, SMALL, open_lake()), predictions
    )

    labels = read_input(spark, SMALL, "census_targets").withColumn(
        "label", rules.raw_training_label()
    )
    scored = predictions.join(labels, "row_id", "left").toPandas()
    assert len(scored) == read_input(spark, SMALL, "census_features").count()
    assert not scored.scorable.all()
    assert (scored.scorable == scored.probability.notna()).all()
    assert (scored.scorable == scored.prediction.notna()).all()
    assert (compute_recall_by_class(scored[scored.scorable]) > 0.7).all()


def test_end_to_end_experiment_detects_bias(spark, lake, gold):
    runs = studies.bias_experiment(spark, SMALL, lake).toPandas().set_index("run_name")
    cohort_size = ((gold.sex == 0) & (gold.income == 1)).sum()
    assert runs.train_rows["Biased"] == gold.in_biased.sum()
    assert runs.train_rows["Unbiased"] == len(gold) - expected_holdout_size(gold)
    assert (runs.cohort_rows == cohort_size).all()
    assert (runs.predicted_high + runs.predicted_low == cohort_size).all()
    assert runs.accuracy["Biased"] < 0.2 and runs.accuracy["Unbiased"] > 0.55
    assert (runs.cv_accuracy > 0.77).all()

    trial_counts = (
        SearchTracker(lake)
        .trials.read()
        .groupBy("experiment", "run_name")
        .count()
        .collect()
    )
    assert sorted(trial_counts) == [
        ("income_biased", "Biased", 20),
        ("income_unbiased", "Unbiased", 20),
    ]
    true_positives = (
        lake.table("reports", "cohort_confusion")
        .read()
        .where("label = 1 AND prediction = 1")
    )
    assert (
        dict(true_positives.select("run_name", "total").collect())
        == runs.predicted_high.to_dict()
    )
    report = (
        lake.table("reports", "cohort_classification").read().where(col("entry") == "1")
    )
    assert (
        dict(report.select("run_name", "recall_score").collect())
        == runs.accuracy.to_dict()
    )


def test_biased_model_has_low_holdout_recall_only_for_women(spark, gold):
    scored = studies.holdout_bias_comparison(spark, SMALL).toPandas()
    assert len(scored) == expected_holdout_size(gold)
    women, men = (
        scored[(scored.label == 1) & (scored.sex == sex)].mean() for sex in (0, 1)
    )
    assert women.biased_prediction < 0.2 and women.unbiased_prediction > 0.5
    assert men.biased_prediction > 0.7 and men.unbiased_prediction > 0.7


def test_rebalancing_restores_recall_for_women(spark):
    metrics = studies.rebalance_study(spark, MEDIUM).toPandas().set_index("scenario")
    sizes = metrics.train_rows
    assert (
        sizes["undersampled"]
        == sizes["reweighted"]
        < sizes["baseline"]
        < sizes["oversampled"]
    )
    assert sizes["oversampled"] % 4 == 0 and metrics.test_rows.nunique() == 1
    assert (metrics.accuracy > 0.75).all()
    assert metrics.tpr_gap.equals((metrics.recall_men - metrics.recall_women).abs())
    for scenario in ("oversampled", "reweighted"):
        assert metrics.recall_women[scenario] > metrics.recall_women["undersampled"]
        assert metrics.parity_gap[scenario] < metrics.parity_gap["undersampled"]


def test_recall_recovers_as_more_of_the_cohort_is_kept(spark):
    steps = (
        studies.imbalance_sweep(spark, SMALL)
        .toPandas()
        .set_index("keep_percent")
        .sort_index()
    )
    cohort_size = steps.cohort_kept[100]
    assert steps.cohort_kept.tolist() == [
        -(-cohort_size * pct // 100) for pct in (0, 10, 25, 50, 100)
    ]
    assert (steps.train_rows - steps.cohort_kept).nunique() == 1
    assert steps.recall_women[0] < 0.2 and steps.recall_women[100] > 0.5
    assert steps.recall_women.diff().min() > -0.1 and (steps.recall_men > 0.7).all()


def test_dropping_sex_restores_recall_only_when_proxy_is_also_dropped(spark):
    metrics = (
        studies.sex_blind_comparison(spark, SMALL).toPandas().set_index("feature_set")
    )
    assert metrics.feature_count.to_dict() == {
        "all": 10,
        "no_sex": 9,
        "no_sex_relationship": 8,
    }
    recall = metrics.recall_women
    assert recall["all"] < recall["no_sex"] < recall["no_sex_relationship"]
    assert recall["all"] < 0.2 and recall["no_sex_relationship"] > 0.5
    assert (metrics.accuracy > 0.74).all()


def test_sex_has_higher_feature_importance_in_biased_model(spark):
    ranked_features = (
        studies.feature_importance(spark, SMALL).toPandas().sort_values("place")
    )
    importance = ranked_features.set_index(["variant", "feature_name"]).importance
    assert importance["biased", "sex"] > importance["full", "sex"] + 0.05
    for variant in ("full", "biased"):
        variant_importance = importance[variant]
        assert (
            set(variant_importance.index) == set(FEATURES)
            and variant_importance.is_monotonic_decreasing
        )
        assert (
            variant_importance.sum() == pytest.approx(1)
            and variant_importance["education_num"] > variant_importance["race"]
        )


def test_counterfactual_sex_flip_affects_biased_model_most(spark, gold):
    metrics = (
        studies.sex_flip_test(spark, SMALL).toPandas().set_index(["variant", "sex"])
    )
    assert metrics.record_count["full"].to_dict() == gold.sex.value_counts().to_dict()
    assert (metrics.high_as_man - metrics.only_as_man).equals(
        metrics.high_as_woman - metrics.only_as_woman
    )
    flip_counts = metrics.only_as_man.groupby("variant").sum()
    assert flip_counts["biased"] > max(flip_counts["full"], 0.05 * len(gold))


def test_sex_is_top_contributor_to_false_negatives(spark, gold):
    contributions = (
        studies.explain_cohort_misses(spark, SMALL).toPandas().sort_values("place")
    )
    cohort = gold[(gold.sex == 0) & (gold.income == 1)].set_index("row_id")[
        list(FEATURES)
    ]
    feature_values = contributions.pivot(
        index="row_id", columns="feature_name", values="feature_value"
    )
    assert len(feature_values) > 0.8 * len(cohort)
    assert (feature_values[list(FEATURES)] == cohort.loc[feature_values.index]).all(
        axis=None
    )

    by_record = contributions.groupby("row_id")
    reconstructed_probability = (
        by_record.base_probability.first() + by_record.contribution.sum()
    )
    assert reconstructed_probability.tolist() == pytest.approx(
        by_record.probability.first().tolist()
    )
    assert (
        contributions.probability <= 0.5
    ).all() and by_record.contribution.is_monotonic_increasing.all()
    assert contributions[contributions.place == 1].feature_name.mode()[0] == "sex"
