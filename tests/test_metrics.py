import math

import numpy as np
import pytest

from fairlake.census import views
from fairlake.census.schemas import NUMERIC_COLUMNS
from fairlake.operators import metrics, probabilities, profiling
from fairlake.plans import evaluation, profiles
from fairlake.plans.evaluation_sql import SCORED_CTES
from tests.support import MEDIUM, SMALL, assert_same_rows, create_df, run_sql


def make_outcome_counts(spark, pairs):
    return metrics.outcomes(create_df(spark, pairs, "label long, prediction long"), [])


def test_reports_on_single_class_cohort(spark):
    counts = make_outcome_counts(spark, [(1, 1), (1, 1), (1, 1), (1, 0)])
    cells = sorted(metrics.confusion_matrix(counts, []).collect())
    assert cells == [(0, 0, 0), (0, 1, 0), (1, 0, 1), (1, 1, 3)]
    report = {
        row.entry: row[1:]
        for row in metrics.classification_report(counts, []).collect()
    }
    assert report == {
        "0": (0, 0, 0, 0),
        "1": pytest.approx((1, 0.75, 6 / 7, 4)),
        "accuracy": (None, None, 0.75, 4),
        "macro avg": pytest.approx((0.5, 0.375, 3 / 7, 4)),
        "weighted avg": pytest.approx((1, 0.75, 6 / 7, 4)),
    }


def test_absent_class_is_not_reported(spark):
    counts = make_outcome_counts(spark, [(1, 1), (1, 1)])
    assert metrics.confusion_matrix(counts, []).collect() == [(1, 1, 2)]
    report = dict(
        metrics.classification_report(counts, []).select("entry", "f1_score").collect()
    )
    assert report == dict.fromkeys(["1", "accuracy", "macro avg", "weighted avg"], 1.0)


def test_auc_matches_pairwise_concordance(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    scores = np.round((rng.random(400) + labels / 2) / 1.5, 1)
    scored_df = create_df(spark, zip(labels, scores), "label long, probability double")
    (result,) = probabilities.area_under_curve(
        scored_df.selectExpr("*", "1 AS g"), ["g"]
    ).collect()
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    assert result.auc == pytest.approx((np.sign(margins).mean() + 1) / 2)


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, awkward_dir):
    return MEDIUM if request.param == "ordinary" else awkward_dir


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    people = (
        views.people(spark, data_dir).select("sex", "label", *NUMERIC_COLUMNS).toArrow()
    )
    sex = people["sex"].to_numpy()
    label = people["label"].to_numpy()
    quantiles = profiles.approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 2 * 2 * len(NUMERIC_COLUMNS) * len(profiles.PERCENTILES)
    for row in quantiles:
        group_values = people[row.column_name].filter(
            (sex == row.sex) & (label == row.label)
        )
        values = group_values.drop_null().to_numpy()
        assert row.value_count == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (row.pct + 1) / 100 * len(values) + 1
        assert (values <= row.estimate).sum() >= (row.pct - 1) / 100 * len(values) - 1


def test_cardinality_estimates_are_close_to_exact_counts(spark, data_dir):
    (non_null_counts,) = run_sql(
        data_dir, "SELECT count(COLUMNS(*)) FROM census"
    ).to_pylist()
    (distinct_counts,) = run_sql(
        data_dir, "SELECT count(DISTINCT COLUMNS(*)) FROM census"
    ).to_pylist()
    column_stats = profiles.approx_domain_sizes(spark, data_dir).collect()
    assert {row.column_name: row.value_count for row in column_stats} == non_null_counts
    estimates = {row.column_name: row.distinct_estimate for row in column_stats}
    assert estimates == pytest.approx(distinct_counts, rel=0.03)


def test_bootstrap_interval_is_deterministic_and_matches_normal_approximation(spark):
    recall_sql = f"""
        WITH {SCORED_CTES} SELECT model_name, sex, count(*), avg(prediction)
        FROM scored WHERE label = 1 GROUP BY ALL"""
    rows = zip(*run_sql(SMALL, recall_sql).to_pydict().values())
    expected = {(name, sex): (count, recall) for name, sex, count, recall in rows}
    intervals_df = evaluation.recall_gap_interval(spark, SMALL)
    assert_same_rows(intervals_df, evaluation.recall_gap_interval(spark, SMALL))
    assert 2 * intervals_df.count() == len(expected)
    for row in intervals_df.collect():
        (n_men, p), (n_women, q) = (
            expected[row.model_name, 1],
            expected[row.model_name, 0],
        )
        std_error = math.sqrt(p * (1 - p) / n_men + q * (1 - q) / n_women)
        assert (row.men, row.women, row.gap) == (n_men, n_women, pytest.approx(p - q))
        assert row.gap_low == pytest.approx(
            row.gap - 1.96 * std_error, abs=0.5 * std_error
        )
        assert row.gap_high == pytest.approx(
            row.gap + 1.96 * std_error, abs=0.5 * std_error
        )


def test_all_null_columns_have_no_quantiles_and_zero_cardinality(spark):
    df = create_df(
        spark, [(1, None, ""), (1, None, None)], "kind long, number long, text string"
    )
    assert profiling.approx_quantiles(df, ["number"], ["kind"], [50]).isEmpty()
    column_stats = profiling.approx_domain_sizes(df).collect()
    assert column_stats == [("kind", 2, 1), ("number", 0, 0), ("text", 1, 1)]
