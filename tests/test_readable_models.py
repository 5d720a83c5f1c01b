"""Test the exact decision tree and logistic regression against brute-force references."""

import math
from fractions import Fraction

import numpy as np
import pytest

from fairlake.census import views
from fairlake.census.schemas import FEATURES
from fairlake.learning.logistic import fit_logistic
from fairlake.learning.tree import CANDIDATE_LIMIT, grow_trees
from fairlake.plans import disparities
from fairlake.session import temporary_settings
from tests.support import LARGE_DATA_CONF, SMALL, TINY, create_df


def brute_force_nodes(group, values, is_positive, features, depth=4):
    class_totals = int((~is_positive).sum()) or 1, int(is_positive.sum()) or 1

    def impurity(mask):
        neg_weight = Fraction(int((mask & ~is_positive).sum()), class_totals[0])
        pos_weight = Fraction(int((mask & is_positive).sum()), class_totals[1])
        return neg_weight * pos_weight / (neg_weight + pos_weight)

    def build_subtree(mask, node_id):
        splits = [
            (
                impurity(mask & (column <= threshold))
                + impurity(mask & (column > threshold)),
                i,
                threshold,
            )
            for i, column in enumerate(values.T)
            for threshold in np.unique(column[mask])[:-1]
            if node_id < 2**depth
        ]
        counts = mask.sum(), (mask & is_positive).sum()
        if not splits or min(splits)[0] >= impurity(mask):
            return [(group, node_id, None, None, *counts)]
        _, feature_idx, threshold = min(splits)
        left = mask & (values[:, feature_idx] <= threshold)
        subtrees = build_subtree(left, 2 * node_id) + build_subtree(
            mask & ~left, 2 * node_id + 1
        )
        return [(group, node_id, features[feature_idx], threshold, *counts), *subtrees]

    return build_subtree(np.ones(len(is_positive), bool), 1)


@pytest.mark.parametrize("awkward", [False, True])
def test_census_trees_match_brute_force(spark, awkward_dir, awkward):
    data_dir = awkward_dir if awkward else TINY
    gold_pdf = views.build_complete_gold_rows(spark, data_dir).toPandas()
    expected = set()
    for variant, pdf in (("full", gold_pdf), ("biased", gold_pdf[gold_pdf.in_biased])):
        values = pdf[list(FEATURES)].to_numpy()
        is_positive = pdf.income.to_numpy() == 1
        expected.update(brute_force_nodes(variant, values, is_positive, FEATURES))
    assert (
        set(map(tuple, disparities.grow_income_tree(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "limit", [CANDIDATE_LIMIT, 1], ids=["few values", "many values"]
)
def test_handles_ties_pure_groups_and_zero_gain_splits(spark, limit):
    x = np.random.default_rng(5).integers(-50, 50, size=300)
    groups = {
        "noisy": np.column_stack([x, -x, (x % 7 < 3) ^ (x > 10)]),
        "symmetric": np.array([[0, 0, 1], [1, 1, 0], [2, 2, 0], [3, 3, 1]]),
        "crossed": np.array([[0, 0, 0], [0, 1, 1], [1, 0, 1], [1, 1, 0]]),
        "pure": np.array([[1, 2, 1], [3, 4, 1]]),
        None: np.array([[2**62 + 1, 0, 0], [2**62 + 2, 0, 1]]),
    }
    rows = [(name, *row) for name, data in groups.items() for row in data.tolist()]
    df = create_df(spark, rows, "kind string, x long, y long, label long")
    with temporary_settings(spark, LARGE_DATA_CONF):
        nodes_df = grow_trees(
            df, "kind", ["x", "y"], "label", depth=3, candidate_limit=limit
        )
    assert set(map(tuple, nodes_df.collect())) == {
        node
        for name, data in groups.items()
        for node in brute_force_nodes(
            name, data[:, :2], data[:, 2] == 1, ["x", "y"], depth=3
        )
    }


def log_likelihood_gradient(values, labels, coefficients):
    design_matrix = np.column_stack([np.ones(len(labels)), values])
    negative_class_prob = np.exp(-np.logaddexp(0, design_matrix @ coefficients))
    return design_matrix.T @ (labels - 1 + negative_class_prob)


def test_census_coefficients_maximise_likelihood(spark):
    result = disparities.adjusted_sex_odds(spark, SMALL).toPandas()
    terms = result.term.tolist()[1:]
    train_pdf = views.people(spark, SMALL).select(*terms, "label").dropna().toPandas()
    gradient = log_likelihood_gradient(
        train_pdf[terms], train_pdf.label.to_numpy(), result.coefficient.to_numpy()
    )
    assert gradient == pytest.approx(0, abs=1e-6)
    assert result.odds_ratio.tolist() == pytest.approx(
        np.exp(result.coefficient).tolist()
    )
    assert set(result.record_count) == {len(train_pdf)}


def fit(spark, rows):
    return fit_logistic(
        create_df(spark, rows, "x long, y long, label long"), ["x", "y"], "label"
    )


def test_saturated_model_recovers_log_odds_ratios(spark):
    rows = [(0, 0, 0)] * 3 + [
        (0, 0, 1),
        (1, 0, 0),
        (1, 0, 1),
        (0, 1, 0),
        (0, 1, 1),
        (0, 1, 1),
    ]
    result = fit(spark, [*rows, (None, 0, 1)])
    assert result.rows == len(rows)
    assert result.coefficients == pytest.approx(
        [-math.log(3), math.log(3), math.log(6)], abs=1e-12
    )


def test_converges_with_extreme_outlier(spark):
    rows = [(x, y, int((x + 2 * y) % 5 < x)) for x in range(6) for y in range(7)] + [
        (10**9, 1, 1)
    ]
    data = np.array(rows)
    gradient = log_likelihood_gradient(
        data[:, :2], data[:, 2], fit(spark, rows).coefficients
    )
    assert gradient == pytest.approx(0, abs=1e-8)


NON_SEPARABLE_ROWS = [
    (x, y, label) for x in (0, 1) for y in (1, 2, 4) for label in (0, 1)
]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="no rows"),
        pytest.param([(x, y, 1) for x, y, _ in NON_SEPARABLE_ROWS], id="one label"),
        pytest.param(
            [(1, y, label) for _, y, label in NON_SEPARABLE_ROWS], id="constant column"
        ),
        pytest.param(
            [(3 * y + 1, y, label) for _, y, label in NON_SEPARABLE_ROWS],
            id="collinear",
        ),
        pytest.param(
            [(x, y, int(x + y > 2)) for x, y, _ in NON_SEPARABLE_ROWS], id="separated"
        ),
        pytest.param(
            [(x, y, label * x) for x, y, label in NON_SEPARABLE_ROWS],
            id="separated in part",
        ),
    ],
)
def test_returns_no_coefficients_without_unique_finite_mle(spark, rows):
    assert fit(spark, rows) == (None, len(rows))


def test_raises_if_not_converged_within_max_steps(spark, monkeypatch):
    df = spark.range(200).selectExpr("id AS x", "bigint(id % 7 * 30 < id) AS label")
    assert fit_logistic(df, ["x"], "label").coefficients is not None
    monkeypatch.setattr("fairlake.learning.logistic.MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="2 steps"):
        fit_logistic(df, ["x"], "label")
