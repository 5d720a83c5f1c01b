"""Test the random forest against a reference tree and MLlib, and across partition layouts."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, desc, explode, length, lit, nullif

from fairlake.census import model
from fairlake.census.schemas import FEATURES
from fairlake.learning import kernels, levels, training
from fairlake.learning.forest import compute_confusion_counts
from fairlake.learning.settings import ForestSettings, ColumnRoles
from fairlake.learning.store import (
    load_input_examples,
    latest_model_path,
    load_model,
    save_model,
)
from fairlake.learning.training import (
    ForestTrainer,
    TrainingSet,
    fit_forest,
    fit_forests,
)
from fairlake.learning.validation import CrossValidation
from fairlake.operators.features import feature_array
from fairlake.operators.sampling import balancing_weight, assign_stratified_folds
from fairlake.schema import SchemaError
from tests.support import SMALL, assert_same_rows, create_df

COLUMN_ROLES = ColumnRoles("id", ("a", "b", "c", "flag"), "label")
TRAINING_SCHEMA = "id long, a long, b long, c long, flag long, label long"
# A single tree trained on all rows and features, so the result is deterministic.
SINGLE_TREE = ForestSettings(
    n_estimators=1, max_depth=4, max_features=4, bootstrap=False
)
SMALL_FOREST = ForestSettings(n_estimators=9, max_depth=4, max_features=2)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    a, b, flag = (rng.integers(cardinality, size=3000) for cardinality in (30, 8, 2))
    c = rng.choice([-(10**12), -1, 0, 5, 10**12], size=3000)
    label = a / 10 + (b % 3 == 0) + flag + (c > 0) + rng.normal(size=3000) > 4
    columns = {"a": a, "b": b, "c": c, "flag": flag, "label": label.astype(int)}
    return pd.DataFrame({"id": np.arange(3000), **columns})


@pytest.fixture(scope="module")
def rows(spark, table):
    return create_df(spark, table.to_numpy().tolist(), TRAINING_SCHEMA)


def fit_reference_tree(table, weights, settings):
    """Fit a tree by exhaustive split search; return row probabilities and feature importances."""
    probabilities = np.zeros(len(table))
    gains = dict.fromkeys(COLUMN_ROLES.features, 0.0)
    is_positive = table.label.to_numpy() == 1

    def impurity(mask):
        totals = np.array(
            [weights[mask & is_positive].sum(), weights[mask & ~is_positive].sum()]
        )
        proportions = totals[totals > 0] / totals.sum()
        losses = (
            1 - proportions if settings.criterion == "gini" else -np.log2(proportions)
        )
        return totals.sum() * (proportions * losses).sum()

    def split_node(mask, depth):
        probabilities[mask] = weights[mask & is_positive].sum() / weights[mask].sum()
        if depth == settings.max_depth or mask.sum() < settings.min_samples_split:
            return
        splits = []
        for name in COLUMN_ROLES.features:
            for threshold in np.unique(table[name][mask]):
                left = mask & (table[name].to_numpy() <= threshold)
                right = mask & ~left
                if min(left.sum(), right.sum()) >= settings.min_samples_leaf:
                    splits.append((impurity(left) + impurity(right), name, left, right))
        if splits and impurity(mask) > 0:
            cost, name, left, right = min(splits, key=lambda split: round(split[0], 9))
            gains[name] += impurity(mask) - cost
            split_node(left, depth + 1)
            split_node(right, depth + 1)

    split_node(np.ones(len(table), bool), 0)
    return probabilities, {
        name: gain / sum(gains.values()) for name, gain in gains.items()
    }


def predicted(forest, df):
    return forest.predict(df).orderBy("id").toPandas().probability.to_numpy()


def assert_same_forest(first, second):
    assert np.array_equal(first.cuts, second.cuts)
    assert np.allclose(first.leaves, second.leaves, rtol=1e-12)


def test_trees_match_exhaustive_search(rows, table):
    training_sets = {
        ("label",): TrainingSet(),
        ("flag", "label"): TrainingSet(balance=["flag", "label"]),
        (): TrainingSet(balance=()),
    }
    param_grid = [
        SINGLE_TREE,
        replace(SINGLE_TREE, criterion="entropy"),
        replace(SINGLE_TREE, max_depth=1),
        replace(SINGLE_TREE, max_depth=6, min_samples_leaf=40),
        replace(SINGLE_TREE, max_depth=6, min_samples_split=300),
    ]
    requests = [
        (balance, settings) for balance in training_sets for settings in param_grid
    ]
    forests = ForestTrainer(rows, COLUMN_ROLES, training_sets).fit(requests)
    for (balance, settings), forest in zip(requests, forests):
        sizes = (
            table.groupby(list(balance)).id.transform("size")
            if balance
            else table.id * 0 + 1
        )
        probabilities, importances = fit_reference_tree(
            table, 1 / sizes.to_numpy(), settings
        )
        assert predicted(forest, rows) == pytest.approx(probabilities)
        assert forest.importances() == pytest.approx(importances)


def test_forest_is_independent_of_block_and_shuffle_counts(rows, monkeypatch):
    settings = replace(SMALL_FOREST, bootstrap=False)
    requests = [("all", settings), ("all", replace(settings, min_samples_leaf=200))]
    requests.append(("all", SMALL_FOREST))
    expected = ForestTrainer(rows, COLUMN_ROLES, {"all": TrainingSet()}).fit(requests)
    monkeypatch.setattr(levels, "BLOCK_ROWS", 250)
    monkeypatch.setattr(levels, "MIN_SHARES", 4)
    monkeypatch.setattr(levels, "LANE_BYTES", 20_000)
    monkeypatch.setattr(kernels, "MAX_BIT_SETS", 0)
    monkeypatch.setattr(kernels, "MAX_DENSE_CELLS", 0)
    monkeypatch.setattr(levels, "FAN_IN", 3)
    actual = ForestTrainer(rows, COLUMN_ROLES, {"all": TrainingSet()}).fit(requests)
    for pair in zip(expected, actual):
        assert_same_forest(*pair)


def test_forest_depends_on_seed_but_not_on_partitioning(rows):
    forest = fit_forest(rows, COLUMN_ROLES, SMALL_FOREST)
    reordered_df = rows.orderBy(desc("a")).repartition(3)
    assert_same_forest(forest, fit_forest(reordered_df, COLUMN_ROLES, SMALL_FOREST))
    assert not np.array_equal(
        forest.cuts, fit_forest(rows, COLUMN_ROLES, SMALL_FOREST, seed=7).cuts
    )
    assert len(np.unique(forest.cuts, axis=0)) == SMALL_FOREST.n_estimators


def test_batched_training_matches_individual_training(rows, monkeypatch):
    trainer = ForestTrainer(
        rows, COLUMN_ROLES, {"all": TrainingSet(), "odd": TrainingSet(rows.id % 2)}
    )
    requests = [
        ("all", SMALL_FOREST),
        ("all", replace(SMALL_FOREST, n_estimators=5, min_samples_split=900)),
        ("all", replace(SMALL_FOREST, criterion="entropy")),
        ("odd", replace(SMALL_FOREST, max_depth=2)),
    ]
    batched_forests = trainer.fit(requests)
    monkeypatch.setattr(training, "MAX_LEAVES", SMALL_FOREST.leaves)
    for pair in zip(batched_forests, trainer.fit(requests), strict=True):
        assert_same_forest(*pair)
    with pytest.raises(ValueError, match="at most"):
        trainer.fit([("all", replace(SMALL_FOREST, max_depth=5))])


def test_frequency_weights_match_repeated_rows(rows, table):
    copies = col("id") % 3
    (forest,) = fit_forests(
        rows, COLUMN_ROLES, {"some": TrainingSet(copies)}, SMALL_FOREST
    ).values()
    repeated_df = rows.withColumn(
        "copy", explode(array_repeat(lit(0), copies.cast("int")))
    )
    assert_same_forest(forest, fit_forest(repeated_df, COLUMN_ROLES, SMALL_FOREST))
    features_pdf = table.loc[
        table.index.repeat(table.id % 3), list(COLUMN_ROLES.features)
    ]
    assert forest.train_rows == len(features_pdf)
    assert forest.means == pytest.approx(features_pdf.mean().to_numpy())
    assert forest.deviations == pytest.approx(features_pdf.std(ddof=0).to_numpy())


def test_excluded_features_are_never_used(rows):
    (forest,) = fit_forests(
        rows, COLUMN_ROLES, {"blind": TrainingSet(withheld=["a"])}
    ).values()
    assert forest.importances()["a"] == 0
    perturbed_df = rows.withColumn("a", -col("a"))
    assert np.array_equal(predicted(forest, rows), predicted(forest, perturbed_df))


def test_histogram_shuffle_size_is_independent_of_block_count(rows, monkeypatch):
    shuffle_bytes = []
    original = levels.BinnedBlocks.histogram_parts

    def record_shuffle_bytes(*args):
        shuffle_bytes.append(original(*args).agg(F.sum(length("histogram"))).first()[0])
        return original(*args)

    monkeypatch.setattr(levels.BinnedBlocks, "histogram_parts", record_shuffle_bytes)
    monkeypatch.setattr(levels, "CORES_PER_SHARE", 1000)
    for block_rows in (5000, 50):
        monkeypatch.setattr(levels, "BLOCK_ROWS", block_rows)
        fit_forest(rows, COLUMN_ROLES, replace(SMALL_FOREST, max_depth=1))
    assert shuffle_bytes[0] == shuffle_bytes[1]


def test_task_receives_one_block_per_arrow_batch(spark, monkeypatch):
    monkeypatch.setattr(levels, "BLOCK_ROWS", 200_000)
    monkeypatch.setattr(levels, "CORES_PER_SHARE", 1000)
    df = spark.range(900_000).selectExpr(
        "id", "id % 1000 x", "id div 1000 y", "id % 2 label"
    )
    trainer = ForestTrainer(
        df, ColumnRoles("id", ["x", "y"], "label"), {"all": TrainingSet()}
    )

    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    sizes = trainer._blocks._frame.mapInArrow(get_batch_sizes, "size long").toPandas()[
        "size"
    ]
    assert sizes.max() < sizes.sum() / 3


@pytest.mark.parametrize("values", [255, 256, 5000])
def test_splits_off_rare_values_at_any_cardinality(spark, values):
    df = spark.range(200_000).selectExpr("id", f"if(id < {values}, id, 0) AS x")
    df = df.selectExpr("*", "id % 997 AS noise", "bigint(x > 0) AS label")
    forest = fit_forest(
        df,
        ColumnRoles("id", ["x", "noise"], "label"),
        replace(SINGLE_TREE, max_depth=1),
    )
    assert len(forest.thresholds[0]) == values and forest.importances()["x"] == 1
    assert forest.predict(df).where("prediction <> label").isEmpty()


def test_feature_quantization_is_opt_in(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id", "sqrt(id) AS x", "bigint(id > 15000) AS label"
    )
    exact = fit_forest(df, ColumnRoles("id", ["x"], "label"), SINGLE_TREE)
    assert exact.predict(df).where("prediction <> label").isEmpty()
    monkeypatch.setattr(training, "MAX_VALUES", 1000)
    with pytest.raises(ValueError, match="precision_bits"):
        fit_forest(df, ColumnRoles("id", ["x"], "label"), SINGLE_TREE)
    quantized = fit_forest(
        df, ColumnRoles("id", ["x"], "label", precision_bits=8), SINGLE_TREE
    )
    assert quantized.predict(df).where("prediction <> label").count() <= 20_000 / 255


def test_held_out_rows_do_not_leak_into_training(rows):
    rows = rows.withColumn("a", col("a") + col("id") / 3000)
    is_train = col("id") % 5 > 0
    training_sets = {"fold": TrainingSet(is_train), "all": TrainingSet()}
    fold_forest = fit_forests(rows, COLUMN_ROLES, training_sets, SMALL_FOREST)["fold"]
    standalone_forest = fit_forest(
        rows.where(is_train).repartition(3), COLUMN_ROLES, SMALL_FOREST
    )
    assert predicted(fold_forest, rows) == pytest.approx(
        predicted(standalone_forest, rows)
    )


def test_long_tail_does_not_prevent_splits_on_frequent_values(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 5000, 1000 + id, id % 10) AS x")
    df = df.selectExpr("*", "hash(id) AS noise", "bigint(x = 4) AS label")
    forest = fit_forest(df, ColumnRoles("id", ["x", "noise"], "label"), SINGLE_TREE)
    assert forest.predict(df).where("prediction <> label").isEmpty()


@pytest.mark.parametrize("copies", [1, 6, 32, 500])
def test_bootstrap_draws_are_poisson(copies):
    size, rng = 200_000, np.random.default_rng(0)
    hashes = rng.integers(2**64, size=size, dtype=np.uint64)
    row_indices, draws = kernels.bootstrap(
        np.arange(size), np.full(size, copies), hashes, rng
    )
    draws_per_row = np.bincount(row_indices, draws, size)
    assert (draws_per_row.mean(), draws_per_row.var()) == pytest.approx(
        (copies, copies), rel=0.02
    )
    assert (draws_per_row == 0).mean() == pytest.approx(np.exp(-copies), abs=0.005)


def test_fits_on_two_rows(spark):
    df = create_df(spark, [(0, 1, 0, 0, 0, 0), (1, 2, 0, 0, 0, 1)], TRAINING_SCHEMA)
    assert predicted(fit_forest(df, COLUMN_ROLES, SINGLE_TREE), df).tolist() == [0, 1]
    assert np.isfinite(predicted(fit_forest(df, COLUMN_ROLES, SMALL_FOREST), df)).all()


def test_single_class_gives_constant_predictions(rows):
    forest = fit_forest(rows.where("label = 1"), COLUMN_ROLES, SMALL_FOREST)
    assert set(predicted(forest, rows)) == {1.0}
    assert set(forest.importances().values()) == {0.0}


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda df: df.limit(0), "no rows"),
        (lambda df: df.withColumn("a", nullif("a", lit(3))), "every feature"),
        (lambda df: df.withColumn("a", lit(None).cast("long")), "every feature"),
        (lambda df: df.withColumn("label", col("label") * 2), "0 or 1"),
    ],
)
def test_rejects_invalid_training_data(rows, damage, message):
    with pytest.raises(ValueError, match=message):
        fit_forest(damage(rows), COLUMN_ROLES)


@pytest.mark.parametrize(
    "setting", [{"max_depth": 0}, {"criterion": "mse"}, {"max_features": "3"}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ForestSettings(**setting)


def test_base_probability_plus_contributions_equals_predicted_probability(rows):
    (forest,) = fit_forests(
        rows, COLUMN_ROLES, {"": TrainingSet(withheld=["b"])}, SMALL_FOREST
    ).values()
    scored_pdf = (
        forest.predict(rows).withColumn("moves", forest.contributions()).toPandas()
    )
    contribs = pd.DataFrame(scored_pdf.moves.tolist(), columns=COLUMN_ROLES.features)
    total = forest.base_probability() + contribs.sum(axis=1)
    assert total.to_numpy() == pytest.approx(scored_pdf.probability.to_numpy())
    assert (contribs.b == 0).all()
    assert (
        contribs.flag[scored_pdf.flag == 0].max()
        < 0
        < contribs.flag[scored_pdf.flag == 1].min()
    )


def test_predict_validates_signature_and_propagates_nulls(spark, rows):
    forest = fit_forest(rows, COLUMN_ROLES, SMALL_FOREST)
    unseen_df = create_df(
        spark,
        [(n, a, 1, 1, 1, 0) for n, a in enumerate([None, 999, 29])],
        TRAINING_SCHEMA,
    )
    null_row, out_of_range_row, max_row = (
        forest.predict(unseen_df).orderBy("id").collect()
    )
    assert null_row.probability is None and null_row.prediction is None
    assert out_of_range_row.probability == max_row.probability
    with pytest.raises(SchemaError, match="flag"):
        forest.predict(rows.drop("flag"))
    with pytest.raises(SchemaError, match="a is string"):
        forest.predict(rows.withColumn("a", col("a").cast("string")))


def test_saved_model_round_trips_without_overwriting_earlier_versions(
    spark, rows, tmp_path
):
    model_dir = str(tmp_path / "model")
    forest = fit_forest(rows, COLUMN_ROLES, SMALL_FOREST)
    assert latest_model_path(spark, model_dir) is None
    v1_path, v2_path = (save_model(forest, model_dir, rows, "id") for _ in range(2))
    assert v1_path != v2_path == latest_model_path(spark, model_dir)
    loaded = load_model(spark, v1_path)
    assert (loaded.settings, loaded.signature) == (forest.settings, forest.signature)
    assert np.array_equal(predicted(loaded, rows), predicted(forest, rows))
    assert_same_rows(
        load_input_examples(spark, v1_path),
        rows.where("id < 5").select(*COLUMN_ROLES.features),
    )


def test_save_model_raises_on_write_failure(rows, tmp_path):
    (tmp_path / "a_file").touch()
    with pytest.raises(Exception, match="a_file"):
        save_model(
            fit_forest(rows, COLUMN_ROLES, SINGLE_TREE),
            str(tmp_path / "a_file"),
            rows,
            "id",
        )


def test_cross_validation_matches_fitting_each_fold_separately(rows):
    cv = CrossValidation(rows, COLUMN_ROLES, folds=3)
    fold = assign_stratified_folds(rows, "id", ["label"], 3)
    accuracies = []
    for fold_id in range(3):
        forest = fit_forest(rows.where(fold != fold_id), COLUMN_ROLES, SINGLE_TREE)
        scored_pdf = forest.predict(rows.where(fold == fold_id)).toPandas()
        accuracies.append((scored_pdf.prediction == scored_pdf.label).mean())
    stump_accuracy, tree_accuracy = cv.accuracies(
        [replace(SINGLE_TREE, max_depth=1), SINGLE_TREE]
    )
    assert stump_accuracy != tree_accuracy == pytest.approx(np.mean(accuracies))
    with pytest.raises(ValueError, match="enough rows"):
        CrossValidation(rows.where("id < 4"), COLUMN_ROLES)


def test_folds_are_scored_without_rescanning_input(spark, rows, monkeypatch):
    monkeypatch.setattr(levels, "BLOCK_ROWS", 400)
    monkeypatch.setattr(levels, "SLICE_ROWS", 30)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cv = CrossValidation(
        rows.mapInArrow(count_rows, rows.schema), COLUMN_ROLES, folds=3
    )
    candidates = [SMALL_FOREST, SINGLE_TREE]
    rows_read_in_setup = rows_read.value
    actual = cv.outcomes(candidates).collect()
    assert rows_read.value == rows_read_in_setup > 0

    fold = assign_stratified_folds(rows, "id", ["label"], 3)
    trainer = ForestTrainer(
        rows, COLUMN_ROLES, {n: TrainingSet(fold != n) for n in range(3)}
    )
    forests = trainer.fit(
        [(fold_id, settings) for fold_id in range(3) for settings in candidates]
    )
    for fold_id in range(3):
        fold_forests = dict(enumerate(forests[2 * fold_id : 2 * fold_id + 2]))
        expected = compute_confusion_counts(
            fold_forests, "candidate", rows.where(fold == fold_id), "label"
        ).collect()
        assert sorted(row[1:] for row in actual if row.fold == fold_id) == sorted(
            expected
        )


def test_baseline_agrees_with_mllib_random_forest(spark):
    train_df, test_df = model.split_train_test(model.examples(spark, SMALL))
    vector = array_to_vector(feature_array(FEATURES))
    weight = balancing_weight(train_df, ["income"])
    weighted_df = train_df.withColumns({"features": vector, "weight": weight})
    mllib_model = RandomForestClassifier(
        labelCol="income",
        weightCol="weight",
        numTrees=50,
        maxDepth=8,
        featureSubsetStrategy="3",
        maxBins=128,
        seed=42,
    ).fit(weighted_df)
    baseline_df = fit_forest(train_df, model.INCOME_COLUMN_ROLES).predict(
        test_df, prefix="our_"
    )
    comparison = mllib_model.transform(baseline_df.withColumn("features", vector))
    comparison = comparison.select("income", "prediction", "our_prediction").toPandas()
    assert (comparison.prediction == comparison.our_prediction).mean() > 0.96
    for _, group in comparison.groupby("income"):
        assert group.our_prediction.mean() == pytest.approx(
            group.prediction.mean(), abs=0.02
        )
