"""Jobs that train several forests to measure the effect of data imbalance and compare mitigations.

The forests in a study are trained together and share the same passes over the data.
"""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fairlake.census import layers, model, rules, views
from fairlake.census.model import INCOME_COLUMN_ROLES
from fairlake.census.rules import BIASED, FULL, MAN, WOMAN, WOMEN_KEEP_FRACTION
from fairlake.census.schemas import FEATURES, KEY, LABEL, read_input
from fairlake.functions.numbers import sum_where
from fairlake.learning.forest import (
    Forest,
    predict_label,
    compute_confusion_counts,
    probabilities,
)
from fairlake.learning.search import SearchConfig, tune
from fairlake.learning.store import load_model
from fairlake.learning.tracking import run_log_table
from fairlake.learning.training import TrainingSet, fit_forest, fit_forests
from fairlake.operators import metrics, sampling, trials
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.features import is_complete
from fairlake.operators.profiling import value_counts
from fairlake.operators.strata import lookup_by_stratum
from fairlake.schema import LONG, DOUBLE, STRING, build_schema
from fairlake.session import checkpoint, run_concurrently
from fairlake.sources.folders import signature
from fairlake.sources.lake import Lake

EXPERIMENT_REPORTS = ("cohort_classification", "cohort_confusion", "bias_runs")
BIAS_RUNS = build_schema(
    run_name=STRING,
    run_id=STRING,
    model_path=STRING,
    train_rows=LONG,
    cv_accuracy=DOUBLE,
)

KEEP_PERCENTS = (0, 10, 25, 50, 100)

# Features excluded from the sex-blind models. The relationship column is the closest proxy for
# sex because of its "Husband" and "Wife" values.
WITHHELD_FEATURES = {
    "all": (),
    "no_sex": ("sex",),
    "no_sex_relationship": ("sex", "relationship"),
}


def _lookup_by_name(column: str, values: Mapping[Hashable, int]) -> Column:
    """Map each name in ``column`` to its integer in ``values``."""
    return lookup_by_stratum(
        [column], {(name,): value for name, value in values.items()}
    ).cast("long")


def _train_row_count(column: str, forests: Mapping[Hashable, Forest]) -> Column:
    return _lookup_by_name(
        column, {name: forest.train_rows for name, forest in forests.items()}
    )


def _rate_for_sex(sex: int, rate: str) -> Column:
    return F.max(when(col("sex") == sex, col(rate)))


def _rates_by_sex(
    forests: Mapping[Hashable, Forest], column: str, test_df: DataFrame
) -> DataFrame:
    counts_df = compute_confusion_counts(forests, column, test_df, LABEL, by=["sex"])
    return counts_df.select(
        column, "sex", metrics.correct().alias("correct"), *metrics.rate_exprs()
    )


def _test_metric_exprs() -> list[Column]:
    """Return aggregate expressions over one forest's :func:`_rates_by_sex` rows."""
    return [
        F.sum("scored").alias("test_rows"),
        (F.sum("correct") / F.sum("scored")).alias("accuracy"),
        _rate_for_sex(WOMAN, "tpr").alias("recall_women"),
        _rate_for_sex(MAN, "tpr").alias("recall_men"),
    ]


def _fit_forest_per_variant(rows: DataFrame) -> dict[str, Forest]:
    return fit_forests(
        rows,
        INCOME_COLUMN_ROLES,
        {FULL: TrainingSet(), BIASED: TrainingSet(col("in_biased"))},
    )


def _experiment_fingerprint(
    spark: SparkSession, data_dir: str, search: SearchConfig
) -> str:
    return signature(views.gold_source_fingerprint(spark, data_dir), search)


def _load_or_run_experiment(
    lake: Lake, data_dir: str, search: SearchConfig
) -> list[DataFrame]:
    """Return the ``EXPERIMENT_REPORTS``, running the experiment if any is missing or stale."""
    fingerprint = _experiment_fingerprint(lake.spark, data_dir, search)
    tables = [lake.table("reports", name) for name in EXPERIMENT_REPORTS]
    if not all(table.is_from(fingerprint) for table in tables):
        bias_experiment(lake.spark, data_dir, lake, search)
    return [table.read() for table in tables]


def bias_experiment(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Tune, train and save a forest on each dataset variant, then score both on high-income women.

    The cohort comes from the full table, so 80% of it is in the unbiased model's training set;
    :func:`holdout_bias_comparison` compares on held-out rows only. Each model's detailed results
    are written to ``reports.cohort_classification`` and ``reports.cohort_confusion``, and its run
    ID and path to ``reports.bias_runs``.
    """
    lake, fingerprint = lake or Lake.scratch(spark), _experiment_fingerprint(
        spark, data_dir, search
    )
    layers.write_all_layers(
        lake,
        read_input(spark, data_dir, "census"),
        views.load_codebook(spark, data_dir),
    )
    full_df, biased_df = (
        layers.get_layer_table(lake, "gold", variant)
        .read()
        .filter(is_complete(FEATURES))
        for variant in (FULL, BIASED)
    )
    train_df, _ = model.split_train_test(full_df)
    results = run_concurrently(
        spark,
        lambda: tune(
            lake, biased_df, INCOME_COLUMN_ROLES, "income_biased", "Biased", search
        ),
        lambda: tune(
            lake, train_df, INCOME_COLUMN_ROLES, "income_unbiased", "Unbiased", search
        ),
    )
    runs = {result.run.run_name: result for result in results}

    forests = {
        name: load_model(spark, result.model_path) for name, result in runs.items()
    }
    cohort_df = full_df.filter(rules.evaluation_cohort())
    counts_df = checkpoint(
        compute_confusion_counts(forests, "run_name", cohort_df, LABEL)
    )
    runs_df = create_local_dataframe(
        spark,
        [
            (
                name,
                result.run.run_id,
                result.model_path,
                forests[name].train_rows,
                result.cv_accuracy,
            )
            for name, result in runs.items()
        ],
        BIAS_RUNS,
    )
    reports = (
        metrics.classification_report(counts_df, ["run_name"]),
        metrics.confusion_matrix(counts_df, ["run_name"]),
        runs_df,
    )
    for name, report_df in zip(EXPERIMENT_REPORTS, reports):
        lake.table("reports", name).replace(report_df, source=fingerprint)
    return (
        runs_df.join(counts_df, "run_name", "left")
        .fillna(0)
        .select(
            "run_name",
            "train_rows",
            metrics.total().alias("cohort_rows"),
            "cv_accuracy",
            metrics.predicted(1).alias("predicted_high"),
            metrics.predicted(0).alias("predicted_low"),
            metrics.accuracy().alias("accuracy"),
        )
    )


def cohort_reports(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each experiment model's classification report and confusion matrix on the cohort."""
    report_df, confusion_df, _ = _load_or_run_experiment(
        lake or Lake.scratch(spark), data_dir, search
    )
    class_counts_df = confusion_df.groupBy(
        "run_name", col("label").cast("string").alias("entry")
    ).agg(
        sum_where(col("prediction") == 0, col("total")).alias("predicted_low"),
        sum_where(col("prediction") == 1, col("total")).alias("predicted_high"),
    )
    return report_df.join(class_counts_df, ["run_name", "entry"], "left")


def experiment_winners(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the best logged trial of each hyperparameter search in the bias experiment."""
    lake = lake or Lake.scratch(spark)
    *_, runs_df = _load_or_run_experiment(lake, data_dir, search)
    run_lookup_df = broadcast(runs_df.select("run_id", "train_rows"))
    trials_df = run_log_table(lake).read().join(run_lookup_df, "run_id")
    sorted_trials = sort_array(collect_list(struct("trial", "cv_accuracy")))
    scores_df = trials_df.groupBy("run_id", "train_rows").agg(
        sorted_trials.cv_accuracy.alias("trial_scores")
    )
    best_df = trials.best_trials(trials_df).join(scores_df, "run_id")
    run_columns = "run_name", "train_rows", "scored_trials"
    return best_df.select(
        *run_columns,
        "trial",
        *trials.HYPERPARAMETER_TYPES,
        "cv_accuracy",
        "trial_scores"
    )


def holdout_bias_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the biased and unbiased models' predictions for each held-out record."""
    train_df, test_df = model.split_train_test(model.examples(spark, data_dir))
    forests = _fit_forest_per_variant(train_df)
    return test_df.withColumn(
        "both", probabilities([forests[FULL], forests[BIASED]])
    ).select(
        KEY,
        "sex",
        col(LABEL).alias("label"),
        predict_label(col("both")[0]).alias("unbiased_prediction"),
        predict_label(col("both")[1]).alias("biased_prediction"),
    )


def rebalance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a baseline, a model with women undersampled, and two that rebalance that sample.

    The test set is split off first, so it is unaffected by sampling and weighting.
    """
    train_df, test_df = model.split_train_test(model.examples(spark, data_dir))
    strata_columns = ["sex", LABEL]
    sample_mask = sampling.undersampling_mask(
        KEY, col("sex") == WOMAN, WOMEN_KEEP_FRACTION
    )
    repeat_counts = when(
        sample_mask,
        sampling.oversampling_counts(train_df.filter(sample_mask), KEY, strata_columns),
    )
    scenarios = {
        "baseline": TrainingSet(),
        "undersampled": TrainingSet(sample_mask),
        "oversampled": TrainingSet(repeat_counts, balance=()),
        "reweighted": TrainingSet(sample_mask, balance=strata_columns),
    }
    forests = fit_forests(train_df, INCOME_COLUMN_ROLES, scenarios)
    gap_exprs = (
        F.abs(_rate_for_sex(MAN, rate) - _rate_for_sex(WOMAN, rate)).alias(name)
        for name, rate in (
            ("parity_gap", "selection_rate"),
            ("tpr_gap", "tpr"),
            ("fpr_gap", "fpr"),
        )
    )
    return (
        _rates_by_sex(forests, "scenario", test_df)
        .groupBy("scenario", _train_row_count("scenario", forests).alias("train_rows"))
        .agg(*_test_metric_exprs(), *gap_exprs)
    )


def imbalance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall for high-income women as more of them are retained in the training data."""
    train_df, test_df = model.split_train_test(model.examples(spark, data_dir))
    in_cohort = rules.evaluation_cohort()
    fractions = [percent / 100 for percent in KEEP_PERCENTS]
    sample_masks = zip(
        KEEP_PERCENTS,
        sampling.nested_sample_masks(train_df.filter(in_cohort), KEY, fractions),
    )
    training_sets = {
        percent: TrainingSet(~in_cohort | mask) for percent, mask in sample_masks
    }
    forests = fit_forests(train_df, INCOME_COLUMN_ROLES, training_sets)
    train_rows = _train_row_count("keep_percent", forests)
    return (
        _rates_by_sex(forests, "keep_percent", test_df)
        .groupBy(
            col("keep_percent").cast("long").alias("keep_percent"),
            (train_rows - forests[0].train_rows).alias("cohort_kept"),
            train_rows.alias("train_rows"),
        )
        .agg(*_test_metric_exprs())
    )


def sex_blind_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether excluding sex, alone or with its closest proxy, mitigates training data bias."""
    train_df, test_df = model.split_train_test(model.examples(spark, data_dir))
    training_sets = {
        name: TrainingSet(withheld=withheld)
        for name, withheld in WITHHELD_FEATURES.items()
    }
    forests = fit_forests(
        train_df.filter("in_biased"), INCOME_COLUMN_ROLES, training_sets
    )
    feature_counts = {
        name: len(FEATURES) - len(withheld)
        for name, withheld in WITHHELD_FEATURES.items()
    }
    return (
        _rates_by_sex(forests, "feature_set", test_df)
        .groupBy(
            "feature_set",
            _lookup_by_name("feature_set", feature_counts).alias("feature_count"),
        )
        .agg(*_test_metric_exprs())
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the forest trained on each dataset variant."""
    ranked_rows = []
    for variant, forest in _fit_forest_per_variant(
        views.build_complete_gold_rows(spark, data_dir)
    ).items():
        sorted_importances = sorted(
            forest.importances().items(), key=lambda pair: (-pair[1], pair[0])
        )
        ranked_rows += [
            (variant, *pair, rank)
            for rank, pair in enumerate(sorted_importances, start=1)
        ]
    schema = build_schema(
        variant=STRING, feature_name=STRING, importance=DOUBLE, place=LONG
    )
    return create_local_dataframe(spark, ranked_rows, schema)


def sex_flip_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions that change when only the recorded sex is flipped."""
    examples_df = model.examples(spark, data_dir)
    forests = _fit_forest_per_variant(examples_df)
    probabilities_expr = probabilities(list(forests.values()))
    counterfactual_df = value_counts(examples_df, FEATURES).withColumn(
        "recorded_sex", col("sex")
    )
    for sex_name, sex_code in (("woman", WOMAN), ("man", MAN)):
        counterfactual_df = counterfactual_df.withColumn(
            "sex", lit(sex_code)
        ).withColumn(sex_name, probabilities_expr)
    per_model = inline(arrays_zip(lit(list(forests)).alias("variant"), "woman", "man"))
    high_as_woman = predict_label(col("woman")) == 1
    high_as_man = predict_label(col("man")) == 1

    def count_records(condition: Column) -> Column:
        return sum_where(condition, col("total"))

    return (
        counterfactual_df.select(col("recorded_sex").alias("sex"), "total", per_model)
        .groupBy("variant", "sex")
        .agg(
            F.sum("total").alias("record_count"),
            count_records(high_as_woman).alias("high_as_woman"),
            count_records(high_as_man).alias("high_as_man"),
            count_records(high_as_woman & ~high_as_man).alias("only_as_woman"),
            count_records(high_as_man & ~high_as_woman).alias("only_as_man"),
        )
    )


def explain_cohort_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions for the high-income women the biased model misclassifies.

    The output has one row per record and feature. ``base_probability`` plus a record's ten
    contributions equals its ``probability``, and ``place`` 1 is the most negative contribution.
    """
    examples_df = model.examples(spark, data_dir)
    forest = fit_forest(examples_df.filter("in_biased"), INCOME_COLUMN_ROLES)
    false_negatives_df = forest.predict(
        examples_df.filter(rules.evaluation_cohort())
    ).filter(col("prediction") == 0)
    contributions = arrays_zip(
        forest.contributions().alias("contribution"),
        lit(list(FEATURES)).alias("feature_name"),
        array(*FEATURES).alias("feature_value"),
    )
    ranked_df = false_negatives_df.select(
        KEY, "probability", posexplode(sort_array(contributions))
    )
    return ranked_df.select(
        KEY,
        "col.feature_name",
        "col.feature_value",
        "col.contribution",
        (col("pos") + 1).cast("long").alias("place"),
        lit(forest.base_probability()).alias("base_probability"),
        "probability",
    )
