"""Jobs that train, validate, tune, save and apply the income model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from fairlake.census import layers, revisions, views
from fairlake.census.model import (
    INCOME_COLUMN_ROLES,
    resolve_model_path,
    examples,
    ensure_baseline_model,
    score_records,
    split_train_test,
)
from fairlake.census.rules import FULL
from fairlake.census.schemas import FEATURES, KEY, LABEL, read_input
from fairlake.functions.numbers import sum_where
from fairlake.learning.forest import predict_label, probabilities
from fairlake.learning.search import SearchConfig, tune
from fairlake.learning.settings import BASELINE_SETTINGS, ForestSettings, SearchSpace
from fairlake.learning.store import load_model, save_model
from fairlake.learning.training import fit_forest
from fairlake.learning.validation import CrossValidation
from fairlake.operators import metrics, trials
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.features import is_complete
from fairlake.operators.joins import union_named_frames
from fairlake.operators.profiling import value_counts
from fairlake.schema import LONG, DOUBLE, STRING, build_schema
from fairlake.session import run_concurrently, materialize
from fairlake.sources.lake import Lake

BEST_ON_RECORD = "best_on_record"
REFIT_REPORT = build_schema(
    trial_run_id=STRING,
    **trials.HYPERPARAMETER_TYPES,
    train_rows=LONG,
    recall_low=DOUBLE,
    recall_high=DOUBLE,
    reload_mismatches=LONG,
)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline, a class-weighted random forest, and score the held-out records."""
    train_df, test_df = split_train_test(examples(spark, data_dir))
    scored_df = fit_forest(train_df, INCOME_COLUMN_ROLES).predict(test_df)
    return scored_df.select(
        KEY, "sex", col(LABEL).alias("label"), "probability", "prediction"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline's accuracy by five-fold stratified cross-validation."""
    validation = CrossValidation(examples(spark, data_dir), INCOME_COLUMN_ROLES)
    return validation.outcomes([BASELINE_SETTINGS]).select(
        col("fold").cast("long"),
        (validation.train_rows() - metrics.total()).alias("train_rows"),
        metrics.total().alias("test_rows"),
        metrics.labelled(1).alias("test_high"),
        metrics.outcome_count(1, 1).alias("correct_high"),
        metrics.outcome_count(0, 0).alias("correct_low"),
        metrics.accuracy().alias("accuracy"),
        avg(metrics.accuracy())
        .over(Window.partitionBy("candidate"))
        .alias("cv_accuracy"),
    )


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Tune seven forest hyperparameters, log every trial, then refit and save the best model.

    If interrupted, a rerun on the same lake resumes from the logged trials.
    """
    examples_df = examples(spark, data_dir)
    result = tune(
        lake or Lake.scratch(spark),
        examples_df,
        INCOME_COLUMN_ROLES,
        "income",
        search=search,
    )
    is_best = (col("trial") == result.best_trial).alias("is_best")
    return result.trials.select(
        "trial", *trials.HYPERPARAMETER_TYPES, "cv_accuracy", is_best
    )


def refit_and_save(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Refit the best logged trial on all rows, save it and compare predictions after reloading."""
    eligible_df = trials.scored_trials(views.run_log(spark, data_dir)).filter(
        SearchSpace().contains()
    )
    best_trial = (
        eligible_df.orderBy(trials.best_trial_sort_key())
        .select("trial_run_id", *trials.HYPERPARAMETER_TYPES)
        .first()
    )
    if best_trial is None:
        return create_local_dataframe(spark, [], REFIT_REPORT)

    examples_df = examples(spark, data_dir)
    settings = ForestSettings(
        **{name: best_trial[name] for name in trials.HYPERPARAMETER_TYPES}
    )
    fitted_model = fit_forest(examples_df, INCOME_COLUMN_ROLES, settings)
    model_dir = (lake or Lake.scratch(spark)).folder("models", BEST_ON_RECORD)
    loaded_model = load_model(
        spark, save_model(fitted_model, model_dir, examples_df, KEY)
    )

    distinct_df = value_counts(
        examples_df.withColumnRenamed(LABEL, "label"), [*FEATURES, "label"]
    )
    scored_df = loaded_model.predict(
        fitted_model.predict(distinct_df, prefix="fitted_")
    )
    is_mismatch = ~col("probability").eqNullSafe(col("fitted_probability"))
    mismatch_count = sum_where(is_mismatch, col("total")).alias("mismatches")
    counts_df = metrics.outcomes(scored_df, [], mismatch_count, weight=col("total"))
    metrics_df = counts_df.select(
        metrics.total(), metrics.recall(0), metrics.recall(1), "mismatches"
    )
    return create_local_dataframe(
        spark, [(*best_trial, *metrics_df.first())], REFIT_REPORT
    )


def score_table(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    model: str | None = None,
) -> DataFrame:
    """Load a saved model and predict income classes for a new, unlabelled batch.

    ``model`` is a path, or a run ID or name in the lake. It defaults to this census's baseline.
    """
    forest = load_model(
        spark, resolve_model_path(lake or Lake.scratch(spark), data_dir, model)
    )
    features_df = read_input(spark, data_dir, "census_features")
    return score_records(features_df, views.load_codebook(spark, data_dir), forest)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    model: str | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Score a batch with a saved model, adding its ``n_estimators`` and ``max_depth`` to each row.

    If ``model`` is omitted, a ``tuned`` and a ``refit`` model are saved first and both are applied.
    """
    lake, model_refs = lake or Lake.scratch(spark), {model: model}
    if model is None:
        tuning_result, refit_df = run_concurrently(
            spark,
            lambda: tune(
                lake,
                examples(spark, data_dir),
                INCOME_COLUMN_ROLES,
                "income",
                search=search,
            ),
            lambda: refit_and_save(spark, data_dir, lake),
        )
        model_refs = {"tuned": tuning_result.run.run_id}
        if not refit_df.isEmpty():
            model_refs["refit"] = BEST_ON_RECORD
    features_df = read_input(spark, data_dir, "census_features")
    codebook = views.load_codebook(spark, data_dir)

    def score_with(model_ref: str) -> DataFrame:
        forest = load_model(spark, resolve_model_path(lake, data_dir, model_ref))
        scored_df = score_records(features_df, codebook, forest)
        size_columns = (
            lit(getattr(forest.settings, name)).cast("long").alias(name)
            for name in ("n_estimators", "max_depth")
        )
        return scored_df.select(KEY, *size_columns, *scored_df.drop(KEY).columns)

    return union_named_frames(
        "model_name",
        {name: score_with(model_ref) for name, model_ref in model_refs.items()},
    )


def retrain_on_revisions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply revisions to gold, retrain, and compare the old and new models on a new batch.

    The old model stays in the lake as ``baseline``, and the new one is saved as ``revised``.
    """
    lake = lake or Lake.scratch(spark)
    codebook = views.load_codebook(spark, data_dir)
    baseline_path = ensure_baseline_model(lake, data_dir)
    layers.ensure_gold(lake, data_dir)
    revisions.refresh_gold(
        lake, read_input(spark, data_dir, "census_revisions"), codebook
    )
    train_df = (
        layers.get_layer_table(lake, "gold", FULL).read().filter(is_complete(FEATURES))
    )
    revised_path = save_model(
        fit_forest(train_df, INCOME_COLUMN_ROLES),
        lake.folder("models", "revised"),
        train_df,
        KEY,
    )
    forests = {
        "before": load_model(spark, baseline_path),
        "after": load_model(spark, revised_path),
    }

    features_df = read_input(spark, data_dir, "census_features")
    labelled_df = features_df.join(read_input(spark, data_dir, "census_targets"), KEY)
    test_df = materialize(layers.build_flagged_gold(labelled_df, codebook)).filter(
        is_complete(FEATURES)
    )
    distinct_df = value_counts(
        test_df.withColumnRenamed(LABEL, "label"), [*FEATURES, "label"]
    )
    probabilities_df = distinct_df.withColumn(
        "chances", probabilities(list(forests.values()))
    )
    version_structs = (
        struct(
            lit(name).alias("model_version"),
            lit(forest.train_rows).cast("long").alias("train_rows"),
            predict_label(col("chances")[index]).alias("prediction"),
            predict_label(col("chances")[1 - index]).alias("other"),
        )
        for index, (name, forest) in enumerate(forests.items())
    )
    scored_df = probabilities_df.select(
        "sex", "label", "total", inline(array(*version_structs))
    )
    group_columns = ["model_version", "sex", "train_rows"]
    weight = col("total")
    only_high = sum_where(col("prediction") > col("other"), weight).alias("only_high")
    return metrics.outcomes(scored_df, group_columns, only_high, weight=weight).select(
        *group_columns,
        metrics.total().alias("test_rows"),
        metrics.labelled(1).alias("test_high"),
        "true_high",
        "false_high",
        "only_high",
        metrics.accuracy().alias("accuracy"),
    )
