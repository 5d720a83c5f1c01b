"""Build and report on the run log, which has one typed row per hyperparameter search trial.

Raw tracking data comes in three tables: runs (searches and their trials), params (one row per
logged parameter) and metrics (one row per logged metric value).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    collect_set,
    count,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from fairlake.functions.text import format_flag, parse_count, parse_flag
from fairlake.operators.joins import find_hot_keys, salted_join
from fairlake.operators.running import OrderedGroups
from fairlake.schema import BOOLEAN, LONG, DOUBLE, STRING, build_schema
from fairlake.session import checkpoint

FINISHED = "FINISHED"
TRIALS_PER_SEARCH = 20

HYPERPARAMETER_TYPES = {
    "n_estimators": LONG,
    "max_depth": LONG,
    "max_features": STRING,
    "bootstrap": BOOLEAN,
    "criterion": STRING,
    "min_samples_split": LONG,
    "min_samples_leaf": LONG,
}

RUN_LOG_SCHEMA = build_schema(
    trial_run_id=STRING,
    experiment=STRING,
    run_id=STRING,
    run_name=STRING,
    trial=LONG,
    run_status=STRING,
    **HYPERPARAMETER_TYPES,
    cv_accuracy=DOUBLE,
)


def extract_trials(runs: DataFrame) -> DataFrame:
    """Return child runs named ``trial_<number>``, with the parent run's ID as ``run_id``."""
    return runs.select(
        F.col("run_id").alias("trial_run_id"),
        F.col("parent_run_id").alias("run_id"),
        parse_count(F.col("run_name"), prefix="trial_").alias("trial"),
        "run_status",
    ).dropna(subset=["run_id", "trial"])


def with_search_metadata(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the parent search's experiment and run name to each trial, dropping orphaned trials."""
    searches = runs.select("run_id", "experiment", "run_name")
    hot_keys = find_hot_keys(runs, "parent_run_id")
    return salted_join(trials, searches, "run_id", hot_keys, spread_by="trial_run_id")


def with_hyperparameters(trials: DataFrame, params: DataFrame) -> DataFrame:
    """Add each trial's hyperparameters as typed columns; missing or malformed values are null."""
    parsers = {LONG: parse_count, BOOLEAN: parse_flag, STRING: lambda col: col}
    param_name = F.col("param_name")
    param_value = F.col("param_value")
    pivot_exprs = (
        F.max(when(param_name == name, parsers[dtype](param_value))).alias(name)
        for name, dtype in HYPERPARAMETER_TYPES.items()
    )
    known_params = params.filter(param_name.isin(*HYPERPARAMETER_TYPES))
    hyperparameters = known_params.groupBy(F.col("run_id").alias("trial_run_id")).agg(
        *pivot_exprs
    )
    return trials.join(hyperparameters, "trial_run_id", "left")


def with_score(trials: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add each trial's latest ``cv_accuracy`` in [0, 1], breaking ties by the highest value."""
    value = F.col("metric_value")
    scores = (
        metrics.filter((F.col("metric_name") == "cv_accuracy") & value.between(0, 1))
        .groupBy(F.col("run_id").alias("trial_run_id"))
        .agg(max_by(value, struct("logged_at", value)).alias("cv_accuracy"))
    )
    return trials.join(scores, "trial_run_id", "left")


def run_log(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the run log from the raw tracking tables."""
    trials = with_search_metadata(extract_trials(runs), runs)
    return with_score(with_hyperparameters(trials, params), metrics).select(
        *RUN_LOG_SCHEMA.names
    )


def scored_trials(log: DataFrame) -> DataFrame:
    """Return finished trials that have a score. Reports only count these trials."""
    return log.filter(
        (F.col("run_status") == FINISHED) & F.col("cv_accuracy").isNotNull()
    )


def best_trial_sort_key() -> Column:
    """Return a sort key ordering by score descending, then trial number and run ID ascending."""
    return struct(-F.col("cv_accuracy"), "trial", "trial_run_id")


def best_trials(log: DataFrame) -> DataFrame:
    """Return the best trial and the number of scored trials for each search."""
    trial = struct("trial_run_id", "trial", *HYPERPARAMETER_TYPES, "cv_accuracy")
    search_columns = ["run_id", "experiment", "run_name"]
    return (
        scored_trials(log)
        .groupBy(*search_columns)
        .agg(
            count("*").alias("scored_trials"),
            min_by(trial, best_trial_sort_key()).alias("best"),
        )
        .select(*search_columns, "scored_trials", "best.*")
    )


def search_progress(log: DataFrame) -> DataFrame:
    """Return the running best score and the steps since it improved, per search and ``step``."""
    trials = scored_trials(log).select("trial_run_id", "run_id", "trial", "cv_accuracy")
    step = F.col("step")
    # Break ties by earliest step, so the running max only changes on a strict improvement.
    sort_key = struct("cv_accuracy", (-step).alias("earliness"))
    steps = (
        OrderedGroups.of(trials, ["run_id"], ["trial", "trial_run_id"])
        .with_row_number("step")
        .with_running_max("record", sort_key)
        .rows()
    )
    steps_since_best = step + F.col("record.earliness")
    return steps.select(
        "trial_run_id",
        "run_id",
        "trial",
        "step",
        "cv_accuracy",
        F.col("record.cv_accuracy").alias("best_so_far"),
        (steps_since_best == 0).alias("improved"),
        steps_since_best.alias("steps_since_best"),
    )


def parameter_effects(log: DataFrame) -> DataFrame:
    """Aggregate trial counts, scores and search wins by search name, hyperparameter and value."""
    trials = checkpoint(scored_trials(log))
    string_params = [
        (
            format_flag(F.col(name)) if dtype == BOOLEAN else F.col(name).cast("string")
        ).alias(name)
        for name, dtype in HYPERPARAMETER_TYPES.items()
    ]
    # Union the best trials instead of joining them, so a very large search cannot cause join skew.
    combined = trials.select("run_name", *string_params, "cv_accuracy").unionByName(
        best_trials(trials).select("run_name", *string_params, lit(True).alias("won")),
        allowMissingColumns=True,
    )
    id_columns = ["run_name", "cv_accuracy", "won"]
    return (
        combined.unpivot(
            id_columns, list(HYPERPARAMETER_TYPES), "param_name", "param_value"
        )
        .dropna(subset="param_value")
        .groupBy("run_name", "param_name", "param_value")
        .agg(
            count("cv_accuracy").alias("trials"),
            avg("cv_accuracy").alias("mean_accuracy"),
            F.max("cv_accuracy").alias("best_accuracy"),
            count("won").alias("wins"),
        )
    )


def unfinished_searches(
    runs: DataFrame, log: DataFrame, expected_trials: int = TRIALS_PER_SEARCH
) -> DataFrame:
    """Return searches that did not finish or lack scored trials, with their ``missing_trials``."""
    completed_trials = (
        scored_trials(log)
        .filter(F.col("trial") < expected_trials)
        .groupBy("run_id")
        .agg(collect_set("trial").alias("done"))
    )
    expected = sequence(lit(0).cast("long"), lit(expected_trials - 1))
    missing = coalesce(array_except(expected, "done"), expected).alias("missing_trials")
    return (
        runs.filter(F.col("parent_run_id").isNull())
        .join(completed_trials, "run_id", "left")
        .select("run_id", "experiment", "run_name", "run_status", missing)
        .filter((F.col("run_status") != FINISHED) | (size("missing_trials") > 0))
    )
