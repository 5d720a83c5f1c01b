"""Jobs that analyse experiment tracking records from past hyperparameter searches.

If a lake is provided, the reports read its run log, which also includes searches run on that lake.
"""

from pyspark.sql import DataFrame, SparkSession

from fairlake.census import views
from fairlake.census.schemas import read_input
from fairlake.learning.tracking import run_log_table
from fairlake.operators import trials
from fairlake.sources.lake import Lake


def _read_run_log(spark: SparkSession, data_dir: str, lake: Lake | None) -> DataFrame:
    return run_log_table(lake).read() if lake else views.run_log(spark, data_dir)


def run_log(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append one typed row per recorded trial to the run log table. Reruns add no duplicates.

    If a trial's status, hyperparameters or score arrived since the last run, the new row
    supersedes the previous one.
    """
    table = run_log_table(lake or Lake.scratch(spark))
    table.append_new(views.run_log(spark, data_dir))
    return table.read()


def best_trial(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the best trial of each recorded search, with its hyperparameters and score."""
    return trials.best_trials(_read_run_log(spark, data_dir, lake))


def search_progress(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the running best score of each search to show when it stopped improving."""
    if lake:
        return trials.search_progress(run_log_table(lake).read())
    runs = read_input(spark, data_dir, "experiment_runs")
    trials_with_metadata = trials.with_search_metadata(
        trials.extract_trials(runs), runs
    )
    scored_trials = trials.with_score(
        trials_with_metadata, read_input(spark, data_dir, "run_metrics")
    )
    return trials.search_progress(scored_trials)


def parameter_effects(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Summarise scores and wins per random forest hyperparameter value across all searches."""
    return trials.parameter_effects(_read_run_log(spark, data_dir, lake))


def unfinished_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List searches that were interrupted or have missing trials, and the trials left to run."""
    runs = read_input(spark, data_dir, "experiment_runs")
    metrics = read_input(spark, data_dir, "run_metrics")
    scored_trials = trials.with_score(trials.extract_trials(runs), metrics)
    return trials.unfinished_searches(runs, scored_trials)
