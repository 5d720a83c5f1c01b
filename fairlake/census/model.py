"""Training data, model lookup and scoring for the income model."""

from pyspark.sql import DataFrame, SparkSession

from fairlake.census import rules, views
from fairlake.census.schemas import FEATURES, KEY, LABEL
from fairlake.learning.forest import Forest
from fairlake.learning.settings import ColumnRoles
from fairlake.learning.store import latest_model_path, load_model, save_model
from fairlake.learning.training import fit_forest
from fairlake.operators.encoding import Codebook
from fairlake.operators.features import is_complete
from fairlake.operators.sampling import held_out
from fairlake.session import materialize
from fairlake.sources.folders import (
    has_success_marker,
    qualify_path,
    read_source_fingerprint,
)
from fairlake.sources.lake import Lake

INCOME_COLUMN_ROLES = ColumnRoles(KEY, FEATURES, LABEL)


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows with ``in_biased`` and no null features, materialized for reuse."""
    return materialize(views.gold_rows(spark, data_dir)).filter(is_complete(FEATURES))


def split_train_test(gold_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split gold rows 80/20 into train and test sets, stratified by label."""
    is_test = held_out(gold_df, KEY, [LABEL])
    return gold_df.filter(~is_test), gold_df.filter(is_test)


def ensure_baseline_model(lake: Lake, data_dir: str) -> str:
    """Return the baseline model's path, training it first if it is missing or stale."""
    model_dir = lake.folder("models", "baseline")
    fingerprint = views.gold_source_fingerprint(lake.spark, data_dir)
    path = latest_model_path(lake.spark, model_dir)
    if path is None or read_source_fingerprint(lake.spark, path) != fingerprint:
        train_df = examples(lake.spark, data_dir)
        path = save_model(
            fit_forest(train_df, INCOME_COLUMN_ROLES),
            model_dir,
            train_df,
            KEY,
            fingerprint,
        )
    return path


def resolve_model_path(lake: Lake, data_dir: str, model_ref: str | None) -> str:
    """Resolve a path, or a run ID or name in the lake, to a model path. Defaults to the baseline."""
    if model_ref is None:
        return ensure_baseline_model(lake, data_dir)
    model_dir = (
        qualify_path(lake.spark, model_ref)
        if "/" in model_ref
        else lake.folder("models", model_ref)
    )
    path = (
        model_dir
        if has_success_marker(lake.spark, model_dir)
        else latest_model_path(lake.spark, model_dir)
    )
    if path is None:
        raise FileNotFoundError(f"no model is saved in {model_dir}")
    return path


def score_records(raw_df: DataFrame, codebook: Codebook, forest: Forest) -> DataFrame:
    """Clean, encode and score unlabelled records. Rows with a null encoded feature are unscorable."""
    scored_df = forest.predict(rules.encode(rules.clean_records(raw_df), codebook))
    is_scorable = is_complete(FEATURES).alias("scorable")
    return scored_df.select(KEY, "sex", is_scorable, "probability", "prediction")
