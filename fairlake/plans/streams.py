"""Jobs that stream all available input data into the lake in micro-batches, then stop.

When rerun on the same lake, each job resumes from its checkpoint and ingests any new files. It
raises ``SourceChangedError`` if a previously consumed input was replaced. To run continuously,
start the job's pipeline from ``fairlake.streaming`` with a custom trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from fairlake.census import views
from fairlake.census.model import resolve_model_path
from fairlake.census.rules import VARIANTS
from fairlake.census.schemas import (
    INPUT_SCHEMAS,
    input_path,
    input_fingerprint,
    read_input,
)
from fairlake.learning.store import load_model
from fairlake.operators.joins import union_named_frames
from fairlake.sources.folders import signature
from fairlake.sources.lake import Lake
from fairlake.streaming import monitors, records
from fairlake.streaming.arrivals import catch_up, replay_as_stream


def _replay_input(lake: Lake, data_dir: str, name: str) -> DataFrame:
    return replay_as_stream(lake, name, input_path(data_dir, name), INPUT_SCHEMAS[name])


def stream_gold_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Repair, clean and encode streaming records and write them to both gold tables."""
    lake = lake or Lake.scratch(spark)
    raw_stream = _replay_input(lake, data_dir, "census")
    lake.require_source(
        "live_records", input_fingerprint(spark, data_dir, "category_codes")
    )
    pipeline = records.build_gold_pipeline(
        raw_stream, views.load_codebook(spark, data_dir), lake
    )
    catch_up(pipeline)
    tables = {
        variant: spark.table(records.live_gold_table_name(lake, variant))
        for variant in VARIANTS
    }
    return union_named_frames("variant", tables)


def stream_attach_labels(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join the feature and label streams into one bronze table."""
    lake = lake or Lake.scratch(spark)
    feature_stream = _replay_input(lake, data_dir, "census_features")
    pipeline = records.build_pairing_pipeline(
        feature_stream, _replay_input(lake, data_dir, "census_targets"), lake
    )
    catch_up(pipeline)
    return pipeline.table.read()


def stream_merge_revisions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert a stream of late, duplicate and out-of-order revisions into the raw table."""
    lake = lake or Lake.scratch(spark)
    lake.require_source("revised_census", input_fingerprint(spark, data_dir, "census"))
    revision_stream = _replay_input(lake, data_dir, "census_revisions")
    pipeline = records.build_revision_pipeline(
        revision_stream, read_input(spark, data_dir, "census"), lake
    )
    catch_up(pipeline)
    return pipeline.table.read().select(*INPUT_SCHEMAS["census"].names, "revision_id")


def stream_score_records(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score unlabelled records with a saved model and write each prediction exactly once.

    Uses the baseline model by default.
    """
    lake = lake or Lake.scratch(spark)
    model_path = resolve_model_path(lake, data_dir, model)
    codebook_fingerprint = input_fingerprint(spark, data_dir, "category_codes")
    lake.require_source("live_predictions", signature(model_path, codebook_fingerprint))
    forest = load_model(spark, model_path)
    feature_stream = _replay_input(lake, data_dir, "census_features")
    pipeline = records.build_scoring_pipeline(
        feature_stream, views.load_codebook(spark, data_dir), forest, lake
    )
    catch_up(pipeline)
    return pipeline.table.read()


def stream_positive_rate(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update each demographic group's record count and high-income rate."""
    lake = lake or Lake.scratch(spark)
    pipeline = monitors.build_positive_rate_pipeline(
        _replay_input(lake, data_dir, "census"), lake
    )
    catch_up(pipeline)
    return pipeline.table.read()


def stream_fairness_monitor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update daily accuracy, selection rate and recall per model and sex as predictions arrive."""
    lake = lake or Lake.scratch(spark)
    prediction_stream = _replay_input(lake, data_dir, "prediction_log")
    lake.require_source("people", input_fingerprint(spark, data_dir, "census"))
    people = monitors.get_or_create_people_table(lake, views.people(spark, data_dir))
    pipeline = monitors.build_fairness_pipeline(prediction_stream, people, lake)
    catch_up(pipeline)
    metric_columns = "scored", "accuracy", "selection_rate", "tpr"
    return pipeline.table.read().select(
        "scored_day", "model_name", "sex", *metric_columns
    )
