"""Streaming pipelines for gold records, feature-target pairs, revisions and predictions.

None of them keeps state in memory. Append-only pipelines use Spark's file sink; upsert pipelines
merge each micro-batch into a table idempotently, so replayed batches have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairlake.census import layers, model, revisions, rules
from fairlake.census.schemas import KEY
from fairlake.learning.forest import Forest
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.encoding import Codebook
from fairlake.operators.joins import union_named_frames
from fairlake.operators.merging import coalesce_merge_rule
from fairlake.sources.catalog import register_view
from fairlake.sources.lake import Lake
from fairlake.streaming.arrivals import (
    StreamingPipeline,
    build_append_pipeline,
    build_foreach_batch_pipeline,
)


def build_gold_pipeline(
    raw_df: DataFrame, codebook: Codebook, lake: Lake
) -> StreamingPipeline:
    """Repair, clean and encode each incoming record once for both gold table variants.

    The two tables share their files, so a batch is committed to both atomically.
    """
    pipeline = build_append_pipeline(
        layers.build_flagged_gold(raw_df, codebook), lake, "gold", "live_records"
    )
    for variant, predicate in layers.VARIANT_FILTERS.items():
        query = (
            f"SELECT * EXCEPT (in_biased) FROM {pipeline.table.name} WHERE {predicate}"
        )
        register_view(lake.spark, live_gold_table_name(lake, variant), query)
    # Creating the views cached the file listing from before the stream starts, so invalidate it.
    lake.spark.catalog.refreshTable(pipeline.table.name)
    return pipeline


def live_gold_table_name(lake: Lake, variant: str) -> str:
    return f"{lake.namespace('gold')}.live_{layers.TABLE_NAMES[variant]}"


def build_pairing_pipeline(
    features_df: DataFrame, targets_df: DataFrame, lake: Lake
) -> StreamingPipeline:
    """Pair features and targets by key, regardless of arrival order or delay.

    A stream-stream join would buffer both sides in state and emit unmatched rows only after the
    watermark. Here they are stored in the table, flagged by ``has_features`` and ``has_target``.
    """
    columns = dict.fromkeys([*features_df.columns, *targets_df.columns])
    combined_df = union_named_frames(
        "has_features", {True: features_df, False: rules.repair_labels(targets_df)}
    )
    combined_df = combined_df.select(
        *columns, "has_features", (~col("has_features")).alias("has_target")
    )
    table = lake.merge_table("bronze", "paired_census", coalesce_merge_rule(KEY))
    if not table.exists():
        table.replace(create_local_dataframe(lake.spark, [], combined_df.schema))
    return build_foreach_batch_pipeline(
        combined_df, lake, table, lambda batch_df, _: table.merge(batch_df)
    )


def build_revision_pipeline(
    revisions_df: DataFrame, initial_df: DataFrame, lake: Lake
) -> StreamingPipeline:
    """Upsert incoming revisions into the raw table, seeding it from ``initial_df`` if it is new."""
    table = revisions.get_or_create_merge_table(lake, initial_df)
    return build_foreach_batch_pipeline(
        revisions_df,
        lake,
        table,
        lambda batch_df, _: table.merge(revisions.winning_revisions(batch_df)),
    )


def build_scoring_pipeline(
    unlabelled_df: DataFrame, codebook: Codebook, forest: Forest, lake: Lake
) -> StreamingPipeline:
    """Score incoming unlabelled records and append the predictions to a table."""
    predictions_df = model.score_records(unlabelled_df, codebook, forest)
    return build_append_pipeline(predictions_df, lake, "gold", "live_predictions")
