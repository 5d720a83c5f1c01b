"""Jobs that build and incrementally update the bronze, silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairlake.census import layers, revisions, views
from fairlake.census.rules import FULL
from fairlake.census.schemas import (
    INPUT_SCHEMAS,
    KEY,
    LABEL,
    input_fingerprint,
    read_input,
)
from fairlake.functions.text import is_dirty_label
from fairlake.operators.joins import join_labels
from fairlake.sources.lake import Lake


def paired_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the input features and targets on the record key."""
    features = read_input(spark, data_dir, "census_features")
    return join_labels(features, read_input(spark, data_dir, "census_targets"), KEY)


def bronze_layer(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the input into bronze, repair the label and derive the biased variant.

    The biased variant excludes high-income women. Label counts before and after the repair are
    written to ``reports.label_repair``.
    """
    lake = lake or Lake.scratch(spark)
    layers.write_bronze(lake, paired_delivery(spark, data_dir))
    # Records without a target have a null label, so the report needs no second join.
    targets = read_input(spark, data_dir, "census_targets")
    unlabelled_count = (
        layers.get_layer_table(lake, "bronze", FULL).read().count() - targets.count()
    )
    lake.table("reports", "label_repair").replace(
        layers.count_label_repairs(targets, unlabelled_count)
    )
    return layers.read_layer(lake, "bronze")


def silver_layer(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean the full and biased bronze variants of the census and write them to silver."""
    lake = lake or Lake.scratch(spark)
    layers.write_bronze(lake, read_input(spark, data_dir, "census"))
    layers.write_silver(lake)
    return layers.read_layer(lake, "silver")


def gold_layer(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Numerically encode both silver variants and write them as the gold training tables."""
    lake = lake or Lake.scratch(spark)
    layers.write_all_layers(
        lake,
        read_input(spark, data_dir, "census"),
        views.load_codebook(spark, data_dir),
    )
    return layers.read_layer(lake, "gold")


def build_layers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build all six layer tables and reconcile their row counts. Safe to rerun if interrupted."""
    lake = lake or Lake.scratch(spark)
    layers.write_all_layers(
        lake, paired_delivery(spark, data_dir), views.load_codebook(spark, data_dir)
    )
    return layers.reconcile_row_counts(lake)


def repair_labels_in_place(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Repair dirty labels in the raw table in place and return each label before and after."""
    table = layers.write_raw(
        lake or Lake.scratch(spark), read_input(spark, data_dir, "census")
    )
    before_df = table.read().select(KEY, col(LABEL).alias("income_before"))
    layers.repair_in_place(table)
    comparison_df = before_df.join(table.read().select(KEY, LABEL), KEY)
    return comparison_df.withColumn("was_dirty", is_dirty_label(col("income_before")))


def merge_revisions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Idempotently upsert corrected and late-arriving records into the raw table."""
    lake = lake or Lake.scratch(spark)
    lake.require_source("revised_census", input_fingerprint(spark, data_dir, "census"))
    table = revisions.get_or_create_merge_table(
        lake, read_input(spark, data_dir, "census")
    )
    table.merge(
        revisions.winning_revisions(read_input(spark, data_dir, "census_revisions"))
    )
    return table.read().select(*INPUT_SCHEMAS["census"].names, "revision_id")


def refresh_gold_changes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Propagate revisions to both gold tables and return the inserted, updated and deleted rows.

    The gold tables are built first if the lake does not have them for this census input.
    """
    lake = lake or Lake.scratch(spark)
    codebook = views.load_codebook(spark, data_dir)
    layers.ensure_gold(lake, data_dir)
    return revisions.refresh_gold(
        lake, read_input(spark, data_dir, "census_revisions"), codebook
    )
