"""Jobs that prepare training data: cohorts, features, splits, folds, weights and resampling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fairlake.census import model, rules, views
from fairlake.census.schemas import (
    BRONZE_SCHEMA,
    FEATURES,
    GOLD_SCHEMA,
    KEY,
    LABEL,
    read_input,
)
from fairlake.operators import features, sampling
from fairlake.sources.lake import Lake

logger = logging.getLogger(__name__)


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the evaluation cohort (high-income women) from the full gold variant."""
    # Filter on sex before encoding: only the predicate on the raw value is pushed down to the scan.
    non_male_df = views.build_silver_rows(spark, data_dir).filter(
        ~col("sex").eqNullSafe(rules.MALE)
    )
    gold_df = rules.encode(non_male_df, views.load_codebook(spark, data_dir))
    return gold_df.filter(rules.evaluation_cohort()).select(*GOLD_SCHEMA.names)


def assemble_features(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert each gold row to a feature array and a label.

    Rows with a null feature are quarantined in ``gold.incomplete_census`` and the count is logged.
    """
    gold_df = views.gold_rows(spark, data_dir).select(*GOLD_SCHEMA.names)
    is_complete = features.is_complete(FEATURES)
    quarantine_table = (lake or Lake.scratch(spark)).table("gold", "incomplete_census")
    quarantine_table.replace(gold_df.filter(~is_complete))
    logger.info(
        "set aside %d rows with a null feature in %s",
        quarantine_table.read().count(),
        quarantine_table.name,
    )
    return gold_df.filter(is_complete).select(
        KEY,
        features.feature_array(FEATURES).alias("features"),
        col(LABEL).alias("label"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records 80/20 into training and test sets with exact stratification by label."""
    labels = views.read_labelled_records(spark, data_dir).select(KEY, "label")
    is_test = sampling.held_out(labels, KEY, ["label"])
    return labels.withColumn("side", when(is_test, "test").otherwise("train"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to one of five cross-validation folds, stratified by label."""
    labels = views.read_labelled_records(spark, data_dir).select(KEY, "label")
    return labels.withColumn(
        "fold", sampling.assign_stratified_folds(labels, KEY, ["label"])
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the ten gold features to mean 0 and standard deviation 1."""
    scaled_df = features.standardize(views.gold_rows(spark, data_dir), FEATURES)
    return scaled_df.select(KEY, *FEATURES, col(LABEL).alias("label"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance the two income classes within each variant."""
    silver_df = rules.explode_variants(views.build_silver_rows(spark, data_dir))
    labels = silver_df.select("variant", KEY, col(LABEL).alias("label"))
    return labels.withColumn(
        "weight", sampling.balancing_weight(labels, ["label"], ["variant"])
    )


def group_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance all combinations of sex and income class."""
    group_labels = views.people(spark, data_dir).select(KEY, "sex", "label")
    return group_labels.withColumn(
        "weight", sampling.balancing_weight(group_labels, ["sex", "label"])
    )


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an imbalanced dataset by sampling about 20% of women and keeping all other records."""
    records = read_input(spark, data_dir, "census").select(*BRONZE_SCHEMA.names)
    return sampling.undersample(
        records, KEY, col("sex") == rules.FEMALE, rules.WOMEN_KEEP_FRACTION
    )


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample gold rows so each (sex, income class) group matches the size of the largest."""
    oversampled_df = sampling.oversample(
        views.gold_rows(spark, data_dir), KEY, ["sex", LABEL]
    )
    return oversampled_df.select(KEY, "copy_no", *FEATURES, LABEL)


def fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling statistics and class weights from each fold's training rows."""
    examples = model.examples(spark, data_dir)
    examples_with_folds = examples.withColumn(
        "fold", sampling.assign_stratified_folds(examples, KEY, [LABEL])
    )
    return features.compute_fold_statistics(
        examples_with_folds, FEATURES, LABEL, sampling.FOLDS
    )
