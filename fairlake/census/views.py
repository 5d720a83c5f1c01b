"""Analytical views over the input tables, computed on demand and never persisted."""

from pyspark.sql import DataFrame, SparkSession

from fairlake.census import rules
from fairlake.census.schemas import (
    BRONZE_SCHEMA,
    FEATURES,
    input_fingerprint,
    read_input,
)
from fairlake.operators import trials
from fairlake.operators.encoding import Codebook
from fairlake.operators.features import is_complete


def load_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    return Codebook(read_input(spark, data_dir, "category_codes"))


def gold_source_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of all input tables that the gold layer depends on."""
    return input_fingerprint(spark, data_dir, "census", "category_codes")


def read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw census and add the binary training ``label``."""
    return read_input(spark, data_dir, "census").withColumn(
        "label", rules.raw_training_label()
    )


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`read_labelled_records` with ``sex`` encoded as in the gold layer."""
    return read_labelled_records(spark, data_dir).withColumn("sex", rules.encode_sex())


def build_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze rows with an ``in_biased`` flag, so one scan covers both variants."""
    bronze_df = rules.repair_labels(
        read_input(spark, data_dir, "census").select(*BRONZE_SCHEMA.names)
    )
    return bronze_df.withColumn("in_biased", rules.is_in_biased_variant())


def build_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver rows with the ``in_biased`` flag."""
    return rules.clean(build_bronze_rows(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows with the ``in_biased`` flag."""
    return rules.encode(
        build_silver_rows(spark, data_dir), load_codebook(spark, data_dir)
    )


def build_complete_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter :func:`gold_rows` to valid model input: rows with no null features."""
    return gold_rows(spark, data_dir).filter(is_complete(FEATURES))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per logged trial."""
    table_names = "experiment_runs", "run_params", "run_metrics"
    return trials.run_log(*(read_input(spark, data_dir, name) for name in table_names))
