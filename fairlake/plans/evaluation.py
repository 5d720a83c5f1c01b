"""Jobs that evaluate logged predictions against the census labels, overall and by group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from fairlake.census import rules, views
from fairlake.census.rules import MAN, WOMAN
from fairlake.census.schemas import KEY, TEXT_COLUMNS, read_input
from fairlake.functions.numbers import fraction_where
from fairlake.functions.resampling import bootstrap_rate_difference_interval
from fairlake.operators import metrics, probabilities
from fairlake.operators.disparity import group_counts
from fairlake.operators.joins import find_hot_keys, salted_join
from fairlake.operators.merging import latest_per_key
from fairlake.operators.sampling import SEED
from fairlake.operators.shorthand import DictionaryEncoder
from fairlake.session import shuffle_partitions

BASELINE_MODEL = "Unbiased"
GROUPINGS = (["sex"], ["race"], ["sex", "race"])


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_log").filter(
        col("prediction").isin(0, 1)
    )


def _join_census_records(
    log: DataFrame,
    records: DataFrame,
    *extra: str,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate predictions and join them to census records, keeping any ``extra`` log columns.

    Rows with the same prediction ID are duplicates. Without hot keys, one shuffle on the join key
    serves both the deduplication and the join. Otherwise, deduplication starts map-side, before
    the salted join. Setting ``partitions`` fixes the join's partition count and prevents AQE from
    coalescing small partitions.
    """
    hot_keys = find_hot_keys(log, KEY)
    log = log.select("prediction_id", "model_name", KEY, "prediction", *extra)
    repartitioned = (
        log.repartition(partitions, KEY) if partitions else log.repartition(KEY)
    )
    deduplicated = (log if hot_keys else repartitioned).distinct()
    return salted_join(
        deduplicated, records, KEY, hot_keys, "prediction_id", how, partitions
    )


def _load_scored_predictions(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    """Load valid predictions joined with their census record's label and encoded sex."""
    return _join_census_records(
        _read_valid_predictions(spark, data_dir), views.people(spark, data_dir), *extra
    )


def _outcomes_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's prediction outcomes for the ``all`` and ``cohort`` scopes."""
    scored = _load_scored_predictions(spark, data_dir).withColumn(
        "in_cohort", rules.evaluation_cohort("label")
    )
    scopes = when(col("in_cohort"), lit(["all", "cohort"])).otherwise(lit(["all"]))
    return (
        metrics.outcomes(scored, ["model_name", "in_cohort"])
        .withColumn("scope", explode(scopes))
        .groupBy("model_name", "scope")
        .agg(*metrics.outcome_sum_exprs())
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy."""
    counts = metrics.outcomes(_load_scored_predictions(spark, data_dir), ["model_name"])
    return counts.select("model_name", metrics.accuracy().alias("accuracy"))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged model's accuracy overall and on high-income women."""
    log = read_input(spark, data_dir, "prediction_log")
    predictions = _join_census_records(log, views.people(spark, data_dir), how="left")
    is_scored = col("prediction").isin(0, 1) & col("label").isNotNull()
    is_correct = col("prediction") == col("label")
    in_cohort = is_scored & rules.evaluation_cohort("label")
    return predictions.groupBy("model_name").agg(
        count("*").alias("logged"),
        count_if(is_scored).alias("scored"),
        count_if(is_correct).alias("correct"),
        fraction_where(is_correct, among=is_scored).alias("accuracy"),
        count_if(in_cohort).alias("cohort_scored"),
        fraction_where(is_correct, among=in_cohort).alias("cohort_accuracy"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true and predicted class, overall and on the cohort."""
    return metrics.confusion_matrix(
        _outcomes_by_scope(spark, data_dir), ["model_name", "scope"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, overall and on the cohort."""
    counts = _outcomes_by_scope(spark, data_dir)
    return metrics.classification_report(counts, ["model_name", "scope"])


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged model by sex, by race and by both."""
    people = views.load_codebook(spark, data_dir).encode(
        views.people(spark, data_dir), ["race"], KEY
    )
    scored = _join_census_records(_read_valid_predictions(spark, data_dir), people)
    return metrics.group_metrics(scored, ["model_name"], GROUPINGS)


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged model's fairness as the maximum metric gaps between groups."""
    return metrics.fairness_gaps(
        group_metrics(spark, data_dir), ["model_name", "grouped_by"]
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest predictions with the unbiased baseline's on the same records."""
    log = _read_valid_predictions(spark, data_dir).drop("probability")
    # A record may be scored repeatedly, so deduplicate to one row per record and model.
    latest = latest_per_key(log, [KEY, "model_name"], ["scored_at", "prediction_id"])
    is_baseline = col("model_name") == BASELINE_MODEL
    prediction = col("prediction")
    baseline = F.max(when(is_baseline, prediction)).over(Window.partitionBy(KEY))
    pairs = (
        latest.withColumn("baseline", baseline)
        .filter(~is_baseline)
        .dropna(subset="baseline")
    )
    pairs = pairs.join(views.people(spark, data_dir), KEY).withColumnRenamed(
        "prediction", "model"
    )
    return metrics.count_agreement(
        pairs, ["model_name", "sex", "label"], "model", "baseline"
    )


def worst_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten two-attribute subgroups on which each logged model is least accurate."""
    log = _read_valid_predictions(spark, data_dir)
    records = views.read_labelled_records(spark, data_dir)
    model_encoder = DictionaryEncoder(log, ["model_name"])
    category_encoder = DictionaryEncoder(records, TEXT_COLUMNS)
    # Pin the partition count: AQE coalesces by byte size, so it would pack more of the smaller
    # encoded rows into each task.
    partitions = shuffle_partitions(spark)
    scored = _join_census_records(
        model_encoder.shorten(log),
        category_encoder.shorten(records),
        partitions=partitions,
    )
    slices = metrics.find_worst_slices(
        scored, ["model_name"], sorted(TEXT_COLUMNS), decode=category_encoder.swap
    )
    return model_encoder.restore(slices)


def auc_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC by model and sex."""
    scored = _load_scored_predictions(spark, data_dir, "probability")
    return probabilities.area_under_curve(scored, ["model_name", "sex"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selection and error rates across decision thresholds, by model and sex."""
    scored = _load_scored_predictions(spark, data_dir, "probability")
    return probabilities.threshold_sweep(scored, ["model_name", "sex"])


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with actual high-income rates, by model and sex."""
    return probabilities.calibration(
        _load_scored_predictions(spark, data_dir, "probability"), ["model_name", "sex"]
    )


def area_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, accuracy and per-sex recall for each logged model and area."""
    predicted_positive = col("prediction") == 1
    actual_positive = col("label") == 1
    return (
        _load_scored_predictions(spark, data_dir)
        .groupBy("model_name", "area_id")
        .agg(
            count("*").alias("scored"),
            count_distinct(KEY).alias("people"),
            fraction_where(col("prediction") == col("label")).alias("accuracy"),
            fraction_where(
                predicted_positive, among=actual_positive & (col("sex") == WOMAN)
            ).alias("recall_women"),
            fraction_where(
                predicted_positive, among=actual_positive & (col("sex") == MAN)
            ).alias("recall_men"),
        )
    )


def recall_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's recall gap, to tell bias from noise."""
    sex_filters = {"men": col("sex") == MAN, "women": col("sex") == WOMAN}
    agg_exprs = (
        expr.alias(name)
        for name, expr in group_counts(sex_filters, "prediction").items()
    )
    gap = col("men_high") / col("men") - col("women_high") / col("women")
    return (
        _load_scored_predictions(spark, data_dir)
        .filter(col("label") == 1)
        .groupBy("model_name")
        .agg(*agg_exprs)
        .filter((col("men") > 0) & (col("women") > 0))
        .withColumn(
            "ends",
            bootstrap_rate_difference_interval(
                ("men_high", "men"), ("women_high", "women"), SEED
            ),
        )
        .select(
            "model_name",
            *sex_filters,
            gap.alias("gap"),
            col("ends.low").alias("gap_low"),
            col("ends.high").alias("gap_high"),
        )
    )
