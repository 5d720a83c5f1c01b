"""ROC AUC, threshold sweeps and calibration for predicted probabilities.

Each operator takes a DataFrame with a 0/1 ``label`` and a positive-class ``probability``, and
ignores rows whose probability is null, NaN or outside [0, 1].
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    rint,
    sequence,
    try_divide,
)

from fairlake.functions.numbers import sum_where
from fairlake.operators.running import OrderedGroups


def _filter_valid_probabilities(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(col("probability").between(0, 1))


def _label_counts(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    label = col("label")
    count_exprs = count_if(label == 1).alias("high"), count_if(label == 0).alias("low")
    return _filter_valid_probabilities(scored_df).groupBy(*keys).agg(*count_exprs)


def area_under_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, giving half credit to tied positive-negative pairs.

    Avoids a pairwise join by using a running count of the negatives below each probability.
    """
    counts = OrderedGroups.of(
        _label_counts(scored_df, *by, "probability"), by, ["probability"]
    )
    counts = counts.with_running_sum("low_so_far", col("low")).rows()
    u_statistic = F.sum(col("high") * (col("low_so_far") - col("low") / 2))
    return counts.groupBy(*by).agg(
        F.sum("high").alias("positives"),
        F.sum("low").alias("negatives"),
        try_divide(u_statistic, F.sum("high").cast("double") * F.sum("low")).alias(
            "auc"
        ),
    )


def threshold_sweep(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute group metrics at each ``threshold_pct`` (0-100), selecting rows strictly above it."""
    probability = col("probability")
    # Multiplying by 100 adds rounding error, so compare against the nearest threshold directly.
    nearest_pct = rint(probability * 100).cast("long")
    thresholds_passed = nearest_pct + (probability > nearest_pct / 100).cast("long")
    counts_df = _label_counts(scored_df, *by, thresholds_passed.alias("passed"))
    is_selected = col("threshold_pct") < col("passed")
    true_positives = sum_where(is_selected, col("high"))
    false_positives = sum_where(is_selected, col("low"))
    return (
        counts_df.withColumn(
            "threshold_pct", explode(sequence(lit(0).cast("long"), lit(100)))
        )
        .groupBy(*by, "threshold_pct")
        .agg(
            true_positives.alias("true_high"),
            false_positives.alias("false_high"),
            ((true_positives + false_positives) / (F.sum("high") + F.sum("low"))).alias(
                "selection_rate"
            ),
            try_divide(true_positives, F.sum("high")).alias("tpr"),
            try_divide(false_positives, F.sum("low")).alias("fpr"),
        )
    )


def calibration(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute mean probability, observed positive rate and Brier score per group and ``bin``."""
    probability = col("probability")
    bin_number = least(floor(probability * num_bins), lit(num_bins - 1))
    return (
        _filter_valid_probabilities(scored_df)
        .groupBy(*by, bin_number.alias("bin"))
        .agg(
            count("*").alias("scored"),
            avg(probability).alias("mean_probability"),
            avg("label").alias("high_rate"),
            avg((probability - col("label")) ** 2).alias("brier"),
        )
    )
