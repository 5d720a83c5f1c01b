"""Numeric feature preprocessing."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)


def is_complete(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles. Use ``array_to_vector`` for MLlib."""
    return array(*features).cast("array<double>")


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Centre each feature and divide it by its population standard deviation.

    Nulls are preserved, and a constant column becomes 0. The statistics are computed in one pass
    and applied as a projection.
    """
    stat_exprs = (struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    stats = df.agg(*stat_exprs).first()

    def scale_feature(name: str) -> Column:
        mean, stddev = stats[name]
        if not stddev:
            return when(col(name).isNotNull(), 0.0)
        return (col(name) - mean) / stddev

    return df.withColumns({name: scale_feature(name) for name in features})


def compute_fold_statistics(
    df: DataFrame, features: Sequence[str], label_col: str, num_folds: int
) -> DataFrame:
    """Compute scaling statistics and class weights per ``fold`` and feature from the other folds.

    Each fold is aggregated once, and the training folds' aggregates are pooled. Nothing is
    subtracted from a global total, so the held-out fold can't leak in, even as rounding error.
    """
    stat_exprs = (
        struct(avg(name).alias("mean"), var_pop(name).alias("variance")).alias(name)
        for name in features
    )
    fold_stats_df = df.groupBy(col("fold").alias("source")).agg(
        count("*").alias("rows"),
        count_if(col(label_col) == 1).alias("high"),
        *stat_exprs
    )
    train_stats_df = (
        fold_stats_df.unpivot(
            ["source", "rows", "high"], list(features), "feature_name", "part"
        )
        .withColumn("fold", explode(sequence(lit(0).cast("long"), lit(num_folds - 1))))
        .filter(col("fold") != col("source"))
    )
    train_window = Window.partitionBy("fold", "feature_name")
    num_rows = F.sum("rows")
    num_positives = F.sum("high")
    mean = F.sum(col("rows") * col("part.mean")).over(train_window) / num_rows.over(
        train_window
    )
    mean_sq_deviation = col("part.variance") + (col("part.mean") - col("mean")) ** 2
    num_classes = (num_positives > 0).cast("long") + (num_positives < num_rows).cast(
        "long"
    )
    return (
        train_stats_df.withColumn("mean", mean)
        .groupBy("fold", "feature_name")
        .agg(
            num_rows.alias("train_rows"),
            F.max("mean").alias("mean"),
            sqrt(F.sum(col("rows") * mean_sq_deviation) / num_rows).alias("deviation"),
            try_divide(num_rows, num_classes * (num_rows - num_positives)).alias(
                "weight_low"
            ),
            try_divide(num_rows, num_classes * num_positives).alias("weight_high"),
        )
    )
