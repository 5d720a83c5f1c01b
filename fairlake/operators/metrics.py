"""Accuracy and fairness metrics for binary (0/1) predictions.

A *scored* DataFrame has ``label`` and ``prediction`` columns. :func:`outcomes` aggregates it to
four confusion matrix counts per group, from which the metrics are derived.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from fairlake.functions.numbers import sum_where
from fairlake.operators.profiling import grouping_set_name

# Name of the count column for each (label, prediction) pair.
OUTCOMES = {
    (0, 0): "true_low",
    (0, 1): "false_high",
    (1, 0): "false_low",
    (1, 1): "true_high",
}
CLASSES = (0, 1)


def outcomes(
    scored_df: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the four confusion matrix counts and any ``extra_aggs`` per group.

    ``weight`` is the number of predictions that each row represents.
    """

    def count_outcome(label: int, prediction: int) -> Column:
        return sum_where(
            (col("label") == label) & (col("prediction") == prediction), weight
        )

    return scored_df.groupBy(*by).agg(
        *(count_outcome(*key).alias(name) for key, name in OUTCOMES.items()),
        *extra_aggs,
    )


def outcome_sum_exprs() -> list[Column]:
    """Return aggregate expressions that roll up outcome counts from finer-grained groups."""
    return [F.sum(name).alias(name) for name in OUTCOMES.values()]


def outcome_count(label: int, prediction: int) -> Column:
    return col(OUTCOMES[label, prediction])


def labelled(label: int) -> Column:
    return outcome_count(label, 0) + outcome_count(label, 1)


def predicted(prediction: int) -> Column:
    return outcome_count(0, prediction) + outcome_count(1, prediction)


def total() -> Column:
    return labelled(0) + labelled(1)


def correct() -> Column:
    return outcome_count(0, 0) + outcome_count(1, 1)


def accuracy() -> Column:
    return try_divide(correct(), total())


def recall(label: int = 1) -> Column:
    return try_divide(outcome_count(label, label), labelled(label))


def rate_exprs() -> list[Column]:
    """Return group size and rate expressions. Undefined rates are null to avoid spurious gaps."""
    return [
        total().alias("scored"),
        accuracy().alias("accuracy"),
        try_divide(predicted(1), total()).alias("selection_rate"),
        recall().alias("tpr"),
        try_divide(outcome_count(0, 1), labelled(0)).alias("fpr"),
    ]


def _is_class_present(label: int) -> Column:
    return labelled(label) + predicted(label) > 0


def confusion_matrix(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot outcome counts to a ``total`` for each pair of classes present in a group."""
    cells = [
        struct(
            lit(label).cast("long").alias("label"),
            lit(prediction).cast("long").alias("prediction"),
            outcome_count(label, prediction).alias("total"),
            (_is_class_present(label) & _is_class_present(prediction)).alias("_shown"),
        )
        for label, prediction in OUTCOMES
    ]
    return counts_df.select(*by, inline(array(*cells))).filter("_shown").drop("_shown")


def classification_report(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support from outcome counts for each class in a group.

    Three additional rows give accuracy and the macro and weighted averages. 0/0 is treated as 0.
    """

    def compute_class_scores(label: int) -> list[Column]:
        true_positives = outcome_count(label, label)
        scores = [
            try_divide(true_positives, predicted(label)),
            try_divide(true_positives, labelled(label)),
            try_divide(2 * true_positives, predicted(label) + labelled(label)),
        ]
        return [zeroifnull(score) for score in scores]

    def build_entry(
        name: str, scores: Sequence[Column], support: Column, is_included: Column
    ) -> Column:
        metric_names = ("precision_score", "recall_score", "f1_score")
        return struct(
            lit(name).alias("entry"),
            *(
                score.cast("double").alias(metric)
                for score, metric in zip(scores, metric_names)
            ),
            support.alias("support"),
            is_included.alias("_shown"),
        )

    neg_scores, pos_scores = map(compute_class_scores, CLASSES)
    num_classes = _is_class_present(0).cast("long") + _is_class_present(1).cast("long")
    macro_avg = [try_divide(a + b, num_classes) for a, b in zip(neg_scores, pos_scores)]
    weighted_avg = [
        try_divide(a * labelled(0) + b * labelled(1), total())
        for a, b in zip(neg_scores, pos_scores)
    ]
    entries = array(
        build_entry("0", neg_scores, labelled(0), _is_class_present(0)),
        build_entry("1", pos_scores, labelled(1), _is_class_present(1)),
        build_entry(
            "accuracy", [lit(None), lit(None), accuracy()], total(), total() > 0
        ),
        build_entry("macro avg", macro_avg, total(), total() > 0),
        build_entry("weighted avg", weighted_avg, total(), total() > 0),
    )
    return counts_df.select(*by, inline(entries)).filter("_shown").drop("_shown")


def group_metrics(
    scored_df: DataFrame, by: Sequence[str], groupings: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute group sizes and rates for each grouping set, identified by ``grouped_by``."""
    attributes = list(
        dict.fromkeys(name for grouping in groupings for name in grouping)
    )
    base_counts_df = outcomes(scored_df, [*by, *attributes])
    grouped = base_counts_df.groupingSets(
        [[*by, *grouping] for grouping in groupings], *by, *attributes
    )
    counts_df = grouped.agg(
        grouping_set_name(attributes).alias("grouped_by"), *outcome_sum_exprs()
    )
    return counts_df.select(*by, "grouped_by", *attributes, *rate_exprs())


def fairness_gaps(rates_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the largest gap between groups in each rate from :func:`rate_exprs`, ignoring nulls.

    ``parity_gap`` measures demographic parity and ``odds_gap`` equalised odds (Hardt, Price and
    Srebro, "Equality of Opportunity in Supervised Learning", 2016).
    """

    def compute_gap(rate_col: str) -> Column:
        return F.max(rate_col) - F.min(rate_col)

    return rates_df.groupBy(*by).agg(
        count("*").alias("group_count"),
        compute_gap("accuracy").alias("accuracy_gap"),
        compute_gap("selection_rate").alias("parity_gap"),
        compute_gap("tpr").alias("tpr_gap"),
        compute_gap("fpr").alias("fpr_gap"),
        greatest(compute_gap("tpr"), compute_gap("fpr")).alias("odds_gap"),
    )


def count_agreement(
    pairs_df: DataFrame, by: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Compute the contingency table counts of two binary columns per group."""
    a = col(first_col) == 1
    b = col(second_col) == 1
    return pairs_df.groupBy(*by).agg(
        count("*").alias("pairs"),
        count_if(a & b).alias("both_high"),
        count_if(a & ~b).alias(f"only_{first_col}_high"),
        count_if(~a & b).alias(f"only_{second_col}_high"),
        count_if(~a & ~b).alias("both_low"),
    )


def find_worst_slices(
    scored_df: DataFrame,
    by: Sequence[str],
    attributes: Sequence[str],
    top_k: int = 10,
    min_rows: int = 30,
    decode: Callable[[Column, Column], Column] = lambda name, value: value,
) -> DataFrame:
    """Return each group's least accurate two-attribute slices with at least ``min_rows`` rows.

    Rows are pre-aggregated by all ``attributes`` before being exploded into attribute pairs, and
    each task keeps only its local ``top_k`` slices before the final shuffle.

    For encoded attributes, ``decode`` maps an attribute's name and code to the value to report.
    It is applied after counting and before ranking, so ties are broken by the decoded values.
    """
    slices = [
        struct(
            lit(a).alias("column_a"),
            col(a).alias("value_a"),
            lit(b).alias("column_b"),
            col(b).alias("value_b"),
        )
        for index, a in enumerate(attributes)
        for b in attributes[index + 1 :]
    ]
    slice_cols = ["column_a", "value_a", "column_b", "value_b"]
    rank_window = Window.partitionBy(*by).orderBy(
        "accuracy", desc("scored"), *slice_cols
    )
    num_correct = count_if(col("label") == col("prediction"))
    return (
        scored_df.groupBy(*by, *attributes)
        .agg(count("*").alias("rows"), num_correct.alias("hits"))
        .select(*by, "rows", "hits", inline(array(*slices)))
        .groupBy(*by, *slice_cols)
        .agg(
            F.sum("rows").alias("scored"),
            (F.sum("hits") / F.sum("rows")).alias("accuracy"),
        )
        .filter(col("scored") >= min_rows)
        .withColumn("value_a", decode(col("column_a"), col("value_a")))
        .withColumn("value_b", decode(col("column_b"), col("value_b")))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select(*by, col("place").cast("long"), *slice_cols, "scored", "accuracy")
    )
