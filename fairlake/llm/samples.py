"""Size-limited stratified samples of labelled rows for training classifiers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fairlake.functions.literals import constant
from fairlake.operators.bounded import collect_up_to

MAX_CLASSES = 1000


def sample_by_class(
    df: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` rows with a non-null ``label_col``.

    All labelled rows are returned if they fit. Otherwise the row budget is split in proportion to
    the square root of each class size, so rare classes stay represented. Rows are selected by the
    added ``draw`` column, a hash of ``doc_id`` scaled to [0, 1).
    """
    label = col(label_col).cast("string")
    labelled = df.filter(label.isNotNull())
    class_counts = collect_up_to(labelled.groupBy(label).count(), MAX_CLASSES)
    if class_counts is None:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    fractions = {}
    budget = max_rows
    weight_sum = math.fsum(math.sqrt(size) for _, size in class_counts)
    for value, size in sorted(class_counts, key=lambda row: (row[1], row[0])):
        quota = min(size, budget * math.sqrt(size) / weight_sum)
        fractions[value], budget, weight_sum = (
            quota / size,
            budget - quota,
            weight_sum - math.sqrt(size),
        )
    draw = pmod(xxhash64("doc_id", lit(seed)), lit(1 << 52)) / (1 << 52)
    candidates = labelled.withColumn("draw", draw)
    sampled = candidates.filter(
        col("draw") < constant(fractions, "map<string, double>")[label]
    )
    return sampled.orderBy("draw", *df.columns).limit(max_rows)
