"""Measure representation and label disparities between demographic groups in a dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from fairlake.operators.joins import with_group_totals
from fairlake.session import checkpoint


def group_counts(groups: Mapping[str, Column], label_col: str) -> dict[str, Column]:
    """Return aggregates counting each group's rows (``<name>``) and positives (``<name>_high``)."""
    is_positive = col(label_col) == 1
    return {
        **{name: count_if(is_member) for name, is_member in groups.items()},
        **{
            f"{name}_high": count_if(is_member & is_positive)
            for name, is_member in groups.items()
        },
    }


def compute_adjusted_rates(
    df: DataFrame,
    by: Sequence[str],
    control_col: str,
    groups: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """Compute each group's size, positive rate and rate adjusted for ``control_col``, per ``by``.

    ``<name>_adjusted`` uses direct standardisation: it averages the group's rates over the strata
    that contain every group, weighted by the combined group sizes in each stratum. It is null if
    there is no such stratum.
    """
    counts = (
        count.alias(name) for name, count in group_counts(groups, label_col).items()
    )
    strata = df.groupBy(*by, control_col).agg(*counts)
    weight = when(least(*groups) > 0, sum(map(col, groups)))

    def raw_rate(name: str) -> Column:
        return try_divide(F.sum(f"{name}_high"), F.sum(name)).alias(f"{name}_rate")

    def adjusted_rate(name: str) -> Column:
        weighted_sum = F.sum(weight * try_divide(f"{name}_high", name))
        return (weighted_sum / F.sum(weight)).alias(f"{name}_adjusted")

    sizes = (F.sum(name).alias(name) for name in groups)
    return strata.groupBy(*by).agg(
        *sizes, *map(raw_rate, groups), *map(adjusted_rate, groups)
    )


def find_underrepresented_cells(
    df: DataFrame,
    cell_cols: Sequence[str],
    group_col: str,
    values: Sequence[str],
    min_rows: int = 10,
) -> DataFrame:
    """Find cells of at least ``min_rows`` rows where a group has under half its overall share.

    Only rows whose ``group_col`` is in ``values`` are counted. Groups that are absent from a cell
    are also reported.
    """
    count_cols = [f"_rows_{index}" for index in range(len(values))]
    cells = df.filter(col(group_col).isin(*values)).groupBy(*cell_cols)
    cells = cells.agg(
        *(count_if(col(group_col) == v).alias(n) for v, n in zip(values, count_cols))
    )
    cells = checkpoint(cells)
    group_totals = [total or 0 for total in cells.agg(*map(F.sum, count_cols)).first()]
    group_count_col = f"{group_col}_count"
    group_structs = [
        struct(
            lit(value).alias(group_col),
            col(count_col).alias(group_count_col),
            lit(total).cast("long").alias("_overall"),
        )
        for value, count_col, total in zip(values, count_cols, group_totals)
    ]
    # Cross-multiply to compare shares exactly. Use decimals, as the products can exceed 64 bits.
    group_count, group_total = (
        col(name).cast("decimal(19,0)") for name in (group_count_col, "_overall")
    )
    return (
        cells.withColumn("cell_count", sum(map(col, count_cols)))
        .filter(col("cell_count") >= min_rows)
        .select(*cell_cols, "cell_count", inline(array(*group_structs)))
        .filter(group_count * (2 * sum(group_totals)) < group_total * col("cell_count"))
        .select(
            *cell_cols,
            group_col,
            "cell_count",
            group_count_col,
            try_divide(group_count_col, "cell_count").alias("cell_share"),
            try_divide("_overall", lit(sum(group_totals))).alias("overall_share"),
        )
    )


def compute_association(level_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between a feature and a 0/1 target, per ``by``.

    ``level_counts`` has one row per feature value, with its row count (``rows``) and positive count
    (``ones``). As the target is binary, each level's two contingency cells reduce to a single term,
    including empty cells. Both measures are null if the feature or the target is constant.
    """
    base_rate = F.sum("ones") / F.sum("rows")
    counts_with_rate = with_group_totals(
        checkpoint(level_counts), by, few_groups=True, rate=base_rate
    )
    expected = col("rows") * col("rate")
    term = try_divide((col("ones") - expected) ** 2, expected * (1 - col("rate")))
    chi_square = when(F.count("*") > 1, F.sum(term))
    cramers_v = sqrt(chi_square / F.sum("rows"))
    return counts_with_rate.groupBy(*by).agg(
        F.count("*").alias("levels"),
        chi_square.alias("chi_square"),
        when(cramers_v > 1, 1.0).otherwise(cramers_v).alias("cramers_v"),
    )
