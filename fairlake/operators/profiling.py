"""Data profiling. Each profile scans the table once and partially aggregates before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from fairlake.operators.cleaning import MISSING_VALUE_MARKER
from fairlake.operators.joins import with_group_totals
from fairlake.operators.running import OrderedGroups
from fairlake.schema import STRING
from fairlake.session import checkpoint

# Sketch sizes: a standard error near 0.6% for distinct counts, a rank error near 0.15% for
# quantiles.
DISTINCT_SKETCH_BITS = 15
QUANTILE_SKETCH_SIZE = 2000


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the rows with the smallest values of a unique ``key``.

    The keys are collected first, so the other columns are read only where those keys match.
    """
    smallest_keys = [
        value for (value,) in df.select(key).orderBy(key).limit(num_rows).collect()
    ]
    return df.filter(col(key).isin(smallest_keys)).orderBy(key).limit(num_rows)


def value_counts(
    df: DataFrame, columns: Sequence[str], count_col: str = "total"
) -> DataFrame:
    """Count rows per distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias(count_col))


def ranked_value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count rows per group and value; ``place`` ranks each group's values by descending count."""
    counts_df = value_counts(df, [group_col, value_col])
    ordered = OrderedGroups.of(counts_df, [group_col], [desc("total"), asc(value_col)])
    return ordered.with_row_number("place").rows()


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Unpivot ``columns`` of the same type and aggregate by ``column_name`` and ``category``.

    ``by`` and ``aggs`` may reference any of the remaining columns.
    """
    id_cols = [name for name in df.columns if name not in columns]
    unpivoted_df = df.unpivot(id_cols, list(columns), "column_name", "category")
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    return unpivoted_df.groupBy(*by, "column_name", "category").agg(*agg_exprs)


def aggregate_and_unpivot(
    df: DataFrame,
    by: Sequence[str],
    name_col: str,
    agg_sets: dict[str, dict[str, Column]],
) -> DataFrame:
    """Return one row per group and named set of aggregates, with the set's name in ``name_col``.

    All sets are computed in one aggregation and then unpivoted, which avoids exploding the input.
    """
    structs = [
        struct(
            lit(name).alias(name_col),
            *(expr.alias(alias) for alias, expr in aggs.items()),
        )
        for name, aggs in agg_sets.items()
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("_sets")).select(*by, inline("_sets"))
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count null, ``?`` and blank values per group and column."""

    def build_count_exprs(name: str) -> dict[str, Column]:
        value = col(name)
        is_string = df.schema[name].dataType == STRING
        zero = lit(0).cast("long")
        return {
            "record_count": count("*"),
            "null_count": count("*") - count(value),
            "question_count": (
                count_if(value == MISSING_VALUE_MARKER) if is_string else zero
            ),
            "blank_count": count_if(trim(value) == "") if is_string else zero,
        }

    profile_df = aggregate_and_unpivot(
        df, by, "column_name", {name: build_count_exprs(name) for name in columns}
    )
    missing_count = col("null_count") + col("question_count") + col("blank_count")
    return profile_df.withColumn("missing_share", missing_count / col("record_count"))


def grouping_set_name(columns: Sequence[str]) -> Column:
    """Name a grouping set by joining its columns with ``+``, or ``all`` for the grand total."""
    names = concat_ws("+", *(when(grouping(name) == 0, name) for name in columns))
    return when(names == "", "all").otherwise(names)


def representation_cube(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the size, share and positive rate of every group in the cube over ``columns``."""
    counts_df = df.groupBy(*columns).agg(
        count("*").alias("rows"), F.sum(label_col).alias("high")
    )
    counts_df = checkpoint(counts_df)
    cube_df = counts_df.cube(*columns).agg(
        grouping_set_name(columns).alias("grouped_by"),
        F.sum("rows").alias("record_count"),
        F.sum("high").alias("high_count"),
    )
    return cube_df.select(
        "grouped_by",
        *columns,
        "record_count",
        "high_count",
        (col("record_count") / counts_df.agg(F.sum("rows")).scalar()).alias(
            "record_share"
        ),
        (col("high_count") / col("record_count")).alias("high_rate"),
    )


def distribution_shift(
    df: DataFrame, columns: Sequence[str], kept: Column
) -> DataFrame:
    """Compare each column's distribution before and after filtering on ``kept``.

    ``column_distance`` is the total variation distance, from 0 (no shift) to 1.
    """
    strings_df = df.select(
        kept.alias("_kept"), *(col(name).cast("string") for name in columns)
    )
    counts_df = aggregate_by_category(
        strings_df, columns, full_count=count("*"), kept_count=count_if("_kept")
    )
    counts_df = checkpoint(counts_df)
    first_column_df = counts_df.filter(col("column_name") == columns[0])
    full_total, kept_total = first_column_df.agg(
        F.sum("full_count"), F.sum("kept_count")
    ).first()
    shares_df = counts_df.withColumns(
        {
            "full_share": try_divide("full_count", lit(full_total or 0)),
            "kept_share": try_divide("kept_count", lit(kept_total or 0)),
        }
    )
    distance = F.sum(F.abs(col("full_share") - col("kept_share"))) / 2
    return with_group_totals(
        shares_df, ["column_name"], few_groups=True, column_distance=distance
    )


def approx_domain_sizes(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count."""

    def build_count_exprs(name: str) -> dict[str, Column]:
        sketch = hll_sketch_agg(name, DISTINCT_SKETCH_BITS)
        return {
            "value_count": count(name),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }

    # Hash the values first because the HLL sketch ignores empty strings.
    hashed_df = df.withColumns(
        {c: when(col(c).isNotNull(), xxhash64(c)) for c in df.columns}
    )
    return aggregate_and_unpivot(
        hashed_df,
        [],
        "column_name",
        {name: build_count_exprs(name) for name in df.columns},
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each percentile ``pct`` per group and integer column that has non-null values.

    Every ``estimate`` is an actual input value, with full 64-bit precision.
    """

    def build_sketch_exprs(name: str) -> dict[str, Column]:
        sketch = kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE)
        return {"value_count": count(name), "sketch": sketch}

    def estimate_percentile(pct: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(pct / 100))
        return struct(lit(pct).cast("long").alias("pct"), estimate.alias("estimate"))

    return (
        aggregate_and_unpivot(
            df, by, "column_name", {name: build_sketch_exprs(name) for name in columns}
        )
        .filter(col("value_count") > 0)
        .select(
            *by,
            "column_name",
            "value_count",
            inline(array(*map(estimate_percentile, percentiles))),
        )
        .select(*by, "column_name", "pct", "value_count", "estimate")
    )
