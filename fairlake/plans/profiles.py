"""Jobs that profile the census: value counts, missing values and distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, split

from fairlake.census import layers, rules, views
from fairlake.census.schemas import (
    FEATURES,
    KEY,
    LABEL,
    RAW_LINE_SCHEMA,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    read_input,
)
from fairlake.functions.numbers import sum_where
from fairlake.operators import profiling
from fairlake.operators.joins import union_named_frames
from fairlake.sources.lake import Lake

PERCENTILES = (5, 25, 50, 75, 95)


def _high_income_rate_by_sex(
    label_counts: DataFrame, bronze_income: Column
) -> DataFrame:
    """Compute the record count and high-income percentage for each sex.

    Takes counts pre-aggregated by sex and income, so labels are parsed per group, not per record.
    """
    high_income_count = sum_where(rules.is_high_income(bronze_income), col("total"))
    percent = 100.0 * high_income_count / F.sum("total")
    return label_counts.groupBy("sex").agg(
        F.sum("total").alias("total"), percent.alias("pct_gt50k")
    )


def positive_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each sex that earns over 50K."""
    label_counts = profiling.value_counts(
        read_input(spark, data_dir, "census"), ["sex", LABEL]
    )
    return (
        _high_income_rate_by_sex(label_counts, rules.repaired_income())
        .drop("total")
        .orderBy("sex")
    )


def exploratory_review(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Profile bronze by sex, by sex and income, by sex and education, and by high-income rate.

    A five-record preview is written to ``reports.census_preview``.
    """
    lake = lake or Lake.scratch(spark)
    bronze_df = layers.write_full_bronze(
        lake, read_input(spark, data_dir, "census")
    ).read()
    lake.table("reports", "census_preview").replace(profiling.preview(bronze_df, KEY))

    by_income = profiling.value_counts(bronze_df, ["sex", LABEL])
    by_education = profiling.ranked_value_counts(bronze_df, "sex", "education")
    by_sex = _high_income_rate_by_sex(by_income, col(LABEL))
    reports = {
        "sex": by_sex.drop("pct_gt50k"),
        "sex_income": by_income.withColumnRenamed(LABEL, "category"),
        "sex_education": by_education.withColumnRenamed("education", "category"),
        "high_share": by_sex,
    }
    columns = "report", "sex", "category", "total", "place", "pct_gt50k"
    return union_named_frames("report", reports).select(*columns)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-record preview of the raw table."""
    return profiling.preview(read_input(spark, data_dir, "census"), KEY)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each categorical column, before and after cleaning, in one scan."""
    bronze_columns = {f"bronze/{name}": col(name) for name in TEXT_COLUMNS}
    silver_columns = {
        f"silver/{name}": col(name) for name in TEXT_COLUMNS if name in FEATURES
    }
    census = read_input(spark, data_dir, "census")
    combined_df = rules.clean_records(census.withColumns(bronze_columns)).withColumns(
        silver_columns
    )
    counts = profiling.aggregate_by_category(
        combined_df, [*bronze_columns, *silver_columns], record_count=count("*")
    )
    name_parts = split("column_name", "/")
    return counts.select(
        name_parts[0].alias("layer"),
        name_parts[1].alias("column_name"),
        "category",
        "record_count",
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, "?" and blank values per column and sex to compare missingness across groups."""
    census = read_input(spark, data_dir, "census")
    return profiling.count_missing_values(census, RAW_LINE_SCHEMA.names, by=["sex"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each numeric column by sex and income class."""
    people = views.people(spark, data_dir)
    return profiling.approx_quantiles(
        people, NUMERIC_COLUMNS, ["sex", "label"], PERCENTILES
    )


def approx_domain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, as a check before listing or encoding its values."""
    return profiling.approx_domain_sizes(read_input(spark, data_dir, "census"))
