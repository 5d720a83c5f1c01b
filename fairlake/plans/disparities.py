"""Jobs that measure disparities by sex in the data, before any random forest is trained."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, try_divide

from fairlake.census import rules, views
from fairlake.census.rules import FEMALE, MALE
from fairlake.census.schemas import FEATURES, LABEL, TEXT_COLUMNS
from fairlake.learning.logistic import fit_logistic
from fairlake.learning.tree import grow_trees
from fairlake.operators import disparity, profiling
from fairlake.operators.bounded import create_local_dataframe
from fairlake.schema import LONG, DOUBLE, STRING, build_schema

CONTROLS = ("age", "education_num", "hours_per_week")


def _load_known_sex_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.read_labelled_records(spark, data_dir).filter(
        col("sex").isin(FEMALE, MALE)
    )


def _sex_filters() -> dict[str, Column]:
    return {"women": col("sex") == FEMALE, "men": col("sex") == MALE}


def representation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group sizes and high-income rates over a cube of sex, race and education."""
    records = views.read_labelled_records(spark, data_dir)
    return profiling.representation_cube(records, ["sex", "race", "education"], "label")


def underrepresented_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of occupation, education and label where one sex is rare or absent."""
    records = views.read_labelled_records(spark, data_dir)
    cell_columns = ["occupation", "education", "label"]
    return disparity.find_underrepresented_cells(
        records, cell_columns, "sex", [FEMALE, MALE]
    )


def income_gap_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the gap between men's and women's high-income rates by categorical attribute."""
    attributes = [name for name in TEXT_COLUMNS if name != "sex"]
    counts = profiling.aggregate_by_category(
        _load_known_sex_records(spark, data_dir),
        attributes,
        **disparity.group_counts(_sex_filters(), "label")
    )
    women_rate = try_divide("women_high", "women")
    men_rate = try_divide("men_high", "men")
    return counts.select(
        "column_name",
        "category",
        "women",
        "men",
        women_rate.alias("women_rate"),
        men_rate.alias("men_rate"),
        (men_rate - women_rate).alias("gap"),
    )


def area_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's and men's high-income rates per area, raw and adjusted for education."""
    records = _load_known_sex_records(spark, data_dir)
    return disparity.compute_adjusted_rates(
        records, ["area_id"], "education_num", _sex_filters(), "label"
    )


def copy_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing high-income women shifts every feature and the label."""
    silver = views.build_silver_rows(spark, data_dir)
    shift = profiling.distribution_shift(
        silver, [*FEATURES, LABEL], kept=col("in_biased")
    )
    return shift.withColumnsRenamed(
        {"kept_count": "biased_count", "kept_share": "biased_share"}
    )


def proxy_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's association with sex and with the label, in both gold variants."""
    gold = views.gold_rows(spark, data_dir).withColumn("male", col("sex"))
    agg_exprs = {"rows": count("*"), "sex": F.sum("male"), LABEL: F.sum(LABEL)}
    # Aggregate once up front, so only the counts are exploded by variant and unpivoted by target.
    counts = profiling.aggregate_by_category(gold, FEATURES, ["in_biased"], **agg_exprs)
    group_columns = ["variant", "target", "feature_name"]
    category_counts = (
        rules.explode_variants(counts.withColumnRenamed("column_name", "feature_name"))
        .unpivot(
            ["variant", "feature_name", "category", "rows"],
            ["sex", LABEL],
            "target",
            "ones",
        )
        .filter(col("target") != col("feature_name"))
        .groupBy(*group_columns, "category")
        .agg(F.sum("rows").alias("rows"), F.sum("ones").alias("ones"))
    )
    return disparity.compute_association(category_counts, group_columns)


def grow_income_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow decision tree on each variant to show where bias leads to splits on sex."""
    training_data = rules.explode_variants(
        views.build_complete_gold_rows(spark, data_dir)
    )
    return grow_trees(training_data, "variant", FEATURES, LABEL)


def adjusted_sex_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the high-income odds ratio for men, controlling for age, education and hours."""
    terms = ["intercept", "sex", *CONTROLS]
    fit = fit_logistic(views.people(spark, data_dir), terms[1:], "label")
    estimates = zip(terms, fit.coefficients or [None] * len(terms))
    return create_local_dataframe(
        spark, estimates, build_schema(term=STRING, coefficient=DOUBLE)
    ).withColumns(
        {"odds_ratio": exp("coefficient"), "record_count": lit(fit.rows).cast(LONG)}
    )
