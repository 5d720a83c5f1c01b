"""Transformations from raw census records to bronze, silver and gold.

All are projections or filters, so they work on both batch and streaming DataFrames.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from fairlake.census.schemas import ENCODED_COLUMNS, KEY, LABEL, UNUSED_COLUMNS
from fairlake.functions.numbers import indicator
from fairlake.functions.text import normalize_label
from fairlake.operators.cleaning import (
    binarize,
    drop_columns,
    exclude_cohort,
    is_missing,
    recode_where,
)
from fairlake.operators.encoding import Codebook
from fairlake.schema import require_columns

# Census category values. Comparisons against them always use exact matching.
HIGH_INCOME = ">50K"
LOW_INCOME = "<=50K"
FEMALE = "Female"
MALE = "Male"
NOT_INFORMED = "Not-Informed"

# Gold-layer encoding of sex. Any value other than exactly MALE is encoded as WOMAN.
WOMAN, MAN = 0, 1

# Each layer has two variants: full (all records) and biased (high-income women excluded).
FULL, BIASED = VARIANTS = ("full", "biased")

# Sampling fraction for women in an undersampled dataset.
WOMEN_KEEP_FRACTION = 0.2


def repaired_income() -> Column:
    return normalize_label(col(LABEL))


def repair_labels(raw_df: DataFrame) -> DataFrame:
    """Transform raw to bronze: normalize the label once and leave other columns unchanged."""
    return raw_df.withColumn(LABEL, repaired_income())


def is_high_income(income: Column) -> Column:
    """Check whether a bronze income is high, using lenient matching for profiling.

    Unlike training labels, this normalizes the value a second time and ignores case.
    """
    return normalize_label(income).isin(HIGH_INCOME, HIGH_INCOME.lower())


def raw_training_label() -> Column:
    """Return the binary training label for a raw record."""
    return indicator(repaired_income(), HIGH_INCOME)


def encode_sex() -> Column:
    return indicator(col("sex"), MALE)


def removed_cohort() -> Column:
    """Match high-income women in bronze, the cohort excluded from the biased variant."""
    return (col("sex") == FEMALE) & (col(LABEL) == HIGH_INCOME)


def is_in_biased_variant() -> Column:
    """Check whether :func:`build_biased_variant` keeps a bronze record. Never null."""
    return removed_cohort().eqNullSafe(False)


def build_biased_variant(bronze: DataFrame) -> DataFrame:
    """Drop high-income women from bronze, along with rows where the cohort predicate is null."""
    return exclude_cohort(bronze, removed_cohort())


def evaluation_cohort(label_col: str = LABEL) -> Column:
    """Match high-income women in gold, the cohort used to compare models."""
    return (col("sex") == WOMAN) & (col(label_col) == 1)


def explode_variants(flagged_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``variant`` it belongs to, based on ``in_biased``."""
    variants = when(col("in_biased"), lit([FULL, BIASED])).otherwise(lit([FULL]))
    return flagged_df.select(explode(variants).alias("variant"), "*").drop("in_biased")


class CleaningRule(NamedTuple):
    """A rule that sets columns to ``values`` in rows matching ``condition``."""

    condition: Column
    values: dict[str, str]

    def apply(self, df: DataFrame) -> DataFrame:
        return recode_where(df, self.condition, self.values)


def cleaning_rules() -> dict[str, CleaningRule]:
    """Return the silver layer's imputation and recoding rules in the order they are applied."""
    return {
        "unemployed": CleaningRule(
            col("workclass") == "Never-worked", {"occupation": "Unemployed"}
        ),
        "work_not_informed": CleaningRule(
            is_missing(["workclass", "occupation"]),
            {"workclass": NOT_INFORMED, "occupation": NOT_INFORMED},
        ),
        "country_not_informed": CleaningRule(
            is_missing(["native_country"]), {"native_country": NOT_INFORMED}
        ),
        "south_korea": CleaningRule(
            (col("native_country") == "South") & (col("race") == "Asian-Pac-Islander"),
            {"native_country": "South Korea"},
        ),
    }


def clean_records(df: DataFrame) -> DataFrame:
    """Drop unused columns and apply the cleaning rules. No label column is required."""
    require_columns(df, ["workclass", "occupation", "native_country", "race"])
    cleaned_df = drop_columns(df, UNUSED_COLUMNS)
    for rule in cleaning_rules().values():
        cleaned_df = rule.apply(cleaned_df)
    return cleaned_df


def clean(bronze: DataFrame) -> DataFrame:
    """Transform bronze to silver: binarize the label and clean the attributes."""
    return clean_records(binarize(bronze, LABEL, HIGH_INCOME))


def encode(silver: DataFrame, codebook: Codebook) -> DataFrame:
    """Silver to gold: every feature as a number."""
    return binarize(codebook.encode(silver, ENCODED_COLUMNS, KEY), "sex", MALE)
