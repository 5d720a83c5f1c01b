"""Jobs that audit the effects of label repair, cleaning and encoding on the records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fairlake.census import rules, views
from fairlake.census.rules import HIGH_INCOME, LOW_INCOME
from fairlake.census.schemas import ENCODED_COLUMNS, KEY, LABEL, read_input
from fairlake.functions.numbers import indicator
from fairlake.operators import encoding
from fairlake.operators.joins import with_group_totals
from fairlake.operators.profiling import aggregate_and_unpivot, value_counts


def label_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label values before and after repair, and flag those silently encoded as 0."""
    label_counts = value_counts(
        read_input(spark, data_dir, "census"), [LABEL], "record_count"
    ).select(
        col(LABEL).alias("raw_income"),
        "record_count",
        rules.repaired_income().alias("repaired_income"),
    )
    repaired = col("repaired_income")
    return with_group_totals(
        label_counts, ["repaired_income"], repaired_count=F.sum("record_count")
    ).withColumns(
        {
            "label": indicator(repaired, HIGH_INCOME),
            "recognised": repaired.isin(HIGH_INCOME, LOW_INCOME).eqNullSafe(True),
        }
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matched by each imputation or recoding rule, by sex."""
    agg_exprs = {
        name: {"matched_count": count_if(rule.condition), "record_count": count("*")}
        for name, rule in rules.cleaning_rules().items()
    }
    matches = aggregate_and_unpivot(
        read_input(spark, data_dir, "census"), ["sex"], "rule_name", agg_exprs
    )
    share = (col("matched_count") / col("record_count")).alias("matched_share")
    return matches.select("rule_name", "sex", "matched_count", "record_count", share)


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver values missing from ``category_codes``, which would become null in gold."""
    codes = read_input(spark, data_dir, "category_codes")
    return encoding.find_unmapped_categories(
        views.build_silver_rows(spark, data_dir), codes, ENCODED_COLUMNS, KEY
    )


def copy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records the biased variant drops by design, drops by accident, or fails to drop.

    A null sex or income can drop a record by accident. A high-income record with a non-standard
    sex value is retained, even though gold encodes it as a high-income woman.
    """
    encoded_as_cohort = (col(LABEL) == HIGH_INCOME) & (
        rules.encode_sex() == rules.WOMAN
    )
    finding = (
        when(rules.removed_cohort(), "removed_cohort")
        .when(~col("in_biased"), "removed_unknown")
        .when(encoded_as_cohort, "left_in")
    )
    # Male records never have a finding; an explicit filter can be pushed down to the scan.
    candidates = views.build_bronze_rows(spark, data_dir).filter(
        ~col("sex").eqNullSafe(rules.MALE)
    )
    return candidates.select(KEY, "sex", LABEL, finding.alias("finding")).dropna(
        subset="finding"
    )
