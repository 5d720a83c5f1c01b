"""Record-level tests for the census rules. All values are synthetic, some deliberately misspelled."""

import pytest
from pyspark.sql.functions import col

from fairlake.census import rules, views
from fairlake.census.schemas import BRONZE_SCHEMA, ENCODED_COLUMNS, KEY, read_input
from fairlake.functions.text import is_dirty_label
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.cleaning import drop_columns
from fairlake.operators.encoding import Codebook
from fairlake.schema import SchemaError
from tests.support import SMALL, TINY, assert_same_rows, physical_plan


def make_bronze_records(spark, columns, cases):
    """Create one bronze record per case. Its leading values fill ``columns``; other data columns are null."""
    records = [
        dict(zip(columns, case), row_id=row_id) for row_id, case in enumerate(cases)
    ]
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in BRONZE_SCHEMA.names] for row in records],
        BRONZE_SCHEMA,
    )


def values(df, *columns):
    return [tuple(row) for row in df.orderBy(KEY).select(*columns).collect()]


@pytest.fixture(scope="module")
def codebook(spark):
    return views.load_codebook(spark, TINY)


def test_label_repair(spark):
    cases = [
        (">50K", False, ">50K", 1, True),
        (">50K.", True, ">50K", 1, True),
        (" >50K.", True, ">50K", 1, True),
        (">50K .", True, ">50K", 1, True),
        ("<=50K.", True, "<=50K", 0, False),
        (">50K. ", True, ">50K.", 0, True),
        (">50K..", True, ">50K.", 0, True),
        (">50k", False, ">50k", 0, True),
        ("\t>50K", True, "\t>50K", 0, False),
        (">50K\xa0", False, ">50K\xa0", 0, False),
        (">50K.\r\n", True, ">50K\r\n", 0, False),
        (">50K.\x85", True, ">50K\x85", 0, False),
        (">50K.\n\n", True, ">50K.\n\n", 0, False),
        (".", True, "", 0, False),
        (None, None, None, 0, None),
    ]
    raw = col("income")
    repaired = rules.repaired_income()
    result_columns = (
        raw,
        is_dirty_label(raw),
        repaired,
        rules.raw_training_label(),
        rules.is_high_income(repaired),
    )
    assert (
        values(make_bronze_records(spark, ["income"], cases), *result_columns) == cases
    )


def test_biased_variant_drops_possible_high_income_women(spark):
    cases = [
        ("Female", ">50K", False),
        ("Female", "<=50K", True),
        ("Female", ">50K.", True),
        ("Female", None, False),
        ("female", ">50K", True),
        ("Male", ">50K", True),
        ("Male", None, True),
        (None, ">50K", False),
        (None, "<=50K", True),
        (None, None, False),
    ]
    bronze = make_bronze_records(spark, ["sex", "income"], cases)
    assert values(bronze, "sex", "income", rules.is_in_biased_variant()) == cases
    expected = [(sex, income) for sex, income, is_retained in cases if is_retained]
    assert values(rules.build_biased_variant(bronze), "sex", "income") == expected


def test_work_columns_are_imputed_only_when_missing_markers_match(spark, codebook):
    cases = [
        ("Private", "Sales", ("Private", "Sales"), (1, 1)),
        ("Never-worked", "?", ("Never-worked", "Unemployed"), (8, 15)),
        ("Never-worked", "Sales", ("Never-worked", "Unemployed"), (8, 15)),
        ("?", "?", ("Not-Informed", "Not-Informed"), (0, 0)),
        (None, None, ("Not-Informed", "Not-Informed"), (0, 0)),
        ("?", None, ("?", None), (None, None)),
        ("Private", "?", ("Private", "?"), (1, None)),
    ]
    work_columns = ["workclass", "occupation"]
    silver = rules.clean(make_bronze_records(spark, work_columns, cases))
    assert values(silver, *work_columns) == [case[2] for case in cases]
    assert values(rules.encode(silver, codebook), *work_columns) == [
        case[3] for case in cases
    ]


def test_native_country_cleaning_and_encoding(spark, codebook):
    cases = [
        ("?", "White", "Not-Informed", 0),
        (None, "White", "Not-Informed", 0),
        ("South", "Asian-Pac-Islander", "South Korea", 410),
        ("South", "White", "South", 840),
        ("South", None, "South", 840),
        ("Columbia", "Other", "Columbia", 170),
        ("Colombia", "Other", "Colombia", None),
    ]
    silver = rules.clean(make_bronze_records(spark, ["native_country", "race"], cases))
    assert values(silver, "native_country") == [case[2:3] for case in cases]
    assert values(rules.encode(silver, codebook), "native_country") == [
        case[3:] for case in cases
    ]


@pytest.mark.parametrize(
    "column", ["income", "workclass", "race", "native_country", "fnlwgt"]
)
def test_clean_raises_on_missing_required_column(spark, column):
    with pytest.raises(SchemaError, match=column):
        rules.clean(make_bronze_records(spark, [], []).drop(column))


def test_drop_columns_accepts_duplicate_names(spark):
    assert (
        "age"
        not in drop_columns(make_bronze_records(spark, [], []), ["age", "age"]).columns
    )


def test_joined_encoding_of_large_dictionaries_matches_inlined_encoding(spark):
    silver = views.build_silver_rows(spark, SMALL)
    codes = read_input(spark, SMALL, "category_codes")
    inlined = Codebook(codes).encode(silver, ENCODED_COLUMNS, KEY)
    joined = Codebook(codes, inline_limit=10).encode(silver, ENCODED_COLUMNS, KEY)
    assert "Join" not in physical_plan(inlined)
    assert "_salt" in physical_plan(joined)
    assert_same_rows(joined, inlined)
