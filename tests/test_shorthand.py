"""Tests that dictionary encoding is collision-free and round-trips strings unchanged."""

from pyspark.sql.functions import col, lit

from fairlake.operators.shorthand import MAX_CODES, MAX_TEXT_LENGTH, DictionaryEncoder
from tests.support import create_df

# Synthetic test data: strings that resemble dictionary codes, and deliberately malformed strings.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "000",
    "002",
    "abc",
    "\0abc",
    'a,"b"\\',
    "a\nb",
    "\xe9",
    "e\u0301",
]


def table(spark, strings):
    return create_df(spark, zip(strings, reversed(strings)), "a string, b string")


def test_encoding_round_trips_sampled_and_unseen_strings(spark):
    strings = list(
        dict.fromkeys([*EDGE_CASE_STRINGS, "unseen", *(f"{n:03}" for n in range(20))])
    )
    df = table(spark, strings)
    for sample in ([], EDGE_CASE_STRINGS * 2):
        encoder = DictionaryEncoder(table(spark, sample), df.columns)
        encoded = encoder.shorten(df)
        decoded = encoded.select(
            *(encoder.swap(lit(name), col(name)) for name in df.columns)
        )
        assert decoded.collect() == df.collect()


def test_dictionary_limits_code_count_and_string_length(spark):
    too_long = "x" * (MAX_TEXT_LENGTH + 1)
    df = table(
        spark,
        [f"answer {n}" for n in range(3 * MAX_CODES)] * 2 + ["usual", too_long] * 9,
    )
    values = {row.a for row in DictionaryEncoder(df, ["a"]).shorten(df).collect()}
    assert sum(value.isdigit() for value in values) == MAX_CODES
    assert too_long in values and "usual" not in values
