"""Parse unquoted comma-separated lines, rejecting malformed ones with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    get,
    lit,
    nullif,
    octet_length,
    replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from fairlake.schema import LONG

ACCEPTED = "accepted"
SKIPPED = "skipped"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

# Valid field patterns. Eighteen digits always fit in a 64-bit integer; "?" marks a missing value.
NUMBER_FIELD_PATTERN = r" *+(?:\?|-?[0-9]{1,18})? *+"
TEXT_FIELD_PATTERN = r"[^,]*+"


def is_skipped(line: Column) -> Column:
    """Return whether a line is blank or a comment."""
    return (trim(line) == "") | line.startswith("|")


def verdict(line: Column, schema: StructType) -> Column:
    """Classify a line as ``skipped``, ``field_count``, ``bad_number`` or ``accepted``.

    The first matching status is returned. The line is validated as a whole, so filtering on the
    status doesn't require splitting it.
    """
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    field_patterns = (
        NUMBER_FIELD_PATTERN if field.dataType == LONG else TEXT_FIELD_PATTERN
        for field in schema
    )
    return (
        when(is_skipped(line), SKIPPED)
        .when(comma_count != len(schema) - 1, FIELD_COUNT)
        .when(line.rlike(rf"^{','.join(field_patterns)}\z"), ACCEPTED)
        .otherwise(BAD_NUMBER)
    )


def split_fields(
    lines_df: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Parse accepted lines, replacing ``text_column`` with the columns of ``schema``.

    Fields are trimmed. Empty fields become null, as does ``?`` in a numeric field.
    """

    def parse_field(index: int, field: StructField) -> Column:
        trimmed = trim(get("_fields", index))
        return nullif(trimmed, lit("")).try_cast(field.dataType).alias(field.name)

    other_columns = [name for name in lines_df.columns if name != text_column]
    split_df = lines_df.select(*other_columns, split(text_column, ",").alias("_fields"))
    return split_df.select(
        *other_columns,
        *(parse_field(index, field) for index, field in enumerate(schema)),
    )
