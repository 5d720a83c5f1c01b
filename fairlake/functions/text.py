"""Column expressions for normalizing and parsing strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

# Matches a trailing dot. Note that "$" also matches before a final line terminator.
TRAILING_DOT_PATTERN = r"\.$"
OUTER_WHITESPACE_PATTERN = r"^\s|\s\z"


def normalize_label(label: Column) -> Column:
    """Strip one trailing dot, then trim leading and trailing spaces.

    Order matters: ``'>50K. '`` keeps its dot. Tabs, case and nulls are preserved.
    """
    # The regex alone would be correct, but it is several times slower than the two fast paths.
    return trim(
        when(label.endswith("."), substring(label, 1, length(label) - 1))
        .when(label.contains("."), regexp_replace(label, TRAILING_DOT_PATTERN, ""))
        .otherwise(label)
    )


def is_dirty_label(label: Column) -> Column:
    """Check whether a label has a trailing dot, or leading or trailing ASCII whitespace."""
    return label.rlike(f"{TRAILING_DOT_PATTERN}|{OUTER_WHITESPACE_PATTERN}")


def parse_count(text: Column, prefix: str = "") -> Column:
    """Parse ``prefix`` followed by 1-9 ASCII digits as a long. Returns null for other input."""
    digits = regexp_extract(text, rf"^\Q{prefix}\E([0-9]{{1,9}})\z", 1)
    return digits.try_cast("long")


def parse_flag(text: Column) -> Column:
    """Parse exactly ``True`` or ``False`` as a boolean. Returns null for other input."""
    return when(text == "True", True).when(text == "False", False)


def format_flag(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``. Inverse of :func:`parse_flag`."""
    return when(flag, "True").when(~flag, "False")
