"""Rule-based cleaning. Every step is a projection or a filter, so chained steps run in one scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fairlake.functions.numbers import indicator
from fairlake.schema import require_columns

MISSING_VALUE_MARKER = "?"


def exclude_cohort(df: DataFrame, cohort: Column) -> DataFrame:
    """Drop the rows where the ``cohort`` predicate is true or null."""
    return df.filter(~cohort)


def binarize(df: DataFrame, column: str, positive_value: object) -> DataFrame:
    """Encode ``column`` as 1 where it equals ``positive_value``, else 0 (including nulls)."""
    require_columns(df, [column])
    return df.withColumn(column, indicator(col(column), positive_value))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``. Duplicate names are allowed, but every column must exist."""
    columns = set(columns)
    require_columns(df, columns)
    return df.drop(*columns)


def recode_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to new values or expressions in the rows that match ``condition``.

    The condition is evaluated against the original row, and all columns are updated together.
    """
    require_columns(df, values)
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def is_missing(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when ``columns`` are either all ``?`` or all null."""
    all_marked_missing = reduce(
        and_, (col(name) == MISSING_VALUE_MARKER for name in columns)
    )
    all_null = reduce(and_, (col(name).isNull() for name in columns))
    return all_marked_missing | all_null
