"""Helpers for defining schemas and validating DataFrames against them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the table"
) -> None:
    """Validate that ``df`` has all ``columns``, as Spark silently ignores some misspelled names."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"{description} lacks the columns {', '.join(missing)}")


def require_schema(
    df: DataFrame, schema: StructType, description: str = "the table"
) -> None:
    """Validate column names and types against ``schema``. Extra columns in ``df`` are allowed."""
    require_columns(df, schema.names, description)
    actual_schema = df.schema
    mismatches = [
        f"{field.name} is {actual_schema[field.name].dataType.simpleString()}, "
        f"not {field.dataType.simpleString()}"
        for field in schema
        if actual_schema[field.name].dataType != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"in {description}, {'; '.join(mismatches)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, description: str = "the table"
) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the schema's columns in order."""
    require_schema(df, schema, description)
    return df.select(*schema.names)
