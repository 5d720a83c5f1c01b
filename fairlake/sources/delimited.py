"""Lossless reading and writing of CSV files with a header row.

Column names use hyphens in CSV headers (``hours-per-week``) and underscores in tables.
"""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Set the line separator explicitly so carriage returns inside values are preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files aren't splittable. Cap each at a size suited to one task.
RECORDS_PER_FILE = 1_000_000


def _format_header(columns: Sequence[str], verbatim: Collection[str]) -> list[str]:
    return [name if name in verbatim else name.replace("_", "-") for name in columns]


def write_delimited(
    df: DataFrame,
    directory: str,
    verbatim: Collection[str] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``df`` as CSV to a new directory, with nulls as empty fields and empty strings quoted.

    The columns named in ``verbatim`` keep their underscores in the header.
    """
    writer = df.toDF(*_format_header(df.columns, verbatim)).write
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(directory)


def read_delimited(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    verbatim: Collection[str] = (),
) -> DataFrame:
    """Read CSV files with ``schema``, failing on any mismatched header or malformed record."""
    header = _format_header(schema.names, verbatim)
    csv_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header, schema)]
    )
    # Spark parses an empty field as nullValue, then converts every matching value to null. The
    # default is the empty string, which would also null quoted empty strings, so use a sentinel.
    reader = spark.read.schema(csv_schema).options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(directory).toDF(*schema.names)
