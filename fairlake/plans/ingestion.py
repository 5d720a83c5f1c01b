"""Jobs that ingest raw text files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairlake.census.schemas import BRONZE_SCHEMA, KEY, RAW_LINE_SCHEMA, read_input
from fairlake.operators.profiling import value_counts
from fairlake.session import run_concurrently, new_scratch_dir
from fairlake.sources import lines
from fairlake.sources.delimited import read_delimited, write_delimited
from fairlake.sources.folders import remove_at_exit
from fairlake.sources.lake import Lake


def load_delimited(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the CSV files in ``data_dir`` into ``bronze.ingested_census`` without transformation."""
    table = (lake or Lake.scratch(spark)).table("bronze", "ingested_census")
    table.replace(read_delimited(spark, data_dir, BRONZE_SCHEMA, verbatim=[KEY]))
    return table.read()


def ingest_dataset(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export the census to CSV and load the files into bronze, preserving all values."""
    staging_dir = new_scratch_dir(spark)
    census = read_input(spark, data_dir, "census")
    write_delimited(census.select(*BRONZE_SCHEMA.names), staging_dir, verbatim=[KEY])
    remove_at_exit(spark, staging_dir)
    return load_delimited(spark, staging_dir, lake)


def parse_census_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load valid lines into bronze, quarantine malformed ones, and return each line's status.

    Writes ``bronze.parsed_census``, ``bronze.quarantined_lines`` and ``reports.line_verdicts``,
    which counts lines by file and validation status (``verdict``).
    """
    lake = lake or Lake.scratch(spark)
    raw_lines = read_input(spark, data_dir, "census_lines")
    line_text = col("line_text")
    validated = raw_lines.withColumn(
        "verdict", lines.verdict(line_text, RAW_LINE_SCHEMA)
    )
    accepted = validated.filter(col("verdict") == lines.ACCEPTED).drop("verdict")
    malformed = validated.filter(
        col("verdict").isin(lines.FIELD_COUNT, lines.BAD_NUMBER)
    )

    parsed_table = lake.table("bronze", "parsed_census")
    quarantine_table = lake.table("bronze", "quarantined_lines")
    run_concurrently(
        spark,
        lambda: parsed_table.replace(
            lines.split_fields(accepted, "line_text", RAW_LINE_SCHEMA)
        ),
        lambda: quarantine_table.replace(malformed),
    )

    skipped = raw_lines.filter(lines.is_skipped(line_text)).withColumn(
        "verdict", lit(lines.SKIPPED)
    )
    result = (
        parsed_table.read()
        .withColumn("verdict", lit(lines.ACCEPTED))
        .unionByName(
            quarantine_table.read().unionByName(skipped), allowMissingColumns=True
        )
        .select("line_id", "file_name", "verdict", *RAW_LINE_SCHEMA.names)
    )
    lake.table("reports", "line_verdicts").replace(
        value_counts(result, ["file_name", "verdict"])
    )
    return result
