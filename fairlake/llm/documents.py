"""Helpers for reading, keying, deduplicating and replicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

# Names of the columns returned by document_key.
DOCUMENT_KEY_COLUMNS = ["key_id", "key_hash"]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def document_key(*extra_columns: str) -> list[Column]:
    """Return a composite join key of two non-null numeric columns.

    The key identifies a document even if its id is null or duplicated. Rows with the same id, text
    and ``extra_columns`` get the same key.
    """
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64(doc_id(), text_or_empty(), *extra_columns).alias("key_hash"),
    ]


def is_held_out() -> Column:
    """Return true for the 20% of ids held out from all model training, and for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def first_per_key(
    rows: DataFrame, keys: DataFrame, order: Column, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per document key, ranked by ``order``.

    ``keys`` holds the key of every row, without the text. If no key occurs more than ``n`` times,
    no text is shuffled. Otherwise each task emits at most ``n`` rows per key, so heavily
    duplicated rows are safe.
    """
    if keys.groupBy(*DOCUMENT_KEY_COLUMNS).count().filter(col("count") > n).isEmpty():
        return rows
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(order)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def replicate_documents(
    docs: DataFrame, plan: DataFrame, *key_columns: str
) -> DataFrame:
    """Replicate each document according to ``copies`` in ``plan``, preserving all columns.

    ``plan`` has one row per row of ``docs``, keyed by ``document_key(*key_columns)``. Rows that
    share a key are represented by the one whose non-text columns sort first when cast to string.
    """
    keyed_df = docs.select(*document_key(*key_columns), struct("*").alias("document"))
    deduplicated_df = first_per_key(
        keyed_df, plan, col("document").dropFields("text").cast("string")
    )
    copy_counts = (
        plan.filter(col("copies") > 0)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        deduplicated_df.join(copy_counts, DOCUMENT_KEY_COLUMNS)
        .select("document", copy_index)
        .select("document.*")
    )
