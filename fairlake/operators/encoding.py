"""Categorical encoding with fixed category-to-code mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_element_at

from fairlake.functions.literals import constant
from fairlake.operators.bounded import collect_up_to
from fairlake.operators.joins import find_hot_keys, salted_join, variable_salted_join
from fairlake.schema import require_columns

# Mappings with up to this many entries in total are inlined as literals; larger ones are joined.
INLINE_LIMIT = 500
# A stream's hot keys can't be detected in advance, so every category gets this many salt buckets.
STREAM_SALT_BUCKETS = 16


class Codebook:
    """Category mappings defined by rows of ``column_name``, ``category`` and ``category_code``.

    Each (column, category) pair must be unique; multiple categories may share a code.
    """

    def __init__(self, codes_df: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._codes = codes_df.select("column_name", "category", "category_code")
        self._entries = collect_up_to(self._codes, inline_limit)

    def encode(self, df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
        """Encode ``columns``. Null and unmapped values become null; no rows are dropped.

        ``key`` identifies a row and is used to salt hot categories when the mappings are joined.
        """
        require_columns(df, columns)
        if self._entries is not None:
            return df.withColumns(
                {column: self._inline_code(column) for column in columns}
            )
        encoded_df = df
        for column in columns:
            codes_df = self._codes.filter(col("column_name") == column)
            codes_df = codes_df.select("category", "category_code").toDF(
                column, "_code"
            )
            if df.isStreaming:
                encoded_df = variable_salted_join(
                    encoded_df, codes_df, column, lit(STREAM_SALT_BUCKETS), key, "left"
                )
            else:
                encoded_df = salted_join(
                    encoded_df, codes_df, column, find_hot_keys(df, column), key, "left"
                )
            encoded_df = encoded_df.drop(column).withColumnRenamed("_code", column)
        return encoded_df.select(*df.columns)

    def _inline_code(self, column: str) -> Column:
        mapping = {
            category: code for name, category, code in self._entries if name == column
        }
        return try_element_at(constant(mapping, "map<string,bigint>"), column)


def find_unmapped_categories(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the values that would encode to null, with their row count and minimum ``key``."""
    unpivoted_df = df.unpivot(key, list(columns), "column_name", "category")
    categories_df = unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("record_count"), F.min(key).alias(f"first_{key}")
    )
    return categories_df.join(codes_df, ["column_name", "category"], "left_anti")
