"""Tests that a hot key with a third of the rows is split across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from fairlake.operators.encoding import Codebook
from fairlake.operators.joins import find_hot_keys, salted_join
from fairlake.operators.running import OrderedGroups
from fairlake.session import temporary_settings
from tests.support import LARGE_DATA_CONF, assert_same_rows, create_df

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 100 != 1, col("id") % 5000)
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield spark.range(NUM_ROWS).withColumns(
            {"key": key, "value": F.hash("id") % 1000}
        )


def largest_task_share(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, skewed, how):
    lookup = spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert find_hot_keys(skewed, "key") == [7]
    salted = salted_join(skewed, lookup, "key", [7], spread_by="id", how=how)
    unsalted = skewed.join(lookup, "key", how)
    assert_same_rows(salted, unsalted)
    assert largest_task_share(salted) < 0.2 < 1 / 3 < largest_task_share(unsalted)


def test_streaming_dictionary_join_splits_hot_key_across_partitions(
    spark, skewed, tmp_path
):
    df = skewed.select("id", col("key").cast("string"))
    df.write.parquet(f"{tmp_path}/arriving")
    codes_schema = "column_name string, category string, category_code long"
    codes = create_df(spark, [("key", "7", 70), ("key", "8", 80)], codes_schema)
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/arriving")
    encoded = Codebook(codes, inline_limit=1).encode(stream_df, ["key"], "id")
    largest_task_shares = []

    def write_batch(batch_df, _):
        largest_task_shares.append(largest_task_share(batch_df))
        batch_df.write.parquet(f"{tmp_path}/encoded")

    writer = encoded.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).start().awaitTermination()
    expected = Codebook(codes).encode(df, ["key"], "id")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/encoded"), expected)
    assert max(largest_task_shares) < 0.25


def test_uniformly_distributed_keys_are_not_hot(skewed):
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed, "value") == []


def test_running_aggregates_match_window_functions_and_split_skewed_group(skewed):
    order_by = [desc("value"), "id"]
    groups = OrderedGroups.of(skewed, ["key"], order_by)
    actual = (
        groups.with_row_number("place")
        .with_running_sum("sum", col("value"))
        .with_running_max("max", col("id") - col("place"))
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    expected = (
        skewed.withColumn("place", row_number().over(window))
        .withColumn("sum", F.sum("value").over(window))
        .withColumn("max", F.max(col("id") - col("place")).over(window))
    )
    assert_same_rows(actual.rows(), expected)
    assert (
        largest_task_share(actual.rows()) < 0.2 < 1 / 3 < largest_task_share(expected)
    )
