"""Helpers for checkpointing intermediate tables and for skew-resistant lookup joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fairlake.operators.joins import find_hot_keys, salted_join
from fairlake.session import materialize, temporary_settings

# Row limit for broadcasting a narrow lookup table. Affects only the query plan, not the result.
MAX_BROADCAST_ROWS = 200_000


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete the shuffle files used to compute it.

    Spark would otherwise keep those files until the application runs garbage collection.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(df.sparkSession, cleanup_conf):
        return materialize(df)


def join_lookup(
    facts: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a materialized lookup ``table`` with one narrow row per ``key``.

    A small table is broadcast. Otherwise, hot keys in ``facts`` are salted by ``spread_by``.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(table), key, how)
    return salted_join(facts, table, key, find_hot_keys(facts, key), spread_by, how)
