"""Upserts, late-arriving partial records and change sets for tables with one row per key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row according to ``version_cols``.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


class MergeRule(NamedTuple):
    """A rule that merges rows by ``key`` with a SQL ``aggregate``, where ``{}`` is the column.

    The rule is written in SQL so that catalog views can apply it too.
    """

    key: str
    aggregate: str

    def reduction(self, columns: Sequence[str], table: str) -> str:
        """Build a query that aggregates ``table`` to one row per key."""

        def build_select_expr(name: str) -> str:
            quoted = f"`{name}`"
            return (
                quoted
                if name == self.key
                else f"{self.aggregate.format(quoted)} AS {quoted}"
            )

        return f"SELECT {', '.join(map(build_select_expr, columns))} FROM {table} GROUP BY `{self.key}`"

    def query(self, columns: Sequence[str], target_sql: str, changes_sql: str) -> str:
        """Build a query that merges the changes into the target, aggregating only changed keys."""

        def build_join_sql(join_type: str) -> str:
            condition = f"r.`{self.key}` = c.`{self.key}`"
            return f"SELECT * FROM ({target_sql}) r {join_type} JOIN ({changes_sql}) c ON {condition}"

        merged_sql = self.reduction(
            columns, f"({build_join_sql('SEMI')} UNION ALL {changes_sql})"
        )
        return f"{build_join_sql('ANTI')} UNION ALL {merged_sql}"

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the changes into ``target_df``. The merge is idempotent and order-independent."""
        query = self.query(
            target_df.columns, "SELECT * FROM {rows}", "SELECT * FROM {changes}"
        )
        return target_df.sparkSession.sql(
            query, rows=target_df, changes=changes_df.select(*target_df.columns)
        )


def keep_latest_rule(key: str, version_cols: Sequence[str]) -> MergeRule:
    """Return a rule that keeps the entire latest row by ``version_cols``. Nulls sort lowest."""
    return MergeRule(key, f"max_by({{}}, struct({', '.join(version_cols)}))")


def coalesce_merge_rule(key: str) -> MergeRule:
    """Return a rule that merges partial rows, each setting some columns and null in the rest."""
    return MergeRule(key, "max({})")


def compute_net_changes(
    target_df: DataFrame, updates_df: DataFrame, key: str, row_filter: Column
) -> DataFrame:
    """Compute the changes needed to sync ``target_df`` with ``updates_df``, one row per key.

    Updated rows that fail ``row_filter`` must be absent from the target. ``change_kind`` is insert,
    update or delete; the columns hold the new values, or the old ones for a delete.
    """
    values = struct(*(name for name in target_df.columns if name != key))
    after_df = updates_df.select(key, when(row_filter, values).alias("_new"))
    # A small set of updated keys is broadcast, so only the matching target rows are shuffled.
    before_df = target_df.join(updates_df.select(key), key, "left_semi").select(
        key, values.alias("_old")
    )
    old, new = col("_old"), col("_new")
    change_kind = (
        when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        after_df.join(before_df, key, "left")
        .filter(~old.eqNullSafe(new))
        .select(key, change_kind.alias("change_kind"), coalesce(new, old).alias("_row"))
        .select(key, "change_kind", "_row.*")
    )


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply a change set from :func:`compute_net_changes` to ``target_df``."""
    unchanged_df = target_df.join(changes_df.select(key), key, "left_anti")
    upserts_df = changes_df.filter(col("change_kind") != DELETE)
    return unchanged_df.select(*target_df.columns).union(
        upserts_df.select(*target_df.columns)
    )
