"""Running aggregates over ordered groups of any size.

A window processes an entire group in one task. To avoid that, rows are range-partitioned into
evenly sized slices, so a large group spans many partitions. Each partition computes a local
window and combines it with the aggregate of the group's preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from fairlake.operators.joins import join_groups
from fairlake.session import checkpoint


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered without ties. Create with :meth:`of`; get results with :meth:`rows`."""

    sliced: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        # Every job resamples the range boundaries, so checkpoint to keep the partitions stable.
        partitioned_df = df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
        checkpointed_df = checkpoint(partitioned_df)
        return cls(
            checkpointed_df,
            group_cols,
            order,
            max(1, checkpointed_df.rdd.getNumPartitions()),
        )

    def with_row_number(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.with_running_sum(output_col, lit(1))

    def with_running_sum(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the running sum of a non-null ``value``, including the current row."""
        return self._with_running(
            output_col, value, F.sum, lambda local, prefix: local + zeroifnull(prefix)
        )

    def with_running_max(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the running maximum of ``value``, including the current row."""
        return self._with_running(output_col, value, F.max, greatest)

    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def _with_running(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        partition_cols = [*self.groups, "_slice"]
        local_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        local_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partitioned_df = self.sliced.repartitionById(self.slices, "_slice")
        local_df = partitioned_df.withColumn(
            output_col, aggregate(value).over(local_window)
        )
        if self.slices == 1:
            return replace(self, sliced=local_df)

        prefix_window = Window.partitionBy(*self.groups).orderBy("_slice")
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        totals_df = self.sliced.groupBy(*partition_cols).agg(
            aggregate(value).alias("_total")
        )
        prefix = aggregate(col("_total")).over(prefix_window).alias("_past")
        # Only a partition's first group can start earlier, so at most one row each is broadcast.
        prefix_df = broadcast(
            totals_df.select(*partition_cols, prefix).filter(col("_past").isNotNull())
        )
        result_df = join_groups(local_df, prefix_df, partition_cols)
        result_df = result_df.withColumn(
            output_col, combine(col(output_col), col("_past"))
        ).drop("_past")
        return replace(self, sliced=result_df)
