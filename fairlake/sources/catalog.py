"""Register external tables and views in the Spark catalog. Dropping one never deletes files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# View comment that distinguishes views created by fairlake from other views.
OWNED_VIEW_MARKER = "kept by fairlake"


def register_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Register ``name`` as an external table at ``location``."""
    table_type = _get_replaceable_table_type(spark, name)
    if (
        table_type == "TABLE"
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :folder", {"folder": location})
        return
    if table_type:
        spark.sql(f"DROP {table_type} {name}")
    statement = f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION :folder"
    spark.sql(statement, {"folder": location})


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view ``name``."""
    if _get_replaceable_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{OWNED_VIEW_MARKER}' AS {query}")


def _get_replaceable_table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType == "EXTERNAL":
        return "TABLE"
    if entry.tableType == "VIEW" and entry.description == OWNED_VIEW_MARKER:
        return "VIEW"
    raise ValueError(f"the name {name} is taken by a view or a managed table")


class PartitionedExternalTable:
    """An external table partitioned by one integer column, with a custom location per partition."""

    def __init__(self, spark: SparkSession, name: str, partition_column: str):
        self.name, self.column = name, partition_column
        self._spark = spark
        self._root: str | None = None
        self._known: dict[int, str] = {}

    @property
    def rows(self) -> str:
        """SQL query that selects all columns except the partition column."""
        return f"SELECT * EXCEPT ({self.column}) FROM {self.name}"

    def publish(
        self, root: str, schema: StructType, partition_dirs: Mapping[int, str]
    ) -> None:
        """Sync the catalog with ``partition_dirs``, recreating the table if ``root`` changed."""
        if root != self._root:
            if table_type := _get_replaceable_table_type(self._spark, self.name):
                self._spark.sql(f"DROP {table_type} {self.name}")
            self._spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}, {self.column} BIGINT) "
                f"USING parquet PARTITIONED BY ({self.column}) LOCATION :root",
                {"root": root},
            )
            self._root, self._known = root, {}
        if new_partitions := {
            value: path
            for value, path in partition_dirs.items()
            if value not in self._known
        }:
            clauses = (
                f"{self._partition(value)} LOCATION ?" for value in new_partitions
            )
            statement = f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            self._spark.sql(statement, list(new_partitions.values()))
        for value, path in self._known.items():
            if partition_dirs[value] != path:
                statement = (
                    f"ALTER TABLE {self.name} {self._partition(value)} SET LOCATION ?"
                )
                self._spark.sql(statement, [partition_dirs[value]])
        self._known = dict(partition_dirs)

    def _partition(self, value: int) -> str:
        return f"PARTITION ({self.column} = {value})"
