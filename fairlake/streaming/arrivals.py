"""File stream sources and helpers for building and running streaming pipelines."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fairlake.schema import conform_to_schema
from fairlake.session import with_session_conf
from fairlake.sources.folders import (
    VersionedDirectories,
    fingerprint_files,
    is_directory,
    qualify_path,
    signature,
)
from fairlake.sources.lake import Lake
from fairlake.sources.tables import StreamTable, Table

REPLAY_BATCHES = 3
# Cap the files per micro-batch to limit how much work a failure can lose.
MAX_FILES_PER_BATCH = 1000
# By default Spark ignores files more than a week older than the newest one it has read.
MAX_FILE_AGE = "36500d"

# Store streaming state on executor disks and checkpoint only the changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with an explicit schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)


def replay_as_stream(
    lake: Lake, name: str, table_path: str, schema: StructType
) -> DataFrame:
    """Replay the Parquet table at ``table_path`` as a stream of several micro-batches.

    A directory is read in place, so later runs pick up newly added files. A single file is split
    once into several files in the lake, which are reused on restart. A different source under the
    same ``name`` is rejected, since a stream cannot retract data it has already processed.
    """
    spark = lake.spark
    df = conform_to_schema(spark.read.parquet(table_path), schema, table_path)
    input_dir = table_path
    if is_directory(spark, table_path):
        lake.require_source(name, signature(qualify_path(spark, table_path)))
    else:
        lake.require_source(name, fingerprint_files(spark, table_path))
        replay_dirs = VersionedDirectories(spark, lake.folder("replays", name), "copy")
        if not replay_dirs.complete():
            replay_dirs.write(
                df, maxRecordsPerFile=math.ceil(df.count() / REPLAY_BATCHES)
            )
        input_dir = replay_dirs.path(replay_dirs.complete()[0])
        df = spark.read.schema(schema).parquet(input_dir)
    files_per_batch = max(1, round(len(df.inputFiles()) / REPLAY_BATCHES))
    return read_parquet_stream(
        spark, input_dir, schema, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


@dataclass(frozen=True)
class StreamingPipeline:
    """A configured stream writer and its target table."""

    writer: DataStreamWriter
    table: Table | StreamTable

    def start(self, **trigger: object) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        return self.writer.trigger(**trigger).start()


def build_append_pipeline(
    stream: DataFrame, lake: Lake, namespace: str, name: str
) -> StreamingPipeline:
    """Build a pipeline that appends every row of ``stream`` to a table exactly once."""
    table = lake.stream_table(namespace, name)
    writer = table.writer(stream).option(
        "checkpointLocation", lake.stream_checkpoint(table.name)
    )
    return StreamingPipeline(writer, table)


def build_foreach_batch_pipeline(
    stream: DataFrame,
    lake: Lake,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    conf: Mapping[str, str] | None = None,
) -> StreamingPipeline:
    """Build a pipeline that calls ``process_batch`` with each micro-batch and its ID.

    Delivery is at-least-once: a batch may be replayed after a restart.
    """
    stream = with_session_conf(stream, conf) if conf else stream
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", lake.stream_checkpoint(table.name))
    return StreamingPipeline(writer, table)


def catch_up(*pipelines: StreamingPipeline) -> None:
    """Run ``pipelines`` concurrently until they have processed all available data."""
    queries = []
    try:
        for pipeline in pipelines:
            queries.append(pipeline.start(availableNow=True))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
