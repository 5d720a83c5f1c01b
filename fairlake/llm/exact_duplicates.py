"""Detect exact duplicates with a stateful streaming query and verify them byte for byte.

Documents are streamed from Parquet files. For each digest, the RocksDB state store holds the row
count and the canonical row's id, file and row index, with no expiry. Text is never stored in state.
Rows are partially aggregated before the shuffle, so a large duplicate group costs one state update
per task. Every row with a duplicate digest is compared against the canonical row's text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex

from fairlake.llm.documents import doc_id, text_or_empty
from fairlake.llm.lookups import join_lookup, checkpoint_and_free_shuffle
from fairlake.operators.joins import find_hot_keys, salted_join
from fairlake.session import new_scratch_dir, clone_session, write_scratch
from fairlake.sources.folders import to_exact_glob, remove_at_exit
from fairlake.streaming.arrivals import (
    MAX_FILES_PER_BATCH,
    ROCKSDB_STATE_CONF,
    read_parquet_stream,
)

_HITS_SCHEMA = "digest binary, group_size long, keeper struct<doc_id long, file string, position long>"
# A catch-up run is a few large batches, so executors need not keep every state store open.
_STREAMING_CONFIG = ROCKSDB_STATE_CONF | {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"
}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Index of the document digests in ``source``, a Parquet file or append-only directory.

    State is persisted in the shared directory ``store``, so later runs with the same store only
    process new files. ``digest`` hashes text to bytes; collisions affect performance but never
    correctness.
    """

    spark: SparkSession
    source: str
    store: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = MAX_FILES_PER_BATCH

    def catch_up(self) -> None:
        """Ingest new files and log every duplicate group they create or update."""
        schema = self.spark.read.parquet(self.source).schema
        session = clone_session(self.spark, _STREAMING_CONFIG)
        stream_df = read_parquet_stream(
            session, to_exact_glob(self.source), schema, self.files_per_batch
        )
        digest_groups = _aggregate_duplicate_groups(self._located(stream_df), "digest")

        def log_duplicates(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.filter(col("group_size") > 1).write.mode("append").parquet(
                self._hit_log
            )

        writer = digest_groups.writeStream.outputMode("update").foreachBatch(
            log_duplicates
        )
        writer = writer.option("checkpointLocation", f"{self.store}/state")
        writer.trigger(availableNow=True).start().awaitTermination()

    def decisions(self) -> DataFrame:
        """Update the index and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` per row.

        Each row also has its ``digest`` and its original columns in the ``document`` struct. Among
        rows with identical text, the one with the largest id is kept. Null ids sort lowest, and
        null text is treated as empty. Ties are broken by keeping the last row by file and position.
        """
        located_df = self._located(self._caught_up_source())
        # Batches can be logged twice and a digest can span many batches; its highest count is current.
        log_by_digest = (
            self.spark.read.schema(_HITS_SCHEMA)
            .parquet(self._hit_log)
            .groupBy("digest")
        )
        latest_df = log_by_digest.agg(
            F.max(struct("group_size", "keeper")).alias("latest")
        )
        duplicate_groups = checkpoint_and_free_shuffle(
            latest_df.select("digest", "latest.*")
        )

        annotated_df = join_lookup(
            located_df, duplicate_groups, "digest", "place", "left"
        )
        candidates = checkpoint_and_free_shuffle(
            annotated_df.filter(col("keeper").isNotNull()).drop("document")
        )
        collisions = checkpoint_and_free_shuffle(_find_digest_collisions(candidates))
        if not collisions.isEmpty():
            annotated_df = _regroup_by_text(annotated_df, collisions)
        canonical = coalesce("keeper", "place")
        return annotated_df.select(
            "place.doc_id",
            canonical.doc_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical == col("place")).alias("kept"),
            "digest",
            "document",
        )

    @property
    def _hit_log(self) -> str:
        return f"{self.store}/hits"

    def _caught_up_source(self) -> DataFrame:
        """Update the index and read exactly the indexed files, retrying if new files arrive."""
        while True:
            docs = self.spark.read.parquet(self.source)
            self.catch_up()
            if set(docs.inputFiles()) == set(
                self.spark.read.parquet(self.source).inputFiles()
            ):
                return docs

    def _located(self, docs: DataFrame) -> DataFrame:
        metadata = docs.metadataColumn("_metadata")
        location = struct(
            doc_id(),
            metadata.file_path.alias("file"),
            metadata.row_index.alias("position"),
        )
        return docs.select(
            self.digest(text_or_empty()).alias("digest"),
            location.alias("place"),
            text_or_empty(),
            struct("*").alias("document"),
        )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return :meth:`DigestIndex.decisions` for a Parquet table, using a temporary state store."""
    store_dir = new_scratch_dir(spark)
    decisions = DigestIndex(spark, source, store_dir).decisions()
    remove_at_exit(spark, store_dir)
    return decisions


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns.

    The input is first written to scratch storage so that it can be read as a stream.
    """
    decisions = exact_duplicate_groups(docs.sparkSession, write_scratch(docs))
    return decisions.filter("kept").select("document.*")


def _aggregate_duplicate_groups(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("group_size"), F.max("place").alias("keeper")
    )


def _find_digest_collisions(candidates: DataFrame) -> DataFrame:
    """Return the digests for which any row's text differs from the canonical row's text."""
    is_canonical = col("place") == col("keeper")
    canonical_df = candidates.filter(is_canonical).select(
        "digest", col("text").alias("located_text")
    )
    hot_keys = find_hot_keys(candidates, "digest")
    pairs = salted_join(
        candidates.filter(~is_canonical), canonical_df, "digest", hot_keys, "place"
    )
    text_differs = col("text").cast("binary") != col("located_text").cast("binary")
    return pairs.filter(text_differs).select("digest").distinct()


def _regroup_by_text(annotated_df: DataFrame, collisions: DataFrame) -> DataFrame:
    collision_flags = collisions.withColumn("collided", lit(True))
    flagged_df = join_lookup(annotated_df, collision_flags, "digest", "place", "left")
    collided_df = checkpoint_and_free_shuffle(
        flagged_df.filter("collided").drop("group_size", "keeper")
    )
    regrouped_df = salted_join(
        collided_df,
        _aggregate_duplicate_groups(collided_df, "text"),
        "text",
        find_hot_keys(collided_df, "text"),
        "place",
    )
    return flagged_df.filter(col("collided").isNull()).unionByName(regrouped_df)
