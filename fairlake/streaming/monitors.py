"""Streaming aggregations that monitor demographics and model fairness."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)

from fairlake.census import rules
from fairlake.census.schemas import KEY
from fairlake.operators import metrics
from fairlake.sources.lake import Lake
from fairlake.sources.tables import Table
from fairlake.streaming.arrivals import (
    ROCKSDB_STATE_CONF,
    StreamingPipeline,
    build_foreach_batch_pipeline,
)

SECONDS_PER_DAY = 86_400


def build_positive_rate_pipeline(
    raw_df: DataFrame, lake: Lake, state_partitions: int = 8
) -> StreamingPipeline:
    """Publish the record count and high-income rate by sex and race after every micro-batch.

    The state holds only per-group counts, and every batch commits every state partition, so this
    uses far fewer partitions than a record-level shuffle would.
    """
    table = lake.table("reports", "live_positive_rate")
    is_high_income = rules.is_high_income(rules.repaired_income())
    counts_df = raw_df.groupBy("sex", "race").agg(
        count("*").alias("record_count"), count_if(is_high_income).alias("high_count")
    )

    def publish_rates(totals_df: DataFrame, _: int) -> None:
        record_count = col("record_count")
        totals_df.persist()
        try:
            total_records = totals_df.agg(F.sum(record_count)).first()[0]
            rate_columns = {
                "pct_gt50k": 100.0 * col("high_count") / record_count,
                "record_share": record_count / lit(total_records),
            }
            table.replace(totals_df.withColumns(rate_columns))
        finally:
            totals_df.unpersist()

    conf = {"spark.sql.shuffle.partitions": str(state_partitions)}
    return build_foreach_batch_pipeline(
        counts_df, lake, table, publish_rates, "complete", conf
    )


def get_or_create_people_table(lake: Lake, people_df: DataFrame) -> Table:
    """Return the range-partitioned lookup table of each record's ``sex`` code and ``label``.

    The table is written once and reused on restart.
    """
    table = lake.table("gold", "people")
    if not table.exists():
        table.replace(people_df.select(KEY, "sex", "label"), KEY)
    return table


def build_fairness_pipeline(
    predictions_df: DataFrame, people_table: Table, lake: Lake
) -> StreamingPipeline:
    """Maintain outcome counts and rates per UTC day, model and sex as predictions arrive.

    Each batch reads only the key ranges it needs from :func:`get_or_create_people_table`.
    Predictions and their duplicates can arrive arbitrarily late, so there is no watermark and the
    deduplication state is stored on disk.
    """
    table = lake.table("reports", "daily_fairness")
    group_columns = ["scored_day", "model_name", "sex"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per record so that a frequently scored record does not skew the join.
        per_record_df = (
            batch_df.groupBy(KEY, "scored_day", "model_name", "prediction")
            .count()
            .persist()
        )
        try:
            joined_df = per_record_df.join(
                people_table.read_around(per_record_df.select(KEY)), KEY
            )
            merge_counts(
                metrics.outcomes(joined_df, group_columns, weight=col("count")),
                batch_id,
            )
        finally:
            per_record_df.unpersist()

    def merge_counts(counts_df: DataFrame, batch_id: int) -> None:
        if table.exists():
            existing_df = table.read()
            # A restart may replay a batch that was already applied, so avoid counting it twice.
            already_applied = (
                existing_df.agg(F.max("last_batch")).scalar().eqNullSafe(batch_id)
            )
            combined_df = counts_df.filter(~already_applied).unionByName(
                existing_df.select(*counts_df.columns)
            )
            counts_df = combined_df.groupBy(*group_columns).agg(
                *metrics.outcome_sum_exprs()
            )
        table.replace(
            counts_df.select(
                "*", *metrics.rate_exprs(), lit(batch_id).alias("last_batch")
            )
        )

    utc_day = date_from_unix_date(
        floor(unix_seconds("scored_at") / SECONDS_PER_DAY).cast("int")
    )
    valid_df = predictions_df.filter(col("prediction").isin(0, 1)).withColumn(
        "scored_day", utc_day
    )
    valid_df = valid_df.select(
        "prediction_id", KEY, "model_name", "prediction", "scored_day"
    )
    return build_foreach_batch_pipeline(
        _deduplicate_predictions(valid_df),
        lake,
        table,
        process_batch,
        "append",
        ROCKSDB_STATE_CONF,
    )


def _deduplicate_predictions(stream: DataFrame) -> DataFrame:
    """Emit each prediction once, in the micro-batch where it first appears.

    ``dropDuplicates`` alone would shuffle all copies of a prediction to one task, so each task
    deduplicates locally first. That step uses Arrow because Spark does not allow a streaming
    aggregation before ``dropDuplicates``.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["prediction_id"]
    )
