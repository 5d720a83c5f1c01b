import pyarrow as pa
import pytest
from pyspark.sql.functions import lpad

from fairlake.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches

ROWS, ROW_BYTES = 300, 50_000


@pytest.mark.parametrize("own_limit", [None, 1_000_000, 9_000_000])
def test_batch_size_uses_default_limit_unless_session_overrides_it(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_limit)
    texts_df = session.range(ROWS, numPartitions=1).select(
        lpad("id", ROW_BYTES, "x").alias("text")
    )

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    batch_sizes = [
        batch.rows
        for batch in map_batches(texts_df, count_batch_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == ROWS
    assert max(batch_sizes) == pytest.approx(
        (own_limit or BATCH_BYTES) / ROW_BYTES, abs=1
    )
