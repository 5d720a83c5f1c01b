"""Utilities for processing text in size-bounded Arrow batches on Python workers."""

import gc
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairlake.llm.documents import doc_id, text_or_empty

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Approximate amount of text a task processes at a time. Larger documents are never split.
SLICE_BYTES = 1 << 21
# A task holds several off-heap copies of each Arrow batch, so limit it to about two slices.
BATCH_BYTES = 4_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bit masks that select the first 0 to 8 bytes of a window.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Maximum key and value sizes that fit in a direct-mapped cache slot.
SLOT_KEY_BYTES = 18
SLOT_VALUE_BYTES = 28


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal elements in ``values``."""
    change_points = np.flatnonzero(values[1:] != values[:-1]) + 1
    boundaries = [0, *change_points.tolist(), len(values)] if len(values) else []
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded slices of ``batches``, each with its ``text`` column as UTF-8 bytes."""
    # Workers are reused across jobs, and a previous job's caches may go uncollected for a long time.
    gc.collect()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in iter_run_slices(np.cumsum(sizes) // SLICE_BYTES):
            sub_batch = batch[row_slice]
            yield sub_batch, sub_batch["text"].cast(pa.large_binary()).fill_null(
                b""
            ).to_pylist()
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, setting a small batch size if the session has none set.

    The config is not restored, because Spark only reads it at execution time. It does not affect
    results.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Sequence],
    output_ddl: str,
    passthrough_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_columns`` and the columns computed by ``func`` for each row.

    ``func`` takes a list of texts and returns one array per column in ``output_ddl``. Does not
    shuffle.
    """
    input_df = docs.select(doc_id(), *passthrough_columns, text_or_empty())
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches):
        for batch, texts in iter_text_slices(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *func(texts)], schema=arrow_schema
            )

    return map_batches(input_df, map_partition, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns. Does not shuffle."""

    def filter_partition(batches):
        for batch, texts in iter_text_slices(batches):
            yield batch.filter(predicate(texts))

    return map_batches(docs, filter_partition, docs.schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by the numeric column ``key``.

    Batching many groups per table avoids one call per small group. The caller must bound the
    group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def iter_complete_groups(batches):
        pending = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.Table.from_batches([*pending, batch[:last_group_start]])
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield pa.Table.from_batches(pending)

    def map_partition(batches):
        for table in iter_complete_groups(batches):
            yield pa.record_batch(list(func(table)), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), map_partition, output_ddl
    )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that caches ``factory(*args)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
        return state["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoizes ``compute``, a function from bytes to bytes or numbers. Cleared when full."""

    ENTRY_BYTES = 120

    def __init__(self, compute: Callable[[bytes], object], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: bytes):
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += self.ENTRY_BYTES + 3 * len(key)
        return value


def direct_mapped_cache(
    compute: Callable[[bytes], bytes], max_bytes: int
) -> Callable[[bytes], bytes]:
    """Memoize ``compute`` in a flat table of ``max_bytes``.

    An entry takes a quarter of the memory of a dict entry. Each key maps to one slot, which is
    overwritten on collision. Keys and values too large for a slot are not cached.
    """
    slot = struct.Struct(f"{SLOT_KEY_BYTES + 1}p{SLOT_VALUE_BYTES + 1}p")
    table = bytearray(max_bytes)
    slot_size = slot.size
    num_slots = max_bytes // slot.size

    def get_or_compute(key: bytes) -> bytes:
        offset = hash(key) % num_slots * slot_size
        cached_key, value = slot.unpack_from(table, offset)
        if cached_key != key or not key:
            value = compute(key)
            if len(key) <= SLOT_KEY_BYTES and len(value) <= SLOT_VALUE_BYTES:
                slot.pack_into(table, offset, key, value)
        return value

    return get_or_compute


def eight_byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy uint64 view of the 8-byte window at each offset of ``data``."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def rolling_hashes(data: bytes) -> np.ndarray:
    """Return a 32-bit hash of the 8-byte window at each offset of ``data``."""
    hashes = eight_byte_windows(data) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(32)).astype(np.uint32)
