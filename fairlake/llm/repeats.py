"""Remove long repeated substrings from a corpus by suffix sorting over a prefix-free parse.

Equal substrings share their first trigger, so the suffix sort can be partitioned by trigger. Most
triggers occur once and need no sorting. For the rest, identical phrases with the same right context
are deduplicated and counted first, so a more repetitive corpus needs less sorting.
"""

from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    ifnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairlake.llm.batches import map_batches, map_groups, map_texts, iter_text_slices
from fairlake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    document_key,
    first_per_key,
    text_or_empty,
)
from fairlake.llm.lookups import join_lookup, checkpoint_and_free_shuffle
from fairlake.llm.prefix_free import PrefixFreeParser
from fairlake.operators.joins import find_hot_keys, salted_join

_PHRASES = (
    "key_id long, key_hash long, at int, trigger long, lead binary, sequel binary"
)
_SPANS = "array<struct<start long, end long>>"
_ROWS_PER_BATCH = 20_000


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_sorted: int = 8192
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere, in the same document or another. Every occurrence is removed, so all copies of a
    duplicate row are treated alike. Spans are maximal, zero-based ``[start, end)`` ranges and may
    split a multi-byte character. A null or empty text has no kept bytes and no spans.

    A trigger with at most ``max_sorted`` distinct phrases is sorted in a single task. For hotter
    triggers, suffixes are counted with a distributed aggregation, which gives the same result.
    """
    parsing = PrefixFreeParser(min_bytes)
    texts = docs.select(doc_id(), *document_key(), text_or_empty())
    parsed = _parse_documents(docs, parsing)
    # Two copies of a row prove that all its substrings repeat; further copies reuse the result.
    limit_to_two_copies = partial(first_per_key, keys=parsed, order=col("key_id"), n=2)
    trigger_indices = _find_repeated_triggers(limit_to_two_copies(parsed))
    phrases = checkpoint_and_free_shuffle(
        _extract_phrases(
            limit_to_two_copies(texts).join(trigger_indices, DOCUMENT_KEY_COLUMNS),
            parsing,
        )
    )
    phrases = phrases.withColumn("entry", xxhash64("trigger", "lead", "sequel"))
    repeat_offsets = _find_repeat_offsets(phrases, parsing, max_sorted)

    matched = join_lookup(
        phrases.drop("lead", "sequel"), repeat_offsets, "entry", "key_hash"
    )
    matched = matched.where(col("trigger") == col("entry_trigger"))
    offset = col("at").cast("long")
    span = struct(
        (offset - col("farthest")).alias("start"),
        (offset - col("nearest") + min_bytes).alias("end"),
    )
    spans = matched.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    spans = checkpoint_and_free_shuffle(
        spans.withColumn("spans", _merged(col("spans")))
    )

    text_bytes = col("text").cast("binary")
    texts_with_spans = _with_spans(texts, spans, parsed)
    n_bytes = length(text_bytes).cast("long").alias("n_bytes")
    return texts_with_spans.select(
        "doc_id",
        n_bytes,
        "spans",
        _remove_spans(text_bytes, col("spans")).alias("kept"),
    )


def _hash_triggers(text: bytes, starts: list[int], width: int) -> np.ndarray:
    hashes = (xxhash.xxh3_64_intdigest(text[start : start + width]) for start in starts)
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _parse_documents(docs: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return each row's document key and its hashed ``triggers`` in text order."""

    def parse_batch(texts: list[bytes]) -> list:
        return [
            [
                _hash_triggers(t, parsing.triggers(t).tolist(), parsing.width)
                for t in texts
            ]
        ]

    return checkpoint_and_free_shuffle(
        map_texts(docs, parse_batch, "triggers array<long>", document_key())
    )


def _find_repeated_triggers(parsed: DataFrame) -> DataFrame:
    """Return, per document, the indices (``places``) of triggers that repeat in the corpus."""
    triggers = parsed.select(
        *DOCUMENT_KEY_COLUMNS, posexplode("triggers").alias("place", "trigger")
    )
    repeated = checkpoint_and_free_shuffle(
        triggers.groupBy("trigger").count().where(col("count") > 1).drop("count")
    )
    matched = join_lookup(triggers, repeated, "trigger", "key_hash")
    trigger_indices = matched.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set("place").alias("places")
    )
    return checkpoint_and_free_shuffle(trigger_indices).hint("shuffle_hash")


def _extract_phrases(texts: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return one row per trigger index in ``places``.

    Each row has the trigger's byte offset (``at``), the bytes since the previous trigger (``lead``)
    and the right context (``sequel``).
    """

    def iter_rows(batches):
        for batch, batch_texts in iter_text_slices(batches):
            keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY_COLUMNS))
            for key, text, indices in zip(keys, batch_texts, batch["places"]):
                triggers = parsing.triggers(text)
                indices = np.sort(indices.values.to_numpy())
                starts = triggers[indices].tolist()
                lead_starts = (np.concatenate([[-1], triggers])[indices] + 1).tolist()
                hashes = _hash_triggers(text, starts, parsing.width).tolist()
                for lead_start, offset, trigger_hash in zip(
                    lead_starts, starts, hashes
                ):
                    right_context = text[
                        offset + parsing.width : offset + parsing.depth
                    ]
                    yield *key, offset, trigger_hash, text[
                        lead_start:offset
                    ], right_context

    arrow_schema = to_arrow_schema(StructType.fromDDL(_PHRASES))

    def extract_batches(batches):
        for rows in batched(iter_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return map_batches(
        texts.select(*DOCUMENT_KEY_COLUMNS, "text", "places"), extract_batches, _PHRASES
    )


def _find_repeat_offsets(
    phrases: DataFrame, parsing: PrefixFreeParser, max_sorted: int
) -> DataFrame:
    """For each ``entry`` with repeats, return the min and max distance from start to trigger."""
    entries = checkpoint_and_free_shuffle(
        phrases.groupBy("trigger", "lead", "sequel").count()
    )
    skew_flags = entries.groupBy("trigger").agg(
        (count("*") > max_sorted).alias("crowded")
    )
    hot_triggers = checkpoint_and_free_shuffle(skew_flags.where("crowded"))
    entries = entries.withColumn("entry", xxhash64("trigger", "lead", "sequel"))
    entries = join_lookup(entries, hot_triggers, "trigger", "entry", "left")
    repeat_offsets = map_groups(
        entries.where(col("crowded").isNull()),
        "trigger",
        partial(_find_repeats_by_sorting, parsing),
        "entry long, entry_trigger long, nearest long, farthest long",
    )
    if not hot_triggers.isEmpty():
        repeat_offsets = repeat_offsets.union(
            _find_repeats_by_aggregation(entries.where("crowded"), parsing)
        )
    return checkpoint_and_free_shuffle(repeat_offsets)


def _find_repeats_by_sorting(parsing: PrefixFreeParser, entries: pa.Table) -> list:
    triggers = entries["trigger"].to_numpy()
    left_contexts = entries["lead"].to_pylist()
    right_contexts = entries["sequel"].to_pylist()
    counts = entries["count"].to_numpy()
    nearest, farthest = parsing.repeated_suffixes(
        triggers, left_contexts, right_contexts, counts
    )
    columns = (entries["entry"].to_numpy(), triggers, nearest, farthest)
    return [column[farthest >= 0] for column in columns]


def _find_repeats_by_aggregation(
    entries: DataFrame, parsing: PrefixFreeParser
) -> DataFrame:
    """Find the same repeats as :func:`_find_repeats_by_sorting` by counting individual suffixes."""
    min_distance = parsing.slack - length("sequel")
    max_distance = length("lead")
    distance = col("distance")
    suffixes = entries.where(min_distance <= max_distance)
    suffixes = suffixes.withColumn(
        "distance", explode(sequence(min_distance, max_distance))
    )
    left_context = substring("lead", max_distance - distance + 1, distance)
    right_context = substring("sequel", lit(1), parsing.slack - distance)
    suffix_key = concat_ws(
        ":", "trigger", distance, xxhash64(left_context, right_context)
    ).alias("suffix")
    suffixes = suffixes.select(suffix_key, "entry", "trigger", "distance", "count")
    totals = suffixes.groupBy("suffix").agg(F.sum("count").alias("total"))
    repeated = join_lookup(
        suffixes,
        checkpoint_and_free_shuffle(totals.where(col("total") > 1)),
        "suffix",
        "entry",
    )
    return repeated.groupBy("entry", "trigger").agg(F.min(distance), F.max(distance))


def _with_spans(texts: DataFrame, spans: DataFrame, keys: DataFrame) -> DataFrame:
    """Left-join ``spans`` onto each row, salting the hot keys in ``keys`` to avoid skew."""
    join_key = concat_ws(":", *DOCUMENT_KEY_COLUMNS).alias("name")
    keyed_texts = texts.select(
        "doc_id", "text", join_key, spark_partition_id().alias("origin")
    )
    lookup = spans.select(join_key, "spans").hint("shuffle_hash")
    hot_keys = find_hot_keys(keys.select(join_key), "name")
    joined = salted_join(keyed_texts, lookup, "name", hot_keys, "origin", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS)))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``. Both their starts and their ends must be sorted."""
    opening = F.filter(
        spans, lambda s, i: ifnull(s.start > get(spans, i - 1).end, lit(True))
    )
    closing = F.filter(
        spans, lambda s, i: ifnull(s.end < get(spans, i + 1).start, lit(True))
    )
    return arrays_zip(opening.start, closing.end).cast(_SPANS)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` that fall outside ``spans``."""

    def extract_gap(i: Column) -> Column:
        start = ifnull(get(spans, i - 1).end, lit(0))
        end = ifnull(get(spans, i).start, length(data))
        return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "").cast(
        "binary"
    )
