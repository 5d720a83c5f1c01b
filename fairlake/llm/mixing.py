"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. The cube method samples the extra copies so that both word and document counts
match their expected values. The flight phase runs on bounded blocks, which distributes a large
source across tasks. Undecided rows are merged into fewer blocks each round, and the landing phase
runs on the final block.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fairlake.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from fairlake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    document_key,
    replicate_documents,
    text_or_empty,
)
from fairlake.llm.lookups import join_lookup, checkpoint_and_free_shuffle
from fairlake.operators.joins import join_groups
from fairlake.operators.running import OrderedGroups

WORD = r"[^\x20\x09-\x0D]+"
# Relative error in a source's word target that the landing phase allows to meet its document count.
LANDING_TOLERANCE = 1e-4


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = OrderedGroups.of(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    weight = get(array(*(lit(float(value)) for value in cycle)), cycle_index)
    return (
        sources.with_row_number("place").rows().select("source", weight.alias("weight"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 2048,
) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    ``budget`` times the total word count is allocated to sources by ``weights`` (one row per
    ``source``). Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the
    excess is redistributed by weight. The output also includes ``doc_id``, ``source``, ``size``
    (in words) and the document key.

    A null source is treated like any other. Sources with no weight or no words get zero copies.
    Duplicate rows are sampled individually. The result depends on ``seed`` but not on row order.
    """
    if block_rows < 2 * MAX_LANDING_UNITS:
        raise ValueError(f"blocks need at least {2 * MAX_LANDING_UNITS} rows")
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    units = docs.select(doc_id(), *document_key("source"), "source", word_count)
    units = checkpoint_and_free_shuffle(_assign_unit_ids(units, block_rows))
    sources = _compute_source_targets(units, weights, budget, max_repeats)
    sources = sources.select(
        _stratum(),
        "source_size",
        "target",
        ceil(col("rows") / block_rows).alias("blocks"),
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    pending = join_lookup(
        units.select("*", _stratum()), sources, "stratum", "unit"
    ).withColumns(
        {
            "certain": floor(sampling_rate),
            "chance": sampling_rate - floor(sampling_rate),
            "block": pmod(xxhash64("unit", lit(seed)), col("blocks")),
        }
    )

    decided_dfs = []
    fan_in = block_rows // MAX_LANDING_UNITS
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    while not decided_dfs or fan_in ** (len(decided_dfs) - 1) < max_blocks:
        blocks = pending.groupBy("stratum", "block")
        sampled = checkpoint_and_free_shuffle(
            blocks.applyInArrow(lambda block: _balance(block, seed), pending.schema)
        )
        is_decided = col("chance").isin(0.0, 1.0)
        decided_dfs.append(sampled.filter(is_decided))
        pending = sampled.filter(~is_decided).withColumns(
            {
                "block": floor(col("block") / fan_in),
                "blocks": ceil(col("blocks") / fan_in),
            }
        )
    copies = (col("certain") + col("chance").cast("long")).alias("copies")
    plan = reduce(DataFrame.unionByName, decided_dfs)
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies,
        *DOCUMENT_KEY_COLUMNS,
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **settings: float) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, preserving all columns."""
    return replicate_documents(docs, plan_mix(docs, weights, **settings), "source")


def _assign_unit_ids(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign each row its own sampling ``unit`` id, so duplicates are distributed across blocks.

    Duplicates are counted before the shuffle, then exploded in chunks of at most ``chunk_rows``.
    """
    chunk_start = col("first")
    last_index = col("count") - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(chunk_rows)))
    chunks = rows.groupBy(*rows.columns).count().withColumn("first", chunk_starts)
    indices = explode(
        sequence(chunk_start, least(chunk_start + chunk_rows - 1, last_index))
    )
    exploded = chunks.repartition("key_hash", "first").withColumn("repeat", indices)
    unit_id = col("key_hash").bitwiseXOR(col("repeat"))
    return exploded.select(*rows.columns, unit_id.alias("unit"))


def _stratum() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source")), lit("null")).alias("stratum")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute word targets by water-filling, reallocating the excess of capped sources."""
    source_sizes = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    sources = checkpoint_and_free_shuffle(
        join_groups(source_sizes, weights.select("source", "weight"), ["source"])
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(cap, weight * scale))
        scale = new_scale


def _balance(block: pa.Table, seed: int) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is its source's only block."""
    block = block.sort_by([("size", "descending"), ("key_hash", "ascending")])
    first_row = block.slice(0, 1).to_pylist()[0]
    stratum_hash = xxhash.xxh3_64_intdigest(first_row["stratum"].encode())
    rng = np.random.default_rng(
        [seed, stratum_hash, first_row["blocks"], first_row["block"]]
    )
    sizes = block["size"].to_numpy()
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if first_row["blocks"] == 1:
        probs = run_landing_phase(
            probs, sizes, LANDING_TOLERANCE * first_row["target"], rng
        )
    column_index = block.schema.get_field_index("chance")
    return block.set_column(
        column_index, block.field(column_index), pa.array(abs(probs))
    )
