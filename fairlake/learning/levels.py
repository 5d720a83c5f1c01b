"""Spark job that trains one tree level for many forests at once.

Deduplicated training rows are stored in blocks of bounded size. Each task aggregates many blocks
into counts per node and bin for a subset of the trees, so shuffle size scales with the number of
tasks rather than rows. A shuffle groups the partial histograms by tree, and the task that merges
them selects the tree's splits (Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles
with MapReduce", 2009). Counts are integers, so merge order does not affect the result. The forests
of all folds and trials are processed together, tree by tree, so shared nodes are counted only once.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from fairlake.learning.kernels import (
    BootstrapSampler,
    HistogramBuilder,
    DistinctNodes,
    PackedSample,
    sum_histograms,
    best_cuts,
    select_node_columns,
    bin_features,
)
from fairlake.learning.settings import ForestSettings
from fairlake.session import checkpoint, with_session_conf

# Maximum number of distinct rows a task processes at a time. Range partition boundaries are
# estimated by sampling, so the target fill factor leaves headroom.
BLOCK_ROWS = 2**20
BLOCK_FILL = 0.8
# Rows are partitioned into shards ("shares") and trees into groups ("lanes"), with one task per
# pair. Fewer shards mean a smaller shuffle. Enough lanes are used to keep each lane's histograms
# within LANE_BYTES.
MIN_SHARES = 2
CORES_PER_SHARE = 4
LANE_BYTES = 2**29
# Maximum number of partial histograms a task merges per tree. More shards require extra shuffles.
FAN_IN = 128
# A forest's histograms are buffered across trees, and splits are evaluated at this many columns.
COLUMNS_AT_ONCE = 2**14
CHOICES_PER_BATCH = 32
# Maximum number of rows per scoring slice, so that its bitsets stay in the CPU cache.
SLICE_ROWS = 2**17
# Block and histogram rows can be megabytes each. This sends large rows to Python one at a time.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

BLOCK_SCHEMA = "bins binary, stratum binary, copies binary, hashes binary, share int"
# A partial histogram of one tree's distinct nodes across the listed forests.
PART_SCHEMA = "tree long, forests array<long>, part long, histogram binary"
PART_KEY = ("tree", "forests", "part")

Batches = Iterator[pa.RecordBatch]
# Maps the bins, strata and copies of a batch of rows to a fixed-size array of counts.
BlockCountFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class SamplingConfig(NamedTuple):
    """A forest's row and feature sampling settings. Equal configs give the same random draws."""

    training_set: int
    bootstrap: bool
    features: tuple[int, ...]
    candidates: int


class PartialForest(NamedTuple):
    """A partially trained forest.

    ``weights`` holds the per-row weight by label and stratum. ``cuts`` holds the splits chosen so
    far, and ``growing`` marks the active nodes of the next level, which need histograms.
    """

    recipe: SamplingConfig
    settings: ForestSettings
    weights: np.ndarray
    cuts: np.ndarray
    growing: np.ndarray


class TreeLevel(NamedTuple):
    """The state at one level of all forests being trained together, keyed by forest ID."""

    depth: int
    seed: int
    bin_counts: Sequence[int]
    strata: int
    saplings: Mapping[int, PartialForest]

    def versions(
        self, tree: int, forest_ids: Sequence[int]
    ) -> tuple[DistinctNodes, np.ndarray, np.ndarray]:
        """Return a tree's distinct nodes, the unique training sets, and each forest's set index."""
        forests = [self.saplings[forest_id] for forest_id in forest_ids]
        cuts = np.array([forest.cuts[tree] for forest in forests])
        growing = np.array([forest.growing[tree] for forest in forests])
        training_sets = [forest.recipe.training_set for forest in forests]
        return DistinctNodes(cuts, growing), *np.unique(
            training_sets, return_inverse=True
        )

    def most_bytes(self, rows: int) -> int:
        """Return the maximum total histogram size for ``rows`` distinct rows, at 4 bytes a value."""
        bin_counts_desc = sorted(self.bin_counts, reverse=True)

        def get_max_columns(forest: PartialForest) -> int:
            num_candidates = forest.recipe.candidates
            node_bound = int(forest.growing.sum()) * sum(
                bin_counts_desc[:num_candidates]
            )
            return min(node_bound, len(forest.cuts) * rows * num_candidates)

        return 4 * (1 + self.strata) * sum(map(get_max_columns, self.saplings.values()))


class BinnedBlocks:
    """Deduplicated training rows, binned and packed into blocks.

    ``distinct_df`` has ``rows`` rows and is unique on ``key_columns``, so the shards are not
    skewed. ``copies`` names one count column per training set. Rows within a shard are sorted by
    ``order``, which affects performance but not the counts.
    """

    def __init__(
        self,
        distinct_df: DataFrame,
        key_columns: Sequence[str],
        edges: Mapping[str, np.ndarray],
        stratum: Column,
        order: Column,
        copies: Sequence[str],
        rows: int,
    ):
        self._rows = rows
        self._tasks = distinct_df.sparkSession.sparkContext.defaultParallelism
        target_shards = math.ceil(rows * CORES_PER_SHARE / BLOCK_ROWS)
        self._shares = max(
            MIN_SHARES, min(target_shards, self._tasks // CORES_PER_SHARE)
        )
        hashed_df = distinct_df.withColumns(
            {"_stratum": stratum, "_hash": xxhash64(*key_columns)}
        )
        sharded_df = hashed_df.withColumns(
            {"_share": pmod("_hash", self._shares), "_order": order}
        )
        num_blocks = self._shares * math.ceil(
            rows / self._shares / (BLOCK_ROWS * BLOCK_FILL)
        )
        partitioned_df = sharded_df.repartitionByRange(
            num_blocks, "_share", "_order", "_hash"
        )
        packed_df = partitioned_df.mapInArrow(
            partial(_pack, edges, copies, BLOCK_ROWS), BLOCK_SCHEMA
        )
        checkpointed_df = checkpoint(packed_df.repartitionById(self._shares, "share"))
        self._frame = with_session_conf(checkpointed_df, SMALL_BATCHES)

    def best_splits(self, level: TreeLevel) -> np.ndarray:
        """Return one column per split: its forest and tree, then the ``kernels.best_cuts`` output."""
        shared = self._frame.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(level)
        )
        try:
            return self._splits(
                self.histogram_parts(level, shared), level.strata, shared
            )
        finally:
            shared.destroy()

    def histogram_parts(self, level: TreeLevel, shared: Broadcast) -> DataFrame:
        """Return the partial histograms to shuffle: one row per shard, tree and sampling group."""
        lanes_per_wave = math.ceil(self._tasks / self._shares)
        max_bytes = level.most_bytes(math.ceil(self._rows / self._shares))
        max_trees = max(len(forest.cuts) for forest in level.saplings.values())
        lanes = min(
            max_trees,
            lanes_per_wave * max(1, math.ceil(max_bytes / LANE_BYTES / lanes_per_wave)),
        )
        mappers = (partial(_count, shared, lane, lanes) for lane in range(lanes))
        return reduce(
            DataFrame.union, (self._frame.mapInArrow(fn, PART_SCHEMA) for fn in mappers)
        )

    def totals(self, count_fn: BlockCountFn) -> np.ndarray:
        """Return the flattened counts from ``count_fn``, summed over all rows."""
        shared = self._frame.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(count_fn)
        )
        lanes = math.ceil(self._tasks / self._shares)
        mappers = (
            partial(_count_partition, shared, lane, lanes) for lane in range(lanes)
        )
        parts = (self._frame.mapInArrow(fn, "place long, total long") for fn in mappers)
        try:
            sums = (
                reduce(DataFrame.union, parts).groupBy("place").sum("total").collect()
            )
        finally:
            shared.destroy()
        return np.array([total for _, total in sorted(sums)])

    def _splits(
        self, parts: DataFrame, num_strata: int, shared: Broadcast
    ) -> np.ndarray:
        parts_per_tree = self._shares
        while parts_per_tree > FAN_IN:
            parts_per_tree = math.ceil(parts_per_tree / FAN_IN)
            parts = self._gather(parts, parts_per_tree).mapInArrow(
                partial(_merge_partial_histograms, shared), PART_SCHEMA
            )

        names = ["forest", "tree", "position", "cut"]
        names += [
            f"{side}_{n}" for side in ("left", "right") for n in range(num_strata)
        ]
        schema = ", ".join(f"{name} long" for name in names)
        splits_df = self._gather(parts, 1).mapInArrow(
            partial(_choose_tree_splits, shared, names), schema
        )
        return np.array([column.to_numpy() for column in splits_df.toArrow().columns])

    def _gather(self, parts: DataFrame, num_groups: int) -> DataFrame:
        """Shuffle each tree's partial histograms into groups, each contiguous in one partition."""
        regrouped_df = parts.withColumn("part", col("part") % num_groups)
        # Small inputs are compute-heavy here, so set the partition count explicitly, not by size.
        return regrouped_df.repartition(self._tasks, *PART_KEY).sortWithinPartitions(
            *PART_KEY
        )


def _pack(
    edges: Mapping[str, np.ndarray], copies: Sequence[str], size: int, batches: Batches
) -> Batches:
    """Pack each shard into blocks of up to ``size`` rows. Runs on executors.

    A block is a single row of serialized arrays, which is cheap to read.
    """

    def bin_batch(rows: pa.Table) -> dict[str, np.ndarray]:
        return {
            "bins": bin_features(
                [rows[name].to_numpy() for name in edges], list(edges.values())
            ),
            "stratum": _downcast_counts(rows["_stratum"].to_numpy()),
            "copies": _downcast_counts(
                np.array([rows[name].to_numpy() for name in copies])
            ),
            "hashes": rows["_hash"].to_numpy().astype(np.uint64),
            "share": _downcast_counts(rows["_share"].to_numpy()),
            "order": rows["_order"].to_numpy().copy(),
        }

    for arrays in _rebatch_arrays(map(bin_batch, map(pa.table, batches)), size):
        shards = arrays.pop("share")
        order = arrays.pop("order").argsort()
        for shard in np.unique(shards).tolist():
            rows = order[shards[order] == shard]
            for start in range(0, len(rows), size):
                indices = rows[start : start + size]
                block = {
                    name: [_to_bytes(arr.take(indices, -1))]
                    for name, arr in arrays.items()
                }
                yield pa.record_batch({**block, "share": pa.array([shard], pa.int32())})


def _rebatch_arrays(
    parts: Iterator[dict], size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate named arrays into batches of at least ``size`` rows. The last may be smaller."""
    while True:
        buffer, num_rows = [], 0
        while num_rows < size and (part := next(parts, None)):
            buffer.append(part)
            num_rows += len(part["share"])
        if not num_rows:
            return
        yield {
            name: np.hstack([chunk.pop(name) for chunk in buffer])
            for name in list(buffer[0])
        }


def _count(shared: Broadcast, lane: int, lanes: int, blocks: Batches) -> Batches:
    """Aggregate a shard's blocks into one histogram per tree in a lane. Runs on executors."""
    level = cloudpickle.loads(shared.value)
    totals = {}
    for block in _rows(blocks):
        for key, histogram in _count_block(level, lane, lanes, block):
            if key in totals:
                acc = _from_bytes(totals[key], 1 + level.strata, -1)
                histogram = sum_histograms([acc, histogram])
            totals[key] = _to_bytes(histogram)
    return _to_record_batches(totals.items())


def _count_partition(
    shared: Broadcast, lane: int, lanes: int, blocks: Batches
) -> Batches:
    """Apply the broadcast count function to a lane's slices of each block. Runs on executors."""
    count_fn = cloudpickle.loads(shared.value)
    for block in _rows(blocks):
        bins, stratum, copies, _ = _unpack_block(block)
        num_slices = lanes * math.ceil(len(stratum) / SLICE_ROWS / lanes)
        slices = (
            np.array_split(a, num_slices, -1)[lane::lanes]
            for a in (bins, stratum, copies)
        )
        totals = sum(map(count_fn, *slices)).ravel()
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})


def _merge_partial_histograms(shared: Broadcast, parts: Batches) -> Batches:
    """Sum consecutive partial histograms with the same key. Runs on executors."""
    sums = _sum_histograms_by_key(cloudpickle.loads(shared.value), parts)
    return _to_record_batches((key, _to_bytes(histogram)) for key, histogram in sums)


def _choose_tree_splits(shared: Broadcast, names: list[str], parts: Batches) -> Batches:
    """Merge each tree's partial histograms and select its splits per forest. Runs on executors."""
    level = cloudpickle.loads(shared.value)
    bin_to_feature = np.repeat(np.arange(len(level.bin_counts)), level.bin_counts)

    def iter_splits() -> Iterator[np.ndarray]:
        for forest_id, histogram in _histograms_by_forest(level, parts):
            forest = level.saplings[forest_id]
            node, *rest = best_cuts(
                histogram, bin_to_feature, forest.weights, forest.settings
            )
            yield np.vstack(
                [np.full_like(node, forest_id), *np.divmod(node, 2**level.depth), *rest]
            )

    for batch in batched(iter_splits(), CHOICES_PER_BATCH):
        yield pa.record_batch(list(np.hstack(batch)), names=names)


def _histograms_by_forest(
    level: TreeLevel, parts: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (forest ID, histogram) for batches of trees, with nodes keyed by tree and position."""
    num_bins = sum(level.bin_counts)
    buffers = defaultdict(list)
    num_columns = defaultdict(int)
    for (tree, forest_ids, _), histogram in _sum_histograms_by_key(level, parts):
        nodes, _, set_indices = level.versions(tree, forest_ids)
        node_ids = histogram[0] // num_bins
        offsets = (
            tree * 2**level.depth
            + nodes.positions.take(node_ids, mode="wrap")
            - node_ids
        )
        rekeyed = np.vstack(
            [histogram[0], histogram[0] + offsets * num_bins, histogram[1:]]
        )
        for version, forest_id in enumerate(forest_ids):
            selected = select_node_columns(
                rekeyed, set_indices[version] * len(nodes) + nodes.of(version), num_bins
            )
            buffers[forest_id].append(selected[1:])
            num_columns[forest_id] += selected.shape[1]
            if num_columns[forest_id] >= COLUMNS_AT_ONCE:
                del num_columns[forest_id]
                yield forest_id, np.hstack(buffers.pop(forest_id))
    for forest_id, remaining in buffers.items():
        yield forest_id, np.hstack(remaining)


def _unpack_block(block: dict) -> tuple[np.ndarray, ...]:
    stratum, hashes = (_from_bytes(block[name], -1) for name in ("stratum", "hashes"))
    bins, copies = (
        _from_bytes(block[name], -1, len(stratum)) for name in ("bins", "copies")
    )
    return bins, stratum, copies, hashes


def _count_block(
    level: TreeLevel, lane: int, lanes: int, block: dict
) -> Iterator[tuple]:
    bins, stratum, copies, hashes = _unpack_block(block)
    builder = HistogramBuilder(bins, level.bin_counts, stratum, level.strata)

    @lru_cache(maxsize=1)
    def get_full_sample(*training_sets: int) -> PackedSample:
        set_copies = copies[list(training_sets)]
        rows = np.flatnonzero(set_copies.any(axis=0))
        sample = PackedSample(rows, set_copies.take(rows, axis=1), len(stratum))
        builder.add_running_totals(sample)
        return sample

    @lru_cache(maxsize=1)
    def get_bootstrap_sampler(*training_sets: int) -> BootstrapSampler:
        return BootstrapSampler(
            copies[list(training_sets)], hashes.astype(np.uint64, copy=False)
        )

    for (config, tree), forest_ids in _group_trees_by_sampling(
        level, lane, lanes
    ).items():
        nodes, training_sets, set_indices = level.versions(tree, forest_ids)
        if config.bootstrap:
            sample = get_bootstrap_sampler(*training_sets)
            sample.draw([level.seed, 0, tree])
        else:
            sample = get_full_sample(*training_sets)
        rng = np.random.default_rng([level.seed, 1, tree, level.depth])
        shuffled = rng.permuted(np.tile(config.features, (2**level.depth, 1)), axis=1)
        histogram = builder.histogram(
            nodes, set_indices, shuffled[:, : config.candidates], sample
        )
        yield (tree, tuple(forest_ids), block["share"]), histogram


def _group_trees_by_sampling(
    level: TreeLevel, lane: int, lanes: int
) -> dict[tuple[SamplingConfig, int], list[int]]:
    """Group forest IDs by sampling config, ignoring the training set, for each tree in a lane."""
    groups = defaultdict(list)
    for forest_id, forest in level.saplings.items():
        config = forest.recipe._replace(training_set=0)
        for tree in range(lane, len(forest.cuts), lanes):
            groups[config, tree].append(forest_id)
    return groups


def _sum_histograms_by_key(
    level: TreeLevel, parts: Batches
) -> Iterator[tuple[tuple, np.ndarray]]:
    for key, group in groupby(_rows(parts), itemgetter(*PART_KEY)):
        histograms = (
            _from_bytes(part["histogram"], 1 + level.strata, -1) for part in group
        )
        yield key, sum_histograms(histograms)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(parts: Iterable[tuple[tuple, bytes]]) -> Batches:
    rows = (dict(zip(PART_KEY, key), histogram=packed) for key, packed in parts)
    return (pa.RecordBatch.from_pylist([row]) for row in rows)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _to_bytes(counts: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest dtype that fits, followed by its type code."""
    downcast = _downcast_counts(counts)
    return downcast.tobytes() + downcast.dtype.char.encode()


def _from_bytes(packed: bytes, *shape: int) -> np.ndarray:
    return np.frombuffer(memoryview(packed)[:-1], chr(packed[-1])).reshape(shape)
