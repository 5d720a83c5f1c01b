"""NumPy kernels for random forest tasks: row routing, histogram building and split selection.

Each feature is discretized into bins, which are indexed globally across all features. A split
(*cut*) is a global bin index: rows in a higher bin of that feature go right. A tree is stored as
its splits in level order. The node at position ``p`` of level ``l`` has its children at ``p`` and
``p + 2**l`` of the next level, so a leaf, which sends every row left, keeps its position at every
deeper level.

A *histogram* is sparse, with one column per non-empty (node, bin) pair. Its first row holds the
keys, ``node * num_bins + bin``, in ascending order. The other rows hold the counts per stratum.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd

from fairlake.learning.settings import ForestSettings

LEAF = -1
_TINY = 1e-300

# Performance thresholds that do not affect results: the maximum number of bins for bitset routing,
# and the maximum number of cells for counting several nodes in one dense array.
MAX_BIT_SETS = 2048
MAX_DENSE_CELLS = 2**21
# These do not affect results either: the maximum number of prefix sums stored per bitset word, and
# the minimum saving, in words of rows, for a run of words to use them.
MAX_RUNNING_CELLS = 2048
MIN_RUNNING_WORDS = 2
# Number of words sampled to compare nodes, and number of rows accumulated per chunk (sized to fit
# the CPU cache).
COMPARED_WORDS = 32
ROWS_AT_ONCE = 2**15
# Limits of the bootstrap lookup table: row patterns, and copies of a row per training set.
TABLED_KINDS, TABLED_COPIES = 2048, 8
_WORD = 64

# Poisson draws use the exact distribution up to this mean and a normal approximation above it.
_EXACT_MEANS, _MOST_DRAWS = 32, 80
_NORMAL = np.array([NormalDist().inv_cdf((i + 0.5) / 1024) for i in range(1024)])


def _poisson_cdf(mean: int) -> np.ndarray:
    ratios = np.append(np.exp(-mean), mean / np.arange(1, _MOST_DRAWS))
    return np.minimum(np.cumsum(np.cumprod(ratios)), 1)


def _poisson_steps() -> tuple[np.ndarray, np.ndarray]:
    """Return the 16-bit inverse CDF breakpoints of all exact means, and the outcomes at each."""
    probs = (np.arange(2**16) + 0.5) / 2**16
    means = range(_EXACT_MEANS + 1)
    outcomes = np.array(
        [_poisson_cdf(mean).searchsorted(probs).astype(np.uint8) for mean in means]
    )
    steps = np.append(0, np.flatnonzero(np.diff(outcomes).any(axis=0)) + 1)
    return steps, outcomes.take(steps, axis=1)


_STEPS, _OUTCOMES = _poisson_steps()


def level_slice(level: int) -> slice:
    """Return the slice of a tree's split array that holds the given level."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def bin_features(
    columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Map each value to the index of the first of its feature's sorted ``edges`` at or above it."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    return np.array(
        [bounds.searchsorted(column) for column, bounds in zip(columns, edges)], dtype
    )


def rank_candidate_splits(
    label_counts: Sequence[np.ndarray], count: int
) -> list[tuple[int, int]]:
    """Return up to ``count`` likely (feature, bin) splits, chosen best-first by Gini gain.

    ``label_counts`` holds each feature's row counts by label and bin. Features are scored
    independently.
    """
    totals = np.maximum(label_counts[0].sum(axis=1, keepdims=True), 1)

    def find_split(feature: int, start: int, end: int) -> list[tuple]:
        if end - start < 2:
            return []
        cumulative = (label_counts[feature][:, start:end] / totals).cumsum(axis=1)
        left = cumulative[:, :-1]
        total = cumulative[:, -1:]
        gain = (
            impurity(*total, "gini")
            - impurity(*left, "gini")
            - impurity(*total - left, "gini")
        )
        return [(gain.max(), feature, start, start + int(gain.argmax()), end)]

    queue = [
        s
        for f, counts in enumerate(label_counts)
        for s in find_split(f, 0, counts.shape[1])
    ]
    selected = []
    while queue and len(selected) < count:
        queue.sort()
        _, feature, start, cut, end = queue.pop()
        selected.append((feature, cut))
        queue += find_split(feature, start, cut + 1) + find_split(feature, cut + 1, end)
    return selected


class TreeRouter:
    """Routes a batch of binned rows through decision trees."""

    def __init__(self, bins: np.ndarray, bin_counts: Sequence[int]):
        self._rows, self._goes_right = bins.shape[1], None
        if sum(bin_counts) <= MAX_BIT_SETS:
            right_masks = [
                np.packbits(
                    column > np.arange(count, dtype=bins.dtype)[:, None], axis=1
                )
                for column, count in zip(bins, bin_counts)
            ]
            self._goes_right = np.concatenate(
                [*right_masks, np.zeros_like(right_masks[0][:1])]
            )
        else:
            self._ends = np.cumsum(bin_counts)
            self._numbered = bins + (self._ends - bin_counts)[:, None]

    def positions(self, cuts: np.ndarray) -> np.ndarray:
        """Return each row's node position in the level below ``cuts``."""
        return (
            self._compare(cuts) if self._goes_right is None else self._intersect(cuts)
        )

    def _compare(self, cuts: np.ndarray) -> np.ndarray:
        positions = np.zeros(self._rows, int)
        rows = np.arange(self._rows)
        features = self._ends.searchsorted(cuts, side="right")
        for level in range(len(cuts).bit_length()):
            nodes = positions + level_slice(level).start
            row_bins = self._numbered[features.take(nodes), rows]
            cut = cuts.take(nodes)
            positions += ((row_bins > cut) & (cut != LEAF)) * 2**level
        return positions

    def _intersect(self, cuts: np.ndarray) -> np.ndarray:
        """Route rows like :meth:`_compare`, but several times faster, using one bitset per bin."""
        positions = np.zeros(self._rows, np.uint16)
        members = self._goes_right[np.append(LEAF, cuts)]
        members[0] = 0xFF
        for level in range(len(cuts).bit_length()):
            left = members[: 2**level]
            right = members[2**level : 2 ** (level + 1)]
            right &= left
            left ^= right
            goes_right = np.unpackbits(np.bitwise_or.reduce(right), count=self._rows)
            positions |= goes_right.astype(np.uint16) << level
        return positions

    def mean_over_trees(self, cuts: np.ndarray, leaf_values: np.ndarray) -> np.ndarray:
        """Return each row's leaf value averaged over all trees."""
        preds = (
            vals.take(self.positions(tree), axis=0)
            for tree, vals in zip(cuts, leaf_values)
        )
        return sum(preds) / len(cuts)


class DistinctNodes:
    """Deduplicates the active nodes across several forests' versions of one tree.

    Folds and trials mostly choose the same splits, and nodes with the same decision path hold the
    same rows. ``numbers`` maps (version, position) to a node ID, or -1 if no node is active there.
    """

    def __init__(self, cuts: np.ndarray, growing: np.ndarray):
        self.numbers = np.zeros((len(cuts), 1), int)
        self.positions = np.zeros(1, int)
        # Per level: the start offset of each position's nodes, and each node's parent and split.
        self.steps: list[tuple[list[int], np.ndarray, np.ndarray]] = []
        bounds = np.zeros(1, int)
        width = int(cuts.max(initial=0)) + 1
        for level in range(cuts.shape[1].bit_length()):
            needed = growing.reshape(len(cuts), -1, 2 ** (level + 1)).any(axis=1)
            version, position = needed.nonzero()
            parent_pos = position % 2**level
            parent = self.numbers[version, parent_pos]
            cut = cuts[:, level_slice(level)][version, parent_pos]
            paths = (position * len(self.positions) + parent) * width + cut
            _, first, node_ids = np.unique(
                paths, return_index=True, return_inverse=True
            )
            self.numbers = np.full(needed.shape, -1)
            self.positions = position[first]
            self.numbers[needed] = node_ids
            parents = (parent - bounds[parent_pos])[first]
            bounds = self.positions.searchsorted(np.arange(needed.shape[1] + 1))
            self.steps.append((bounds.tolist(), parents, cut[first].astype(int)))

    def __len__(self) -> int:
        return len(self.positions)

    def of(self, versions: int | np.ndarray) -> np.ndarray:
        """Return the active node IDs of the given versions, ascending within each version."""
        node_ids = self.numbers[versions]
        return node_ids[node_ids >= 0]


class PackedSample:
    """Bit-packed draw counts per training set for ``rows`` in a batch of ``size`` rows.

    Counts are stored as bit fields of 64-bit integers, so one addition counts a row for several
    training sets. Each field is wide enough for its total, so it cannot overflow into the next.
    """

    def __init__(self, rows: np.ndarray, draws: np.ndarray, size: int):
        self._make_room(int(draws.sum(axis=1).max()))
        packed = self._pack(draws)
        self.packed = np.zeros((len(packed), size), np.uint64)
        self.packed[:, rows] = packed
        is_sampled = np.zeros(size + -size % _WORD, bool)
        is_sampled[rows] = True
        self.members = np.packbits(is_sampled).view(np.uint64)
        self.running: list[np.ndarray] | None = None

    def unpack(self, sums: np.ndarray, training_set: int) -> np.ndarray:
        """Extract one training set's counts from sums over ``packed``."""
        word, field = divmod(training_set, self._abreast)
        return ((sums[word] >> field * self._bits) & (2**self._bits - 1)).view(np.int64)

    def _make_room(self, total: int) -> None:
        self._abreast = _WORD // max(1, total.bit_length())
        self._bits = _WORD // self._abreast

    def _pack(self, draws: np.ndarray) -> np.ndarray:
        packed = np.zeros((-(-len(draws) // self._abreast), draws.shape[1]), np.uint64)
        for training_set, set_draws in enumerate(draws):
            word, field = divmod(training_set, self._abreast)
            packed[word] |= set_draws.astype(np.uint64) << field * self._bits
        return packed


class BootstrapSampler(PackedSample):
    """Draws the same samples as :func:`bootstrap` from a batch of rows, one tree at a time.

    Rows with the same ``copies`` in every training set share a pattern. A few patterns cover most
    rows, so their packed draws are precomputed for all random values in a lookup table.
    """

    def __init__(self, copies: np.ndarray, hashes: np.ndarray):
        super().__init__(np.arange(0), copies[:, :0], len(hashes))
        eligible = np.flatnonzero(copies.max(axis=0) <= TABLED_COPIES)
        patterns = np.zeros(len(eligible), int)
        for counts in copies:
            patterns, _ = pd.factorize(
                patterns * (TABLED_COPIES + 1) + counts.take(eligible).astype(int)
            )
        patterns = np.argsort(-np.bincount(patterns)).argsort().take(patterns) + 1
        lookup_rows = eligible[patterns < TABLED_KINDS]
        patterns = patterns[patterns < TABLED_KINDS]

        # Pattern 0 is never drawn. It is a placeholder for rows that are not in the lookup table.
        means = np.zeros((len(copies), patterns.max(initial=0) + 1), np.uint8)
        means[:, patterns] = copies.take(lookup_rows, axis=1)
        steps, _ = _find_runs(_OUTCOMES[: TABLED_COPIES + 1].sum(axis=0))
        self._table = _OUTCOMES.take(steps, axis=1)[means].reshape(len(copies), -1)
        self._most = self._table.max(axis=0)
        self._packed_tables = {}
        self._step_of = _step_of(_STEPS[steps])
        self._starts = np.zeros(len(hashes), np.int32)
        self._starts[lookup_rows] = patterns * len(steps)
        misses = np.flatnonzero(self._starts == 0)
        self._hashes = hashes
        self._others = (misses, copies.take(misses, 1), hashes.take(misses))

    def draw(self, seed: Sequence[int]) -> None:
        """Resample in place using the given ``seed``."""
        rows, draws = bootstrap(*self._others, np.random.default_rng(seed))
        uniform = _random_uint16(self._hashes, np.random.default_rng(seed))
        indices = np.add(
            self._starts, self._step_of.take(uniform, mode="clip"), out=uniform
        )
        max_draws = self._most.take(indices, mode="clip")
        self._make_room(int(max_draws.sum()) + int(draws.sum(axis=1).max()))
        if self._bits not in self._packed_tables:
            self._packed_tables[self._bits] = self._pack(self._table)
        table = self._packed_tables[self._bits]
        if len(self.packed) != len(table):
            self.packed = np.empty((len(table), len(indices)), np.uint64)
        for packed, lookup, fallback in zip(self.packed, table, self._pack(draws)):
            lookup.take(indices, out=packed, mode="clip")
            packed[rows] = fallback
        max_draws[rows] = 1
        sampled_bits = np.packbits(max_draws)
        self.members.view(np.uint8)[: len(sampled_bits)] = sampled_bits


class _NodeDeltas(NamedTuple):
    """Delta-encoded bitsets of ``nodes``. ``back`` is the offset to a base node, or 0 for none.

    The other arrays have one entry per differing word: its node's index in ``nodes`` (``owner``),
    the word index (``words``), the changed bits (``differ``) and the node's own bits (``members``).
    """

    nodes: np.ndarray
    back: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    differ: np.ndarray
    members: np.ndarray


def _changes(first: int, words: np.ndarray, members: np.ndarray) -> _NodeDeltas:
    """Delta-encode each node at one position against the earlier node estimated to be closest.

    These nodes usually differ in few rows, so only added and removed rows are counted.
    """
    indices = base = np.arange(len(members))
    diff = members
    if len(members) > 1:
        sampled = members[:, :: len(words) // COMPARED_WORDS + 1].copy()
        earlier = sampled * (indices[:, None] > indices).astype(np.uint64)[..., None]
        base = np.bitwise_count(sampled[:, None] ^ earlier).sum(axis=2).argmin(axis=1)
        diff = members.take(base, axis=0)
        diff[base == indices] = 0
        diff ^= members
    (changed,) = (diff != 0).ravel().nonzero()
    owner = changed // len(words)
    entries = (
        words.take(changed - owner * len(words)),
        diff.take(changed),
        members.take(changed),
    )
    return _NodeDeltas(indices + first, indices - base, owner, *entries)


class HistogramBuilder:
    """Builds histograms from a batch of binned rows for one level of any tree.

    A node's rows are stored as a sparse bitset that omits zero words, so it is compact when similar
    rows are adjacent.
    """

    def __init__(
        self,
        bins: np.ndarray,
        bin_counts: Sequence[int],
        stratum: np.ndarray,
        num_strata: int,
    ):
        self._bin_counts = bin_counts
        self._strata = num_strata
        self._width = sum(bin_counts)
        self._numbered = np.split(np.arange(self._width), np.cumsum(bin_counts)[:-1])
        dtype = np.min_scalar_type(max(bin_counts) * num_strata)
        self._cells = bins.astype(dtype) * num_strata + stratum.astype(dtype)
        padded = np.pad(bins, [(0, 0), (0, -len(stratum) % _WORD)])
        self._bins = padded.reshape(len(bins), -1, _WORD)
        self._goes_right = None
        self._feature_of = np.repeat(np.arange(len(bin_counts)), bin_counts)
        if self._width <= MAX_BIT_SETS:
            self._goes_right = self._right_of(np.arange(self._width), slice(None))

    def add_running_totals(self, sample: PackedSample) -> None:
        """Precompute each feature's prefix sums by word for a sample that many trees reuse."""
        if len(sample.packed) * self._width * self._strata > MAX_RUNNING_CELLS:
            return
        next_word, sample.running = np.arange(self._cells.shape[1]) // _WORD + 1, []
        for cells, count in zip(self._cells, self._bin_counts):
            shape = len(sample.packed), len(sample.members) + 1, count * self._strata
            sums = np.zeros(shape, np.uint64)
            indices = next_word * shape[2] + cells
            for acc, packed in zip(sums, sample.packed):
                np.add.at(acc.ravel(), indices, packed)
            sample.running.append(sums.cumsum(axis=1, out=sums))

    def histogram(
        self,
        nodes: DistinctNodes,
        training_sets: np.ndarray,
        candidates: np.ndarray,
        sample: PackedSample,
    ) -> np.ndarray:
        """Build a sample's histogram over ``candidates``, the candidate features per node position.

        ``training_sets`` maps each version to its training set in the sample. Each set only has
        columns for its own versions' nodes, with node IDs offset to follow the previous set's.
        """
        candidates = np.sort(candidates).tolist()
        groups = defaultdict(list)
        for position, first, words, members in self._descend(nodes, sample):
            features = tuple(candidates[position])
            cells = sum(min(self._bin_counts[f], _WORD * len(words)) for f in features)
            batch_size = max(1, MAX_DENSE_CELLS // (2 * cells * self._strata))
            for start in range(0, len(members), batch_size):
                # Batch nodes with the same candidate features, up to the dense cell limit.
                cell_offset = (first + start) * self._width * self._strata
                deltas = _changes(
                    first + start, words, members[start : start + batch_size]
                )
                groups[features, cell_offset // (MAX_DENSE_CELLS + 1)].append(deltas)
        if not groups:
            return np.zeros((1 + self._strata, 0), np.int64)
        results = [
            self._count(deltas, features, sample)
            for (features, _), deltas in groups.items()
        ]
        keys, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*results))
        sort_order = keys.argsort(kind="stable")
        keys = keys.take(sort_order)
        sums = sums.take(sort_order, axis=-1)
        node_ids, parts = keys // self._width, []
        for training_set in np.unique(training_sets).tolist():
            in_set = np.zeros(len(nodes), bool)
            in_set[nodes.of(training_sets == training_set)] = True
            counts = sample.unpack(sums, training_set)
            selected = np.flatnonzero(
                in_set.take(node_ids) & (np.bitwise_or.reduce(counts) != 0)
            )
            offset_keys = keys.take(selected) + training_set * len(nodes) * self._width
            parts.append(np.vstack([offset_keys, counts.take(selected, axis=1)]))
        return np.hstack(parts)

    def _right_of(self, cuts: np.ndarray, words: np.ndarray | slice) -> np.ndarray:
        """Return the given ``words`` of each split's bitset of rows that go right."""
        if self._goes_right is not None:
            indices = cuts[:, None] * self._goes_right.shape[1] + words
            return self._goes_right.take(indices, mode="clip")
        right_masks = (
            self._bins[feature, words] > cut - int(self._numbered[feature][0])
            for feature, cut in zip(self._feature_of[cuts], cuts.tolist())
        )
        return np.array(list(map(np.packbits, right_masks))).view(np.uint64)

    def _descend(
        self, nodes: DistinctNodes, sample: PackedSample
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each non-empty last-level position with its first node ID, words and bitsets."""
        stack = [(0, 0, 0, np.arange(len(sample.members)), sample.members[None])]
        while stack:
            level, position, first, words, members = stack.pop()
            if level == len(nodes.steps):
                yield position, first, words, members
                continue
            bounds, parents, cuts = nodes.steps[level]
            for child in (position, position + 2**level):
                start, end = bounds[child : child + 2]
                if start == end:
                    continue
                bits = self._right_of(cuts[start:end], words)
                if child == position:
                    np.invert(bits, out=bits)
                bits &= (
                    members
                    if len(members) == 1
                    else members.take(parents[start:end], axis=0)
                )
                (nonzero,) = (np.bitwise_or.reduce(bits) != 0).nonzero()
                if len(nonzero):
                    child_bitsets = words.take(nonzero), bits.take(
                        nonzero, axis=1, mode="clip"
                    )
                    stack.append((level + 1, child, start, *child_bitsets))

    def _count(
        self,
        changes: Sequence[_NodeDeltas],
        features: Sequence[int],
        sample: PackedSample,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty (node, bin) keys of the nodes, and packed sums by stratum and key."""
        nodes, base_offsets, owner, words, diff, members = map(
            np.concatenate, zip(*changes)
        )
        *starts, count = accumulate((len(delta.nodes) for delta in changes), initial=0)
        owner += np.array(starts).repeat([len(delta.owner) for delta in changes])
        # The first ``count`` bitsets hold the added rows and the next ``count`` the removed rows.
        bits = np.concatenate([diff & members, diff & ~members])
        (nonzero,) = (bits != 0).nonzero()
        owner = np.append(owner, owner + count).take(nonzero)
        words = words.take(nonzero, mode="wrap")
        aggregate = self._add_rows if sample.running is None else self._add_runs
        bins, sums = aggregate(
            2 * count, owner, words, bits.take(nonzero), features, sample
        )
        sums = sums[:, :count] - sums[:, count:]
        for i, offset in enumerate(base_offsets.tolist()):
            if offset:
                sums[:, i] += sums[:, i - offset]
        sums = np.ascontiguousarray(
            sums.reshape(len(sums), -1, self._strata).swapaxes(1, 2)
        )
        (nonempty,) = (np.bitwise_or.reduce(sums, axis=(0, 1)) != 0).nonzero()
        return (nodes[:, None] * self._width + bins).take(nonempty), sums.take(
            nonempty, axis=-1
        )

    def _add_runs(
        self,
        count: int,
        owner: np.ndarray,
        words: np.ndarray,
        bits: np.ndarray,
        features: Sequence[int],
        sample: PackedSample,
    ) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`_add_rows`, with runs of words that are mostly set taken from running totals.

        The rows that such a run lacks go to the bit set half of ``count`` away, which offsets it.
        """
        savings = 2 * np.bitwise_count(bits).astype(int) - _WORD
        (dense,) = (savings > 0).nonzero()
        word_keys = owner[dense] * (len(sample.members) + 1) + words[dense]
        starts, lengths = _find_runs(word_keys - np.arange(len(dense)))
        use_run = np.add.reduceat(savings[dense], starts) >= MIN_RUNNING_WORDS * _WORD
        if not use_run.any():
            return self._add_rows(count, owner, words, bits, features, sample)
        starts, dense, lengths = (
            dense[starts[use_run]],
            dense[use_run.repeat(lengths)],
            lengths[use_run],
        )
        first, run_owner = words[starts], owner[starts]
        bits[dense] ^= sample.members.take(words[dense])
        owner[dense] = ((run_owner + count // 2) % count).repeat(lengths)
        (nonzero,) = (bits != 0).nonzero()
        bins, sums = self._add_rows(
            count, owner[nonzero], words[nonzero], bits[nonzero], features, sample
        )
        prefix_sums = (sample.running[feature] for feature in features)
        run_sums = np.dstack(
            [p.take(first + lengths, 1) - p.take(first, 1) for p in prefix_sums]
        )
        run_sums = run_sums.reshape(len(run_sums), len(first), -1, self._strata)
        for start, length in zip(*(arr.tolist() for arr in _find_runs(run_owner))):
            sums[:, run_owner[start]] += run_sums[:, start : start + length].sum(axis=1)
        return bins, sums

    def _add_rows(
        self,
        count: int,
        owner: np.ndarray,
        words: np.ndarray,
        bits: np.ndarray,
        features: Sequence[int],
        sample: PackedSample,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins of ``features`` and the packed sums by bitset, bin and stratum.

        Each word belongs to one of ``count`` bitsets, and its rows are accumulated individually.
        """
        popcounts = np.bitwise_count(bits).astype(int)
        total, observed_bins = int(popcounts.sum()), {}
        for feature in features:
            if sample.running is None and self._bin_counts[feature] > max(
                MAX_BIT_SETS, total
            ):
                rows = _bitset_row_indices(words, bits, popcounts)
                observed_bins[feature] = np.unique(self._bins[feature].take(rows))
        bins = [self._numbered[f][observed_bins.get(f, slice(None))] for f in features]
        *offsets, size = accumulate(
            (len(bin_ids) * self._strata for bin_ids in bins), initial=0
        )
        sums = np.zeros((len(sample.packed), count * size), np.uint64)
        bounds = (
            popcounts.cumsum().searchsorted(np.arange(0, total, ROWS_AT_ONCE)).tolist()
        )
        for start, end in pairwise([*bounds, len(words)]):
            rows = _bitset_row_indices(
                words[start:end], bits[start:end], popcounts[start:end]
            )
            starts = (owner[start:end] * size).repeat(popcounts[start:end])
            draws = sample.packed.take(rows, axis=1, mode="clip")
            for feature, offset in zip(features, offsets):
                cells = self._cells[feature].take(rows, mode="clip")
                if feature in observed_bins:
                    indices = observed_bins[feature].searchsorted(cells // self._strata)
                    cells = indices * self._strata + cells % self._strata
                indices = starts + cells
                for acc, packed in zip(sums[:, offset:], draws):
                    np.add.at(acc, indices, packed)
        return np.concatenate(bins), sums.reshape(len(sums), count, -1, self._strata)


def _bitset_row_indices(
    words: np.ndarray, bits: np.ndarray, popcounts: np.ndarray
) -> np.ndarray:
    """Return the row indices of all set bits, given each word's index, bits and popcount."""
    (rows,) = np.unpackbits(bits.view(np.uint8)).view(bool).nonzero()
    rows += ((words - np.arange(len(words))) * _WORD).repeat(popcounts)
    return rows


def bootstrap(
    rows: np.ndarray,
    copies: np.ndarray,
    hashes: np.ndarray,
    chance: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Poisson bootstrap sample's rows and draw counts, averaging one draw per copy.

    Poisson draws need no coordination between tasks (Oza and Russell, "Online Bagging and
    Boosting", 2001). The generator ``chance`` only selects a function of the row ``hashes``, so a
    row's draws don't depend on the rest of the batch. If ``copies`` has one array row per training
    set, so do the draw counts.
    """
    uniform = _random_uint16(hashes, chance)
    means = np.atleast_2d(copies).astype(int)
    dtype = np.min_scalar_type(2 * int(means.max(initial=0)) + _MOST_DRAWS)
    indices = means * len(_STEPS) + _step_of(_STEPS).take(uniform)
    draws = _OUTCOMES.take(indices, mode="clip").astype(dtype)
    for set_draws, set_means in zip(draws, means):
        large = np.flatnonzero(set_means > _EXACT_MEANS)
        mean = set_means.take(large)
        normal = _NORMAL.take(uniform.take(large) >> 6)
        set_draws[large] = np.rint(mean + np.sqrt(mean) * normal)
    sampled = np.flatnonzero(draws.max(axis=0) > 0)
    return rows.take(sampled), draws.reshape(copies.shape).take(sampled, axis=-1)


def _random_uint16(hashes: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """Return a 16-bit random value for each hash, using multiply-shift hashing."""
    mixed = hashes * (chance.integers(2**64, dtype=np.uint64) | np.uint64(1))
    mixed >>= np.uint64(48)
    return mixed.view(np.int64)


def _step_of(steps: np.ndarray) -> np.ndarray:
    """Map each 16-bit value to the index of the last of the sorted ``steps`` at or below it."""
    return np.arange(len(steps), dtype=np.uint16).repeat(np.diff(steps, append=2**16))


def sum_histograms(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sum histograms incrementally, holding only one input in memory at a time."""
    parts = iter(parts)
    total = next(parts).astype(np.int64)
    for part in parts:
        merged = np.hstack([total, part.astype(np.int64)])
        merged = merged.take(merged[0].argsort(kind="stable"), axis=1)
        is_first = np.diff(merged[0], prepend=-1) > 0
        merged[1:, :-1] += merged[1:, 1:] * ~is_first[1:]
        total = merged.compress(is_first, axis=1)
    return total


def select_node_columns(
    histogram: np.ndarray, nodes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the columns for ``nodes`` from a histogram over ``num_bins`` bins."""
    starts, ends = histogram[0].searchsorted([nodes * num_bins, (nodes + 1) * num_bins])
    lengths = ends - starts
    offsets = (ends - lengths.cumsum()).repeat(lengths)
    return histogram.take(np.arange(len(offsets)) + offsets, axis=1)


def impurity(negative: np.ndarray, positive: np.ndarray, criterion: str) -> np.ndarray:
    """Return each node's impurity times its total weight, given the weights of its two labels."""
    weight = np.maximum(negative + positive, _TINY)
    if criterion == "gini":
        return 2 * negative * positive / weight
    return -sum(w * np.log(np.maximum(w / weight, _TINY)) for w in (negative, positive))


def best_cuts(
    histogram: np.ndarray,
    feature_of: np.ndarray,
    weights: np.ndarray,
    settings: ForestSettings,
) -> np.ndarray:
    """Return each node's valid split with the lowest impurity, breaking ties by lowest bin index.

    ``weights`` holds the per-row weight by label and stratum. The result has one column per
    splittable node: its ID, the split, and the left then right row counts per stratum.
    """
    position = histogram[0] // len(feature_of)
    counts = histogram[1:]
    cut = histogram[0] - position * len(feature_of)
    starts, lengths = _find_runs(position * len(feature_of) + feature_of[cut])
    cumulative = counts.cumsum(axis=1)
    left = cumulative - (cumulative[:, starts] - counts[:, starts]).repeat(
        lengths, axis=1
    )
    right = cumulative[:, starts + lengths - 1].repeat(lengths, axis=1) - cumulative

    weighted = [
        np.einsum("ls,sn->ln", weights, side.astype(float)) for side in (left, right)
    ]
    cost = sum(impurity(*side, settings.criterion) for side in weighted)
    left_rows = left.sum(axis=0)
    right_rows = right.sum(axis=0)
    is_valid = np.minimum(left_rows, right_rows) >= settings.min_samples_leaf
    is_valid &= (left_rows + right_rows >= settings.min_samples_split) & sum(
        weighted
    ).all(axis=0)
    cost[~is_valid] = np.inf

    starts, lengths = _find_runs(position)
    best = np.flatnonzero(
        is_valid & (cost == np.minimum.reduceat(cost, starts).repeat(lengths))
    )
    best = best[_find_runs(position[best])[0]]
    return np.vstack([position[best], cut[best], left[:, best], right[:, best]])


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]
