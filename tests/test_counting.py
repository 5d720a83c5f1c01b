"""Test histogram computation shared across forests against naive row-by-row counts."""

import collections
import subprocess
import sys
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark import cloudpickle

from fairlake.learning import kernels, levels
from fairlake.learning.kernels import (
    HistogramBuilder,
    DistinctNodes,
    TreeRouter,
    PackedSample,
)
from fairlake.learning.settings import BASELINE_SETTINGS

BIN_COUNTS = [7, 40, 3]
WIDTH, ROWS, FOLDS = sum(BIN_COUNTS), 5003, 5
CANDIDATES = np.array([[1, 0], [2, 1], [0, 2], [1, 2]])


@pytest.fixture
def binned():
    rng = np.random.default_rng(5)
    bins = np.array([rng.integers(count, size=ROWS) for count in BIN_COUNTS], np.uint8)
    return bins[:, np.lexsort(bins)], rng.integers(2, size=ROWS)


@pytest.fixture
def visits(monkeypatch):
    """Record the number of rows scanned by each ``HistogramBuilder._add_rows`` call."""
    row_counts = []
    original_add_rows = HistogramBuilder._add_rows

    def add_rows_spy(self, count, owner, words, bits, *args):
        row_counts.append(int(np.bitwise_count(bits).sum()))
        return original_add_rows(self, count, owner, words, bits, *args)

    monkeypatch.setattr(HistogramBuilder, "_add_rows", add_rows_spy)
    return row_counts


@pytest.mark.parametrize("most_draws", [2, 500, 2**40])
@pytest.mark.parametrize("way", ["plain", "running totals", "many bins"])
def test_shared_histograms_match_naive_counts(binned, monkeypatch, way, most_draws):
    bins, stratum = binned
    splits = np.array(
        [[3, 20, 47], [3, 21, 47], [3, 20, 47], [2, 20, 48], [30, 1, 47], [3, 22, 5]]
    )
    active_mask = np.ones((len(splits), 4), bool)
    fold_ids = np.arange(len(splits)) % FOLDS
    active_mask[1, 1] = active_mask[4, 0] = False
    draws = np.random.default_rng(6).integers(most_draws, size=(FOLDS, ROWS))
    if way == "many bins":
        monkeypatch.setattr(kernels, "MAX_BIT_SETS", 0)
        monkeypatch.setattr(kernels, "MAX_DENSE_CELLS", 0)
        draws[:, np.arange(ROWS) % 100 > 0] = 0
    sampled_rows = np.flatnonzero(draws.any(axis=0))
    builder = HistogramBuilder(bins, BIN_COUNTS, stratum, 2)
    sample = PackedSample(sampled_rows, draws[:, sampled_rows], ROWS)
    if way == "running totals":
        monkeypatch.setattr(kernels, "MIN_RUNNING_WORDS", 1)
        builder.add_running_totals(sample)
    nodes = DistinctNodes(splits, active_mask)
    histogram = builder.histogram(nodes, fold_ids, CANDIDATES, sample)

    assert (np.diff(histogram[0]) > 0).all()
    for version, fold_id in enumerate(fold_ids):
        expected = collections.defaultdict(lambda: [0, 0])
        for row, position in enumerate(
            TreeRouter(bins, BIN_COUNTS).positions(splits[version])
        ):
            if active_mask[version, position] and draws[fold_id, row]:
                node = fold_id * len(nodes) + nodes.numbers[version, position]
                for feature in CANDIDATES[position]:
                    node_bin_key = (
                        node * WIDTH + sum(BIN_COUNTS[:feature]) + bins[feature, row]
                    )
                    expected[node_bin_key][stratum[row]] += draws[fold_id, row]
        actual = kernels.select_node_columns(
            histogram, fold_id * len(nodes) + nodes.of(version), WIDTH
        )
        assert {
            node_bin_key: counts for node_bin_key, *counts in actual.T.tolist()
        } == expected


def test_folds_with_similar_trees_scan_most_rows_once(binned, visits):
    bins, stratum = binned
    nodes = DistinctNodes(
        np.array([[20], [20], [21], [20], [21]]), np.ones((FOLDS, 2), bool)
    )
    sample = PackedSample(np.arange(ROWS), np.ones((FOLDS, ROWS), int), ROWS)
    HistogramBuilder(bins, BIN_COUNTS, stratum, 2).histogram(
        nodes, np.arange(FOLDS), CANDIDATES, sample
    )
    assert sum(visits) == ROWS + 2 * (bins[1] == 21 - BIN_COUNTS[0]).sum()


def test_running_totals_avoid_scanning_contiguous_rows(binned, visits, monkeypatch):
    monkeypatch.setattr(kernels, "MIN_RUNNING_WORDS", 1)
    builder = HistogramBuilder(binned[0], BIN_COUNTS, binned[1], 2)
    sample = PackedSample(np.arange(ROWS), np.ones((1, ROWS), int), ROWS)
    builder.add_running_totals(sample)
    nodes = DistinctNodes(np.array([[47]]), np.ones((1, 2), bool))
    assert (
        builder.histogram(nodes, np.zeros(1, int), CANDIDATES, sample)[1:].sum()
        == 2 * ROWS
    )
    assert sum(visits) < 100


def test_batched_bootstrap_matches_per_training_set_bootstrap():
    rng = np.random.default_rng(7)
    rows = np.arange(ROWS)
    hashes = rng.integers(2**64, size=ROWS, dtype=np.uint64)
    copies = rng.choice([0, 1, 1, 1, 2, 32, 33, 255], size=(3, ROWS)).astype(np.uint8)
    sampled_rows, batched_draws = kernels.bootstrap(
        rows, copies, hashes, np.random.default_rng(1)
    )
    for set_copies, draws in zip(copies, batched_draws):
        expected = kernels.bootstrap(
            rows, set_copies.astype(int), hashes, np.random.default_rng(1)
        )
        assert np.array_equal(
            np.bincount(sampled_rows, draws, ROWS), np.bincount(*expected, ROWS)
        )
        assert not draws[set_copies[sampled_rows] == 0].any()


@pytest.mark.parametrize("kinds", [1, 20, 2048])
@pytest.mark.parametrize("sets, most", [(1, 1), (3, 255), (5, 9), (5, 2**40)])
def test_lookup_table_draws_match_row_by_row_bootstrap(monkeypatch, kinds, sets, most):
    monkeypatch.setattr(kernels, "TABLED_KINDS", kinds)
    rng = np.random.default_rng(8)
    rows = np.arange(ROWS)
    hashes = rng.integers(2**64, size=ROWS, dtype=np.uint64)
    copies = rng.choice([0, 1, 1, 1, 2, 8, most], size=(sets, ROWS))
    sampler = kernels.BootstrapSampler(
        copies.astype(np.min_scalar_type(copies.max())), hashes
    )
    for tree in range(3):
        sampler.draw([1, tree])
        sampled_rows, draws = kernels.bootstrap(
            rows, copies, hashes, np.random.default_rng([1, tree])
        )
        assert np.array_equal(
            np.flatnonzero(np.unpackbits(sampler.members.view(np.uint8))), sampled_rows
        )
        for set_index, expected in enumerate(draws):
            assert np.array_equal(
                sampler.unpack(sampler.packed, set_index)[sampled_rows], expected
            )
            assert (
                sampler.unpack(sampler.packed.sum(axis=1, keepdims=True), set_index)
                == expected.sum()
            )


def test_histogram_is_derived_from_most_similar_node_not_adjacent_node(binned, visits):
    bins, stratum = binned
    active_mask = np.tile([True, False, False, False], (3, 1))
    nodes = DistinctNodes(np.array([[3, 26], [3, 47], [4, 26]]), active_mask)
    sample = PackedSample(np.arange(ROWS), np.ones((1, ROWS), int), ROWS)
    HistogramBuilder(bins, BIN_COUNTS, stratum, 2).histogram(
        nodes, np.zeros(3, int), CANDIDATES, sample
    )
    superset_mask = (bins[0] <= 4) & (bins[1] < 20)
    dissimilar_mask = (bins[0] <= 3) & (bins[2] == 0)
    assert sum(visits) == superset_mask.sum() + dissimilar_mask.sum()


def test_nodes_with_same_candidate_features_are_counted_in_one_pass(
    binned, visits, monkeypatch
):
    monkeypatch.setattr(kernels, "ROWS_AT_ONCE", 100)
    builder = HistogramBuilder(binned[0], BIN_COUNTS, binned[1], 2)
    nodes = DistinctNodes(np.array([[3, 20, 47]]), np.ones((1, 4), bool))
    sample = PackedSample(np.arange(ROWS), np.ones((1, ROWS), int), ROWS)
    histogram = builder.histogram(
        nodes, np.zeros(1, int), np.tile([0, 2], (4, 1)), sample
    )
    assert visits == [ROWS] and histogram[1:].sum() == 2 * ROWS


@pytest.mark.parametrize("columns, comparisons", [(1, 3), (2**14, 1)])
def test_batched_splits_match_per_tree_splits(
    binned, monkeypatch, columns, comparisons
):
    builder = HistogramBuilder(binned[0], BIN_COUNTS, binned[1], 2)
    fold_ids = np.zeros(1, int)
    sample = PackedSample(np.arange(ROWS), np.ones((1, ROWS), int), ROWS)
    splits = np.array([[3, 20, 47], [3, 22, 5], [30, 1, 47], [2, 20, 48]])
    active_mask = np.array(
        [[1, 1, 1, 1], [0, 0, 0, 0], [0, 1, 0, 1], [1, 0, 1, 1]], bool
    )
    sampling_config = levels.SamplingConfig(0, False, (0, 1, 2), 2)
    partial_forest = levels.PartialForest(
        sampling_config, BASELINE_SETTINGS, np.eye(2), splits, active_mask
    )
    level = levels.TreeLevel(2, 0, BIN_COUNTS, 2, {7: partial_forest})
    bin_to_feature = np.repeat(np.arange(3), BIN_COUNTS)
    serialized_histograms = []
    expected = []
    for tree in range(len(splits)):
        nodes = DistinctNodes(splits[[tree]], active_mask[[tree]])
        histogram = builder.histogram(nodes, fold_ids, CANDIDATES, sample)
        serialized_histograms.append(((tree, (7,), 0), levels._to_bytes(histogram)))
        best_splits = kernels.best_cuts(
            histogram, bin_to_feature, partial_forest.weights, BASELINE_SETTINGS
        ).T.tolist()
        expected += [
            [7, tree, nodes.positions[node], *split_fields]
            for node, *split_fields in best_splits
        ]

    monkeypatch.setattr(levels, "COLUMNS_AT_ONCE", columns)
    fake_broadcast = SimpleNamespace(value=cloudpickle.dumps(level))
    with mock.patch.object(levels, "best_cuts", side_effect=kernels.best_cuts) as spy:
        batches = list(
            levels._choose_tree_splits(
                fake_broadcast,
                list("abcdefgh"),
                levels._to_record_batches(serialized_histograms),
            )
        )
    assert [list(row.values()) for row in levels._rows(batches)] == expected
    assert spy.call_count == comparisons


def test_count_function_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['fairlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(levels._count),
        check=True,
    )


def test_split_that_separates_labels_ranks_first():
    noise = np.full((2, 4), 5)
    informative = np.array([[10, 10, 0], [0, 0, 20]])
    assert kernels.rank_candidate_splits([noise, informative], 1) == [(1, 1)]
    assert len(set(kernels.rank_candidate_splits([noise, informative], 99))) == 5
