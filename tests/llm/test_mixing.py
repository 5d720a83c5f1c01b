from collections import Counter

import numpy as np
import pytest

from fairlake.llm import queries
from fairlake.llm.cube import (
    MAX_LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    fractional_indices,
)
from fairlake.llm.mixing import cyclic_weights, mix_documents, plan_mix
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    row_multiset,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import SMALL, create_df


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 500, 60)
    probabilities = rng.uniform(0.1, 0.9, 60)
    sizes[:9] = 7
    results = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert (
        max(len(fractional_indices(result)) for result in results) <= MAX_LANDING_UNITS
    )
    assert np.allclose(results @ sizes, probabilities @ sizes)
    assert np.allclose(results.sum(axis=1), probabilities.sum())
    assert abs(results.mean(axis=0) - probabilities).max() < 0.05


def test_landing_phase_selects_nearest_total():
    selection = run_landing_phase(
        np.full(4, 0.5), np.array([100, 60, 30, 9]), 0, np.random.default_rng(0)
    )
    assert selection.tolist() in ([1, 0, 0, 0], [0, 1, 1, 1])


def test_targets_are_capped_redistributed_and_met_across_blocks(spark, as_if_large):
    sources = ["a"] * 900 + ["b"] * 2 + ["c"] * 30 + [None] * 300
    rows = [
        (i, "w " * (1 + i * 7 % 40), "en", source) for i, source in enumerate(sources)
    ]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    weights = cyclic_weights(docs)
    assert dict(weights.collect()) == {"a": 1, "b": 2, "c": 3, None: 1}
    plan = plan_mix(docs, weights, block_rows=64).collect()

    sizes = Counter()
    sampled_sizes = Counter()
    copies = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.source] += row.copies
    uncapped_target = (sizes.total() - 3 * sizes["b"] - 3 * sizes["c"]) / 2
    targets = {
        "a": uncapped_target,
        "b": 3 * sizes["b"],
        "c": 3 * sizes["c"],
        None: uncapped_target,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=2)
    for source, count in Counter(sources).items():
        assert copies[source] == pytest.approx(
            count * targets[source] / sizes[source], abs=2
        )
    assert len(plan) == len(rows) and max(row.copies for row in plan) == 3
    assert row_multiset(
        plan_mix(docs.repartition(5), weights, block_rows=64).collect()
    ) == row_multiset(plan)


def test_report_totals_are_within_tolerance_of_targets(spark):
    report = (
        queries.source_mix(spark, SMALL).groupBy("source_size", "target").sum("taken")
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.03)
        for _, target, sampled_size in report.collect()
    )


def test_mix_matches_plan_for_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    weights = create_df(
        spark, [("a", 1.0), ("b", 1.0), (None, 2.0)], "source string, weight double"
    )
    plan = plan_mix(docs, weights).collect()
    mixed_df = mix_documents(docs, weights)
    assert len(plan) == len(EDGE_CASE_ROWS) and mixed_df.columns == docs.columns
    expected = row_multiset(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert row_multiset(mixed_df.select("doc_id", "source").collect()) == expected
    assert expected[5, "a"] == 6 and not any(
        source in ("", "é") for _, source in expected
    )


def test_handles_empty_input(spark):
    docs = make_empty_documents(spark)
    assert mix_documents(docs, cyclic_weights(docs)).collect() == []
