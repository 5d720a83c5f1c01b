"""Data skew tests: a row duplicated across a third of the table must not alter results or overload a task."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, size, spark_partition_id, when

from fairlake.llm import mixing, near_duplicates, repeats
from fairlake.llm.licenses import scan_licenses
from tests.llm.corpora import DOCUMENT_SCHEMA, row_multiset, generate_text
from tests.llm.test_repeats import brute_force_remove_repeats, collect_removal_results
from tests.support import create_df, physical_plan

REPEATS = 300
TEXT = f"{generate_text(1, 200)} under the MIT license"


@pytest.fixture
def docs(spark):
    unique_rows = [
        (i, generate_text(i, 10 + i % 30), "en", "ab"[i % 2])
        for i in range(3, 2 * REPEATS + 2)
    ]
    rows = [(1, TEXT, "en", "a")] * REPEATS + [
        (2, f"{TEXT} too", "en", "a"),
        *unique_rows,
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(4)


def test_near_dedup_compares_duplicated_row_once(docs, monkeypatch):
    original_screen = near_duplicates._screen

    def screen_bounded_tiles(minhash, table):
        if max(Counter(table["tile"].to_pylist()).values()) > 10:
            raise MemoryError("a tile holds the repeats")
        return original_screen(minhash, table)

    monkeypatch.setattr(near_duplicates, "_screen", screen_bounded_tiles)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert re.search("WindowGroupLimit.*Partial", physical_plan(deduplicated_df))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        *range(3, 2 * REPEATS + 2),
    ]


def test_mix_distributes_duplicated_row_across_blocks(docs, monkeypatch):
    original_balance = mixing._balance

    def balance_bounded_blocks(block, seed):
        if len(block) > 2 * 64:
            raise MemoryError("a block holds the repeats")
        return original_balance(block, seed)

    monkeypatch.setattr(mixing, "_balance", balance_bounded_blocks)
    weights = mixing.cyclic_weights(docs)
    plan = mixing.plan_mix(docs, weights, block_rows=64).collect()
    assert len(plan) == 3 * REPEATS
    for source, target in {(row.source, row.target) for row in plan}:
        sampled_size = sum(
            row.size * row.copies for row in plan if row.source == source
        )
        assert sampled_size == pytest.approx(target, rel=0.005)
    assert row_multiset(
        mixing.plan_mix(docs.repartition(3), weights, block_rows=64).collect()
    ) == row_multiset(plan)


def test_duplicated_row_passages_are_detected_once_and_removed_across_tasks(
    docs, as_if_large, monkeypatch
):
    original_merge = repeats._merged

    def merge_bounded_spans(spans):
        is_bounded = size(spans) < REPEATS
        return original_merge(
            when(is_bounded, spans).otherwise(raise_error("a row holds the repeats"))
        )

    monkeypatch.setattr(repeats, "_merged", merge_bounded_spans)
    result_df = repeats.remove_repeats(docs)
    assert collect_removal_results(result_df) == row_multiset(
        brute_force_remove_repeats(docs.collect(), 200)
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.doc_id == 1}) > 1


def test_license_scan_distributes_duplicated_row_across_tasks(docs, as_if_large):
    rows = scan_licenses(docs).withColumn("task", spark_partition_id()).collect()
    label_counts = Counter(
        (row.doc_id, span.label) for row in rows for span in row.spans
    )
    assert label_counts == {(1, "mit"): REPEATS, (2, "mit"): 1}
    assert len({row.task for row in rows if row.doc_id == 1}) > 1
