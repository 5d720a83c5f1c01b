import random
from itertools import combinations

import numpy as np
import pytest

from fairlake.llm import queries, queries_sql
from fairlake.llm.components import connected_components
from fairlake.llm.minhash import MinHash
from fairlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import SMALL, assert_same_rows, create_df, run_sql


def reference_connected_components(num_nodes: int, edges) -> dict[int, int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return dict(enumerate(roots))


def generate_near_duplicates(seed: int, num_texts: int, num_edits: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(num_texts):
        words = generate_text(seed, 70).split()
        for position in rng.sample(range(0, 70, 5), num_edits):
            words[position] = f"edit{position}"
        texts.append(" ".join(words))
    return texts


def test_report_matches_sql(spark):
    expected = run_sql(SMALL, queries_sql.NEAR_DUPLICATES_SQL)
    assert_same_rows(queries.near_duplicates(spark, SMALL), expected)


def test_finds_near_threshold_duplicates_in_skewed_buckets(spark, as_if_large):
    texts = (
        generate_near_duplicates(0, 60, 1)
        + generate_near_duplicates(1, 70, 6)
        + ["a b c d e", "A B C D E F", "a b c x e"]
    )
    shingle_sets = [
        set(zip(words, words[1:])) for words in (text.lower().split() for text in texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)]
    expected = reference_connected_components(len(texts), edges)
    groups = near_duplicate_groups(documents(spark, texts), MinHash(2), tile_rows=8)
    assert dict(groups.select("doc_id", "component_id").collect()) == expected
    assert expected[131] == 130 and expected[132] == 132


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (99, 50),
    ]
    roots = connected_components(create_df(spark, edges, "left long, right long"))
    expected = {
        node: root
        for node, root in reference_connected_components(100, edges).items()
        if node != root
    }
    assert row_multiset(roots.collect()) == row_multiset(expected.items())


def test_signatures_approximate_jaccard_similarity():
    minhash = MinHash(1)
    words = [f"w{i}".encode() for i in range(50_000)]
    _, _, signatures, _ = minhash.sign(
        [b" ".join(words[:45_000]), b"", b" ".join(words[5_000:])]
    )
    left, _, right = (np.frombuffer(signature, np.uint8) for signature in signatures)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.08)


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="overlook"):
        MinHash(threshold=0.5)


def test_drops_only_duplicate_row_from_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(row[:4] for row in deduplicated_df.collect()) == row_multiset(
        set(EDGE_CASE_ROWS)
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_empty_documents(spark)).collect() == []
