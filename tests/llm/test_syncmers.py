from itertools import pairwise

import pytest
from pyspark.sql.functions import col, xxhash64

from fairlake.llm.syncmers import anchors, compare_fingerprints, fingerprint_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, physical_plan


@pytest.mark.parametrize("k, s", [(8, 2), (4, 1), (4, 3)])
def test_anchors_are_closed_syncmers(spark, k, s):
    text = f"{generate_text(0, 150)} {'same ' * 12}"
    padded = [""] * (k - 1) + text.split() + [""] * (k - 1)
    rows = [(padded[i : i + s],) for i in range(len(padded) - s + 1)]
    smers = create_df(spark, rows, "s array<string>")
    hashes = [row[0] for row in smers.select(xxhash64("s")).collect()]
    hash_windows = [hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    expected = [
        i
        for i, window in enumerate(hash_windows, 1)
        if min(window) in (window[0], window[-1])
    ]
    actual = fingerprint_documents(documents(spark, [text]), k, s).first().anchors
    assert [anchor.position for anchor in actual] == expected
    assert max(current - previous for previous, current in pairwise(expected)) <= k - s


def test_shared_passage_matches_at_its_offset_in_any_context(spark):
    passage = generate_text(1, 100)
    pairs = [
        (
            f"{generate_text(2, 10)} {passage}",
            f"{generate_text(3, 35)} {passage} {generate_text(4, 5)}",
        ),
        (passage * 3, passage * 3),
        (passage, generate_text(5, 100)),
        (None, " "),
        ("word", ""),
    ]
    comparison_col = compare_fingerprints(anchors(col("a")), anchors(col("b")))
    rows = [
        row[0]
        for row in create_df(spark, pairs, "a string, b string")
        .select(comparison_col)
        .collect()
    ]
    assert {match.right - match.left for match in rows[0].matches} == {25}
    assert 0.4 < rows[0].likeness < 0.8
    assert [row.likeness for row in rows[1:]] == [1, 0, 1, 0]


def test_handles_edge_cases_and_empty_input(spark):
    fingerprints = fingerprint_documents(make_edge_case_documents(spark))
    rows = fingerprints.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if not row.anchors} == {1, 2, 3, None}
    assert fingerprint_documents(make_empty_documents(spark)).collect() == []
    assert "Exchange" not in physical_plan(fingerprints)
