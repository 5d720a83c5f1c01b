import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairlake.llm import queries
from fairlake.llm.prefix_free import PrefixFreeParser
from fairlake.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    sha256,
)
from tests.support import TINY, read_records


def brute_force_remove_repeats(rows, length):
    rows = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        t[i : i + length] for _, t in rows for i in range(len(t) - length + 1)
    )
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_removal_results(result_df):
    rows = result_df.collect()
    return row_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def generate_overlapping_texts(length: int) -> list[str]:
    """Generate texts from substrings of one two-symbol string, plus periodic texts.

    Some substrings are just below the minimum repeat length.
    """
    rng = random.Random(length)
    source = "".join(rng.choices("a\0", k=40 * length))

    def sample_substring():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([3, length - 1, length, length + 1, 2 * length])
        ]

    texts = [
        generate_text(i, 1).join(sample_substring() for _ in range(i % 4))
        for i in range(60)
    ]
    return [*texts, "z" * length, "y" * (length + 1), "éb" * length]


@given(st.text("abé", max_size=200), st.integers(16, 41))
def test_every_window_contains_a_trigger(text, window_size):
    parser = PrefixFreeParser(window_size)
    data = text.encode()
    triggers = parser.triggers(data)
    for start in range(len(data) - window_size + 1):
        assert np.any((start <= triggers) & (triggers <= start + parser.slack))


@pytest.mark.parametrize("length", [17, 200])
def test_spans_match_brute_force(spark, length):
    texts = generate_overlapping_texts(length)
    result_df = remove_repeats(documents(spark, texts), length)
    assert collect_removal_results(result_df) == row_multiset(
        brute_force_remove_repeats(enumerate(texts), length)
    )


def test_spans_match_brute_force_with_skewed_triggers(spark, as_if_large):
    texts = generate_overlapping_texts(40) + [
        generate_text(i, 9) + generate_text(99, 6) + generate_text(-i, i % 5)
        for i in range(1, 90)
    ]
    result_df = remove_repeats(documents(spark, texts), 40, max_sorted=2)
    assert collect_removal_results(result_df) == row_multiset(
        brute_force_remove_repeats(enumerate(texts), 40)
    )


def test_report_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_records(TINY, "documents")]
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(rows, 200)
    ]
    assert row_multiset(
        queries.repeated_passages(spark, TINY).collect()
    ) == row_multiset(expected)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_removal_results(
        remove_repeats(make_edge_case_documents(spark))
    ) == row_multiset(brute_force_remove_repeats(EDGE_CASE_ROWS, 200))
    assert remove_repeats(make_empty_documents(spark)).collect() == []
