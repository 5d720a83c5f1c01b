import pytest

from fairlake.llm import queries, queries_sql
from fairlake.llm.license_templates import NOTICES, LicenseTemplate
from fairlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import SMALL, assert_same_rows, physical_plan, run_sql


def collect_license_spans(spark, texts):
    return [
        row.spans for row in sorted(scan_licenses(documents(spark, texts)).collect())
    ]


def test_base_phrases_match_sql(spark):
    expected = run_sql(SMALL, queries_sql.BASE_LICENSE_PHRASES_SQL)
    report = queries.license_scan(spark, SMALL)
    assert_same_rows(report.select(expected.column_names), expected)
    assert sum(expected["n_base"].to_pylist()) > 0


def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(queries.license_scan(spark, SMALL))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_finds_all_phrase_occurrences(spark):
    texts = [
        "CC-BY-NC cc_by_nc, cc by nc",
        "under the MIT new license",
        "under the mİt license",
    ]
    (span,), interrupted_spans, non_ascii_spans = collect_license_spans(spark, texts)
    assert (span.label, span.exact_starts, span.last_word) == ("cc-by-nc", [0, 3, 6], 8)
    assert interrupted_spans == non_ascii_spans == []


def test_matches_edited_notice_but_not_scattered_fragments(spark):
    words = NOTICES[0].text.split()
    # Deliberately corrupt the notice by inserting two words and deleting one.
    edited = " ".join([*words[:10], "quite", "so", *words[10:25], *words[26:]])
    scattered = " ".join(
        " ".join([*words[i : i + 6], generate_text(i, 20)]) for i in range(0, 50, 6)
    )
    (span,), scattered_spans = collect_license_spans(
        spark, [f"{generate_text(0, 7)} {edited} {generate_text(1, 9)}", scattered]
    )
    assert (span.label, span.first_word, span.exact_starts) == ("mit", 7, [])
    assert 0.95 < span.coverage < 1
    assert scattered_spans == []


def test_handles_edge_cases_and_empty_input(spark):
    rows = scan_licenses(make_edge_case_documents(spark)).collect()
    assert row_multiset(row[:1] for row in rows) == row_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(row.spans == [] for row in rows)
    assert {row.doc_id: row.n_words for row in rows}.items() >= {
        1: 0,
        3: 0,
        4: 1,
        5: 80,
    }.items()
    assert scan_licenses(make_empty_documents(spark)).collect() == []


def test_rejects_template_shorter_than_ngram(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(
            make_empty_documents(spark), [LicenseTemplate("mit", "MIT license")]
        )
