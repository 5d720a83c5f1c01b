from pyspark.sql.functions import length

from fairlake.llm import queries, queries_sql
from fairlake.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import SMALL, assert_same_rows, create_df, run_sql


def deliver(spark, input_dir, rows):
    create_df(spark, rows, "doc_id long, text string").coalesce(1).write.mode(
        "append"
    ).parquet(input_dir)


def collect_decisions(index):
    return row_multiset(
        index.decisions().select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_report_matches_sql(spark):
    expected = run_sql(SMALL, queries_sql.EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, SMALL), expected)


def test_restart_restores_state_and_reads_only_new_files(spark, tmp_path):
    input_dir = str(tmp_path / "in, box")
    store_dir = str(tmp_path / "store")
    deliver(spark, input_dir, [(1, "a"), (9, "b"), (3, "a ")])
    DigestIndex(spark, input_dir, store_dir).catch_up()
    deliver(spark, input_dir, [(4, "a"), (5, "b")])
    deliver(spark, input_dir, [(2, "a")])
    assert collect_decisions(
        DigestIndex(spark, input_dir, store_dir, files_per_batch=1)
    ) == row_multiset(
        [(1, 4, 3, False), (2, 4, 3, False), (4, 4, 3, True)]
        + [(5, 9, 2, False), (9, 9, 2, True), (3, 3, 1, True)]
    )
    assert "RocksDB" in (tmp_path / "store/state/offsets/2").read_text()
    assert not (tmp_path / "store/state/offsets/3").exists()


def test_hash_collisions_do_not_merge_different_texts(spark, tmp_path, as_if_large):
    input_dir = str(tmp_path / "inbox")
    deliver(
        spark,
        input_dir,
        [(i, "aa") for i in range(50)] + [(50, "bb"), (51, "c"), (52, "c")],
    )

    def length_as_digest(text):
        return length(text).cast("string").cast("binary")

    index = DigestIndex(spark, input_dir, str(tmp_path / "store"), length_as_digest)
    assert collect_decisions(index) == row_multiset(
        [(i, 49, 50, i == 49) for i in range(50)]
        + [(50, 50, 1, True), (51, 52, 2, False), (52, 52, 2, True)]
    )


def test_drops_null_texts_and_duplicates_from_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[1] is not None}
    assert row_multiset(row[:4] for row in deduplicated_df.collect()) == row_multiset(
        expected
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_empty_documents(spark)).collect() == []
