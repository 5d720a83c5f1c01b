from collections import Counter

import corpus_pipeline
from fairlake.llm.documents import read_table
from fairlake.session import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import SMALL, create_df, read_records


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_text(50, 300)
    duplicate_rows = [
        (5001, original),
        (5002, original),
        (5003, f"{original} and more"),
    ]
    docs = create_df(
        spark, [(*row, "en", "src0") for row in duplicate_rows], DOCUMENT_SCHEMA
    )
    for extra_docs in (
        read_table(spark, SMALL).filter("doc_id > 6"),
        make_edge_case_documents(spark),
    ):
        docs = docs.unionByName(extra_docs, allowMissingColumns=True)
    expected_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, SMALL))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    labels = [label for label in read_records(SMALL, "labels") if label["doc_id"] > 6]
    is_correct = [
        (label["doc_id"] in ids_by_stage["toxicity"]) != label["toxic"]
        for label in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert [ids_by_stage["exact_dedup"][doc_id] for doc_id, _ in duplicate_rows] == [
        0,
        1,
        1,
    ]
    assert [ids_by_stage["near_dedup"][doc_id] for doc_id, _ in duplicate_rows] == [
        0,
        1,
        0,
    ]
    assert (
        ids_by_stage["near_dedup"]
        < ids_by_stage["exact_dedup"]
        < ids_by_stage["toxicity"]
    )
    assert (
        set(ids_by_stage["source_mix"]) < set(ids_by_stage["near_dedup"])
        and 2 in ids_by_stage["source_mix"].values()
    )
    assert ids_by_stage["bpe_encoding"] == ids_by_stage["source_mix"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_empty_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "token_ids"] and encoded.collect() == []
