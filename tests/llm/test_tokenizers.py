import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fairlake.llm import bpe, queries
from fairlake.llm.batches import BoundedCache, direct_mapped_cache
from fairlake.llm.token_counts import count_tokens
from fairlake.llm.vocabularies import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    sha256,
)
from tests.support import TINY, create_df, physical_plan, read_records

PIECES = queries.COUNTING_TOKENIZER
WORDS = queries.ENCODING_TOKENIZER
FRAGMENTS = [*" \n\t\x0b\x1c\x85 ▁'sSΣİ́éà漢😀1."]
FRAGMENTS += ["  ", "the", "'ll", "<|endoftext|>", "<s>"]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECES))


@pytest.fixture(scope="module")
def words():
    return Tokenizer.from_buffer(read_tokenizer(WORDS))


@pytest.fixture
def awkward(spark):
    """Build edge-case documents plus random texts of varying length, some with shared passages."""
    rng = random.Random(0)
    noise = ["".join(rng.choices(FRAGMENTS, k=length * length)) for length in range(70)]
    passages = [
        generate_text(7, 1500),
        noise[-1],
        generate_text(8, 2000).replace(" ", ""),
    ]
    texts = noise + [text + passages[i % 3] + text for i, text in enumerate(noise[:30])]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, texts), allowMissingColumns=True
    )
    return docs, [(row[0], row[1] or "") for row in EDGE_CASE_ROWS] + list(
        enumerate(texts)
    )


def test_token_counts_match_sentencepiece(awkward, pieces):
    docs, rows = awkward
    expected = [
        (doc_id, len(text.encode()), len(pieces.encode(text))) for doc_id, text in rows
    ]
    assert row_multiset(count_tokens(docs, PIECES).collect()) == row_multiset(expected)


def test_token_count_report_has_no_shuffle(spark, pieces):
    report = queries.token_counts(spark, TINY)
    docs = read_records(TINY, "documents")
    counts = {doc["doc_id"]: len(pieces.encode(doc["text"])) for doc in docs}
    actual = {row.doc_id: (row.n_tokens, row.over_limit) for row in report.collect()}
    assert actual == {doc_id: (count, count > 4096) for doc_id, count in counts.items()}
    assert "Exchange" not in physical_plan(report)


@pytest.mark.parametrize("shared_bytes", [0, 4096, 1 << 20])
def test_encode_and_decode_match_reference_tokenizer(awkward, words, shared_bytes):
    docs, rows = awkward
    expected_ids = [
        (doc_id, tuple(words.encode(text, add_special_tokens=False).ids))
        for doc_id, text in rows
    ]
    encoded = bpe.encode_documents(docs, WORDS, shared_bytes=shared_bytes)
    assert row_multiset(
        (doc_id, tuple(token_ids)) for doc_id, token_ids in encoded.collect()
    ) == row_multiset(expected_ids)
    expected_texts = [
        (doc_id, words.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in expected_ids
    ]
    assert row_multiset(bpe.decode_documents(encoded, WORDS).collect()) == row_multiset(
        expected_texts
    )


def test_round_trip_report_digests_match_reference_tokenizer(spark, words):
    expected = []
    for doc in read_records(TINY, "documents"):
        ids = words.encode(doc["text"], add_special_tokens=False).ids
        decoded = words.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert row_multiset(queries.bpe_round_trip(spark, TINY).collect()) == row_multiset(
        expected
    )


def test_passage_chunks_are_independent_of_offset():
    texts = [
        f"{generate_text(seed, seed)} {generate_text(0, 5000)}".encode()
        for seed in (3, 400)
    ]
    first, second = (list(bpe.chunks(text)) for text in texts)
    assert [b"".join(first), b"".join(second)] == texts
    assert len(first) > 10 and len(set(first) - set(second)) <= 2


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [None, 320, 10**6, -1])]
    encoded = create_df(spark, rows, "doc_id long, token_ids array<int>")
    assert dict(bpe.decode_documents(encoded, WORDS).collect()) == {1: "", 2: "a</w>"}


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode_documents(make_empty_documents(spark), "byte_bpe_50k.json")


def test_handles_empty_input(spark):
    assert count_tokens(make_empty_documents(spark), PIECES).collect() == []
    assert bpe.encode_documents(make_empty_documents(spark), WORDS).collect() == []


def test_bounded_cache_respects_size_limit():
    cache = BoundedCache(len, 10_000)
    assert all(cache[b"%d" % i] == len(str(i)) for i in range(5000))
    assert 0 < len(cache) < 100


def test_direct_mapped_cache_handles_collisions_and_long_entries():
    cache_misses = []

    def repeat_key(key):
        cache_misses.append(key)
        return key + b"\0" + key

    cached_repeat = direct_mapped_cache(repeat_key, 200)
    for key in [byte * size for size in range(40) for byte in (b"a", b"\0")] * 2:
        assert cached_repeat(key) == cached_repeat(key) == key + b"\0" + key
    assert (
        cached_repeat(b"word") == cached_repeat(b"word")
        and cache_misses.count(b"word") == 1
    )
