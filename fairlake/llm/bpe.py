"""Encode and decode with a BPE tokenizer, reusing the encodings of chunks shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any offset. Chunks are counted by digest across the corpus, and shared chunks are
encoded once and broadcast. A boundary may split a word, so the text around it is re-encoded.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, explode, inline
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest as digest_of

from fairlake.llm.batches import (
    SLICE_BYTES,
    BoundedCache,
    map_batches,
    map_texts,
    direct_mapped_cache,
    broadcast_per_worker,
    rolling_hashes,
    iter_run_slices,
)
from fairlake.llm.documents import doc_id
from fairlake.llm.vocabularies import read_tokenizer

MEAN_CHUNK_BYTES = 1024
MIN_CHUNK_BYTES = 64
# Two-level word cache: a fast dict of recent words, backed by a larger direct-mapped cache.
RECENT_WORD_CACHE_BYTES = 16 << 20
PACKED_WORD_CACHE_BYTES = 36 << 20
CHUNK_CACHE_BYTES = 16 << 20

_ID_BYTES = 4
_WHITESPACE_PATTERN = re.compile(rb"\s")
_LATIN_LETTERS = [
    chr(code) for code in [*range(128), *range(0xC0, 0x100)] if chr(code).isalpha()
]
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{''.join(_LATIN_LETTERS)}]+)([{_PUNCTUATION}]?)")


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    shared_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row.

    The ids match the ``tokenizers`` library exactly, with no special tokens added. If ``decode``
    is set, the same pass also returns the ``decoded`` text. Null or empty text produces no ids.
    The tokenizer must discard whitespace, as tokenizers with end-of-word markers do.

    The shared chunks that save the most work are broadcast, up to ``shared_bytes`` of text. Each
    worker encodes the remaining chunks itself, so the limit only affects performance.
    """
    spark = docs.sparkSession
    tokenizer_json = _read_tokenizer_definition(tokenizer_file)
    shared_chunks = _encode_shared_chunks(
        docs, tokenizer_json, _choose_shared_chunks(docs, shared_bytes)
    )
    get_codec = broadcast_per_worker(spark, _Codec, tokenizer_json, shared_chunks)

    def encode_batch(texts: list[bytes]) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if decode else [ids]

    return map_texts(
        docs, encode_batch, "token_ids array<int>" + ", decoded string" * decode
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped.
    """
    get_codec = broadcast_per_worker(
        encoded_df.sparkSession, _Codec, _read_tokenizer_definition(tokenizer_file), {}
    )

    def decode_partition(batches):
        for batch in batches:
            token_counts = pc.list_value_length(batch["token_ids"]).to_numpy()
            for row_slice in iter_run_slices(
                np.cumsum(token_counts) * _ID_BYTES // SLICE_BYTES
            ):
                decoded = get_codec().decode(batch["token_ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    ids = (
        coalesce(array_compact("token_ids"), F.array())
        .cast("array<int>")
        .alias("token_ids")
    )
    return map_batches(
        encoded_df.select(doc_id(), ids),
        decode_partition,
        "doc_id long, decoded string",
    )


def chunks(text: bytes) -> Iterator[bytes]:
    """Split ``text`` at character boundaries where the next 8 bytes hash below a threshold.

    Every chunk except the last contains whitespace, so no word is split more than once.
    """
    start = search_start = 0
    for boundary in np.flatnonzero(
        rolling_hashes(text) < (1 << 32) // MEAN_CHUNK_BYTES
    ).tolist():
        is_continuation_byte = text[boundary] & 0xC0 == 0x80
        if boundary - start >= MIN_CHUNK_BYTES and not is_continuation_byte:
            if _WHITESPACE_PATTERN.search(text, search_start, boundary):
                yield text[start:boundary]
                start = boundary
            search_start = boundary
    if text:
        yield text[start:]


def _read_tokenizer_definition(tokenizer_file: str) -> str:
    tokenizer_json = read_tokenizer(tokenizer_file).decode()
    encode = _build_uncached_encoder(Tokenizer.from_str(tokenizer_json))
    probe = b" One  two,\n3\t"
    drops_whitespace = encode(probe) == b"".join(map(encode, probe.split()))
    if not drops_whitespace or json.loads(tokenizer_json)["model"].get("dropout"):
        raise ValueError(
            "the tokenizer must drop white space and always encode a word alike"
        )
    return tokenizer_json


def _build_uncached_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed 32-bit token ids."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("i", encoding.ids).tobytes()

    return encode


def _choose_shared_chunks(docs: DataFrame, shared_bytes: int) -> set[bytes]:
    """Return the digests of the repeated chunks that save the most work. No text is shuffled."""

    def hash_chunks(texts: list[bytes]) -> list:
        return [[[(digest_of(c), len(c)) for c in chunks(text)] for text in texts]]

    chunk_digests = map_texts(
        docs, hash_chunks, "chunks array<struct<digest binary, size long>>"
    )
    chunk_counts = (
        chunk_digests.select(inline("chunks")).groupBy("digest", "size").count()
    )
    candidates = chunk_counts.filter((col("count") > 1) & (col("size") <= shared_bytes))
    bytes_saved = (col("count") - 1) * col("size")
    top_chunks = candidates.orderBy(bytes_saved.desc(), "digest").take(
        shared_bytes // MEAN_CHUNK_BYTES
    )
    running_totals = accumulate(chunk.size for chunk in top_chunks)
    return {
        bytes(chunk.digest)
        for chunk, total in zip(top_chunks, running_totals)
        if total <= shared_bytes
    }


def _encode_shared_chunks(
    docs: DataFrame, tokenizer_json: str, digests: set[bytes]
) -> dict:
    """Encode each chunk in ``digests`` once and return a mapping of digest to packed token ids."""
    if not digests:
        return {}
    broadcast_digests = docs.sparkSession.sparkContext.broadcast(digests)
    get_codec = broadcast_per_worker(docs.sparkSession, _Codec, tokenizer_json, {})

    def select_chunks(texts: list[bytes]) -> list:
        return [
            [
                [c for c in chunks(t) if digest_of(c) in broadcast_digests.value]
                for t in texts
            ]
        ]

    def encode_partition(batches):
        for batch in batches:
            batch_chunks = batch["chunk"].to_pylist()
            ids = pa.array(map(get_codec().encode_words, batch_chunks), pa.binary())
            batch_digests = pa.array(map(digest_of, batch_chunks), pa.binary())
            yield pa.record_batch({"digest": batch_digests, "ids": ids})

    selected_chunks = map_texts(docs, select_chunks, "chunks array<binary>")
    distinct_chunks = selected_chunks.select(
        explode("chunks").alias("chunk")
    ).distinct()
    encoded_chunks = map_batches(
        distinct_chunks, encode_partition, "digest binary, ids binary"
    )
    return {bytes(digest): bytes(ids) for digest, ids in encoded_chunks.collect()}


class _CachedWordEncoder:
    """Caches word encodings, with a fast path that skips costly normalisation for plain words.

    Each Latin letter is normalised once up front, so plain words go directly to the BPE model.
    The fast path is disabled if the tokenizer's handling of a letter depends on its context.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._encode = _build_uncached_encoder(tokenizer)
        self._model = tokenizer.model
        self.ids = _build_word_cache(self._with_shortcut)
        self._spelling = {
            ord(letter): _preprocess_text(tokenizer, letter)
            for letter in _LATIN_LETTERS
        }
        probes = [f"{''.join(_LATIN_LETTERS)}{mark}".encode() for mark in _PUNCTUATION]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        fast_path_matches = all(
            self.ids[probe] == self._encode(probe) for probe in probes
        )
        if not fast_path_matches or any(
            map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
        ):
            self.ids = _build_word_cache(self._encode)

    def _with_shortcut(self, word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            return self._encode(word)
        if match[2]:
            return self.ids[word[:-1]] + self.ids[word[-1:]]
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return array("i", [token.id for token in tokens]).tobytes()


def _build_word_cache(encode: Callable[[bytes], bytes]) -> BoundedCache:
    return BoundedCache(
        direct_mapped_cache(encode, PACKED_WORD_CACHE_BYTES), RECENT_WORD_CACHE_BYTES
    )


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


class _Codec:
    """Wraps a tokenizer with the broadcast chunk encodings and worker-local caches."""

    def __init__(self, tokenizer_json: str, shared_chunks: dict[bytes, bytes]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._shared = shared_chunks
        self._words = _CachedWordEncoder(self._tokenizer).ids
        self._chunks = BoundedCache(self.encode_words, CHUNK_CACHE_BYTES)
        ids = range(self._tokenizer.get_vocab_size())
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def encode_words(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        packed_ids = [self._assemble(text) for text in texts]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // _ID_BYTES
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        if (
            self._tokenizer.decoder
            or ((flat_ids < 0) | (flat_ids >= len(self._tokens))).any()
        ):
            sequences = [[i for i in row_ids if i >= 0] for row_ids in ids.to_pylist()]
            return pa.array(
                self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
            )
        # A tokenizer without a decoder simply joins its tokens with spaces.
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
        )

    def _assemble(self, text: bytes) -> bytearray:
        ids, boundary = bytearray(), 0
        for chunk in chunks(text):
            chunk_ids = self._shared.get(digest_of(chunk)) or self._chunks[chunk]
            trim_before, boundary_ids, trim_after = self._repair(
                text, boundary, boundary + len(chunk)
            )
            ids[len(ids) - trim_before :] = boundary_ids + chunk_ids[trim_after:]
            boundary += len(chunk)
        return ids

    def _repair(self, text: bytes, boundary: int, end: int) -> tuple[int, bytes, int]:
        """Re-encode the word split by ``boundary``, if any.

        Returns the number of packed id bytes to drop before the boundary, the replacement ids, and
        the number of bytes to drop after it.

        The window around the boundary grows until its first and last words match those from
        splitting each half separately. Outside those words the encodings are identical.
        """
        if boundary == 0 or _WHITESPACE_PATTERN.search(
            text, boundary - 1, boundary + 1
        ):
            return 0, b"", 0
        radius = 16
        while True:
            low = max(0, boundary - radius)
            high = min(end, boundary + radius)
            before = text[low:boundary].split()
            after = text[boundary:high].split()
            words = text[low:high].split()
            if (low == 0 or words[0] == before[0]) and (
                high == end or words[-1] == after[-1]
            ):
                boundary_ids = self._words[words[len(before) - 1]]
                return (
                    len(self._words[before[-1]]),
                    boundary_ids,
                    len(self._words[after[0]]),
                )
            radius *= 2
