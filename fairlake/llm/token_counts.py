"""Count SentencePiece tokens with a two-tier lookup and no shuffle.

No vocabulary piece spans a word and the spaces after it. A text can therefore be split into
pre-tokens (leading spaces plus a word) and their token counts summed. Frequent pre-tokens are
looked up in a broadcast hash table. The rest are encoded by SentencePiece and cached per worker.
"""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit
from sentencepiece import SentencePieceProcessor

from fairlake.llm.batches import (
    PREFIX_BYTE_MASKS,
    BoundedCache,
    eight_byte_windows,
    map_texts,
    broadcast_per_worker,
)
from fairlake.llm.documents import text_or_empty
from fairlake.llm.vocabularies import read_tokenizer

# SentencePiece represents a space with this character and treats the two as equivalent on input.
SPACE_MARK = "▁"
# The lookup table has 2 ** TABLE_BITS slots of 17 bytes, for pre-tokens of up to KEY_BYTES.
TABLE_BITS = 18
KEY_BYTES = 15
CACHE_BYTES = 100 << 20
# Number and length of the excerpts sampled to populate the table. These affect only performance.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 2000

_PRETOKEN_PATTERN = re.compile(rb" +[^ ]*")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts match SentencePiece exactly, without BOS or EOS tokens. A null or empty text has zero
    bytes and tokens. The model's normalizer must leave text unchanged except for one leading space,
    as is usual for models with byte fallback.
    """
    model = read_tokenizer(model_file)
    encoder = _Encoder(model)
    encoder.require_separable_words()
    keys, token_counts = _build_lookup_table(_find_frequent_pretokens(docs), encoder)
    get_counter = broadcast_per_worker(
        docs.sparkSession, _TwoTierCounter, model, keys, token_counts
    )

    def count_batch(texts: list[bytes]) -> list:
        return [[len(text) for text in texts], get_counter().count(texts)]

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long")


class _Encoder:
    def __init__(self, model: bytes):
        self._pieces = SentencePieceProcessor(model_proto=model)

    def length(self, pretoken: bytes) -> int:
        """Return the number of tokens in ``pretoken``.

        The first space is stripped because SentencePiece adds it back. It does not do so for empty
        input, so a lone space is handled separately.
        """
        if pretoken == b" ":
            return self.length(b" a ") - self.length(b" a")
        return len(self._pieces.encode(pretoken[1:].decode(errors="replace")))

    def require_separable_words(self) -> None:
        pieces = map(self._pieces.id_to_piece, range(self._pieces.vocab_size()))
        probe = " A  ﬁ\t "
        preserves_text = self._pieces.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if not preserves_text or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ):
            raise ValueError(
                "the model rewrites texts or has pieces that span several words"
            )


class _TwoTierCounter:
    def __init__(self, model: bytes, keys: np.ndarray, token_counts: np.ndarray):
        self._keys, self._lengths = keys, token_counts
        self._cache = BoundedCache(_Encoder(model).length, CACHE_BYTES)

    def count(self, texts: list[bytes]) -> np.ndarray:
        texts = [_normalize_text(text) for text in texts]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        keys, slots = _keys_and_slots(data, offsets)
        token_counts = self._lengths[slots].astype(np.int64)
        key_mismatch = self._keys.take(slots, axis=0) != keys
        misses = np.flatnonzero(key_mismatch[:, 0] | key_mismatch[:, 1])
        spans = zip(offsets[misses].tolist(), offsets[misses + 1].tolist())
        token_counts[misses] = [self._cache[data[start:end]] for start, end in spans]
        cumulative_counts = np.concatenate([[0], np.cumsum(token_counts)])
        return np.diff(cumulative_counts[np.searchsorted(offsets, text_offsets)])


def _normalize_text(text: bytes) -> bytes:
    return b" " + text.replace(SPACE_MARK.encode(), b" ") if text else b""


def _keys_and_slots(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table key and slot of each pre-token.

    A key packs the length and raw bytes of a short pre-token, so lookups have no false positives.
    """
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    windows = eight_byte_windows(data + bytes(16))
    low = windows[starts] & PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
    high = windows[starts + 8] & PREFIX_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    high |= sizes.astype(np.uint64) << np.uint64(56)
    hashes = low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.column_stack([low, high]), (hashes >> np.uint64(64 - TABLE_BITS)).astype(
        np.intp
    )


def _find_frequent_pretokens(docs: DataFrame) -> list[bytes]:
    """Return the pre-tokens that occur more than once in a bounded sample, most frequent first."""
    fraction = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    excerpts = docs.sample(fraction, seed=0).select(
        left(text_or_empty(), lit(SAMPLE_CHARS))
    )
    counts = Counter()
    for (excerpt,) in excerpts.limit(2 * SAMPLE_ROWS).collect():
        counts.update(_PRETOKEN_PATTERN.findall(_normalize_text(excerpt.encode())))
    return [pretoken for pretoken, count in counts.most_common() if count > 1]


def _build_lookup_table(
    pretokens: Iterable[bytes], encoder: _Encoder
) -> tuple[np.ndarray, np.ndarray]:
    """Build the hash table of token counts.

    On a collision, the first pre-token keeps the slot and the rest fall back to the cache.
    """
    short_pretokens = [pretoken for pretoken in pretokens if len(pretoken) <= KEY_BYTES]
    pretoken_keys, pretoken_slots = _keys_and_slots(
        b"".join(short_pretokens), np.cumsum([0, *map(len, short_pretokens)])
    )
    slots, first_indices = np.unique(pretoken_slots, return_index=True)
    keys = np.zeros((1 << TABLE_BITS, 2), np.uint64)
    token_counts = np.zeros(1 << TABLE_BITS, np.uint8)
    keys[slots] = pretoken_keys[first_indices]
    token_counts[slots] = [
        encoder.length(short_pretokens[index]) for index in first_indices
    ]
    return keys, token_counts
