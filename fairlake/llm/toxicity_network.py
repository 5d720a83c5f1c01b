"""Toxicity classifier with word and character embeddings, a recurrent layer and attention pooling.

A word's input is its embedding plus its max-pooled character n-gram embeddings, which lets the
model detect unseen variants of a known insult. Attention pools each window's states into one score.
A text is classified by its few highest-scoring windows, however many clean windows surround them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairlake.llm.batches import PREFIX_BYTE_MASKS, eight_byte_windows
from fairlake.llm.recurrent import (
    PADDING,
    Adam,
    RecurrentNetwork,
    Windows,
    scatter_add_rows,
    init_input_weights,
    init_weights,
    random_weights,
    softmax,
)

WINDOW_WORDS, STRIDE_WORDS = 64, 56
TOP_K_WINDOWS = 4
VOCABULARY_WORDS = 4096
VOCABULARY_NGRAMS = 8192
EMBEDDING_SIZE = 8
TRAINING_WINDOWS = 64
# Number of training rounds. Each reselects the highest-scoring window of every text.
SEARCHES = 3
EMBEDDING_LEARNING_RATE = 0.3
# Initial embedding offset of an n-gram found only in toxic texts. Training adds noise of scale
# INPUT_NOISE to every input, so the model cannot overfit to small differences between rare words.
EVIDENCE_WEIGHT = 4.0
INPUT_NOISE = 0.4
# A toxic label is attributed to words with at least this fraction of the text's maximum evidence.
BLAMED_SHARE = 0.7

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class Words:
    """Lowercased texts encoded as word IDs, with the hashed n-grams of each distinct word."""

    distinct: pa.Array
    numbers: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    gram_edges: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        normalized = [
            text.translate(_TO_SPACES).decode(errors="replace") for text in texts
        ]
        tokens = pc.utf8_split_whitespace(
            pc.utf8_lower(pa.array(normalized, pa.large_string()))
        )
        is_word = pc.not_equal(tokens.values, "")
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        encoded = tokens.values.filter(is_word).dictionary_encode()
        sizes = np.bincount(text_indices, minlength=len(texts))
        distinct = encoded.dictionary
        offsets = np.concatenate(
            [[0], np.cumsum(2 * pc.binary_length(distinct).to_numpy())]
        )
        ngrams = np.empty(offsets[-1], np.uint64)
        for word_slice, ngram_slice in _blocks(offsets):
            ngrams[ngram_slice] = _hash_character_ngrams(distinct[word_slice])
        return cls(distinct, encoded.indices.to_numpy(), sizes, ngrams, offsets)

    def windows(self) -> Windows:
        return Windows.over(self.sizes, WINDOW_WORDS, STRIDE_WORDS)

    def gram_places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-gram indices of the given word IDs and the count for each word."""
        starts = self.gram_edges[words]
        counts = self.gram_edges[words + 1] - self.gram_edges[words]
        return np.repeat(starts, counts) + _positions_within_groups(counts), counts


def _blocks(
    ngram_offsets: np.ndarray, block_size: int = 8192
) -> Iterator[tuple[slice, slice]]:
    """Yield matching slices of distinct words and their n-grams, in blocks to limit memory use."""
    for start in range(0, len(ngram_offsets) - 1, block_size):
        end = min(start + block_size, len(ngram_offsets) - 1)
        yield slice(start, end), slice(ngram_offsets[start], ngram_offsets[end])


def _positions_within_groups(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _hash_character_ngrams(words: pa.Array) -> np.ndarray:
    """Return two hashes per byte of each word: the 4-gram starting there and the prefix so far."""
    sizes = pc.binary_length(words).to_numpy()
    padded = b"   ".join(words.cast(pa.large_binary()).to_pylist()) + b" " * 16
    windows = eight_byte_windows(padded)
    offsets = _positions_within_groups(sizes)
    starts = np.repeat(np.cumsum(sizes + 3) - sizes - 3, sizes)
    low = windows[starts] & PREFIX_BYTE_MASKS[np.minimum(offsets + 2, 8)]
    high = windows[starts + 8] & PREFIX_BYTE_MASKS[np.clip(offsets - 6, 0, 8)]
    prefix_hashes = ~(low + high * np.uint64(0x9E3779B97F4A7C15))
    return np.column_stack(
        [windows[starts + offsets] & PREFIX_BYTE_MASKS[4], prefix_hashes]
    ).ravel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Without weights, every text with words scores ``constant``."""

    known_words: pa.Array | None = None
    known_grams: pa.Array | None = None
    weights: dict[str, np.ndarray] | None = None
    constant: float = 0.0

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        words = Words.of(texts)
        if self.weights is None or not words.sizes.any():
            return np.where(words.sizes > 0, self.constant, 0.0)
        windows = words.windows()
        features = _top_window_features(
            windows, self.window_logits(words, windows), len(texts)
        )
        return np.where(
            words.sizes > 0, _sigmoid(features @ self.weights["verdict"]), 0.0
        )

    def entries(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of the distinct words and of their n-grams."""
        return _rows(words.distinct, self.known_words), _rows(
            words.grams, self.known_grams
        )

    def spellings(self, ngram_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Max-pool n-gram embeddings per word, splitting the flat ``ngram_rows`` by ``counts``."""
        starts = np.cumsum(counts) - counts
        columns = self.weights["grams"].T
        return np.column_stack(
            [np.maximum.reduceat(c.take(ngram_rows), starts) for c in columns]
        )

    def inputs(self, words: Words) -> np.ndarray:
        inputs = self.weights["words"][_rows(words.distinct, self.known_words)]
        counts = np.diff(words.gram_edges)
        for word_slice, ngram_slice in _blocks(words.gram_edges):
            ngram_rows = _rows(words.grams[ngram_slice], self.known_grams).astype(
                np.intp
            )
            inputs[word_slice] += self.spellings(ngram_rows, counts[word_slice])
        return inputs

    def window_logits(self, words: Words, windows: Windows) -> np.ndarray:
        inputs, pooled = self.inputs(words), []
        for batch in windows.groups():
            unique_ids, local_ids = _reindex_words(
                windows.cut(words.numbers, batch), len(inputs)
            )
            network = RecurrentNetwork(
                inputs[unique_ids] @ self.weights["inputs"], self.weights
            )
            pooled.append(_attention_pool(network.outputs(local_ids), local_ids)[0])
        return np.concatenate(pooled) + self.weights["bias"]


def _rows(values, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or ``len(vocabulary)`` for unknown values."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _reindex_words(word_ids: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique word IDs in a batch of windows, and the batch as indices into them."""
    is_present = np.zeros(n_words + 1, bool)
    is_present[word_ids] = True
    unique_ids = np.flatnonzero(is_present[:PADDING])
    id_map = np.empty(n_words + 1, np.intp)
    id_map[unique_ids], id_map[PADDING] = np.arange(len(unique_ids)), PADDING
    return unique_ids, id_map[word_ids]


def _attention_pool(
    outputs: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention-weighted mean of each window's values, and the attention weights."""
    attention_logits, values = outputs
    attention = softmax(np.where(word_ids == PADDING, -np.inf, attention_logits))
    return (attention * values).sum(axis=0), attention


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)


def train(
    texts: list[bytes], is_toxic: np.ndarray, hidden_size: int, steps: int, seed: int
) -> ToxicityModel:
    """Train the network on document-level labels.

    A toxic text may have only one toxic window, so its highest-scoring window is the positive
    example. Negatives come equally from the highest-scoring and from random windows of clean texts.
    """
    words = Words.of(texts)
    pa.default_memory_pool().release_unused()
    windows = words.windows()
    labels = is_toxic[windows.owners]
    if labels.all() or not labels.any():
        return ToxicityModel(constant=float(labels.any()))
    rng = np.random.default_rng(seed)
    model = _init_model(words, is_toxic, hidden_size, rng)
    trainer = _Trainer(model, words, Adam(model.weights, 0.02, steps), rng)
    evidence = model.inputs(words)[:, 0]
    window_scores = np.maximum.reduceat(evidence[words.numbers], windows.starts)
    negatives = np.flatnonzero(~labels)
    for _ in range(SEARCHES):
        top_windows = np.flatnonzero(_rank_windows(windows, window_scores) == 0)
        pools = [top_windows[labels[top_windows]]] * 2 + [
            top_windows[~labels[top_windows]],
            negatives,
        ]
        for _ in range(steps // SEARCHES):
            batch = np.concatenate(
                [rng.choice(pool, TRAINING_WINDOWS // 4) for pool in pools]
            )
            trainer.step(windows.cut(words.numbers, batch), labels[batch])
        window_scores = model.window_logits(words, windows)
    model.weights["verdict"] = _fit_document_classifier(
        _top_window_features(windows, window_scores, len(texts)), is_toxic
    )
    return model


def _rank_windows(windows: Windows, scores: np.ndarray) -> np.ndarray:
    """Rank the windows within each text by descending score, starting at 0."""
    ranks = np.empty(len(scores), np.intp)
    ranks[np.lexsort([-scores, windows.owners])] = _positions_within_groups(
        np.bincount(windows.owners)
    )
    return ranks


def _top_window_features(
    windows: Windows, logits: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the top-k window probabilities of each text, plus an intercept term.

    A text with too few windows is padded with its mean window probability.
    """
    probabilities = _sigmoid(logits)
    ranks = _rank_windows(windows, logits)
    sums = np.bincount(windows.owners, probabilities, n_texts)
    means = sums / np.maximum(np.bincount(windows.owners, minlength=n_texts), 1)
    top_k = np.tile(means[:, None], TOP_K_WINDOWS)
    is_top_k = ranks < TOP_K_WINDOWS
    top_k[windows.owners[is_top_k], ranks[is_top_k]] = probabilities[is_top_k]
    return np.column_stack([top_k, np.ones(n_texts)])


def _fit_document_classifier(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with non-negative window weights, so no window lowers a score."""
    weights = {"verdict": np.zeros(features.shape[1])}
    optimiser = Adam(weights, 0.2, 300)
    for _ in range(optimiser.steps):
        errors = _sigmoid(features @ weights["verdict"]) - is_toxic
        optimiser.update({"verdict": errors @ features + 0.1 * weights["verdict"]})
        weights["verdict"][:-1] = weights["verdict"][:-1].clip(0)
    return weights["verdict"]


class _Trainer:
    def __init__(self, model: ToxicityModel, words: Words, optimiser: Adam, rng):
        self._model = model
        self._words = words
        self._optimiser = optimiser
        self._random = rng
        self._entries, self._grams = model.entries(words)

    def step(self, word_ids: np.ndarray, labels: np.ndarray) -> None:
        """Take one gradient step on cross-entropy. ``word_ids`` has shape (position, window)."""
        weights = self._model.weights
        unique_ids, local_ids = _reindex_words(word_ids, len(self._entries))
        # Word dropout: treat half the words as unknown so the network also relies on characters.
        is_dropped = self._random.random(len(unique_ids)) < 0.5
        word_rows = np.where(
            is_dropped, len(self._model.known_words), self._entries[unique_ids]
        )
        ngram_indices, counts = self._words.gram_places(unique_ids)
        ngram_rows = self._grams[ngram_indices]
        char_embeddings = self._model.spellings(ngram_rows, counts)
        inputs = weights["words"][word_rows] + char_embeddings
        inputs += random_weights(self._random, INPUT_NOISE, *inputs.shape)
        network = RecurrentNetwork(inputs @ weights["inputs"], weights)
        outputs, backward = network.outputs_and_gradient(local_ids)
        pooled, attention = _attention_pool(outputs, local_ids)

        error = (_sigmoid(pooled + weights["bias"]) - labels) / len(labels)
        d_values = error * attention
        d_table, gradients = backward(
            np.stack([d_values * (outputs[1] - pooled), d_values])
        )
        self._optimiser.update(
            gradients | {"inputs": inputs.T @ d_table, "bias": error.sum()}
        )
        # Plain SGD keeps updates to rare words small. Adam would let them memorise their texts.
        updates = EMBEDDING_LEARNING_RATE * (d_table @ weights["inputs"].mT).sum(
            axis=(0, 1)
        )
        np.subtract.at(weights["words"], word_rows, updates)
        is_maximum = weights["grams"][ngram_rows] == np.repeat(
            char_embeddings, counts, axis=0
        )
        np.subtract.at(
            weights["grams"],
            ngram_rows,
            np.repeat(updates, counts, axis=0) * is_maximum,
        )


def _init_model(
    words: Words, is_toxic: np.ndarray, hidden_size: int, rng
) -> ToxicityModel:
    """Initialise random weights, seeding each n-gram's first dimension with its toxicity evidence.

    The vocabularies hold the most frequent words and the n-grams with the strongest evidence, with
    ties broken by frequency in clean texts.
    """
    top_words = np.argsort(-np.bincount(words.numbers), kind="stable")[
        :VOCABULARY_WORDS
    ]
    distinct_ngrams, ngram_ids = _index_ngrams(words)
    evidence, clean_counts = _compute_ngram_evidence(words, ngram_ids, is_toxic)
    top_ngrams = np.lexsort([-clean_counts, -evidence])[:VOCABULARY_NGRAMS]
    weights = init_weights(rng, hidden_size, 2) | {
        "words": random_weights(rng, 0.01, len(top_words) + 1, EMBEDDING_SIZE),
        "grams": random_weights(rng, 0.01, EMBEDDING_SIZE, len(top_ngrams) + 1).T,
        "inputs": init_input_weights(rng, 1.0, EMBEDDING_SIZE, hidden_size),
        "bias": np.zeros(1, np.float32),
    }
    weights["grams"][:-1, 0] = EVIDENCE_WEIGHT * evidence[top_ngrams]
    return ToxicityModel(
        words.distinct.take(top_words), pa.array(distinct_ngrams[top_ngrams]), weights
    )


def _index_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.sort(words.grams)
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])]
    ngram_ids = np.empty(len(words.grams), np.int32)
    for _, ngram_slice in _blocks(words.gram_edges):
        ngram_ids[ngram_slice] = distinct.searchsorted(words.grams[ngram_slice])
    return distinct, ngram_ids


def _compute_ngram_evidence(
    words: Words, ngram_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's toxicity evidence and its count in clean texts.

    Evidence ranges from 0 to 1 and measures how far the Wilson lower bound of the n-gram's toxic
    rate exceeds the base rate. After the first pass, only the highest-evidence words of a toxic
    text are counted. Otherwise, rare words that merely co-occur with an insult would look toxic.
    """
    ids_by_text = [
        np.unique(ids) for ids in np.split(words.numbers, np.cumsum(words.sizes)[:-1])
    ]

    def count_ngrams(word_id_arrays: list[np.ndarray]) -> np.ndarray:
        word_counts = np.bincount(
            np.concatenate(word_id_arrays), minlength=len(words.distinct)
        )
        counts = np.zeros(ngram_ids.max() + 1, np.float32)
        np.add.at(
            counts,
            ngram_ids,
            np.repeat(word_counts.astype(np.float32), np.diff(words.gram_edges)),
        )
        return counts

    clean_counts = count_ngrams(list(compress(ids_by_text, ~is_toxic)))
    attributed = candidates = [
        ids for ids in compress(ids_by_text, is_toxic) if len(ids)
    ]
    base_rate = sum(map(len, candidates)) / sum(map(len, ids_by_text))
    for _ in range(3):
        lower_bound = _wilson_lower_bound(count_ngrams(attributed), clean_counts)
        evidence = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
        word_evidence = np.maximum.reduceat(evidence[ngram_ids], words.gram_edges[:-1])
        attributed = [
            ids[word_evidence[ids] >= BLAMED_SHARE * word_evidence[ids].max()]
            for ids in candidates
        ]
    return evidence, clean_counts


def _wilson_lower_bound(
    successes: np.ndarray, failures: np.ndarray, z: float = 2.0
) -> np.ndarray:
    total = successes + failures
    margin = z * np.sqrt(successes * failures / np.maximum(total, 1) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (total + z**2)
