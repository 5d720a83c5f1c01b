"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for each byte from its left and right context. A
document's probabilities are the mean over all its bytes.
"""

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from fairlake.llm.batches import map_texts
from fairlake.llm.documents import doc_id
from fairlake.llm.recurrent import (
    PADDING,
    Adam,
    RecurrentNetwork,
    Windows,
    init_input_weights,
    init_weights,
    softmax,
)
from fairlake.llm.samples import sample_by_class

UNDETERMINED = "und"
WINDOW_BYTES = 96
# Training uses an excerpt of EXCERPT_CHARS per sampled row, read in windows of TRAINING_BYTES.
EXCERPT_CHARS = 400
TRAINING_BYTES = 40
TRAINING_WINDOWS = 64

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities of shape (texts, languages). Empty texts get all zeros."""
        lengths = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        network = RecurrentNetwork(self.weights["bytes"], self.weights)
        windows = Windows.over(lengths, WINDOW_BYTES, WINDOW_BYTES)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch in windows.groups():
            inputs = windows.cut(data, batch)
            byte_probs = softmax(network.outputs(inputs)) * (inputs != PADDING)
            np.add.at(totals, windows.owners[batch], byte_probs.sum(axis=1).T)
        return totals / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 10_000,
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using excerpts of up to ``max_rows`` rows.

    Rows with no language label or no letters are ignored. ``hidden_size`` is the hidden state size
    per direction; the default suits a small number of languages.
    """
    num_starts = greatest(length("text") - EXCERPT_CHARS + 1, lit(1))
    start = (pmod(xxhash64("doc_id"), num_starts) + 1).cast("int")
    excerpt = substring("text", start, EXCERPT_CHARS).alias("text")
    sample = sample_by_class(
        labelled_df.select(doc_id(), "lang", excerpt), "lang", max_rows, seed
    )
    sample = [
        row for row in sample.collect() if regex.search(_LETTER_PATTERN, row.text or "")
    ]
    texts = [row.text.encode() for row in sample]
    return train(texts, [row.lang for row in sample], hidden_size, steps, seed)


def train(
    texts: list[bytes], labels: list[str], hidden_size: int, steps: int, seed: int
) -> LanguageModel:
    """Minimise per-byte cross-entropy loss on random windows of ``texts``, each non-empty."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), {})
    rng = np.random.default_rng(seed)
    weights = init_weights(rng, hidden_size, len(languages))
    weights["bytes"] = init_input_weights(rng, 0.5, 256, hidden_size)
    targets = np.eye(len(languages))[:, [languages.index(label) for label in labels]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    optimiser = Adam(weights, 0.05, steps)
    for _ in range(steps):
        indices = rng.integers(len(texts), size=TRAINING_WINDOWS)
        starts = ends[indices] - 1 - rng.integers(lengths[indices])
        windows = Windows(
            indices, starts, np.minimum(starts + TRAINING_BYTES, ends[indices])
        )
        inputs = windows.cut(data, slice(None))
        logits, backward = RecurrentNetwork(
            weights["bytes"], weights
        ).outputs_and_gradient(inputs)
        mask = inputs != PADDING
        byte_grads, other_grads = backward(
            (softmax(logits) - targets[:, None, indices]) * mask / mask.sum()
        )
        optimiser.update(other_grads | {"bytes": byte_grads})
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language (``lang_pred``) and its probability (``score``).

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model has no languages. Ties are broken alphabetically. Does not shuffle.
    """

    def predict_batch(texts: list[bytes]) -> list:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        letter_regex = regex.compile(_LETTER_PATTERN)
        indices = [
            i
            for i, text in enumerate(texts)
            if letter_regex.search(text.decode(errors="replace"))
        ]
        if indices and model.languages:
            probabilities = model.probabilities([texts[i] for i in indices])
            predictions[indices] = [
                model.languages[best] for best in probabilities.argmax(axis=1)
            ]
            scores[indices] = probabilities.max(axis=1).clip(0, 1)
        return [predictions, scores]

    return map_texts(docs, predict_batch, "lang_pred string, score double")
