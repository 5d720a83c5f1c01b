"""Score and filter documents with the toxicity network."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from fairlake.llm.batches import filter_texts, map_texts
from fairlake.llm.documents import doc_id, text_or_empty
from fairlake.llm.lookups import checkpoint_and_free_shuffle
from fairlake.llm.samples import sample_by_class
from fairlake.llm.toxicity_network import ToxicityModel, train


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 24 << 20,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on up to ``max_rows`` whole texts, ``max_bytes`` in total.

    Null labels and labels without a matching document are ignored. If a document has several
    labels, the maximum is used. If only one class is present, the model predicts it for every text
    with words; if there are no labels, it predicts 0.
    """
    doc_labels = labels.groupBy(doc_id()).agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    doc_labels = doc_labels.join(docs.select(doc_id()), "doc_id", "semi")
    sampled_labels = broadcast(
        sample_by_class(
            checkpoint_and_free_shuffle(doc_labels), "toxic", max_rows, seed
        )
    )
    sample = checkpoint_and_free_shuffle(
        docs.select(doc_id(), text_or_empty()).join(sampled_labels, "doc_id").distinct()
    )

    sizes = sample.groupBy("draw").agg(F.sum(octet_length("text")).alias("size"))
    sizes = sizes.filter(col("size") <= max_bytes)
    draws = sorted(sizes.collect())
    cumulative_bytes = accumulate(row.size for row in draws)
    cutoff = max(
        (row.draw for row, total in zip(draws, cumulative_bytes) if total <= max_bytes),
        default=-1,
    )
    train_df = sample.join(sizes.filter(col("draw") <= cutoff), "draw")
    rows = sorted(
        train_df.select("draw", col("text").cast("binary"), "toxic").collect()
    )
    is_toxic = np.array([row.toxic for row in rows], bool)
    return train([bytes(row.text) for row in rows], is_toxic, hidden_size, steps, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability (``score``) for each row.

    The whole text is scored in overlapping windows. A text that is null or has no words scores 0.
    No shuffle is required.
    """
    return map_texts(docs, lambda texts: [model.scores(texts)], "score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return filter_texts(docs, lambda texts: model.scores(texts) < threshold)
