"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last returns rows of ``docs`` with all input columns preserved. Null text is
treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fairlake.llm.bpe import encode_documents
from fairlake.llm.documents import read_table
from fairlake.llm.exact_duplicates import drop_exact_duplicates
from fairlake.llm.lookups import checkpoint_and_free_shuffle
from fairlake.llm.mixing import cyclic_weights, mix_documents
from fairlake.llm.near_duplicates import drop_near_duplicates
from fairlake.llm.queries import ENCODING_TOKENIZER, toxicity_model
from fairlake.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    The model is trained on the labels in ``sf_dir``. Documents with no words are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with cyclic source weights 1, 2, 3. Each row appears 0-3 times and keeps its ID."""
    return mix_documents(docs, cyclic_weights(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id`` and ``token_ids``."""
    return encode_documents(docs, ENCODING_TOKENIZER)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("source_mix", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
