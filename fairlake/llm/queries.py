"""Reports that run each operator on the full ``documents`` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    flatten,
    lit,
    lower,
    sha2,
    size,
)

from fairlake.llm.bpe import encode_documents
from fairlake.llm.documents import is_held_out, read_table
from fairlake.llm.exact_duplicates import exact_duplicate_groups
from fairlake.llm.language import fit_language_model, identify_languages
from fairlake.llm.license_templates import BASE_PHRASES
from fairlake.llm.licenses import scan_licenses
from fairlake.llm.minhash import MinHash
from fairlake.llm.mixing import cyclic_weights, plan_mix
from fairlake.llm.near_duplicates import near_duplicate_groups
from fairlake.llm.repeats import remove_repeats
from fairlake.llm.token_counts import count_tokens
from fairlake.llm.toxicity import fit_toxicity_model, score_toxicity
from fairlake.llm.toxicity_network import ToxicityModel

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize where the three base
    phrases start. ``labels`` covers all templates, and ``score`` is the highest template coverage.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans.label)), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_PHRASES))
    starts = flatten(base_spans.exact_starts)
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(starts).cast("long").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans.coverage), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using a Jaccard similarity threshold of 0.8 on word bigrams."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir), MinHash(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, data_dir), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing all repeated 200-byte substrings."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        aggregate(
            "spans", lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    groups = exact_duplicate_groups(spark, f"{data_dir}/documents.parquet")
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir), ENCODING_TOKENIZER, decode=True
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on ``documents`` and ``labels``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_table(spark, data_dir), train_labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    scores = score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
