"""Detect license text by diagonal voting, using only built-in Spark functions.

A word k-gram at document position ``p`` that matches the k-gram at template position ``q`` votes
for the diagonal ``p - q``. An exact match puts all its votes on one diagonal. Each inserted or
deleted word shifts later votes to an adjacent diagonal, so nearby diagonals are merged into a span.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lag,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from fairlake.llm.documents import doc_id, text_or_empty
from fairlake.llm.license_templates import TEMPLATES, LicenseTemplate
from fairlake.operators.bounded import create_local_dataframe
from fairlake.schema import LONG, DOUBLE, STRING, build_schema

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Template k-grams are broadcast, so the total length of the templates is capped.
MAX_TEMPLATE_CHARS = 5_000_000

# The key includes the input partition id to avoid skew from heavily duplicated rows.
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "origin", "n_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified ``spans``, sorted by position, for each row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, indexed from 0.
    Diagonals at most ``max_drift`` apart are merged. Each span contains ``first_word``,
    ``last_word``, the ``template`` index, the ``label``, the fraction of template words matched
    (``coverage``), and the start positions of exact matches of the template (``exact_starts``).

    Null or empty text has no words and no spans. Duplicate rows each get the same result.
    """
    key_columns = (
        doc_id(),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    doc_ngrams = _grams(docs.select(*key_columns, text_or_empty()), k)
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, k)
    votes = doc_ngrams.join(broadcast(template_ngrams), "hash", "left")
    # Keep a sentinel row per document, even without matches, so the texts are scanned only once.
    is_sentinel = col("position") == -1
    votes = votes.filter(col("template").isNotNull() | is_sentinel).repartition(
        *_DOCUMENT_COLUMNS
    )

    verified_offset = when(col("gram") == col("template_gram"), col("offset"))
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonals = votes.groupBy(*_DOCUMENT_COLUMNS, "template", diagonal).agg(
        collect_set(verified_offset).alias("offsets"),
        count_if(is_sentinel).alias("rows"),
    )
    spans = _verify_spans(_assign_diagonal_bands(diagonals, max_drift), k)
    spans_per_doc = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list("span")).alias("spans"), F.sum("rows").alias("rows")
    )
    exploded_df = spans_per_doc.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_df.select("doc_id", "n_words", "spans")


def _grams(df: DataFrame, k: int) -> DataFrame:
    """Explode ``text`` into k-gram rows with ``n_words``, ``position``, ``gram`` and ``hash``.

    Each text also gets a sentinel row at position -1, whose k-gram starts with an empty word and
    therefore never matches.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = array_prepend(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), "")
    other_columns = df.drop("text").columns
    shifted_words = [
        F.slice("words", i + 1, size("words")).alias(f"word_{i}") for i in range(k)
    ]
    tokenized_df = df.select(*other_columns, words.alias("words")).withColumn(
        "n_words", size("words").cast("long") - 1
    )
    ngrams = tokenized_df.select(
        *other_columns,
        "n_words",
        posexplode_outer(arrays_zip(*shifted_words)).alias("position", "gram"),
    )
    return ngrams.withColumns(
        {"position": col("position") - 1, "hash": xxhash64("gram")}
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates are longer than {MAX_TEMPLATE_CHARS} characters in all"
        )
    schema = build_schema(index=LONG, label=STRING, text=STRING, min_coverage=DOUBLE)
    ngrams = _grams(
        create_local_dataframe(
            spark, [(i, *t) for i, t in enumerate(templates)], schema
        ),
        k,
    )
    if short_template := ngrams.filter(col("n_words") < k).first():
        raise ValueError(
            f"a template for {short_template.label} has fewer than {k} words"
        )
    return ngrams.filter(col("position").between(0, col("n_words") - k)).select(
        "hash",
        struct("index", "label", "min_coverage", "n_words").alias("template"),
        col("position").alias("offset"),
        col("gram").alias("template_gram"),
    )


def _assign_diagonal_bands(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Assign each diagonal a ``band`` id, starting a new band when the gap exceeds ``max_drift``."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template.index").orderBy(
        "diagonal"
    )
    gaps = diagonals.withColumn("gap", col("diagonal") - lag("diagonal").over(window))
    return gaps.withColumn("band", count_if(col("gap") > max_drift).over(window))


def _verify_spans(diagonals: DataFrame, k: int) -> DataFrame:
    """Return one row per band, with a null ``span`` unless it meets the template's ``min_coverage``."""
    template_length = col("template.n_words")
    diagonal = col("diagonal").cast("long")
    is_exact_match = size("offsets") == template_length - k + 1
    bands = diagonals.groupBy(*_DOCUMENT_COLUMNS, "template", "band").agg(
        F.min(diagonal + array_min("offsets")).alias("first_word"),
        F.max(diagonal + array_max("offsets") + k - 1).alias("last_word"),
        (
            _count_covered_words(flatten(collect_list("offsets")), k) / template_length
        ).alias("coverage"),
        sort_array(collect_list(when(is_exact_match, diagonal))).alias("exact_starts"),
        F.sum("rows").alias("rows"),
    )
    template_index = col("template.index").alias("template")
    span = struct(
        "first_word",
        "last_word",
        template_index,
        "template.label",
        "coverage",
        "exact_starts",
    )
    meets_min_coverage = col("coverage") >= col("template.min_coverage")
    return bands.select(
        *_DOCUMENT_COLUMNS, "rows", when(meets_min_coverage, span).alias("span")
    )


def _count_covered_words(offsets: Column, k: int) -> Column:
    word_positions = transform(
        array_distinct(offsets), lambda start: sequence(start, start + k - 1)
    )
    return size(array_distinct(flatten(word_positions)))
