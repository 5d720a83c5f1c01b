"""Fingerprint texts by their closed syncmers (Edgar 2021), with built-in functions only.

A k-mer is an anchor if the smallest hash among its inner s-mers is the first or the last. The
choice looks at nothing outside the k-mer, so a passage has the same anchors wherever it stands, and
at least one of any ``k - s`` consecutive k-mers is chosen.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fairlake.llm.documents import doc_id

# A symbol is a word in the alphabets below U+0800. Above, where many scripts are written without
# spaces, it is one character.
SYMBOL_PATTERN = r"[\x21-\x{07FF}]+|\S"


def fingerprint_documents(docs: DataFrame, k: int = 8, s: int = 2) -> DataFrame:
    """Per row: ``doc_id`` and the :func:`anchors` of its text. Nothing is shuffled."""
    return docs.select(doc_id(), anchors(col("text"), k, s).alias("anchors"))


def anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """The closed syncmers of ``text`` in order, each a ``position`` and a ``hash``.

    The position is that of the k-mer's last symbol, from 1. Blanks pad both ends, so that a text
    shorter than ``k`` has anchors too. A null, empty or blank text has none.
    """
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and less than k")
    inner = k - s + 1
    blanks = array_repeat(lit(""), k - 1)

    def inner_hashes(padded: Column) -> Column:
        starts = sequence(lit(0), size(padded) - s)
        return transform(starts, lambda i: xxhash64(*(padded[i + j] for j in range(s))))

    def closed(hashes: Column) -> Column:
        def has_minimum_at_edge(i: Column) -> Column:
            edges = least(hashes[i - 1], hashes[i + (inner - 2)])
            return edges == array_min(F.slice(hashes, i, inner))

        def anchor(i: Column) -> Column:
            kmer_hash = xxhash64(F.slice(hashes, i, inner))
            return struct(i.alias("position"), kmer_hash.alias("hash"))

        starts = sequence(lit(1), size(hashes) - inner + 1)
        return transform(F.filter(starts, has_minimum_at_edge), anchor)

    padded = concat(blanks, regexp_extract_all(text, lit(SYMBOL_PATTERN), 0), blanks)
    found = _let(_let(padded, inner_hashes), closed)
    return when(text.rlike(SYMBOL_PATTERN), found).otherwise(array())


def as_text(fingerprint: Column) -> Column:
    """Anchors as ``position:hash`` with the hash in hexadecimal, separated by spaces."""
    written = transform(
        fingerprint, lambda a: concat_ws(":", a.position, F.hex(a.hash))
    )
    return array_join(written, " ")


def matching_positions(left: Column, right: Column) -> Column:
    """Where each anchor that two fingerprints share first stands in ``left`` and in ``right``."""

    def signed(fingerprint: Column, sign: int) -> Column:
        return transform(
            fingerprint,
            lambda a: struct(a.hash.alias("hash"), (a.position * sign).alias("at")),
        )

    # Sorted with the left positions negated, the two first places of a hash become neighbours.
    def pairs(merged: Column) -> Column:
        def with_next(own: Column, i: Column) -> Column:
            following = get(merged, i + 1)
            meets = (own.at < 0) & (own.hash == following.hash) & (following.at > 0)
            return when(
                meets, struct((-own.at).alias("left"), following.at.alias("right"))
            )

        return array_compact(transform(merged, with_next))

    return _let(sort_array(concat(signed(left, -1), signed(right, 1))), pairs)


def compare_fingerprints(left: Column, right: Column) -> Column:
    """The ``likeness`` of two fingerprints, and their :func:`matching_positions` as ``matches``.

    The likeness is the share of all distinct anchors that match, or 1 if neither has any.
    """
    distinct = size(array_union(left.hash, right.hash))

    def summary(matches: Column) -> Column:
        likeness = coalesce(try_divide(size(matches), distinct), lit(1.0))
        return struct(likeness.alias("likeness"), matches.alias("matches"))

    return _let(matching_positions(left, right), summary)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once. Inside a lambda it would be, per element."""
    return transform(array(value), lambda bound: body(bound))[0]
