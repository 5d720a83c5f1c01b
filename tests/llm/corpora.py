"""Small synthetic corpora shared by the tests."""

import hashlib
import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key_id key_hash document copies place row node size score kept spans words hash digest chance "
    "weight signature count trigger _metadata _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", "en", ""),
    (4, "One", "en", "a"),
    (None, generate_text(0, 60), "fr", "b"),
    (None, None, "fr", "b"),
    (5, generate_text(1, 80), "de", "a"),
    (5, generate_text(1, 80), "de", "a"),
    (5, generate_text(2, 80), "de", None),
    (-(2**63), "漢字かな交じり文 😀 İǰ J̌ é ▁▁x\x00y a b  ΟΔΟΣ ", "ja", "é"),
    (2**63 - 1, generate_text(3, 30_000), "en", "b"),
    (0, "x" * 5000, None, "b"),
    (6, " <s> </s> <|endoftext|>a<|ENDOFTEXT|> it's 12,345\r\n", "en", "a"),
]


def make_edge_case_documents(spark):
    """Build a corpus with nulls, blanks, duplicates, extreme IDs, long text and conflicting columns."""
    return create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS}
    )


def make_empty_documents(spark):
    return create_df(spark, [], DOCUMENT_SCHEMA)


def documents(spark, texts):
    return create_df(
        spark, [(i, text, "en", "a") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def row_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
