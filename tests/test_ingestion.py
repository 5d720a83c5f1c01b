"""Test reading and writing text files, using synthetic values that cover CSV edge cases."""

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from fairlake.census.schemas import read_input
from fairlake.plans import ingestion
from fairlake.schema import LONG, STRING, build_schema
from fairlake.sources.delimited import read_delimited, write_delimited
from tests.support import TINY, assert_same_rows, create_df

NOTES_SCHEMA = build_schema(row_id=LONG, own_note=STRING)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "?",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\0",
    "#",
    "null",
]
text_strategy = (
    st.none() | st.text(' ,"\\\r\n\t\0#a﻿ \U0001f600', max_size=6) | st.text()
)


@settings(max_examples=15, deadline=None, derandomize=True)
@example(
    [(first, second) for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS]
)
@example([("x" * 100_000, "\n" * 5000)])
@given(st.lists(st.tuples(text_strategy, text_strategy), min_size=30, max_size=60))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    export_dir = str(tmp_path_factory.mktemp("files") / "export")
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    df = create_df(spark, rows, "row_id long, first_note string, second_note string")
    write_delimited(df.coalesce(2), export_dir, records_per_file=40)
    assert_same_rows(read_delimited(spark, export_dir, df.schema), df)


def test_headers_are_hyphenated(spark, tmp_path):
    df = create_df(spark, [(1, "a")], NOTES_SCHEMA.toDDL()).coalesce(1)
    write_delimited(df, str(tmp_path / "export"), verbatim=["row_id"])
    (csv_path,) = Path(tmp_path, "export").glob("*.csv")
    assert csv_path.read_text() == "row_id,own-note\n1,a\n"


@pytest.mark.parametrize(
    "content",
    [
        "own-note,row_id\n2,2\n",
        "row_id,remark\n2,b\n",
        "row_id,own-note,more\n2,b,c\n",
        "row_id,own-note\ntwo,b\n",
        "row_id,own-note\n2\n",
    ],
)
def test_read_fails_on_schema_mismatch_in_any_file(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("row_id,own-note\n1,a\n")
    (tmp_path / "other.csv").write_text(content)
    with pytest.raises(Exception, match="other.csv"):
        read_delimited(
            spark, str(tmp_path), NOTES_SCHEMA, verbatim=["row_id"]
        ).collect()


def test_ingestion_is_idempotent(spark, open_lake):
    ingestion.ingest_dataset(spark, TINY, open_lake())
    rerun_df = ingestion.ingest_dataset(spark, TINY, open_lake())
    assert_same_rows(rerun_df, read_input(spark, TINY, "census").drop("area_id"))


def test_malformed_lines_are_quarantined_with_raw_text(spark, lake, awkward_dir):
    parsed_df = ingestion.parse_census_lines(spark, awkward_dir, lake)
    malformed_df = parsed_df.filter(~col("verdict").isin("accepted", "skipped"))
    lines_df = read_input(spark, awkward_dir, "census_lines")
    assert_same_rows(
        lake.table("bronze", "quarantined_lines").read(),
        lines_df.join(malformed_df.select("line_id", "verdict"), "line_id"),
    )
    assert_same_rows(
        lake.table("reports", "line_verdicts").read(),
        parsed_df.groupBy("file_name", "verdict").agg(count("*").alias("total")),
    )
