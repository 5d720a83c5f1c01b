"""Shared test data paths and assertion helpers."""

import itertools
import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairlake.census.schemas import INPUT_SCHEMAS
from fairlake.operators.bounded import create_local_dataframe

if "TEST_DATA_DIR" not in os.environ:
    raise RuntimeError(
        "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    )
TINY, SMALL, MEDIUM = (
    str(Path(os.environ["TEST_DATA_DIR"], scale))
    for scale in ("sf0.001", "sf0.01", "sf0.1")
)


def create_df(spark, rows, schema: str):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def write_input(
    data_dir: Path, table_name: str, records: list[dict], file_name: str | None = None
) -> None:
    """Write records to a Parquet input table, filling omitted columns with nulls."""
    data_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[table_name]))
    pq.write_table(table, data_dir / f"{file_name or table_name}.parquet")


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping(owner, method: str, call: int, after: bool = False):
    """Patch a method to raise :class:`SimulatedCrash` on invocation number ``call`` (1-based).

    If ``after`` is true, the original method runs before the exception is raised.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, method, inject_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


# Force large-data query plans on small inputs: shuffle joins and multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
