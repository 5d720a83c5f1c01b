"""Test that encoding categorical values reduces worst-slice shuffle size without changing results.

All records are synthetic, and some text values are deliberately malformed.
"""

import random
import re

import pytest
from pyspark.sql.functions import col

from fairlake.census import views
from fairlake.census.schemas import KEY, TEXT_COLUMNS, read_input
from fairlake.operators import metrics
from fairlake.plans import evaluation
from fairlake.plans.evaluation_sql import WORST_SLICES
from fairlake.session import temporary_settings
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    physical_plan,
    run_sql,
    write_input,
)


def people(categories, ids) -> list[dict]:
    rng = random.Random(0)
    return [
        {KEY: row_id, "income": "<=50K"}
        | {name: rng.choice(categories) for name in TEXT_COLUMNS}
        for row_id in ids
    ]


def make_predictions(ids, values=(0, 1), models=("Biased",)) -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "prediction_id": prediction_id,
            "model_name": rng.choice(models),
            KEY: row_id,
            "prediction": rng.choice(values),
        }
        for prediction_id, row_id in enumerate(ids)
    ]


def write_input_tables(input_dir, census, predictions) -> str:
    write_input(input_dir, "census", census)
    write_input(input_dir, "prediction_log", predictions)
    return str(input_dir)


def measure_shuffle_bytes(df) -> int:
    def sum_bytes(node) -> int:
        size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return size + sum(
            sum_bytes(node.children().apply(i)) for i in range(node.children().size())
        )

    with temporary_settings(
        df.sparkSession, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        df.collect()
        return sum_bytes(df._jdf.queryExecution().executedPlan())


def test_long_values_add_little_shuffle_overhead(spark, tmp_path):
    def measure_shuffle_for_length(length: int) -> int:
        census = people([letter * length for letter in "abc"], range(2000))
        predictions = make_predictions(range(2000), models=["m" * length])
        input_dir = write_input_tables(tmp_path / str(length), census, predictions)
        return measure_shuffle_bytes(evaluation.worst_slices(spark, input_dir))

    assert 0 < measure_shuffle_for_length(60) < 1.1 * measure_shuffle_for_length(3)


@pytest.mark.parametrize("hot_rows", [0, 6000])
def test_join_preserves_partitioning_without_extra_shuffle(spark, tmp_path, hot_rows):
    predictions = make_predictions([*range(500), *[7] * hot_rows])
    input_dir = write_input_tables(
        tmp_path, people(["Sales", "Private"], range(500)), predictions
    )
    with temporary_settings(spark, LARGE_DATA_CONF):
        worst_slices_df = evaluation.worst_slices(spark, input_dir)
        plan = physical_plan(worst_slices_df)
        assert_same_rows(worst_slices_df, run_sql(input_dir, WORST_SLICES))
    row_id_shuffle_origins = re.findall(
        r"Exchange hashpartitioning\(row_id#.*\), (\w+)", plan
    )
    assert row_id_shuffle_origins == ["REPARTITION_BY_NUM", "ENSURE_REQUIREMENTS"]
    assert ("_salt" in plan) == bool(hot_rows) and "Broadcast" not in plan


def test_ties_are_broken_by_original_values_not_encoded_values(spark, tmp_path):
    categories = ["zebra", "\U0001f600", "\uffff", "apple", "000", "", None]
    census = [
        {KEY: n}
        | dict.fromkeys(TEXT_COLUMNS, f"own {n}")
        | {"race": "x", "sex": categories[n % 7]}
        for n in range(7 * 30)
    ]
    input_dir = write_input_tables(
        tmp_path, census, make_predictions(range(7 * 30), values=[0])
    )
    actual = evaluation.worst_slices(spark, input_dir).orderBy("place").toArrow()
    assert actual["value_b"].to_pylist() == [None, *sorted(categories[:-1])]
    assert_same_rows(actual, run_sql(input_dir, WORST_SLICES))


def test_results_match_unencoded_baseline_on_dirty_data(spark, tmp_path):
    ids = [*range(1500), *range(300), None, None]
    census = people([None, "", " ", "?", "001", "Sales", "sales", "x" * 500], ids) + [
        {KEY: 1500}
    ]
    predictions = make_predictions(
        [*ids, 1500, -7] * 4, values=[0, 0, 1, 1, 2, None], models=["Biased", None]
    )
    input_dir = write_input_tables(
        tmp_path, census + census[:50], predictions + predictions[:500] + [{}]
    )
    valid_df = read_input(spark, input_dir, "prediction_log").filter(
        col("prediction").isin(0, 1)
    )
    scored_df = valid_df.distinct().join(
        views.read_labelled_records(spark, input_dir), KEY
    )
    with temporary_settings(spark, LARGE_DATA_CONF):
        expected = metrics.find_worst_slices(
            scored_df, ["model_name"], sorted(TEXT_COLUMNS)
        ).toArrow()
        assert len(expected) == 20
        assert_same_rows(evaluation.worst_slices(spark, input_dir), expected)
