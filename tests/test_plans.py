"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from fairlake.census import views
from fairlake.census.schemas import INPUT_SCHEMAS
from fairlake.plans import disparities, evaluation, layers, preparation, profiles
from fairlake.session import temporary_settings
from fairlake.streaming.arrivals import read_parquet_stream
from fairlake.streaming.records import build_gold_pipeline
from tests.support import (
    LARGE_DATA_CONF,
    TINY,
    physical_plan,
    read_records,
    write_input,
)


@pytest.fixture(autouse=True)
def large_and_verbose(spark):
    with temporary_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        yield


def get_scanned_columns(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "job",
    [
        views.gold_rows,
        preparation.select_cohort,
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.standardize,
        preparation.class_weights,
        preparation.undersample,
        preparation.oversample,
    ],
)
def test_plan_has_single_scan_and_no_shuffle_or_python_udf(spark, job):
    plan = physical_plan(job(spark, TINY))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Window", plan)


def test_unused_columns_are_pruned(spark):
    assert get_scanned_columns(profiles.positive_rate_by_group(spark, TINY)) == [
        {"sex", "income"}
    ]
    assert get_scanned_columns(evaluation.confusion_matrix(spark, TINY)) == [
        {"prediction_id", "model_name", "row_id", "prediction"},
        {"row_id", "sex", "income"},
    ]


def test_cohort_filter_is_pushed_down(spark):
    assert "Not(EqualNullSafe(sex,Male))" in physical_plan(
        preparation.select_cohort(spark, TINY)
    )


def test_worst_slices_uses_partial_window_group_limit(spark):
    plan = physical_plan(evaluation.worst_slices(spark, TINY))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_prediction_log_without_hot_keys_is_shuffled_once(spark):
    plan = physical_plan(evaluation.accuracy(spark, TINY))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [
        "model_name",
        *["row_id"] * 2,
    ]


def test_model_comparison_scans_prediction_log_once(spark):
    assert len(get_scanned_columns(evaluation.model_disagreement(spark, TINY))) == 2


def test_low_cardinality_group_totals_are_broadcast(spark):
    plan = physical_plan(disparities.copy_distribution_shift(spark, TINY))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_inputs_are_joined_once_for_all_bronze_tables(spark, lake, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        plans.append(physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    plans.append(physical_plan(layers.bronze_layer(spark, TINY, lake)))
    assert len(plans) > 3
    assert "".join(plans).count("FullOuter") == 1


def test_stream_input_is_read_once_for_both_gold_tables(spark, lake, tmp_path):
    records = read_records(TINY, "census")
    write_input(tmp_path / "inbox", "census", records)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), INPUT_SCHEMAS["census"]
    )
    query = build_gold_pipeline(
        stream_df, views.load_codebook(spark, TINY), lake
    ).start(availableNow=True)
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(records)
