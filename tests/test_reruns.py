"""Test that reruns on an existing lake either reflect changed input or reject it."""

import pytest
from pyspark.sql.functions import count

from fairlake.census import model, views
from fairlake.learning.store import load_model
from fairlake.learning.tracking import run_log_table
from fairlake.plans import (
    layers,
    layers_sql,
    searches,
    searches_sql,
    steps,
    steps_sql,
    streams,
)
from fairlake.sources.lake import SourceChangedError
from tests.support import TINY, assert_same_rows, read_records, run_sql, write_input


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes every ``step``-th row of the named tables to one directory."""

    def write_tables(*table_names: str, step: int = 1) -> str:
        for name in table_names:
            write_input(tmp_path / "input", name, read_records(TINY, name)[::step])
        return str(tmp_path / "input")

    return write_tables


def test_run_log_includes_late_arriving_metrics_and_params(spark, open_lake, deliver):
    deliver("experiment_runs")
    initial_df = searches.run_log(
        spark, deliver("run_params", "run_metrics", step=2), open_lake()
    )
    lake = open_lake()
    updated_df = searches.run_log(spark, deliver("run_params", "run_metrics"), lake)
    score_count = count("cv_accuracy")
    assert initial_df.agg(score_count).first() < updated_df.agg(score_count).first()
    assert_same_rows(updated_df, run_sql(TINY, searches_sql.RUN_LOG))
    assert_same_rows(spark.table(run_log_table(lake).name), updated_df)
    best_trial_df = searches.best_trial(spark, "no such folder", lake)
    assert_same_rows(best_trial_df, run_sql(TINY, searches_sql.BEST_TRIAL))


@pytest.mark.parametrize("job", [streams.stream_positive_rate, layers.merge_revisions])
def test_incremental_jobs_reject_replaced_census(spark, open_lake, deliver, job):
    job(spark, deliver("census", "census_revisions", step=2), open_lake())
    with pytest.raises(SourceChangedError, match="other input"):
        job(spark, deliver("census"), open_lake())


def test_build_layers_output_is_isolated_from_census_gold_tables(spark, open_lake):
    layers.build_layers(spark, TINY, open_lake())
    scanned_df = steps.scan_table(spark, TINY, open_lake())
    assert_same_rows(scanned_df, run_sql(TINY, steps_sql.SCAN_TABLE))
    layers.refresh_gold_changes(spark, TINY, open_lake())
    layers.build_layers(spark, TINY, open_lake())
    changes_df = layers.refresh_gold_changes(spark, TINY, open_lake())
    assert_same_rows(changes_df, run_sql(TINY, layers_sql.REFRESH_GOLD_CHANGES))


def test_baseline_is_retrained_only_when_census_changes(spark, open_lake, deliver):
    input_dir = deliver("category_codes")
    v1_path = model.ensure_baseline_model(open_lake(), deliver("census", step=2))
    assert model.ensure_baseline_model(open_lake(), input_dir) == v1_path
    v2_path = model.ensure_baseline_model(open_lake(), deliver("census"))
    assert (
        load_model(spark, v2_path).train_rows
        == views.build_complete_gold_rows(spark, TINY).count()
    )
