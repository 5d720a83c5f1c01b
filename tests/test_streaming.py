"""Tests that streaming results match batch results regardless of input batching or interruptions."""

import os

import pytest

from fairlake.census import model, views
from fairlake.census.schemas import INPUT_SCHEMAS, read_input
from fairlake.learning.settings import ForestSettings
from fairlake.learning.training import fit_forest
from fairlake.operators.encoding import Codebook
from fairlake.operators.joins import union_named_frames
from fairlake.plans import streams, streams_sql
from fairlake.sources import tables
from fairlake.sources.tables import MergeTable, Table
from fairlake.streaming import monitors, records
from fairlake.streaming.arrivals import catch_up, read_parquet_stream
from tests.support import (
    TINY,
    assert_same_rows,
    read_records,
    run_sql,
    stopping,
    write_input,
)


class StreamingInputDir:
    """A streaming source directory that receives an input table as three part files."""

    def __init__(self, spark, data_dir, parent_dir, table_name):
        self._spark = spark
        self._name = table_name
        self._folder = parent_dir / f"{table_name}.parquet"
        self._records = read_records(data_dir, table_name)
        self._folder.mkdir()

    def deliver(self, part: int):
        write_input(
            self._folder, self._name, self._records[part::3], file_name=f"part-{part}"
        )
        return read_parquet_stream(
            self._spark, str(self._folder), INPUT_SCHEMAS[self._name]
        )


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    return lambda table_name: StreamingInputDir(
        spark, awkward_dir, tmp_path, table_name
    )


@pytest.mark.parametrize(
    "inline_limit", [500, 0], ids=["inlined codes", "joined codes"]
)
def test_gold_tables_load_incrementally_across_restarts(
    spark, open_lake, inbox, awkward_dir, inline_limit
):
    census = inbox("census")
    codebook = Codebook(read_input(spark, awkward_dir, "category_codes"), inline_limit)
    for part in (2, 0, 1):
        lake = open_lake()
        catch_up(records.build_gold_pipeline(census.deliver(part), codebook, lake))
    table_names = {
        variant: records.live_gold_table_name(lake, variant)
        for variant in ("full", "biased")
    }
    actual = union_named_frames(
        "variant", {variant: spark.table(name) for variant, name in table_names.items()}
    )
    assert_same_rows(actual, run_sql(awkward_dir, streams_sql.STREAM_GOLD_RECORDS))


@pytest.mark.parametrize("compact_at", [1, 100], ids=["compacting", "not compacting"])
def test_features_and_labels_join_in_either_arrival_order(
    spark, open_lake, inbox, awkward_dir, tmp_path, monkeypatch, compact_at
):
    monkeypatch.setattr(tables, "COMPACT_AT_WRITES", compact_at)
    features = inbox("census_features")
    targets = inbox("census_targets")
    for part in range(3):
        pipeline = records.build_pairing_pipeline(
            features.deliver(part), targets.deliver(part), open_lake()
        )
        catch_up(pipeline)
        expected = run_sql(tmp_path, streams_sql.STREAM_ATTACH_LABELS)
        assert_same_rows(spark.table(pipeline.table.name), expected)
    assert_same_rows(
        pipeline.table.read(), run_sql(awkward_dir, streams_sql.STREAM_ATTACH_LABELS)
    )


def test_predictions_are_written_exactly_once_across_restarts(
    spark, open_lake, inbox, awkward_dir
):
    features = inbox("census_features")
    codebook = views.load_codebook(spark, awkward_dir)
    forest = fit_forest(
        model.examples(spark, TINY), model.INCOME_COLUMN_ROLES, ForestSettings(5, 3)
    )
    for part in range(3):
        pipeline = records.build_scoring_pipeline(
            features.deliver(part), codebook, forest, open_lake()
        )
        catch_up(pipeline)
    batch_df = read_input(spark, awkward_dir, "census_features")
    assert_same_rows(
        pipeline.table.read(), model.score_records(batch_df, codebook, forest)
    )


def test_running_stream_publishes_totals_after_each_batch(lake, inbox, awkward_dir):
    census = inbox("census")
    all_records = read_records(awkward_dir, "census")
    pipeline = monitors.build_positive_rate_pipeline(census.deliver(0), lake)
    query = pipeline.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        assert pipeline.table.read().toPandas().record_count.sum() == len(
            all_records[::3]
        )
        census.deliver(1)
        census.deliver(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        pipeline.table.read(), run_sql(awkward_dir, streams_sql.STREAM_POSITIVE_RATE)
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the write", "after the write"]
)
@pytest.mark.parametrize(
    "job, owner, write, call",
    [
        (streams.stream_attach_labels, MergeTable, "merge", 2),
        (streams.stream_merge_revisions, MergeTable, "merge", 2),
        (streams.stream_positive_rate, Table, "replace", 2),
        (streams.stream_fairness_monitor, Table, "replace", 3),
    ],
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, open_lake, awkward_dir, job, owner, write, call, after
):
    with stopping(owner, write, call, after):
        job(spark, awkward_dir, open_lake())
    expected = run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper()))
    assert_same_rows(job(spark, awkward_dir, open_lake()), expected)
    assert_same_rows(job(spark, awkward_dir, open_lake()), expected)


def test_multi_file_input_is_replayed_in_place(
    spark, lake, inbox, awkward_dir, tmp_path
):
    census = inbox("census")
    for part in range(3):
        census.deliver(part)
    actual = streams.stream_positive_rate(spark, str(tmp_path), lake)
    assert_same_rows(actual, run_sql(awkward_dir, streams_sql.STREAM_POSITIVE_RATE))
    assert not (tmp_path / "lake" / "replays").exists()
    assert lake.table("reports", "live_positive_rate").location().endswith("version=3")


def test_files_added_between_runs_are_counted_exactly_once(
    spark, open_lake, inbox, awkward_dir, tmp_path
):
    census = inbox("census")
    for part in range(3):
        census.deliver(part)
        actual = streams.stream_positive_rate(spark, str(tmp_path), open_lake())
    assert_same_rows(actual, run_sql(awkward_dir, streams_sql.STREAM_POSITIVE_RATE))


def test_stream_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    streams.stream_fairness_monitor(spark, TINY)
    assert spark.conf.getAll == original_conf


def test_file_with_old_modification_time_is_ingested(
    open_lake, inbox, awkward_dir, tmp_path
):
    census = inbox("census")
    for part in range(3):
        pipeline = monitors.build_positive_rate_pipeline(
            census.deliver(part), open_lake()
        )
        if part:
            os.utime(tmp_path / "census.parquet" / f"part-{part}.parquet", (1e9, 1e9))
        catch_up(pipeline)
    assert_same_rows(
        pipeline.table.read(), run_sql(awkward_dir, streams_sql.STREAM_POSITIVE_RATE)
    )


def test_catalog_table_reflects_revisions_after_each_batch(
    spark, lake, inbox, awkward_dir, tmp_path
):
    write_input(tmp_path, "census", read_records(awkward_dir, "census"))
    revisions = inbox("census_revisions")
    census = read_input(spark, awkward_dir, "census")
    for part in range(3):
        pipeline = records.build_revision_pipeline(
            revisions.deliver(part), census, lake
        )
        catch_up(pipeline)
        expected = run_sql(tmp_path, streams_sql.STREAM_MERGE_REVISIONS)
        assert_same_rows(spark.table(pipeline.table.name).drop("revised_at"), expected)


def test_monitor_lookup_is_written_once_and_pruned_to_batch_key_ranges(
    spark, open_lake
):
    people_df = views.people(spark, TINY)
    location = monitors.get_or_create_people_table(open_lake(), people_df).location()
    people_table = monitors.get_or_create_people_table(open_lake(), people_df)
    assert (
        people_table.location() == location and len(people_table.register().ranges) > 1
    )
    single_key_df = people_df.select("row_id").orderBy("row_id").limit(1)
    pruned = people_table.read_around(single_key_df)
    assert len({file.rpartition("/")[0] for file in pruned.inputFiles()}) == 1
    assert pruned.join(single_key_df, "row_id").count() == 1
