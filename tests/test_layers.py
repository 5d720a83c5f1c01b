import pytest
from pyspark.sql.functions import col, lit

from fairlake.census import layers, revisions, views
from fairlake.census.schemas import read_input
from fairlake.plans import layers as jobs
from fairlake.plans import (
    layers_sql,
    preparation,
    profiles,
    searches,
    searches_sql,
    steps,
)
from fairlake.plans.shared_sql import LAYER_CTES
from fairlake.schema import SchemaError
from fairlake.sources.tables import Table
from tests.support import TINY, assert_same_rows, run_sql, stopping

REVISED_GOLD = (
    f"WITH raw AS ({layers_sql.MERGE_REVISIONS}), {LAYER_CTES} SELECT * FROM gold"
)


def test_bronze_can_be_rerun_over_existing_tables_and_view(spark, lake):
    jobs.bronze_layer(spark, TINY, lake)
    assert_same_rows(
        jobs.bronze_layer(spark, TINY, lake), run_sql(TINY, layers_sql.BRONZE_LAYER)
    )

    biased_df = spark.table(f"{lake.namespace('bronze')}.census_biased")
    assert_same_rows(spark.table(layers.create_biased_view(lake)), biased_df)
    report = (
        lake.table("reports", "label_repair")
        .read()
        .toPandas()
        .set_index(["stage", "income"])
    )
    row_count = layers.get_layer_table(lake, "bronze", "full").read().count()
    assert report.total["before"].sum() == report.total["after"].sum() == row_count
    assert report.total["after", ">50K"] > report.total["before", ">50K"]


def test_creates_bronze_silver_and_gold_namespaces(spark, lake):
    lake.create_layers()
    locations = {
        database.locationUri for database in spark.catalog.listDatabases("test_*")
    }
    assert {lake.folder(layer) for layer in ("bronze", "silver", "gold")} <= locations


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda df: df.drop("age"), "lacks the columns age"),
        (
            lambda df: df.withColumn("age", col("age").cast("string")),
            "age is string, not bigint",
        ),
    ],
)
def test_rejects_input_with_schema_mismatch(spark, tmp_path, damage, message):
    features_df = damage(read_input(spark, TINY, "census_features"))
    features_df.write.parquet(str(tmp_path / "census_features.parquet"))
    with pytest.raises(SchemaError, match=message):
        jobs.build_layers(spark, str(tmp_path))


@pytest.mark.parametrize("write", [2, 4, 6])
def test_interrupted_build_completes_on_rerun(spark, open_lake, awkward_dir, write):
    with stopping(Table, "replace", call=write):
        jobs.build_layers(spark, awkward_dir, open_lake())
    counts_df = jobs.build_layers(spark, awkward_dir, open_lake())
    assert_same_rows(counts_df, run_sql(awkward_dir, layers_sql.BUILD_LAYERS))


def test_revision_merge_is_idempotent_and_order_independent(
    spark, open_lake, awkward_dir
):
    census_df = read_input(spark, awkward_dir, "census")
    updates_df = read_input(spark, awkward_dir, "census_revisions")
    for remainder in (2, 0, 1, 0):
        table = revisions.get_or_create_merge_table(open_lake(), census_df)
        table.merge(updates_df.where(col("revision_id") % 3 == remainder))
        table.compact()
    expected = run_sql(awkward_dir, layers_sql.MERGE_REVISIONS)
    assert_same_rows(table.read().drop("revised_at"), expected)
    assert_same_rows(jobs.merge_revisions(spark, awkward_dir, open_lake()), expected)


def test_incremental_gold_refresh_matches_full_rebuild(spark, open_lake, awkward_dir):
    assert jobs.refresh_gold_changes(spark, awkward_dir, open_lake()).count() > 0
    assert jobs.refresh_gold_changes(spark, awkward_dir, open_lake()).count() == 0

    lake = open_lake()
    updates_df = read_input(spark, awkward_dir, "census_revisions")
    stale_df = updates_df.join(
        revisions.winning_revisions(updates_df), "revision_id", "left_anti"
    )
    assert (
        revisions.refresh_gold(
            lake, stale_df, views.load_codebook(spark, awkward_dir)
        ).count()
        == 0
    )
    assert_same_rows(
        layers.read_layer(lake, "gold"), run_sql(awkward_dir, REVISED_GOLD)
    )


@pytest.mark.parametrize("write, call", [("rewrite", 2), ("replace", 5)])
def test_interrupted_refresh_completes_on_rerun(
    spark, open_lake, awkward_dir, write, call
):
    with stopping(Table, write, call):
        jobs.refresh_gold_changes(spark, awkward_dir, open_lake())
    lake = open_lake()
    jobs.refresh_gold_changes(spark, awkward_dir, lake)
    assert_same_rows(
        layers.read_layer(lake, "gold"), run_sql(awkward_dir, REVISED_GOLD)
    )


def test_single_new_revision_rewrites_one_gold_key_range(spark, lake):
    jobs.refresh_gold_changes(spark, TINY, lake)
    gold = layers.get_layer_table(lake, "gold", "full")
    old_ranges = gold.register().ranges
    updates_df = read_input(spark, TINY, "census_revisions")
    overrides = {
        "revised_at": lit("2030-01-01").cast("timestamp"),
        "age": lit(111).cast("long"),
    }
    combined_df = updates_df.union(
        updates_df.orderBy("revision_id").limit(1).withColumns(overrides)
    )
    changes_df = revisions.refresh_gold(
        lake, combined_df, views.load_codebook(spark, TINY)
    )
    assert [row.age for row in changes_df.where("variant = 'full'").collect()] == [111]
    assert (
        len(old_ranges) > 1
        and len(old_ranges.items() - gold.register().ranges.items()) == 1
    )
    assert spark.table(gold.name).where("age = 111").count() == 1


def test_new_session_resolves_stored_gold_table_by_name(spark, open_lake):
    stored_df = (
        jobs.gold_layer(spark, TINY, open_lake())
        .where("variant = 'full'")
        .drop("variant")
    )
    assert_same_rows(steps.scan_table(spark, TINY, open_lake()), stored_df)


def test_run_log_has_no_duplicate_trials_after_rerun(spark, open_lake):
    searches.run_log(spark, TINY, open_lake())
    rerun_df = searches.run_log(spark, TINY, open_lake())
    assert_same_rows(rerun_df, run_sql(TINY, searches_sql.RUN_LOG))


def test_profiling_writes_preview_table(spark, lake):
    profiles.exploratory_review(spark, TINY, lake)
    expected_df = (
        layers.get_layer_table(lake, "bronze", "full").read().orderBy("row_id").limit(5)
    )
    assert_same_rows(lake.table("reports", "census_preview").read(), expected_df)


def test_incomplete_rows_are_quarantined(spark, lake, awkward_dir):
    assembled_df = preparation.assemble_features(spark, awkward_dir, lake).select(
        "row_id"
    )
    quarantined_df = lake.table("gold", "incomplete_census").read().select("row_id")
    census_df = read_input(spark, awkward_dir, "census").select("row_id")
    assert_same_rows(assembled_df.union(quarantined_df), census_df)
