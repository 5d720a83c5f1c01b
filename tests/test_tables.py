from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

from fairlake import Lake
from fairlake.operators.merging import keep_latest_rule
from fairlake.schema import LONG, SchemaError, build_schema
from fairlake.sources import tables
from fairlake.sources.folders import MARKER_OPTION
from tests.support import create_df

VERSIONED_SCHEMA = "id long, version long, note string"
KEEP_LATEST_VERSION = keep_latest_rule("id", ["version"])


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    id_or_error = when(col("id") < 99, col("id")).otherwise(
        raise_error("no space left")
    )
    return spark.range(0, 100, numPartitions=4).select(id_or_error.alias("id"))


def test_replace_as_supports_self_referencing_query(spark, lake):
    table = lake.table("bronze", "numbers")
    assert not table.exists()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace_as(f"SELECT id + 10 AS id FROM {table.name}")
    assert ids(table.read()) == ids(spark.table(table.name)) == [10, 11, 12]
    assert ids(snapshot_df) == [0, 1, 2]


def test_replace_allows_schema_change(spark, lake):
    table = lake.table("bronze", "numbers")
    table.replace(spark.range(3))
    table.replace(spark.range(2).withColumn("note", lit("new")))
    assert spark.table(table.name).columns == table.read().columns == ["id", "note"]


def test_update_changes_only_matching_rows_and_skips_write_if_none_match(spark, lake):
    table = lake.table("bronze", "notes")
    table.replace(
        create_df(spark, [(1, 1, "a"), (2, None, "b"), (3, 2, "c")], VERSIONED_SCHEMA)
    )
    table.update(
        {"note": concat("note", "note"), "version": 0}, where=col("version") == 1
    )
    assert sorted(spark.table(table.name).collect()) == [
        (1, 0, "aa"),
        (2, None, "b"),
        (3, 2, "c"),
    ]
    location = table.location()
    table.update({"note": "never"}, where=col("id") > 3)
    assert table.location() == location


def test_failed_write_leaves_table_unchanged(spark, open_lake):
    table = open_lake().table("bronze", "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="no space left"):
        table.replace(make_failing_df(spark))
    assert ids(spark.table(table.name)) == [0, 1, 2]

    reopened = open_lake().table("bronze", "numbers")
    assert ids(reopened.read()) == ids(spark.table(reopened.name)) == [0, 1, 2]
    reopened.replace(spark.range(1))
    assert ids(reopened.read()) == [0]


def test_read_ignores_files_without_commit_marker(spark, lake):
    table = lake.table("bronze", "numbers")
    table.replace(spark.range(3))
    writer_without_marker = spark.range(50).write.option(MARKER_OPTION, False)
    writer_without_marker.parquet(lake.folder("bronze", "numbers", "version=2"))
    assert ids(table.read()) == [0, 1, 2]


def test_retention_deletes_only_old_versions_from_current_run(
    spark, open_lake, tmp_path
):
    open_lake().table("bronze", "numbers").replace(spark.range(1))
    table = open_lake(versions_kept=2).table("bronze", "numbers")
    for _ in range(3):
        table.replace(spark.range(1))
    version_dirs = sorted(
        path.name for path in Path(tmp_path, "lake/bronze/numbers").iterdir()
    )
    assert version_dirs == ["version=1", "version=3", "version=4"]


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, lake):
    name = f"{lake.namespace('bronze')}.taken"
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed table"):
        tables.Table(spark, name, lake.folder("elsewhere")).replace(spark.range(5))
    assert ids(spark.table(name)) == [0, 1]


def test_lake_path_supports_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "team's lake"), prefix="odd_folder_")
    table = lake.table("bronze", "numbers")
    log = lake.log_table("bronze", "log", build_schema(id=LONG))
    for _ in range(2):
        table.replace(spark.range(2))
    log.append(spark.range(2))
    assert ids(spark.table(table.name)) == ids(spark.table(log.name)) == [0, 1]


def test_rejects_invalid_table_name(lake):
    with pytest.raises(ValueError, match="plain name"):
        lake.table("bronze", "../other")


def test_log_table_skips_existing_keys_and_ignores_failed_appends(spark, open_lake):
    log = open_lake().log_table("reports", "log", build_schema(id=LONG))
    assert ids(log.read()) == []
    log.append_new(spark.range(3))
    with pytest.raises(Exception, match="no space left"):
        log.append(make_failing_df(spark))
    with pytest.raises(SchemaError):
        log.append(spark.range(3).select(col("id").cast("string")))

    reopened = open_lake().log_table("reports", "log", build_schema(id=LONG))
    reopened.append_new(spark.range(1, 5))
    assert ids(reopened.read()) == ids(spark.table(reopened.name)) == [0, 1, 2, 3, 4]


def test_merged_changes_are_visible_immediately_without_rewrite(spark, open_lake):
    table = open_lake().merge_table("bronze", "notes", KEEP_LATEST_VERSION)
    table.replace(
        create_df(spark, [(1, None, "first"), (2, None, "first")], VERSIONED_SCHEMA)
    )
    location = table.location()
    late_update_df = create_df(spark, [(1, 3, "late")], VERSIONED_SCHEMA)
    table.merge(
        create_df(
            spark, [(1, 5, None), (3, 1, "added"), (3, 1, "added")], VERSIONED_SCHEMA
        )
    )
    table.merge(late_update_df)
    expected = [(1, 5, None), (2, None, "first"), (3, 1, "added")]
    assert table.location() == location
    reopened = open_lake().merge_table("bronze", "notes", KEEP_LATEST_VERSION)
    assert sorted(reopened.read().collect()) == expected
    assert sorted(spark.table(table.name).collect()) == expected
    assert sorted(spark.table(reopened.name).collect()) == expected

    table.compact()
    assert sorted(spark.table(table.name).collect()) == expected
    table.merge(late_update_df)
    assert sorted(table.read().collect()) == expected


@pytest.mark.parametrize("limit", ["COMPACT_AT_WRITES", "COMPACT_AT_BYTES"])
def test_merge_triggers_compaction_at_threshold(spark, lake, monkeypatch, limit):
    monkeypatch.setattr(tables, limit, 1)
    table = lake.merge_table("bronze", "notes", KEEP_LATEST_VERSION)
    table.replace(create_df(spark, [(1, None, "first")], VERSIONED_SCHEMA))
    table.merge(create_df(spark, [(1, 1, "second")], VERSIONED_SCHEMA))
    assert spark.table(table.name).collect() == [(1, 1, "second")]
    assert not any("/_changes/" in file for file in table.read().inputFiles())


def test_default_retention_keeps_old_snapshot_readable(spark, lake):
    table = lake.table("bronze", "numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    for _ in range(6):
        table.replace(spark.range(1))
    assert ids(snapshot_df) == [0, 1, 2]


def test_compaction_rewrites_only_affected_key_range(spark, lake):
    table = lake.merge_table("bronze", "notes", KEEP_LATEST_VERSION)
    table.replace(
        create_df(spark, [(n, None, "first") for n in range(3000)], VERSIONED_SCHEMA)
    )
    old_ranges = table.register().ranges
    table.merge(create_df(spark, [(1500, 1, "second")], VERSIONED_SCHEMA))
    table.compact()
    assert (
        len(old_ranges) > 3
        and len(old_ranges.items() - table.register().ranges.items()) == 1
    )
    note_counts = dict(spark.table(table.name).groupBy("note").count().collect())
    assert note_counts == {"first": 2999, "second": 1}


def test_key_range_can_grow_split_and_become_empty(spark, open_lake):
    table = open_lake().table("bronze", "numbers")
    all_ids_df = spark.range(-1000, 2000)
    table.replace(spark.range(0), "id")
    assert ids(open_lake().table("bronze", "numbers").read()) == []
    table.rewrite(all_ids_df, lambda _: all_ids_df)
    table.rewrite(spark.range(1), lambda df: df)
    assert len(table.register().ranges) > 3 and ids(spark.table(table.name)) == ids(
        all_ids_df
    )
    table.rewrite(all_ids_df, lambda df: df.filter("id = 7"))
    assert (
        ids(spark.table(table.name))
        == ids(open_lake().table("bronze", "numbers").read())
        == [7]
    )
    table.replace(spark.range(2))
    assert ids(spark.table(table.name)) == [0, 1]


def test_range_partitioned_write_avoids_sort(spark, lake, monkeypatch):
    plans = []
    original_write = tables.VersionedDirectories.write

    def capture_plan_and_write(self, df, *args, **kwargs):
        session, view = df.sparkSession, "rows_by_range"
        df.createOrReplaceTempView(view)
        target = lake.table("bronze", "planned").name
        session.sql(
            f"CREATE TABLE {target} (id long, {tables.RANGE} long) USING parquet "
            f"PARTITIONED BY ({tables.RANGE})"
        )
        plans.append(
            session.sql(f"EXPLAIN INSERT INTO {target} TABLE {view}").first()[0]
        )
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(tables.VersionedDirectories, "write", capture_plan_and_write)
    table = lake.table("bronze", "numbers")
    table.replace(spark.range(10_000), "id")
    assert len(table.register().ranges) > 16 and ids(table.read()) == list(
        range(10_000)
    )
    assert "WriteFiles" in plans[0] and "Sort [" not in plans[0]
