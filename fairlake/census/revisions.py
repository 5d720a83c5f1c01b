"""Upsert corrected and late-arriving records into the stored tables without a full reload.

Each revision is a full record. The latest ``revised_at`` takes precedence, with ties broken by
the highest ``revision_id``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from fairlake.census.layers import (
    VARIANT_FILTERS,
    TABLE_NAMES,
    build_flagged_gold,
    get_layer_table,
)
from fairlake.census.rules import VARIANTS
from fairlake.census.schemas import INPUT_SCHEMAS, KEY
from fairlake.operators.encoding import Codebook
from fairlake.operators.joins import union_named_frames
from fairlake.operators.merging import (
    apply_changes,
    latest_per_key,
    compute_net_changes,
    keep_latest_rule,
)
from fairlake.session import run_concurrently, materialize
from fairlake.sources.folders import signature
from fairlake.sources.lake import Lake
from fairlake.sources.tables import MergeTable

VERSION_COLUMNS = ("revised_at", "revision_id")
REVISION_MERGE_RULE = keep_latest_rule(KEY, VERSION_COLUMNS)


def winning_revisions(revisions_df: DataFrame) -> DataFrame:
    return latest_per_key(revisions_df, [KEY], VERSION_COLUMNS)


def get_or_create_merge_table(lake: Lake, initial_df: DataFrame) -> MergeTable:
    """Return the raw merge target for revisions, creating it from ``initial_df`` if needed.

    Each record stores its revision version so that stale, out-of-order revisions can be detected.
    """
    table = lake.merge_table("bronze", "revised_census", REVISION_MERGE_RULE)
    if not table.exists():
        revision_schema = INPUT_SCHEMAS["census_revisions"]
        null_versions = {
            name: lit(None).cast(revision_schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        table.replace(initial_df.withColumns(null_versions))
    return table


def refresh_gold(lake: Lake, revisions_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Incrementally refresh both gold tables and return the net changes by ``variant``.

    The latest applied revision per key is tracked in the lake. Only newer revisions are cleaned
    and encoded, and only the affected key ranges are read and rewritten.
    """
    gold_tables = {
        variant: get_layer_table(lake, "gold", variant) for variant in VARIANTS
    }
    for gold_table in gold_tables.values():
        if not gold_table.register().ranges:
            gold_table.replace(gold_table.read(), KEY)
    incoming_df = materialize(winning_revisions(revisions_df))
    # Rebuilt gold tables have no revisions applied, so a rebuild invalidates the tracked state.
    fingerprint = signature(
        *(gold_table.location() for gold_table in gold_tables.values())
    )
    state_table, pending_df = lake.table("bronze", "winning_revisions"), incoming_df
    if has_valid_state := state_table.is_from(fingerprint):
        applied_df = state_table.read_around(incoming_df.select(KEY))
        applied_df = applied_df.select(KEY, struct(*VERSION_COLUMNS).alias("known"))
        is_newer = col("known").isNull() | (struct(*VERSION_COLUMNS) > col("known"))
        pending_df = materialize(
            incoming_df.join(applied_df, KEY, "left")
            .filter(is_newer)
            .select(*incoming_df.columns)
        )
    revised_df = build_flagged_gold(pending_df, codebook)

    def refresh_variant(variant: str) -> DataFrame:
        gold_table = gold_tables[variant]
        changes_table = lake.table("gold", f"{TABLE_NAMES[variant]}_changes")
        existing_df = gold_table.read_around(pending_df.select(KEY))
        changes_table.replace(
            compute_net_changes(
                existing_df, revised_df, KEY, expr(VARIANT_FILTERS[variant])
            )
        )
        changes_df = changes_table.read()
        gold_table.rewrite(
            changes_df.select(KEY), lambda df: apply_changes(df, changes_df, KEY)
        )
        return changes_df

    change_dfs = run_concurrently(
        lake.spark, *(partial(refresh_variant, variant) for variant in VARIANTS)
    )
    # Commit the state last so that the revisions are reprocessed if the run is interrupted.
    if has_valid_state:
        state_table.rewrite(
            pending_df.select(KEY), lambda df: REVISION_MERGE_RULE.apply(df, pending_df)
        )
    else:
        state_table.replace(pending_df, KEY, fingerprint)
    return union_named_frames("variant", dict(zip(VARIANTS, change_dfs)))
