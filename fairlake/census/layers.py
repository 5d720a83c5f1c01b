"""Build the six medallion tables: a full and a biased variant each for bronze, silver and gold.

Each step reads one table and overwrites the next, so every step is idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fairlake.census import rules, views
from fairlake.census.rules import BIASED, FULL, VARIANTS
from fairlake.census.schemas import BRONZE_SCHEMA, KEY, LABEL
from fairlake.functions.text import is_dirty_label
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.encoding import Codebook
from fairlake.operators.features import is_complete
from fairlake.operators.joins import union_named_frames
from fairlake.operators.profiling import value_counts
from fairlake.schema import conform_to_schema
from fairlake.session import run_concurrently
from fairlake.sources.lake import LAYERS, Lake
from fairlake.sources.tables import Table

TABLE_NAMES = {FULL: "census", BIASED: "census_biased"}
# SQL predicates that select each variant from rows carrying the ``in_biased`` flag.
VARIANT_FILTERS = {FULL: "true", BIASED: "in_biased"}


def get_layer_table(lake: Lake, layer: str, variant: str) -> Table:
    return lake.table(layer, TABLE_NAMES[variant])


def write_raw(lake: Lake, raw_df: DataFrame) -> Table:
    """Overwrite the raw table with the unmodified source records."""
    table = lake.table("bronze", "raw_census")
    table.replace(raw_df)
    return table


def repair_in_place(table: Table) -> None:
    """Apply one normalization pass to the table's dirty labels, in place."""
    table.update({LABEL: rules.repaired_income()}, where=is_dirty_label(col(LABEL)))


def write_full_bronze(lake: Lake, raw_df: DataFrame) -> Table:
    """Normalize the labels in ``raw_df`` and overwrite the full bronze table."""
    lake.create_layers()
    table = get_layer_table(lake, "bronze", FULL)
    table.replace(
        rules.repair_labels(conform_to_schema(raw_df, BRONZE_SCHEMA, "the raw records"))
    )
    return table


def create_biased_view(lake: Lake) -> str:
    """Register the biased subset of the full bronze table as a temp view and return its name."""
    full_df = get_layer_table(lake, "bronze", FULL).read()
    return lake.offer_view("biased_census", rules.build_biased_variant(full_df))


def write_bronze(lake: Lake, raw_df: DataFrame) -> None:
    """Rebuild both bronze tables from raw records."""
    write_full_bronze(lake, raw_df)
    get_layer_table(lake, "bronze", BIASED).replace_as(
        f"SELECT * FROM {create_biased_view(lake)}"
    )


def write_silver(lake: Lake) -> None:
    """Rebuild each silver table from the corresponding bronze table."""
    _derive_layer(lake, "bronze", "silver", rules.clean)


def write_gold(lake: Lake, codebook: Codebook) -> None:
    """Rebuild each gold table from the corresponding silver table."""
    _derive_layer(lake, "silver", "gold", partial(rules.encode, codebook=codebook))


def write_all_layers(lake: Lake, raw_df: DataFrame, codebook: Codebook) -> None:
    """Rebuild all six tables from raw records."""
    write_bronze(lake, raw_df)
    write_silver(lake)
    write_gold(lake, codebook)


def ensure_gold(lake: Lake, data_dir: str) -> None:
    """Write the gold tables range-partitioned by key, unless already built from the same files."""
    fingerprint = views.gold_source_fingerprint(lake.spark, data_dir)

    def ensure_variant(variant: str) -> None:
        table = get_layer_table(lake, "gold", variant)
        if not table.is_from(fingerprint):
            gold_df = views.gold_rows(lake.spark, data_dir)
            table.replace(
                gold_df.filter(VARIANT_FILTERS[variant]).drop("in_biased"),
                KEY,
                fingerprint,
            )

    run_concurrently(
        lake.spark, *(partial(ensure_variant, variant) for variant in VARIANTS)
    )


def build_flagged_gold(raw_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Transform raw records to gold with ``in_biased`` in one projection, without staging tables."""
    bronze_df = rules.repair_labels(
        conform_to_schema(raw_df, BRONZE_SCHEMA, "the raw records")
    )
    flagged_df = bronze_df.withColumn("in_biased", rules.is_in_biased_variant())
    return rules.encode(rules.clean(flagged_df), codebook)


def _derive_layer(
    lake: Lake, source: str, target: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    def write_variant(variant: str) -> None:
        get_layer_table(lake, target, variant).replace(
            transform(get_layer_table(lake, source, variant).read())
        )

    run_concurrently(
        lake.spark, *(partial(write_variant, variant) for variant in VARIANTS)
    )


def read_layer(lake: Lake, layer: str) -> DataFrame:
    """Union both tables of a layer, adding a ``variant`` column."""
    return union_named_frames(
        "variant",
        {name: get_layer_table(lake, layer, name).read() for name in VARIANTS},
    )


def count_label_repairs(raw_df: DataFrame, unlabelled_count: int = 0) -> DataFrame:
    """Count records per label value at each ``stage``: before and after normalization.

    ``unlabelled_count`` is the number of additional null-label records not included in ``raw_df``.
    """
    unlabelled_rows = [(None, unlabelled_count)] if unlabelled_count else []
    counts_df = value_counts(raw_df, [LABEL])
    labels_df = counts_df.union(
        create_local_dataframe(raw_df.sparkSession, unlabelled_rows, counts_df.schema)
    ).select(
        "total", col(LABEL).alias("before"), rules.repaired_income().alias("after")
    )
    unpivoted_df = labels_df.unpivot("total", ["before", "after"], "stage", LABEL)
    return unpivoted_df.groupBy("stage", LABEL).agg(F.sum("total").alias("total"))


def reconcile_row_counts(lake: Lake) -> DataFrame:
    """Return row counts per table to verify that no layer dropped or added records."""

    def count_table_rows(layer: str, variant: str) -> DataFrame:
        df = get_layer_table(lake, layer, variant).read()
        is_high_income = col(LABEL) == (rules.HIGH_INCOME if layer == "bronze" else 1)
        is_woman = col("sex") == (rules.WOMAN if layer == "gold" else rules.FEMALE)
        return df.agg(
            count("*").alias("row_count"),
            count_if(is_high_income).alias("high_rows"),
            count_if(is_high_income & is_woman).alias("high_women"),
            count_if(~is_complete(df.columns)).alias("incomplete_rows"),
        )

    def count_layer_rows(layer: str) -> DataFrame:
        return union_named_frames(
            "variant",
            {variant: count_table_rows(layer, variant) for variant in VARIANTS},
        )

    return union_named_frames(
        "layer", {layer: count_layer_rows(layer) for layer in LAYERS}
    )
