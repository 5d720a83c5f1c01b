"""Jobs that run a single step of the layer pipeline in isolation to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from fairlake.census import layers, rules, views
from fairlake.census.schemas import (
    BRONZE_SCHEMA,
    ENCODED_COLUMNS,
    KEY,
    LABEL,
    SILVER_SCHEMA,
    UNUSED_COLUMNS,
    read_input,
)
from fairlake.functions.text import is_dirty_label
from fairlake.operators import cleaning, profiling
from fairlake.operators.joins import union_named_frames
from fairlake.sources.lake import LAYERS, Lake


def _load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.build_bronze_rows(spark, data_dir).select(*BRONZE_SCHEMA.names)


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.build_silver_rows(spark, data_dir).select(*SILVER_SCHEMA.names)


def dirty_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw labels that have a trailing dot or surrounding whitespace."""
    labels = read_input(spark, data_dir, "census").select(KEY, LABEL)
    return labels.filter(is_dirty_label(col(LABEL)))


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label with its repaired value."""
    repaired_income = rules.repaired_income().alias("repaired_income")
    return read_input(spark, data_dir, "census").select(KEY, LABEL, repaired_income)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per distinct label value, before and after the repair."""
    return layers.count_label_repairs(read_input(spark, data_dir, "census"))


def group_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze records per sex and income."""
    return profiling.value_counts(_load_bronze(spark, data_dir), ["sex", LABEL])


def sorted_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per sex and education, sorted by descending count within each sex."""
    counts = profiling.value_counts(
        read_input(spark, data_dir, "census"), ["sex", "education"]
    )
    return counts.orderBy("sex", desc("total"), "education")


def exclude_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the high-income women from the bronze records."""
    return rules.build_biased_variant(_load_bronze(spark, data_dir))


def create_layers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create the three layer namespaces, load the census and return each table's row count."""
    lake = lake or Lake.scratch(spark)
    layers.write_all_layers(
        lake,
        read_input(spark, data_dir, "census"),
        views.load_codebook(spark, data_dir),
    )

    def count_table_rows(namespace: str) -> DataFrame:
        catalog_tables = (
            table
            for table in spark.catalog.listTables(namespace)
            if not table.isTemporary
        )
        tables = {
            table.name: spark.table(f"{namespace}.{table.name}")
            for table in catalog_tables
        }
        row_count = count("*").alias("row_count")
        return union_named_frames(
            "table_name", {name: table.agg(row_count) for name, table in tables.items()}
        )

    return union_named_frames(
        "layer", {layer: count_table_rows(lake.namespace(layer)) for layer in LAYERS}
    )


def overwrite_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the full bronze table with the repaired census."""
    census = read_input(spark, data_dir, "census")
    return layers.write_full_bronze(lake or Lake.scratch(spark), census).read()


def scan_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Read the full gold table by its catalog name, building it first if needed."""
    lake = lake or Lake.scratch(spark)
    layers.ensure_gold(lake, data_dir)
    table = layers.get_layer_table(lake, "gold", rules.FULL)
    table.register()
    return spark.table(table.name)


def update_where(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the raw table, repair its dirty labels in place and return all rows."""
    table = layers.write_raw(
        lake or Lake.scratch(spark), read_input(spark, data_dir, "census")
    )
    layers.repair_in_place(table)
    return table.read()


def biased_view(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the full bronze table and query its biased variant through a temporary view."""
    lake = lake or Lake.scratch(spark)
    layers.write_full_bronze(lake, read_input(spark, data_dir, "census"))
    return spark.table(layers.create_biased_view(lake))


def replace_table_as(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create or replace the biased bronze table from a query on the biased view."""
    lake = lake or Lake.scratch(spark)
    layers.write_bronze(lake, read_input(spark, data_dir, "census"))
    return layers.get_layer_table(lake, "bronze", rules.BIASED).read()


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the bronze label as 1 for high income and 0 otherwise."""
    return cleaning.binarize(_load_bronze(spark, data_dir), LABEL, rules.HIGH_INCOME)


def drop_unused_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the four bronze columns that the model doesn't use."""
    return cleaning.drop_columns(_load_bronze(spark, data_dir), UNUSED_COLUMNS)


def fill_unemployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set occupation to "Unemployed" where workclass is "Never-worked"."""
    return rules.cleaning_rules()["unemployed"].apply(_load_bronze(spark, data_dir))


def fill_missing_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set workclass and occupation to "Not-Informed" where both are null or both are "?"."""
    return rules.cleaning_rules()["work_not_informed"].apply(
        _load_bronze(spark, data_dir)
    )


def fill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing native_country values with "Not-Informed"."""
    return rules.cleaning_rules()["country_not_informed"].apply(
        _load_bronze(spark, data_dir)
    )


def recode_south_korea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the ambiguous country "South" as "South Korea" where race is "Asian-Pac-Islander"."""
    return rules.cleaning_rules()["south_korea"].apply(_load_bronze(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the six categorical columns of the silver records using the codebook."""
    return views.load_codebook(spark, data_dir).encode(
        _load_silver(spark, data_dir), ENCODED_COLUMNS, KEY
    )


def encode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the silver sex column as 1 for male and 0 otherwise."""
    return cleaning.binarize(_load_silver(spark, data_dir), "sex", rules.MALE)
