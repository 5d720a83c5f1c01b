"""Schema definitions for all input tables and layers."""

from pyspark.sql import DataFrame, SparkSession

from fairlake.schema import (
    TIMESTAMP,
    LONG,
    DOUBLE,
    STRING,
    conform_to_schema,
    build_schema,
)
from fairlake.sources.folders import fingerprint_files

# Primary key. Never used as a feature.
KEY = "row_id"
LABEL = "income"

ATTRIBUTE_TYPES = {
    "age": LONG,
    "workclass": STRING,
    "fnlwgt": LONG,
    "education": STRING,
    "education_num": LONG,
    "marital_status": STRING,
    "occupation": STRING,
    "relationship": STRING,
    "race": STRING,
    "sex": STRING,
    "capital_gain": LONG,
    "capital_loss": LONG,
    "hours_per_week": LONG,
    "native_country": STRING,
}
TEXT_COLUMNS = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == STRING
)
NUMERIC_COLUMNS = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == LONG
)

# Attributes dropped in the silver layer. The remaining ten are the model's features.
UNUSED_COLUMNS = ("fnlwgt", "education", "capital_gain", "capital_loss")
FEATURES = tuple(name for name in ATTRIBUTE_TYPES if name not in UNUSED_COLUMNS)
# Categorical features that the gold layer encodes with the codebook.
ENCODED_COLUMNS = tuple(
    name for name in FEATURES if name in TEXT_COLUMNS and name != "sex"
)

RAW_LINE_SCHEMA = build_schema(**ATTRIBUTE_TYPES, income=STRING)
BRONZE_SCHEMA = build_schema(row_id=LONG, **ATTRIBUTE_TYPES, income=STRING)
SILVER_SCHEMA = build_schema(
    row_id=LONG, **{name: ATTRIBUTE_TYPES[name] for name in FEATURES}, income=LONG
)
GOLD_SCHEMA = build_schema(**dict.fromkeys(SILVER_SCHEMA.names, LONG))

INPUT_SCHEMAS = {
    "census": build_schema(row_id=LONG, **ATTRIBUTE_TYPES, income=STRING, area_id=LONG),
    "census_features": build_schema(row_id=LONG, **ATTRIBUTE_TYPES),
    "census_targets": build_schema(row_id=LONG, income=STRING),
    "census_lines": build_schema(line_id=LONG, file_name=STRING, line_text=STRING),
    "census_revisions": build_schema(
        revision_id=LONG,
        revised_at=TIMESTAMP,
        row_id=LONG,
        **ATTRIBUTE_TYPES,
        income=STRING,
        area_id=LONG,
    ),
    "category_codes": build_schema(
        column_name=STRING, category=STRING, category_code=LONG
    ),
    "prediction_log": build_schema(
        prediction_id=LONG,
        model_name=STRING,
        row_id=LONG,
        prediction=LONG,
        probability=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    "experiment_runs": build_schema(
        run_id=STRING,
        parent_run_id=STRING,
        experiment=STRING,
        run_name=STRING,
        run_status=STRING,
        started_at=TIMESTAMP,
    ),
    "run_params": build_schema(run_id=STRING, param_name=STRING, param_value=STRING),
    "run_metrics": build_schema(
        run_id=STRING, metric_name=STRING, metric_value=DOUBLE, logged_at=TIMESTAMP
    ),
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table, either a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def input_fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a fingerprint of the given input tables that changes whenever their files change."""
    return fingerprint_files(
        spark, *(input_path(data_dir, name) for name in table_names)
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(input_path(data_dir, table_name)),
        INPUT_SCHEMAS[table_name],
        table_name,
    )
