"""Versioned model persistence.

A model is stored as one Parquet row containing its hyperparameters, input signature, scaling, trees
and a few input examples, so saves are atomic. Saving never overwrites an earlier version.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from fairlake.learning.forest import Forest
from fairlake.learning.settings import ForestSettings
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.profiling import preview
from fairlake.schema import LONG, DOUBLE, STRING, conform_to_schema, build_schema
from fairlake.sources.folders import VersionedDirectories

NUM_EXAMPLE_ROWS = 5

MODEL_COLUMNS = {
    "settings": STRING,
    "train_rows": LONG,
    "signature": STRING,
    "means": ArrayType(DOUBLE),
    "deviations": ArrayType(DOUBLE),
    "thresholds": ArrayType(ArrayType(DOUBLE)),
    "cuts": ArrayType(LONG),
    "leaves": ArrayType(DOUBLE),
}


def save_model(
    forest: Forest,
    model_dir: str,
    df: DataFrame,
    key_col: str,
    source: str | None = None,
) -> str:
    """Save ``forest`` as the next version in ``model_dir`` and return that version's path.

    Also records ``source`` and, as input examples, the rows of ``df`` with the lowest ``key_col``.
    """
    spark = df.sparkSession
    examples_df = conform_to_schema(
        preview(df, key_col, NUM_EXAMPLE_ROWS), forest.signature, "the example rows"
    )
    model_row = (
        json.dumps(asdict(forest.settings)),
        forest.train_rows,
        forest.signature.json(),
        forest.means,
        forest.deviations,
        list(forest.thresholds),
        forest.cuts.ravel().astype(np.int64),
        forest.leaves.ravel(),
        [example.asDict() for example in examples_df.collect()],
    )
    schema = build_schema(**MODEL_COLUMNS, examples=ArrayType(forest.signature))
    versions = VersionedDirectories(spark, model_dir, "version")
    return versions.path(
        versions.write(create_local_dataframe(spark, [model_row], schema), source)
    )


def latest_model_path(spark: SparkSession, model_dir: str) -> str | None:
    """Return the path of the latest model version in ``model_dir``, or None if there is none."""
    versions = VersionedDirectories(spark, model_dir, "version")
    committed = versions.complete()
    return versions.path(committed[-1]) if committed else None


def load_model(spark: SparkSession, path: str) -> Forest:
    """Load the model saved at ``path``."""
    arrow_table = (
        spark.read.schema(build_schema(**MODEL_COLUMNS)).parquet(path).toArrow()
    )
    model_row = {name: arrow_table[name][0] for name in MODEL_COLUMNS}
    settings = ForestSettings(**json.loads(model_row["settings"].as_py()))
    return Forest(
        settings,
        train_rows=model_row["train_rows"].as_py(),
        signature=StructType.fromJson(json.loads(model_row["signature"].as_py())),
        means=model_row["means"].values.to_numpy(),
        deviations=model_row["deviations"].values.to_numpy(),
        thresholds=[feature.values.to_numpy() for feature in model_row["thresholds"]],
        cuts=model_row["cuts"].values.to_numpy().reshape(settings.n_estimators, -1),
        leaves=model_row["leaves"]
        .values.to_numpy()
        .reshape(settings.n_estimators, -1, 2),
    )


def load_input_examples(spark: SparkSession, path: str) -> DataFrame:
    """Load the input examples of the model saved at ``path``."""
    return spark.read.parquet(path).select(inline("examples"))
