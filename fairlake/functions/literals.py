"""Literal columns built from Python lists and dictionaries."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal from ``value``, avoiding the per-element JVM calls made by ``lit``."""
    return from_json(lit(json.dumps(value)), data_type)
