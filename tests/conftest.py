import uuid

import pytest
from pyspark.sql import SparkSession

from fairlake import Lake, Storage
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def open_lake(spark, tmp_path):
    """Return a factory that reopens the same lake, simulating a restart with an empty catalog."""

    def _open_lake(**storage):
        prefix = f"test_{uuid.uuid4().hex[:8]}_"
        # Use small partitions so that even the smallest tables span several key ranges.
        storage = Storage(**{"rows_per_range": 300} | storage)
        return Lake(spark, str(tmp_path / "lake"), prefix, storage)

    return _open_lake


@pytest.fixture
def lake(open_lake):
    return open_lake()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))
