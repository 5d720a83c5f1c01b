"""Sessions, shared scratch space and concurrent Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fairlake.sources.folders import remove_at_exit

T = TypeVar("T")


def build_session(app_name: str = "fairlake") -> SparkSession:
    """Get or create a UTC session. Master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone, so concurrent jobs are unaffected."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            session.conf.set(name, value)
    return session


def with_session_conf(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming ``df`` to a :func:`clone_session` session with ``settings``."""
    spark = df.sparkSession
    view_name = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        namespace = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, settings).table(f"{namespace}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = Path(tempfile.mkdtemp(prefix="fairlake-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/fairlake-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so its partitions survive executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        remove_at_exit(df.sparkSession, checkpoint_path.get())
    return checkpointed_df


def write_scratch(df: DataFrame) -> str:
    """Write ``df`` as Parquet to a new scratch directory that is deleted on application exit."""
    scratch_dir = new_scratch_dir(df.sparkSession)
    df.write.parquet(scratch_dir)
    remove_at_exit(df.sparkSession, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch directory that is deleted on application exit.

    Unlike a checkpoint, the copy is columnar, so later reads benefit from column pruning.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch(df))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
