"""Directory utilities for any Hadoop-compatible file system configured in Spark."""

import hashlib
import re
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"
# Some clusters disable the success marker, so each write enables it explicitly.
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Fully qualify ``directory``. Readers and the catalog resolve relative paths differently."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.makeQualified(path).toString()


def _escape_glob(location: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", location)


def to_exact_glob(location: str) -> str:
    """Return a glob matching only ``location``. Streaming a single file requires a glob."""
    parent, slash, name = location.rstrip("/").rpartition("/")
    return f"{_escape_glob(parent)}{slash}{{{_escape_glob(name)}}}"


def _glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match the glob ``pattern``."""
    file_system, path = _resolve_hadoop_path(
        spark, f"{_escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def list_partition_dirs(
    spark: SparkSession, directory: str, column: str
) -> dict[str, str]:
    """Return the ``<column>=<value>`` paths under ``directory``, keyed by partition value."""
    return {
        path.rpartition("=")[2]: path
        for path in _glob_paths(spark, directory, f"{column}=*")
    }


def make_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)


def signature(*values: object) -> str:
    """Return a short hash of ``values`` for change detection."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def fingerprint_files(spark: SparkSession, *locations: str) -> str:
    """Return a :func:`signature` of all file paths, sizes and mtimes, without opening the files."""
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return signature(*files_df.agg(bit_xor(metadata_hash)).first())


def write_source_fingerprint(spark: SparkSession, directory: str, source: str) -> None:
    """Record in ``directory`` the fingerprint of the source data it was built from."""
    make_dir(spark, f"{directory}/_made_from/source={source}")


def read_source_fingerprint(spark: SparkSession, directory: str) -> str | None:
    return next(
        iter(list_partition_dirs(spark, f"{directory}/_made_from", "source")), None
    )


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains Spark's ``_SUCCESS`` marker."""
    return bool(_glob_paths(spark, directory, SUCCESS_MARKER))


def is_directory(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under ``directory``."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def remove_at_exit(spark: SparkSession, directory: str) -> None:
    """Mark a scratch directory created by this run for deletion on application exit."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.deleteOnExit(path)


class VersionedDirectories:
    """Write-once Parquet directories, versioned as ``<counter>=1``, ``<counter>=2`` and so on.

    A version is committed only once it has a success marker, so partial writes are never visible.
    Only one application may write at a time.
    """

    def __init__(self, spark: SparkSession, parent: str, counter: str):
        self._spark = spark
        self.parent = parent
        self.counter = counter
        self._written_here: list[int] = []
        self._writing = threading.Lock()

    def path(self, version: int) -> str:
        return f"{self.parent}/{self.counter}={version}"

    def complete(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._numbers(f"/{SUCCESS_MARKER}")

    def folders(self) -> dict[int, str]:
        """Return the committed directories keyed by version, in ascending order."""
        return {version: self.path(version) for version in self.complete()}

    def write(
        self,
        df: DataFrame,
        source: str | None = None,
        partitions: tuple[str, Sequence[int]] | None = None,
        **options: object,
    ) -> int:
        """Write the next version, record its ``source`` fingerprint and return its number.

        ``partitions`` is the partition column and all its values. Each value gets a subdirectory,
        even if the partition is empty.
        """
        with self._writing:
            version = max(self._numbers(), default=0) + 1
            version_dir, writer = self.path(version), df.write.mode("append").options(
                **options
            )
            if source:
                write_source_fingerprint(self._spark, version_dir, source)
            if partitions:
                column, values = partitions
                # A partitioned write of no rows creates no files; keep the schema in an empty one.
                empty_writer = (
                    df.drop(column).limit(0).write.option(MARKER_OPTION, False)
                )
                empty_writer.parquet(f"{version_dir}/{column}={values[0]}")
                for value in values[1:]:
                    make_dir(self._spark, f"{version_dir}/{column}={value}")
                writer = writer.partitionBy(column)
            writer.option(MARKER_OPTION, True).parquet(version_dir)
            self._written_here.append(version)
        return version

    def prune(self, keep: int) -> None:
        """Delete only versions written by this instance, retaining the latest ``keep`` of them."""
        while len(self._written_here) > keep:
            file_system, path = _resolve_hadoop_path(
                self._spark, self.path(self._written_here.pop(0))
            )
            file_system.delete(path, True)

    def _numbers(self, suffix: str = "") -> list[int]:
        paths = _glob_paths(self._spark, self.parent, f"{self.counter}=*{suffix}")
        return sorted(
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths
        )
