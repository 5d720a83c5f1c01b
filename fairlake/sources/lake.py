"""A data lake that stores a project's tables, models and stream checkpoints under one root."""

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairlake.operators.merging import MergeRule
from fairlake.session import new_scratch_dir
from fairlake.sources.folders import (
    make_dir,
    qualify_path,
    write_source_fingerprint,
    remove_at_exit,
    read_source_fingerprint,
)
from fairlake.sources.tables import (
    AppendOnlyTable,
    MergeTable,
    Storage,
    StreamTable,
    Table,
)

LAYERS = ("bronze", "silver", "gold")


class SourceChangedError(RuntimeError):
    """Raised when the lake holds results from another source that can't be isolated or rebuilt."""


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


class Lake:
    """Tables stored at ``root/<namespace>/<name>``, registered as ``<prefix><namespace>.<name>``.

    Lakes that share a catalog need different prefixes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        storage: Storage = Storage(),
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._prefix, self._storage = prefix, storage
        self._namespaces: set[str] = set()
        self._tables: dict[tuple[type, str, str], object] = {}
        self._lock = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create a uniquely prefixed lake in the shared directory, deleted on application exit."""
        root = new_scratch_dir(spark)
        make_dir(spark, root)
        remove_at_exit(spark, root)
        return cls(spark, root, prefix=f"scratch_{uuid.uuid4().hex[:12]}_")

    def require_source(self, name: str, source: str) -> None:
        """Record the ``source`` fingerprint for ``name`` on first use, and raise if it changes."""
        source_dir = self.folder("sources", _validate_identifier(name))
        stored_source = read_source_fingerprint(self.spark, source_dir)
        if stored_source is None:
            write_source_fingerprint(self.spark, source_dir, source)
        elif stored_source != source:
            raise SourceChangedError(
                f"{name} in {self.root} began with other input; use a new lake"
            )

    def namespace(self, namespace: str) -> str:
        """Create a namespace if it doesn't exist, and return its name in the catalog."""
        name = _validate_identifier(self._prefix + namespace)
        with self._lock:
            if name not in self._namespaces:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION :folder",
                    {"folder": self.folder(namespace)},
                )
                self._namespaces.add(name)
        return name

    def create_layers(self) -> None:
        """Create the bronze, silver and gold namespaces if they don't exist."""
        for layer in LAYERS:
            self.namespace(layer)

    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def stream_checkpoint(self, table_name: str) -> str:
        """Return the checkpoint location of the stream that writes to ``table_name``."""
        return self.folder("checkpoints", table_name.removeprefix(self._prefix))

    def table(self, namespace: str, name: str) -> Table:
        return self._open(Table, namespace, name, self._storage)

    def merge_table(self, namespace: str, name: str, rule: MergeRule) -> MergeTable:
        return self._open(MergeTable, namespace, name, self._storage, rule)

    def log_table(
        self, namespace: str, name: str, schema: StructType, key: str | None = None
    ) -> AppendOnlyTable:
        return self._open(AppendOnlyTable, namespace, name, schema, key)

    def stream_table(self, namespace: str, name: str) -> StreamTable:
        return self._open(StreamTable, namespace, name)

    def offer_view(self, name: str, df: DataFrame) -> str:
        """Create or replace a temporary view of ``df`` and return its name."""
        view_name = _validate_identifier(self._prefix + name)
        df.createOrReplaceTempView(view_name)
        return view_name

    def _open(self, table_cls: type, namespace: str, name: str, *args):
        cache_key = (table_cls, namespace, name)
        with self._lock:
            if cache_key not in self._tables:
                full_name = f"{self.namespace(namespace)}.{_validate_identifier(name)}"
                table_dir = self.folder(namespace, name)
                self._tables[cache_key] = table_cls(
                    self.spark, full_name, table_dir, *args
                )
            return self._tables[cache_key]
