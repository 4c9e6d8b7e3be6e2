"""Shared scratch storage and file system helpers that Spark's readers do not provide."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Force the _SUCCESS markers that ``list_committed_folders`` needs, regardless of cluster defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Folders allocated in the innermost active ``scratch_scope``, or None outside any scope.
_scoped_folders: ContextVar[list[tuple[Any, Any]] | None] = ContextVar(
    "scratch", default=None
)


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders created within this scope.

    A long-lived session should wrap each unit of work in a scope. Write or collect results before
    the scope exits, since they may read from those folders.
    """
    folders: list[tuple[Any, Any]] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, path in folders:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


class ScopedFrameCache:
    """A cache of DataFrames that may read scratch folders, built once per :func:`scratch_scope`."""

    def __init__(self) -> None:
        self._built: dict[str, tuple[object, DataFrame]] = {}
        self._lock = threading.RLock()

    def get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Get or build a DataFrame. Rebuild it if the scope changed, as its files may be gone."""
        scope = _scoped_folders.get()
        with self._lock:
            if name not in self._built or self._built[name][0] is not scope:
                self._built[name] = scope, build()
            return self._built[name][1]


def allocate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new folder under the session's shared checkpoint directory.

    The folder is deleted when the enclosing :func:`scratch_scope` exits, or else at shutdown.
    """
    folder = join_path(_scratch_root(spark), f"coverlake-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (folders := _scoped_folders.get()) is not None:
        folders.append((file_system, path))
    return join_path(folder, label)


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write ``df`` to a path from :func:`allocate_scratch_path` and read it back.

    This truncates the lineage of a reused result, and the copy survives executor loss. Parquet
    also provides size statistics for planning downstream joins and supports column pruning for
    each reader.
    """
    location = allocate_scratch_path(df.sparkSession, "step")
    df.write.options(**write_options).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_in_buckets(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Like :func:`materialize`, but bucket the copy so joins on ``join_keys`` do not shuffle it."""
    spark = df.sparkSession
    table_name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        num_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        df.repartition(num_buckets, *join_keys)
        .write.bucketBy(num_buckets, *join_keys)
        .sortBy(*join_keys)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=qualify_path(spark, allocate_scratch_path(spark, "buckets")),
    )
    # Bucketing metadata requires a catalog table. The resolved DataFrame keeps it after the drop.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, session-independent URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_committed_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the folders in ``location`` that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, join_path(location, "*", "_SUCCESS")
    )
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    """Return a fallback temp directory when no checkpoint directory is set. Local mode only."""
    return Path(tempfile.mkdtemp(prefix="coverlake-")).as_uri()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
