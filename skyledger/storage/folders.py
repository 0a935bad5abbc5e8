"""Shared folders accessible to all executors, on any Hadoop-compatible file system."""

import copy
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from typing import Self
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MIN_BYTES_PER_TASK = 2**18

_scoped_temp_folders: ContextVar[list["Location"] | None] = ContextVar(
    "short_lived", default=None
)
_scratch_folders: WeakKeyDictionary[DataFrame, "Location"] = WeakKeyDictionary()


class Location:
    """A Hadoop path with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child._path = self._to_path(self._path, name)
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the recursive size of this path in bytes, or 0 if it does not exist."""
        if not self.exists():
            return 0
        return self._files.getContentSummary(self._path).getLength()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of this file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def create_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: Self) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if not self._files.exists(parent := target._path.getParent()):
            self._files.mkdirs(parent)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self._path} to {target._path}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in the current run."""
        self._files.delete(self._path, True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    configured_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="skyledger-")).as_uri()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared folder."""
    return (
        f"{get_shared_root(spark).rstrip('/')}/skyledger/{purpose}/{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """The caller's output folder, or a new one in shared storage if none is given."""
    return output_dir or new_folder_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates lineage and survives executor loss. It also gives the planner accurate size
    statistics, so it broadcasts the data only when it is small and avoids shuffling data that
    fits in a single task.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, "scratch")
    folder = Location(spark, path)
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    num_partitions = folder.size() // MIN_BYTES_PER_TASK + 1
    if num_partitions < spark.sparkContext.defaultParallelism:
        materialized_df = materialized_df.coalesce(num_partitions)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed.

    Other DataFrames are ignored, so caller-owned data is never deleted.
    """
    for df in dfs:
        if (folder := _scratch_folders.pop(df, None)) is not None:
            folder.remove()


@contextmanager
def short_lived_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the folders that ``materialize`` created in the block or decorated function.

    Yields a variant of ``materialize`` for results that must outlive this scope.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    temp_folders: list[Location] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
