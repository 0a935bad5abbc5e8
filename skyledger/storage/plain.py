"""Output tables that any Parquet reader can read from a stable path.

Spark's overwrite mode deletes the old data before writing the new data. This module stages each
write next to the table and moves it into place only when complete, so a failed write leaves the old
data readable. The working files for table ``<folder>/<name>`` are in ``<folder>/_work/<name>``::

    staged/<write_id>/       staged data waiting to be moved into the table
    ready/<write_id>...      marker for a committed write that is not yet fully moved
    done/<label>             marker for a completed write
    replaced/<write_id>/     data from an earlier run, archived and never deleted

Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.session import default_settings
from skyledger.storage.folders import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROOT_PARTITION = "."

# Even a small write can span many partitions, so use several tasks to open the output files.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def get_work_folder(path: str) -> str:
    """Return the folder for the staging data, markers and archives of the table at ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_work/{name}"


def list_replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the archived data folders of the table at ``path``, for use in retention cleanup."""
    archive_path = f"{get_work_folder(path)}/replaced"
    return [
        f"{archive_path}/{name}"
        for name in sorted(Location(spark, archive_path).names())
    ]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = PlainTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


class PlainTable:
    """A Parquet table with staged writes, optionally partitioned by ``partition_by``.

    The partition column must contain dates, flags or hex digits. Writes are idempotent per
    ``label``, so replaying a batch is a no-op. Opening the table completes any committed write that
    was interrupted while being moved into place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._folder = Location(spark, path)
        self._work = Location(spark, get_work_folder(path))
        self._made_here: set[str] = set()
        if not self._work.exists() and self._folder.names():
            raise FileExistsError(
                f"{path} holds files that no job of this library has written"
            )
        for marker in (self._work / "ready").names():
            self._move_into_place(marker)
        # Only data written by this instance may be deleted on overwrite, not recovered writes.
        self._made_here.clear()

    def exists(self) -> bool:
        """Return whether the table has at least one completed write."""
        return (self._work / "done").exists() and self._folder.exists()

    def has_written(self, label: str) -> bool:
        """Return whether the write with this label has completed."""
        return bool(label) and (self._work / "done" / label).exists()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition folder names for the rows in ``df``."""
        values = df.select(col(self._partition_by).cast("string")).distinct().collect()
        return [
            f"{self._partition_by}={value or _NULL_PARTITION}" for (value,) in values
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all). The result is valid until they are replaced."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{name}"
                for name in partitions
                if (self._folder / name).exists()
            ]
        reader = self._spark.read.schema(self._schema)
        reader = reader.option("basePath", self.path) if paths else reader
        return reader.parquet(*paths).select(*self._schema.names)

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        partitions: Collection[str] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the table with ``df``.

        If ``partitions`` is given, overwrite only those partitions and the ones present in ``df``.
        Pass ``gather=False`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        mode = "whole" if partitions is None else "partitions"
        self._write(df, label, mode, partitions or [], gather)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._write(df, label, "append", [], gather=True)

    def _write(
        self,
        df: DataFrame,
        label: str,
        mode: str,
        partitions_to_clear: Collection[str],
        gather: bool,
    ) -> None:
        if self.has_written(label):
            return
        write_id = uuid.uuid4().hex
        partition_cols = [self._partition_by] if self._partition_by else []
        df = df.select(*self._schema.names)
        df = df.hint("rebalance", *partition_cols) if partition_cols and gather else df
        with default_settings(
            df.sparkSession, _SMALL_PARTITION_SETTINGS if partition_cols else {}
        ):
            df.write.partitionBy(*partition_cols).parquet(
                f"{get_work_folder(self.path)}/staged/{write_id}"
            )
        for partition in partitions_to_clear:
            (self._work / f"staged/{write_id}/{partition}").create_folder()
        marker = f"{write_id}.{mode}.{label or write_id}"
        self._commit(marker)
        self._move_into_place(marker)
        (self._work / "staged" / write_id).remove()

    def _commit(self, marker: str) -> None:
        (self._work / "ready" / marker).create_marker()

    def _move_into_place(self, marker: str) -> None:
        """Move a committed write into the table.

        Safe to retry after an interruption, because each step moves data out of the staging folder.
        """
        write_id, mode, label = marker.split(".", 2)
        staging_dir = self._work / "staged" / write_id
        archive_dir = self._work / "replaced" / write_id
        if mode == "whole":
            self._swap(_ROOT_PARTITION, staging_dir, archive_dir)
        else:
            self._folder.create_folder()
            partitions = (
                _list_data_entries(staging_dir)
                if self._partition_by
                else [_ROOT_PARTITION]
            )
            for partition in partitions:
                if mode == "partitions":
                    self._swap(partition, staging_dir, archive_dir)
                else:
                    for file in _list_data_entries(staging_dir / partition):
                        (staging_dir / partition / file).move_to(
                            self._folder / partition / file
                        )
        (self._work / "ready" / marker).move_to(self._work / "done" / label)

    def _swap(
        self, partition: str, staging_dir: Location, archive_dir: Location
    ) -> None:
        source = staging_dir / partition
        destination = self._folder / partition
        if not source.exists():
            return
        if self._made_here & {partition, _ROOT_PARTITION}:
            destination.remove()
        elif destination.exists():
            destination.move_to(archive_dir / partition)
        self._made_here.discard(partition)
        if source.names():
            source.move_to(destination)
            self._made_here.add(partition)


def _list_data_entries(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
