"""Versioned Parquet tables that stay readable while a job replaces their contents.

Each write goes to a new directory and becomes visible only once its empty commit marker exists::

    rows/version=7/     data files, as plain Parquet
    commits/7.append.<label>

Files are never overwritten or deleted. Concurrent writers are not supported. The target table and
stage outputs use this format; use ``PlainTable`` for data read by external consumers.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.storage.folders import Location


class Commit(NamedTuple):
    """Metadata for a committed write."""

    version: int
    kind: str
    label: str


class VersionedTable:
    """A Parquet table in shared storage with all-or-nothing replace and append.

    Every write returns the rows it wrote, as read back. An append whose ``label`` is already
    committed is not written again, which makes a replayed batch harmless.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._root = Location(spark, path)
        self._schema = schema

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        markers = (name.split(".", 2) for name in (self._root / "commits").names())
        return sorted(
            Commit(int(version), kind, label) for version, kind, label in markers
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.commits())

    def has_written(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        active_commits = self._current()
        if not active_commits and self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._scan(active_commits)

    def written_by(self, commit: Commit) -> DataFrame:
        """Return the rows written by ``commit``."""
        return self._scan([commit])

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write("replace", df, "")

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` to the table."""
        return self._write("append", df, label)

    def superseded(self) -> list[str]:
        """List the directories of replaced or failed writes that a retention policy may delete."""
        active_versions = [commit.version for commit in self._current()]
        return [
            f"{self.path}/rows/version={version}"
            for version in self._versions()
            if version not in active_versions
            and version < max(active_versions, default=0)
        ]

    def _write(self, kind: str, df: DataFrame, label: str) -> DataFrame:
        self._schema = self._schema or df.schema
        commits = self.commits()
        commit = next(
            (commit for commit in commits if label and commit.label == label), None
        )
        if commit is None:
            version = (
                max([0, *self._versions(), *(commit.version for commit in commits)]) + 1
            )
            df.write.parquet(f"{self.path}/rows/version={version}")
            self._commit(commit := Commit(version, kind, label))
        return self.written_by(commit)

    def _commit(self, commit: Commit) -> None:
        (self._root / "commits" / ".".join(map(str, commit))).create_marker()

    def _current(self) -> list[Commit]:
        commits = self.commits()
        base_version = max(
            (commit.version for commit in commits if commit.kind == "replace"),
            default=0,
        )
        return [commit for commit in commits if commit.version >= base_version]

    def _versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix("version=")) for name in (self._root / "rows").names()
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(
            *(f"{self.path}/rows/version={c.version}" for c in commits)
        )
