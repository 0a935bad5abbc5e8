"""The target table that flights are loaded into: its definition, and its form in shared storage."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from skyledger.operators.numbering import with_row_numbers
from skyledger.schemas import DELAY_CAUSES, FLIGHT_COLUMNS, FLIGHT_TYPES, build_schema
from skyledger.storage.folders import short_lived_scratch
from skyledger.storage.versioned import VersionedTable

# Mapping from flight column names to target column names.
TARGET_COLUMN_NAMES = {name: name for name in FLIGHT_COLUMNS} | {"flight_date": "date"}

# Maximum length of each string column in characters, including spaces. Nulls always pass.
MAX_TEXT_LENGTHS = {
    "airline": 10,
    "tail_number": 20,
    "origin_airport": 10,
    "destination_airport": 10,
    "cancellation_reason": 1,
    "day_part": 20,
}

# These columns are loaded as 32-bit floats and stored as doubles.
MEASURE_COLUMNS = [
    "departure_delay",
    "distance",
    "arrival_delay",
    *(f"{cause}_delay" for cause in DELAY_CAUSES),
]


@dataclass(frozen=True)
class TableLayout:
    """A target table's name and column types, excluding the generated ``id``."""

    name: str
    types: dict[str, DataType]
    unique_column: str | None = None

    @property
    def schema(self) -> StructType:
        """The full table schema, with ``id`` as the first column."""
        return build_schema(id=LongType(), **self.types)


_TARGET_TYPES = {
    TARGET_COLUMN_NAMES[name]: DoubleType() if name in MEASURE_COLUMNS else data_type
    for name, data_type in FLIGHT_TYPES.items()
} | {"is_long_haul": BooleanType(), "day_part": StringType()}

FLIGHTS_LAYOUT = TableLayout("flights", _TARGET_TYPES)
FLIGHT_REPORTS = TableLayout(
    "flight_reports", {"update_id": LongType()} | _TARGET_TYPES, "update_id"
)


class Target(ABC):
    """A table with generated unique IDs. All writes are atomic."""

    layout: TableLayout

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, including their IDs."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, assigning new IDs."""

    @abstractmethod
    def append(self, df: DataFrame, batch_id: str = "") -> None:
        """Append ``df`` with new IDs. Streams pass a ``batch_id`` to make replays idempotent."""

    @abstractmethod
    def keep_only(self, df: DataFrame) -> DataFrame:
        """Delete all rows not in ``df``, which must contain complete target rows with their IDs.

        Returns a snapshot of ``df``, including any extra columns, taken before the deletion.
        """

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the layout's columns and cast them to the target types.

        Strings that exceed the length limit fail the write instead of being truncated.
        """
        columns = []
        for name, data_type in self.layout.types.items():
            value = col(name).cast(data_type)
            if name in MAX_TEXT_LENGTHS:
                length_error = raise_error(
                    f"{name} is longer than {MAX_TEXT_LENGTHS[name]} characters"
                )
                value = when(
                    length(value) > MAX_TEXT_LENGTHS[name], length_error
                ).otherwise(value)
            columns.append(value.alias(name))
        return df.select(*columns)


class ParquetTarget(Target):
    """The target table in shared storage.

    Until its first change it holds the rows of ``initial``, which are read where they lie.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = FLIGHTS_LAYOUT,
        initial: DataFrame | None = None,
    ):
        self.layout = layout
        self._table = VersionedTable(spark, path, layout.schema)
        self._initial = initial

    def read(self) -> DataFrame:
        return self._initial if self._holds_initial_rows() else self._table.read()

    @short_lived_scratch()
    def replace(self, df: DataFrame) -> None:
        self._table.replace(self._with_new_ids(df))

    @short_lived_scratch()
    def append(self, df: DataFrame, batch_id: str = "") -> None:
        if self._table.has_written(batch_id):
            return
        append_df = self._with_new_ids(df)
        if self._holds_initial_rows():
            append_df = append_df.unionByName(self._initial)
        self._table.append(append_df, batch_id)

    def keep_only(self, df: DataFrame) -> DataFrame:
        # The table is read with an explicit schema, so extra columns in its files are ignored.
        return VersionedTable(df.sparkSession, self._table.path).replace(df)

    def _holds_initial_rows(self) -> bool:
        return self._initial is not None and not self._table.exists()

    def _with_new_ids(self, df: DataFrame) -> DataFrame:
        new_id = col("id") + self._last_id() + 1
        numbered_df = with_row_numbers(self._conform(df), "id")
        return numbered_df.select(new_id.alias("id"), *self.layout.types)

    def _last_id(self) -> int:
        # IDs increase with each commit, so only the latest non-empty commit is needed.
        commit_dfs = map(self._table.written_by, reversed(self._table.commits()))
        for df in [self._initial] if self._holds_initial_rows() else commit_dfs:
            max_id = df.agg(F.max("id")).first()[0]
            if max_id is not None:
                return max_id
        return 0
