"""JDBC implementation of the target table.

Spark commits each partition of a JDBC write independently, so a failed job leaves partial data and
a retried task may write duplicates. Rows are therefore written in parallel to a staging table, then
inserted into the target in a single transaction. The SQL targets both PostgreSQL and Derby.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from skyledger.storage.folders import materialize, short_lived_scratch
from skyledger.storage.target import (
    FLIGHTS_LAYOUT,
    MAX_TEXT_LENGTHS,
    TableLayout,
    ParquetTarget,
    Target,
)

INDEXED_COLUMNS = [
    "airline",
    "origin_airport",
    "destination_airport",
    "date",
    "day_part",
]

_SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
}

# SQLSTATE for "no such table" in the standard, PostgreSQL and Derby, and Derby's "no such schema".
_TABLE_NOT_FOUND_SQLSTATES = {"42S02", "42P01", "42X05", "42Y07"}


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings for the target database.

    ``properties`` are Spark JDBC options, such as ``user`` and ``password``; they are never
    persisted or printed. ``table`` overrides the default target table name. ``connections`` limits
    the number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str | None = None
    connections: int = 16


def open_target(
    spark: SparkSession,
    output_dir: str,
    database: DatabaseConfig | None = None,
    layout: TableLayout = FLIGHTS_LAYOUT,
    initial: DataFrame | None = None,
) -> Target:
    """Open the target table in ``database``, or as Parquet in ``output_dir`` if none is given.

    A new table is seeded with the rows and IDs of ``initial`` if given, and is otherwise empty.
    """
    if database is None:
        return ParquetTarget(
            spark, f"{output_dir}/target/{layout.name}", layout, initial
        )
    target = JdbcTarget(spark, database, layout)
    if not target.exists():
        target.create(initial)
    return target


def build_table_ddl(table: str, layout: TableLayout, first_id: int = 1) -> list[str]:
    """Return the DDL statements that create a target table and its indexes."""
    columns = [
        f'"id" BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH {first_id}) PRIMARY KEY'
    ]
    for name, data_type in layout.types.items():
        max_length = MAX_TEXT_LENGTHS.get(name)
        sql_type = (
            f"VARCHAR({max_length})"
            if max_length
            else _SQL_TYPES[data_type.simpleString()]
        )
        constraint = " NOT NULL UNIQUE" if name == layout.unique_column else ""
        columns.append(f'"{name}" {sql_type}{constraint}')
    columns_sql = ",\n".join(f"    {column}" for column in columns)
    unqualified_name = table.rpartition(".")[2]
    return [
        f"CREATE TABLE {table} (\n{columns_sql}\n)",
        *(
            f'CREATE INDEX {unqualified_name}_by_{name} ON {table} ("{name}")'
            for name in INDEXED_COLUMNS
        ),
    ]


class JdbcTarget(Target):
    """A database target table. Replayed batches are deduplicated on the layout's unique column."""

    def __init__(
        self,
        spark: SparkSession,
        database: DatabaseConfig,
        layout: TableLayout = FLIGHTS_LAYOUT,
    ):
        self.layout = layout
        self._spark = spark
        self._database = database
        self._table = database.table or layout.name
        if not re.fullmatch(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", self._table):
            raise ValueError(f"Not a plain table name: {self._table!r}")

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        try:
            with self._transaction() as statement:
                statement.executeQuery(f"SELECT 1 FROM {self._table} WHERE 1 = 0")
        except Py4JJavaError as error:
            gateway = self._spark.sparkContext._gateway
            cause = error.java_exception
            is_sql_error = is_instance_of(gateway, cause, "java.sql.SQLException")
            if is_sql_error and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def create(self, initial: DataFrame | None = None) -> None:
        """Create the table and its indexes, loading the rows and IDs of ``initial`` if given."""
        if initial is None:
            self._execute(*build_table_ddl(self._table, self.layout))
            return
        max_id = initial.agg(F.max("id")).first()[0] or 0
        ddl = build_table_ddl(self._table, self.layout, first_id=max_id + 1)
        with self._staged(initial) as staging_table:
            self._execute(*ddl, self._insert(staging_table, initial.columns))

    def read(self) -> DataFrame:
        bounds = self._id_cuts()
        predicates = [
            f'"id" >= {start} AND "id" < {end}' for start, end in pairwise(bounds)
        ]
        predicates += (
            [f'"id" < {bounds[0]}', f'"id" >= {bounds[-1]}'] if bounds else ["1 = 1"]
        )
        options = {"fetchsize": "10000", **self._database.properties}
        df = self._spark.read.jdbc(
            self._database.url, self._table, predicates=predicates, properties=options
        )
        return df.select([df[f.name].cast(f.dataType) for f in self.layout.schema])

    @short_lived_scratch()
    def replace(self, df: DataFrame) -> None:
        with self._staged(self._numbered(df)) as staging_table:
            self._execute(
                f"DELETE FROM {self._table}",
                self._insert(staging_table, [*self.layout.types]),
            )

    @short_lived_scratch()
    def append(self, df: DataFrame, batch_id: str = "") -> None:
        key = self.layout.unique_column
        if batch_id and not key:
            raise ValueError(
                f"{self._table} has no unique column to tell a replayed batch by"
            )
        with self._staged(self._numbered(df)) as staging_table:
            insert_sql = self._insert(staging_table, [*self.layout.types])
            if key:
                exists_sql = f'SELECT 1 FROM {self._table} held WHERE held."{key}" = staged."{key}"'
                insert_sql += f" WHERE NOT EXISTS ({exists_sql})"
            self._execute(insert_sql)

    def keep_only(self, df: DataFrame) -> DataFrame:
        # Snapshot the IDs before evaluating ``df`` so concurrently inserted rows are never deleted.
        existing_ids_df = materialize(self.read().select("id"))
        retained_df = materialize(df)
        with self._staged(
            existing_ids_df.join(retained_df, "id", "left_anti")
        ) as staging_table:
            self._execute(
                f'DELETE FROM {self._table} WHERE "id" IN (SELECT "id" FROM {staging_table})'
            )
        return retained_df

    def _numbered(self, df: DataFrame) -> DataFrame:
        # Materialize the IDs before staging so that a retried task writes identical rows.
        return materialize(
            self._conform(df).withColumn("id", monotonically_increasing_id())
        )

    def _insert(self, staging_table: str, columns: list[str]) -> str:
        """Build the INSERT statement that copies deduplicated staging rows into the target."""
        # In some databases Spark stages strings as CLOBs, which cannot be compared.
        select_list = ", ".join(
            (
                f'CAST("{name}" AS VARCHAR(255)) AS "{name}"'
                if name in MAX_TEXT_LENGTHS
                else f'"{name}"'
            )
            for name in self.layout.schema.names
        )
        columns_sql = ", ".join(f'"{name}"' for name in columns)
        distinct_sql = f"SELECT DISTINCT {select_list} FROM {staging_table}"
        return f"INSERT INTO {self._table} ({columns_sql}) SELECT {columns_sql} FROM ({distinct_sql}) staged"

    def _id_cuts(self) -> list[int]:
        """Return the ID boundaries that split the table into one partition per connection.

        IDs can have large gaps, so equal-width ranges would produce skewed partitions. Instead,
        the range with the most rows is repeatedly bisected. Each query uses the primary key index.
        """
        with self._transaction() as statement:

            def get_range_stats(predicate: str) -> tuple[int, int, int]:
                result_set = statement.executeQuery(
                    f'SELECT COUNT(*), MIN("id"), MAX("id") FROM {self._table} WHERE {predicate}'
                )
                result_set.next()
                return (
                    result_set.getLong(1),
                    result_set.getLong(2),
                    result_set.getLong(3),
                )

            ranges = [get_range_stats("1 = 1")]
            while len(ranges) < self._database.connections and ranges[-1][0] > 1:
                _, min_id, max_id = ranges.pop()
                midpoint = (min_id + max_id) // 2
                ranges.append(get_range_stats(f'"id" BETWEEN {min_id} AND {midpoint}'))
                ranges.append(
                    get_range_stats(f'"id" BETWEEN {midpoint + 1} AND {max_id}')
                )
                ranges.sort()
        return sorted(min_id for _, min_id, _ in ranges)[1:]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield the table name and drop the table on exit."""
        staging_table = f"{self._table}_stage_{uuid.uuid4().hex[:12]}"
        options = {
            "batchsize": "10000",
            "numPartitions": str(self._database.connections),
        }
        options.update(self._database.properties)
        df.limit(0).write.jdbc(self._database.url, staging_table, properties=options)
        try:
            df.write.jdbc(
                self._database.url, staging_table, mode="append", properties=options
            )
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _execute(self, *sql_statements: str) -> None:
        with self._transaction() as statement:
            for sql in sql_statements:
                statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a ``java.sql.Statement``, committing on success and rolling back on error."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self) -> JavaObject:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self._database.properties))
        driver_class = self._database.properties.get("driver")
        if driver_class is None:
            return java.sql.DriverManager.getConnection(self._database.url, properties)
        # Classes added with --jars are visible only to the thread's context class loader.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            loader.loadClass(driver_class)
            .newInstance()
            .connect(self._database.url, properties)
        )
