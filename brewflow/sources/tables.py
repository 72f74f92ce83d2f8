"""Tables with full reads, overwrites and truncate-and-load, backed by a folder, the catalog or JDBC."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from brewflow.storage import CommitFolder


class Table(Protocol):
    def read(self) -> DataFrame:
        """Return all rows, in no particular order."""

    def replace(self, df: DataFrame, widths: Mapping[str, int] | None = None) -> None:
        """Overwrite the data and schema, creating the table if needed. Database tables enforce column ``widths``."""

    def refill(self, df: DataFrame) -> None:
        """Truncate the existing table and insert ``df``, preserving the table definition."""


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, reorder and cast columns to match the table's schema."""
    return df.to(table.read().schema)


@dataclass(frozen=True)
class FolderTable:
    """A versioned Parquet table in a folder.

    Every write atomically commits a full new version, so readers never see partial data and a failed load has no
    effect. Old versions are left to the storage retention policy. A plain Parquet file or folder can also be read.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        versions = CommitFolder(self.spark, self.path).commits()
        return self.spark.read.parquet(versions[-1].path if versions else self.path)

    def replace(self, df: DataFrame, widths: Mapping[str, int] | None = None) -> None:
        CommitFolder(self.spark, self.path).write(df)

    def refill(self, df: DataFrame) -> None:
        self.replace(_conform_to_schema(df, self))


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, widths: Mapping[str, int] | None = None) -> None:
        df.write.mode("overwrite").saveAsTable(self.name)

    def refill(self, df: DataFrame) -> None:
        _conform_to_schema(df, self).write.insertInto(self.name, overwrite=True)


@dataclass(frozen=True)
class JdbcTable:
    """A database table with an integer ``id``, read and written over at most ``connections`` connections.

    Rows are written to a staging table, then copied to the target in a single transaction. In databases that support
    transactional DDL, a failed write leaves the target unchanged. ``options``, such as ``user`` and ``password``, are
    passed to Spark's JDBC source.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read in parallel, partitioned by ``id`` range, with predicate pushdown and column pruning."""
        bounds_query = (
            f'SELECT MIN("id") AS lowest, MAX("id") AS highest FROM {self.name}'
        )
        min_id, max_id = self._reader().option("query", bounds_query).load().first()
        partition_options = {
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
            "numPartitions": self.connections,
        }
        return (
            self._reader()
            .options(dbtable=self.name, partitionColumn="id", **partition_options)
            .load()
        )

    def replace(self, df: DataFrame, widths: Mapping[str, int] | None = None) -> None:
        """Recreate the table from ``df``, with ``id`` as primary key and the columns in ``widths`` as ``VARCHAR``."""
        casts = {
            name: f'CAST("{name}" AS VARCHAR({width})) AS "{name}"'
            for name, width in (widths or {}).items()
        }
        columns = ", ".join(casts.get(name, f'"{name}"') for name in df.columns)
        with self._staged(df) as (staging_table, execute):
            if self._exists(self.name):
                execute(f"DROP TABLE {self.name}")
            execute(
                f"CREATE TABLE {self.name} AS SELECT {columns} FROM {staging_table} WITH NO DATA"
            )
            execute(f'ALTER TABLE {self.name} ALTER COLUMN "id" SET NOT NULL')
            execute(f"INSERT INTO {self.name} SELECT * FROM {staging_table}")
            execute(f'ALTER TABLE {self.name} ADD PRIMARY KEY ("id")')

    def refill(self, df: DataFrame) -> None:
        with self._staged(_conform_to_schema(df, self)) as (staging_table, execute):
            execute(f"TRUNCATE TABLE {self.name}")
            execute(f"INSERT INTO {self.name} SELECT * FROM {staging_table}")

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.options)
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, Callable[[str], object]]]:
        """Write ``df`` to a staging table. Yield its name and a function that executes SQL in a single transaction."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        write_options = {
            "url": self.url,
            "dbtable": staging_table,
            "numPartitions": self.connections,
            "batchsize": 10_000,
        }
        # Replace the column metadata so the staging table does not inherit VARCHAR lengths from a source database.
        staging_df = df.select(
            *[df[name].alias(name, metadata={"staged": True}) for name in df.columns]
        )
        try:
            staging_df.write.format("jdbc").options(**write_options).options(
                **self.options
            ).save()
            with closing(self._connect()) as connection:
                connection.setAutoCommit(False)
                try:
                    yield staging_table, connection.createStatement().execute
                    connection.commit()
                finally:
                    connection.rollback()
        finally:
            if self._exists(staging_table):
                with closing(self._connect()) as connection:
                    connection.createStatement().execute(f"DROP TABLE {staging_table}")

    def _exists(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
        return True

    def _connect(self) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        return java.sql.DriverManager.getConnection(self.url, properties)
