"""Load the star schema over JDBC, using standard SQL supported by PostgreSQL 15 and Apache Derby."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from playstar.concurrency import map_concurrently
from playstar.schemas import Field, Table
from playstar.sources import files, scratch

URL_SETTING = "spark.playstar.jdbc.url"
STAGING_ATTEMPTS = 3
MIN_RANGE_ROWS = 10_000
MAX_RANGE_ROWS = 5_000_000

# DDL statements lock system tables and can deadlock when run concurrently.
_CHANGING_SCHEMA = threading.Lock()
_DERBY_CACHE_PAGES = 8_000
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}


@dataclass(frozen=True)
class Dialect:
    """A SQL dialect's unbounded text type and maximum number of code units per character.

    If ``locks_to_read`` is set, concurrent merges into a table can deadlock even on disjoint keys.
    """

    text_type: str
    units_per_character: int = 1
    locks_to_read: bool = False

    def type_of(self, column: Field) -> str:
        """Return a SQL type wide enough for every valid value of the column."""
        if column.type != "string":
            return _SQL_TYPES[column.type]
        if column.max_length is None:
            return self.text_type
        return f"VARCHAR({column.max_length * self.units_per_character})"


POSTGRESQL = Dialect("TEXT")
# Derby measures string length in UTF-16 code units, so an emoji counts as two.
DERBY = Dialect("CLOB", units_per_character=2, locks_to_read=True)


def build_ddl_statements(table: Table, dialect: Dialect = POSTGRESQL) -> list[str]:
    """Build the DDL for a table, including its constraints and an index on each foreign key."""

    def build_column_ddl(field: Field) -> str:
        parts = [_quote_identifier(field.name), dialect.type_of(field)]
        if field.required:
            parts.append("NOT NULL")
        if field.name == table.key:
            parts.append("PRIMARY KEY")
        if field.parent:
            parts.append(f"REFERENCES {field.parent}")
        return " ".join(parts)

    columns = ",\n    ".join(map(build_column_ddl, table.fields))
    return [f"CREATE TABLE {table.name} (\n    {columns}\n)"] + [
        f"CREATE INDEX {table.name}_by_{field.name} ON {table.name} ({_quote_identifier(field.name)})"
        for field in table.foreign_keys
    ]


@dataclass(frozen=True)
class Database:
    """A JDBC database that the driver and every executor can reach at ``url``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create_if_missing(self, table: Table) -> None:
        """Create the table with its constraints and indexes if it does not exist."""
        if not self.has_table(table.name):
            self.execute(*build_ddl_statements(table, self._dialect))

    def merge(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` by primary key. Timestamps are stored as UTC.

        Rows are range-partitioned by key, then staged and merged concurrently with one transaction
        per partition. The merge is idempotent, so an interrupted run can safely be retried.
        """
        for name in (field.name for field in table.fields if field.type == "timestamp"):
            utc_expr = f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01')"
            rows = rows.withColumn(name, expr(utc_expr))
        row_count = rows.count()
        parallelism = min(self.connections, row_count // MIN_RANGE_ROWS)
        num_partitions = max(1, parallelism, math.ceil(row_count / MAX_RANGE_ROWS))
        # Inserting in key order minimizes the cost of maintaining the primary key index.
        partitioned = rows.repartitionByRange(
            num_partitions, table.key
        ).sortWithinPartitions(table.key)
        partitioned = scratch.materialize(
            partitioned.withColumn("_range", spark_partition_id())
        )
        is_target_empty = (
            self._first_number(f"SELECT 1 FROM {table.name} FETCH FIRST ROW ONLY")
            is None
        )
        merge_lock = (
            threading.Lock()
            if self._dialect.locks_to_read and not is_target_empty
            else nullcontext()
        )

        def merge_partition(partition_id: int) -> None:
            with self._staged(
                table, partitioned.filter(col("_range") == partition_id).drop("_range")
            ) as staging_table:
                with merge_lock:
                    self.execute(
                        self._merge_statement(table, staging_table, is_target_empty)
                    )

        map_concurrently(
            self.spark, merge_partition, range(num_partitions), self.connections
        )
        scratch.release(partitioned)

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)

    def count(self, name: str) -> int:
        """Return the number of rows in a table."""
        return self._first_number(f"SELECT COUNT(*) FROM {name}")

    def has_table(self, name: str) -> bool:
        """Return True if the table exists in the connection's schema."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            tables = metadata.getTables(None, connection.getSchema(), stored_name, None)
            with closing(tables):
                return tables.next()

    @property
    def _dialect(self) -> Dialect:
        return DERBY if self.url.startswith("jdbc:derby:") else POSTGRESQL

    @contextmanager
    def _staged(self, table: Table, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a new staging table, yield its name, and drop it on exit.

        A task retried after committing writes duplicates, so a row count mismatch restarts staging.
        """
        expected_count = rows.count()
        text_type = self._dialect.text_type
        columns = ", ".join(
            f"{_quote_identifier(field.name)} {_SQL_TYPES.get(field.type, text_type)}"
            for field in table.fields
        )
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{table.name}_stage_{uuid.uuid4().hex[:12]}"
            with _CHANGING_SCHEMA:
                self.execute(f"CREATE TABLE {staging_table} ({columns})")
            try:
                rows.write.mode("append").jdbc(
                    self.url, staging_table, properties=dict(self.properties)
                )
                if self.count(staging_table) == expected_count:
                    yield staging_table
                    return
            finally:
                with _CHANGING_SCHEMA:
                    self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Staging '{table.name}' gave a wrong count {STAGING_ATTEMPTS} times."
        )

    def _merge_statement(
        self, table: Table, staging_table: str, is_target_empty: bool
    ) -> str:
        types = {
            _quote_identifier(field.name): self._dialect.type_of(field)
            for field in table.fields
        }
        cast_exprs = {
            name: f"CAST(s.{name} AS {sql_type})" for name, sql_type in types.items()
        }
        columns = ", ".join(cast_exprs)
        values = ", ".join(cast_exprs.values())
        if is_target_empty:
            return f"INSERT INTO {table.name} ({columns}) SELECT {values} FROM {staging_table} s"
        key = _quote_identifier(table.key)
        updates = ", ".join(
            f"{name} = {value}" for name, value in cast_exprs.items() if name != key
        )
        return (
            f"MERGE INTO {table.name} t USING {staging_table} s ON t.{key} = {cast_exprs[key]} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )

    def _first_number(self, query: str) -> int | None:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(query)
            return result.getLong(1) if result.next() else None

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.playstar.jdbc.url``.

    If unset, local mode falls back to an embedded Derby database in scratch space, which is shut
    down on exit. Other processes cannot access it, so the setting is required on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    url = _new_embedded_url(spark)
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby throws an exception even on a successful shutdown.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _new_embedded_url(spark: SparkSession) -> str:
    if not scratch.is_local_mode(spark):
        raise ValueError(
            f"Set {URL_SETTING} to a database that every executor can reach."
        )
    dir_uri = urlparse(
        files.qualify_path(spark, scratch.create_scratch_dir(spark, "database"))
    )
    if dir_uri.scheme != "file":
        raise ValueError(
            f"Set {URL_SETTING}: Derby cannot run on {dir_uri.scheme} storage."
        )
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.file", files.join_path(dir_uri.path, "derby.log")
    )
    properties.putIfAbsent("derby.storage.pageCacheSize", str(_DERBY_CACHE_PAGES))
    return f"jdbc:derby:{files.join_path(dir_uri.path, 'star')}"


def _quote_identifier(name: str) -> str:
    return f'"{name}"'
