"""Read and write relational database tables in parallel over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_local_temp_dir

SETTINGS_PREFIX = "spark.tillhouse.jdbc."
JDBC_BATCH_SIZE = "5000"


class IncompleteCopyError(RuntimeError):
    """Raised when a database table's row count differs from the number of rows written to it."""


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as ``user`` or ``createTableOptions``."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by the session's ``spark.tillhouse.jdbc.*`` settings, if any."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        connections = int(options.pop("connections", cls.connections))
        return (
            cls(options.pop("url"), options, connections) if "url" in options else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the Spark JVM, for trying out jobs locally. It opens no port."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Only local mode can use an embedded database; set {SETTINGS_PREFIX}url"
            )
        temp_dir = create_local_temp_dir()
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{temp_dir}/derby.log"
        )
        return cls(f"jdbc:derby:{temp_dir}/database;create=true")

    def read(self, spark: SparkSession, table: str, partition_col: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on an integer column.

        The first and last ranges are open-ended and the first includes nulls, so every row is read
        exactly once. Partitions are balanced if the column's values are uniformly distributed.
        """
        quoted_col = self._dialect(spark).quoteIdentifier(partition_col)
        lower_bound, upper_bound = self._ask(
            spark,
            f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}",
        )
        bounds = (int(lower_bound or 0), int(upper_bound or 0))
        return spark.read.jdbc(
            self.url,
            table,
            partition_col,
            *bounds,
            self.connections,
            properties=self._properties(),
        )

    def replace(self, table: str, rows: DataFrame, max_attempts: int = 3) -> None:
        """Create or replace a table in the connection's default schema. On failure, the existing table is preserved.

        Rows are written to a staging table, which is renamed to the target once complete. Each task commits
        independently, so a task that is retried after executor loss may insert duplicates. The row count is
        therefore validated, and the write is retried on a mismatch.
        """
        expected_count = rows.count()
        staging_table = f"{table}_tillhouse_new"
        writer = rows.write.option("numPartitions", self.connections)
        for _ in range(max_attempts):
            writer.jdbc(self.url, staging_table, "overwrite", self._properties())
            (actual_count,) = self._ask(
                rows.sparkSession,
                f"SELECT COUNT(*) AS stored_rows FROM {staging_table}",
            )
            if actual_count == expected_count:
                self._swap(rows.sparkSession, staging_table, table)
                return
        raise IncompleteCopyError(
            f"{staging_table} doesn't hold the {expected_count} rows written to it"
        )

    def _swap(self, spark: SparkSession, staging_table: str, table: str) -> None:
        """Swap in the staging table in one transaction. The old table is dropped last, in case renames auto-commit."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(
            self.url, table, spark._jvm.PythonUtils.toScalaMap(self._properties())
        )
        dialect = self._dialect(spark)
        backup_table = f"{table}_old_{uuid.uuid4().hex[:8]}"
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            ddl_statements = [self._rename(spark, staging_table, table)]
            if jdbc.JdbcUtils.tableExists(connection, options):
                ddl_statements = [
                    self._rename(spark, table, backup_table),
                    *ddl_statements,
                    dialect.dropTable(backup_table),
                ]
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for ddl in ddl_statements:
                        statement.executeUpdate(ddl)
                connection.commit()
            finally:
                connection.rollback()

    def _rename(self, spark: SparkSession, table: str, new_name: str) -> str:
        """Build the SQL to rename a table. Spark's Derby dialect generates unsupported syntax for unquoted names."""
        is_derby = self.url.startswith("jdbc:derby:")
        return (
            f"RENAME TABLE {table} TO {new_name}"
            if is_derby
            else self._dialect(spark).renameTable(table, new_name)
        )

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        return tuple(
            spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._properties())
            .load()
            .first()
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _properties(self) -> dict[str, str]:
        return {
            "fetchsize": JDBC_BATCH_SIZE,
            "batchsize": JDBC_BATCH_SIZE,
            **self.options,
        }
