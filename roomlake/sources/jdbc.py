"""JDBC access to the web service's database. The driver JAR must be on Spark's classpath."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomlake.operators.rows import conform_to_schema


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, properties and concurrent connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        predicates: Sequence[str],
    ) -> DataFrame:
        """Read a table in parallel. Each row must match exactly one of the SQL ``predicates``."""
        properties = {**self.properties, "fetchsize": str(self.batch_rows)}
        df = spark.read.jdbc(
            self.url, table, predicates=list(predicates), properties=properties
        )
        return conform_to_schema(df, schema)

    def reload(self, df: DataFrame, table: str) -> None:
        """Atomically replace a table's rows, preserving its indexes and grants.

        Tasks load a staging table with batched inserts, then a single transaction replaces the
        target rows. A task retried after committing leaves duplicates in staging, which fails the
        row count check. The target table is created if it doesn't exist.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        properties = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
        }
        expected_count = df.count()
        df.limit(0).write.jdbc(self.url, table, mode="ignore", properties=properties)
        df.limit(0).write.jdbc(
            self.url, staging_table, mode="error", properties=properties
        )
        try:
            df.write.jdbc(self.url, staging_table, mode="append", properties=properties)
            with closing(self.connect(df.sparkSession)) as connection:
                _replace_from_staging(
                    connection, table, staging_table, df.columns, expected_count
                )
        finally:
            with closing(self.connect(df.sparkSession)) as connection:
                connection.createStatement().executeLargeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def connect(self, spark: SparkSession) -> JavaObject:
        """Open a ``java.sql.Connection`` for statements that Spark's JDBC writer can't execute."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _replace_from_staging(
    connection: JavaObject,
    table: str,
    staging_table: str,
    columns: Sequence[str],
    expected_count: int,
) -> None:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    column_list = ", ".join(
        f"{quote}{name.replace(quote, 2 * quote)}{quote}" for name in columns
    )
    connection.setAutoCommit(False)
    execute = connection.createStatement().executeLargeUpdate
    try:
        # Use DELETE because TRUNCATE commits implicitly in some databases and can't be rolled back.
        execute(f"DELETE FROM {table}")
        inserted_count = execute(
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
        )
        if inserted_count != expected_count:
            raise RuntimeError(
                f"{inserted_count} rows were staged for {table} instead of {expected_count}"
            )
    except BaseException:
        connection.rollback()
        raise
    connection.commit()
