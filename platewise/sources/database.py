"""JDBC access to the services' live database. The JDBC driver jar must be on the classpath."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

OPTIMISTIC_LOCK_COLUMN = "expected_updated_at"


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are passed to Spark's JDBC source; ``connections`` caps parallel connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by ``id`` range."""
        predicates = build_uuid_predicates(self.connections)
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )
        return df.toDF(*map(str.lower, df.columns))

    def apply(self, changes_by_table: Mapping[str, DataFrame]) -> dict[str, int]:
        """Upsert rows by ``id`` into all tables in one transaction and return the affected row count per table.

        A row with ``expected_updated_at`` is updated only if the stored ``updated_at`` still matches; a row without it
        is inserted only if its id does not exist. Executors first load staging tables unique to this call in parallel.
        """
        build_statements = (
            postgres_statements if self._speaks_postgres else standard_statements
        )
        steps: list[tuple[str, str]] = []
        with ExitStack() as cleanup:
            for table, df in changes_by_table.items():
                staging = f"{table}_{uuid.uuid4().hex[:12]}"
                create_staging, *upserts = build_statements(
                    table, staging, df.drop(OPTIMISTIC_LOCK_COLUMN).columns
                )
                self.execute(create_staging)
                cleanup.callback(self.execute, f"DROP TABLE {staging}")
                staged_df = (
                    df
                    if "updated_at" in df.columns
                    else df.drop(OPTIMISTIC_LOCK_COLUMN)
                )
                writer = staged_df.write.option("numPartitions", self.connections)
                writer.jdbc(
                    self.url, staging, mode="append", properties=self._properties
                )
                steps += [(table, statement) for statement in upserts]
            counts = self.execute(*[statement for _, statement in steps])
        return {
            table: sum(
                count for (target, _), count in zip(steps, counts) if target == table
            )
            for table in changes_by_table
        }

    def execute(self, *statements: str) -> list[int]:
        """Run the statements in one transaction and return the affected row count for each."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            counts = [
                connection.createStatement().executeUpdate(sql) for sql in statements
            ]
            connection.commit()
            return counts
        finally:
            connection.rollback()
            connection.close()

    @property
    def _speaks_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    @property
    def _properties(self) -> dict[str, str]:
        # Spark represents UUID and JSON values as strings, so the database must be allowed to cast them implicitly.
        return ({"stringtype": "unspecified"} if self._speaks_postgres else {}) | dict(
            self.options
        )


def build_uuid_predicates(num_partitions: int) -> list[str]:
    """Build predicates that split random UUID ids into ``num_partitions`` equal ranges covering every row."""
    bounds = [
        uuid.UUID(int=(partition << 128) // num_partitions)
        for partition in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"id >= '{low}' AND id < '{high}'" for low, high in pairwise(bounds)
    ]
    return [f"id < '{bounds[0]}'", *inner_ranges, f"id >= '{bounds[-1]}'"]


def standard_statements(table: str, staging: str, columns: Sequence[str]) -> list[str]:
    """Build the SQL to create a staging table and merge it. Tables without ``updated_at`` are insert-only.

    If a retried task stages a row twice, the MERGE fails atomically and the call can be retried.
    """
    insert = f"INSERT ({', '.join(columns)}) VALUES ({', '.join(f'staged.{name}' for name in columns)})"
    clauses = f"WHEN NOT MATCHED THEN {insert}"
    if "updated_at" in columns:
        clauses = (
            f"WHEN MATCHED AND stored.updated_at = staged.{OPTIMISTIC_LOCK_COLUMN} THEN UPDATE SET {_build_set_clause(columns)} "
            f"WHEN NOT MATCHED AND staged.{OPTIMISTIC_LOCK_COLUMN} IS NULL THEN {insert}"
        )
    return [
        f"CREATE TABLE {staging} AS SELECT {_build_staging_select_list(columns)} FROM {table} WITH NO DATA",
        f"MERGE INTO {table} stored USING {staging} staged ON stored.id = staged.id {clauses}",
    ]


def postgres_statements(table: str, staging: str, columns: Sequence[str]) -> list[str]:
    """Build the staging and upsert SQL for PostgreSQL and compatible databases that lack MERGE."""
    column_list = ", ".join(columns)
    create = f"CREATE TABLE {staging} AS SELECT {_build_staging_select_list(columns)} FROM {table} LIMIT 0"
    insert = f"INSERT INTO {table} ({column_list}) SELECT DISTINCT {column_list} FROM {staging}"
    if "updated_at" not in columns:
        return [create, f"{insert} ON CONFLICT (id) DO NOTHING"]
    return [
        create,
        f"UPDATE {table} AS held SET {_build_set_clause(columns)} FROM (SELECT DISTINCT * FROM {staging}) AS staged "
        f"WHERE held.id = staged.id AND held.updated_at = staged.{OPTIMISTIC_LOCK_COLUMN}",
        f"{insert} WHERE {OPTIMISTIC_LOCK_COLUMN} IS NULL ON CONFLICT (id) DO NOTHING",
    ]


def _build_staging_select_list(columns: Sequence[str]) -> str:
    return ", ".join(
        [*columns, f"updated_at AS {OPTIMISTIC_LOCK_COLUMN}"]
        if "updated_at" in columns
        else columns
    )


def _build_set_clause(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} = staged.{name}" for name in columns if name != "id")
