"""Keyed replace into relational database tables, written in parallel from the executors.

``DataFrame.write.jdbc`` can only append or overwrite, so replace-by-key is
written from each partition with a batched, parameterised statement such as
MySQL's ``REPLACE INTO`` (the database's unique key decides which row is
replaced and its auto-numbered id and write-time default fill the rest). Each
partition uses one connection and one transaction, so a refused row rolls back
its partition and fails the job. Batches are checked before the write (see
:mod:`reelscope.plans.publishing`), because partitions committed before a
failure stay committed.

The caller supplies ``connect``: a picklable function returning a DB-API 2.0
connection, called once per partition on the executor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

# Statement templates by dialect: {table}, {columns} and {marks} are filled in.
REPLACE_STATEMENTS = {
    "mysql": "REPLACE INTO {table} ({columns}) VALUES ({marks})",
    "sqlite": "INSERT OR REPLACE INTO {table} ({columns}) VALUES ({marks})",
}


def replace_statement(table: str, columns: list[str], dialect: str = "mysql", mark: str = "%s") -> str:
    """The keyed-replace statement for ``columns`` of ``table``."""
    return REPLACE_STATEMENTS[dialect].format(table=table, columns=", ".join(columns),
                                              marks=", ".join([mark] * len(columns)))


def upsert_database(df: DataFrame, connect: Callable[[], Any], table: str, columns: list[str],
                    dialect: str = "mysql", mark: str = "%s", batch_size: int = 1000) -> None:
    """Replace the rows of ``df`` by key into ``table``, one transaction per partition."""
    statement = replace_statement(table, columns, dialect, mark)

    def write_partition(rows) -> None:
        connection = connect()
        try:
            cursor = connection.cursor()
            batch = []
            for row in rows:
                batch.append(tuple(row[c] for c in columns))
                if len(batch) >= batch_size:
                    cursor.executemany(statement, batch)
                    batch = []
            if batch:
                cursor.executemany(statement, batch)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    df.select(*columns).foreachPartition(write_partition)


def read_database_table(spark, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table back through Spark's JDBC source."""
    return spark.read.jdbc(url, table, properties=properties)
