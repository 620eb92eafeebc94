"""Reading the named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir`` (one parquet dataset per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
