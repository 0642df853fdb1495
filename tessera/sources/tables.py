"""Readers for the Parquet tables a job is given.

Every table lives at ``{base}/{name}.parquet``. Readers return lazy DataFrames,
so Catalyst pushes filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Parquet scan of one named table under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with partition discovery (``year=/month=/day=`` folders become columns)."""
    return spark.read.option("mergeSchema", "false").parquet(path)
