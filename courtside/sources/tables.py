"""Read the stored tables with their fixed schemas.

Schemas are never inferred: a table is read with the declared schema, so the
scan prunes columns and pushes filters to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored team exactly as stored."""
    return read_table(spark, data_dir, "teams")


def scan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored game exactly as stored."""
    return read_table(spark, data_dir, "games")
