"""Readers for the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed death record table, one row per delivered record."""
    return read_table(spark, data_dir, "death_records")
