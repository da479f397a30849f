"""Named Parquet tables of one dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A path the file stream source accepts for one table, file or folder alike.

    The braces make it a glob, so a single Parquet file streams as well as a
    folder of them.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"
