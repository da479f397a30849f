"""Shared plumbing for jobs: logging and materialised outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from attrition.session import run_folder

log = logging.getLogger("attrition")


def write_and_reload(df: DataFrame, spark: SparkSession, job: str, name: str = "result") -> DataFrame:
    """Write ``df`` as Parquet under a fresh run folder and return the table read back.

    The written table is the job's output of record and also cuts the lineage,
    so later actions never recompute the job.
    """
    path = f"{run_folder(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    log.info("%s: wrote %s", job, path)
    return spark.read.parquet(path)
