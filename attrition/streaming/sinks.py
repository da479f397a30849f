"""Idempotent micro-batch sinks and merge-on-read keyed tables.

Each micro-batch writes into its own ``batch_id=<n>`` partition with dynamic
partition overwrite. A batch replayed after a failure rewrites exactly its
own partition, so together with the query checkpoint every event lands once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import path_exists


def write_batch(df: DataFrame, batch_id: int, path: str, *within: str) -> None:
    """Write one micro-batch into its own partition, replacing it if replayed."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *within)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``; none if nothing was written yet.

    The schema is given, as micro-batches without rows leave no file to read it from.
    """
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def new_events(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The events of a micro-batch that no earlier one had; their ids are kept under ``path``.

    A redelivery repeats an event exactly, so its arrival time too: ids are kept
    by arrival month, and only the batch's own days are looked up. An event
    that arrives for the first time counts however late it is. What an
    interrupted attempt at the same batch recorded is left out and written anew.
    """
    spark = batch.sparkSession
    rows = batch.distinct().withColumn("day", F.to_date("received_at"))
    if path_exists(spark, path):
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        months = F.col("month").between(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"))
        seen = read_batches(spark, path, "event_id bigint, day date, month date")
        seen = seen.where((F.col("batch_id") != batch_id) & months & F.col("day").between(first, last))
        rows = rows.join(seen.select("day", "event_id"), ["day", "event_id"], "left_anti")
    rows = rows.drop("day").persist()
    ids = rows.select("event_id", F.to_date("received_at").alias("day"), F.trunc("received_at", "month").alias("month"))
    # few files for each month, and more than one task for a month with many events
    write_batch(ids.hint("rebalance", "month"), batch_id, path, "month")
    return rows


def latest_by_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current row per key of a change log: the one with the greatest ``order`` tuple.

    ``max_by`` combines partially before the shuffle, so a hot key costs one
    record per partition, and an older change never overrides a newer one
    whatever order the changes arrived in.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in (*order, *values)]), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in (*order, *values)])


def compact(spark: SparkSession, table: str, batch_id: int, schema: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> None:
    """Write the current row of every key, up to a micro-batch, as the new base of a change log.

    The base gets a folder of its own. It counts from the moment when its path
    is recorded, in one write, so a reader finds the old state or the new one.
    """
    base = f"{table}_bases/{batch_id}-{uuid.uuid4().hex}"
    latest_by_key(changes_since_base(spark, table, schema), keys, order, values).write.parquet(base)
    write_batch(spark.createDataFrame([(base,)], "path string").coalesce(1), batch_id, f"{table}_base_log")


def changes_since_base(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest base of a change log and all changes after it, so that reading does not slow down with time."""
    bases = read_batches(spark, f"{table}_base_log", "path string")
    newest = bases.orderBy(F.desc("batch_id")).first()
    changes = read_batches(spark, table, schema)
    if newest is None:
        return changes.drop("batch_id")
    later = changes.where(F.col("batch_id") > newest.batch_id).drop("batch_id")
    return spark.read.schema(schema).parquet(newest.path).unionByName(later)


def run_available_now(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; re-raises failures."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

