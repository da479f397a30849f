"""The scoring request stream: exactly-once scores, rejects, counts and hourly summaries.

The stream is read from a folder of Parquet files. Each micro-batch leaves out
the events that an earlier one had, so redeliveries count once and late first
deliveries are never lost. Every job runs the same stateless contract check and
fixed-model score as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.numeric import round_half_away
from attrition.operators import events as ev
from attrition.operators.scoring import LinearChurnModel
from attrition.streaming.sinks import changes_since_base, compact, latest_by_key, new_events, read_batches, run_available_now, write_batch

EVENT_SCHEMA = (
    "event_id bigint, received_at timestamp, sent_at timestamp, customer_ref string, "
    "channel string, threshold double, payload string"
)
SCORE_SCHEMA = (
    "event_id bigint, received_at timestamp, customer_ref string, channel string, threshold double, "
    "churn_probability double, churn_prediction int, churn_label string"
)
HOURS_SCHEMA = "window_start timestamp, events bigint, valid bigint, flagged bigint"
REJECT_SCHEMA = "event_id bigint, received_at timestamp, channel string, field string, type string"


def read_events(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event files under ``source`` (a folder or a glob) in arrival order."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_on_new_events(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None, handle: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handle`` with the new events of each micro-batch, until all available files are read.

    The checkpoint and the ids seen are kept in ``out``: a later run with the
    same folder goes on where this one stopped.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id, f"{out}/_seen")
        try:
            handle(fresh, batch_id)
        finally:
            fresh.unpersist()

    events = read_events(spark, source, max_files_per_trigger)
    run_available_now(events.writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def score_event_stream(
    spark: SparkSession, source: str, model: LinearChurnModel, out: str, max_files_per_trigger: int | None = None
) -> tuple[str, str]:
    """Score valid events and quarantine invalid ones with their violations.

    Writes ``<out>/scores`` and ``<out>/rejects``, one partition per
    micro-batch, and keeps its checkpoint in ``<out>/_checkpoint``; restarting
    with the same ``out`` resumes where the last run stopped.
    """
    scores_path, rejects_path = f"{out}/scores", f"{out}/rejects"

    def write(events: DataFrame, batch_id: int) -> None:
        checked = ev.with_checks(events)
        write_batch(ev.scored_events(checked, model), batch_id, scores_path)
        write_batch(ev.violations(checked.where(~F.col("_valid")), ("event_id", "received_at", "channel")), batch_id, rejects_path)

    run_on_new_events(spark, source, out, max_files_per_trigger, write)
    return scores_path, rejects_path


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/scores", SCORE_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejects", REJECT_SCHEMA).drop("batch_id")


LATEST_SCHEMA = "customer_ref string, received_at timestamp, event_id bigint, churn_probability double, churn_prediction int"
#: The key of the latest-score table, what decides which score is the latest, and the other columns.
LATEST = (["customer_ref"], ["received_at", "event_id"], ["churn_probability", "churn_prediction"])


def latest_customer_scores(
    spark: SparkSession,
    source: str,
    model: LinearChurnModel,
    out: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> str:
    """Upsert the newest score per customer into a keyed table as the stream advances.

    Each micro-batch reduces its own events to one candidate per customer and
    appends them to the table's change log; reading resolves each customer to
    the candidate with the latest (received_at, event_id), so a late or
    redelivered event never replaces a newer score. After every
    ``compact_every`` micro-batches the log gets a new base.
    """
    table = f"{out}/latest"

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = ev.scored_events(ev.with_checks(batch), model).where(F.col("customer_ref").isNotNull())
        write_batch(latest_by_key(scored, *LATEST), batch_id, table)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table, batch_id, LATEST_SCHEMA, *LATEST)

    # a redelivery cannot change which score is the latest, so none is looked for
    events = read_events(spark, source, max_files_per_trigger)
    run_available_now(events.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return table


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return latest_by_key(changes_since_base(spark, table, LATEST_SCHEMA), *LATEST).select(
        "customer_ref", "event_id", "received_at", "churn_probability", "churn_prediction"
    )


def _running_aggregate(agg_stream: DataFrame, out: str) -> str:
    """Run a streaming aggregation in update mode; each batch appends the groups it changed."""
    table = f"{out}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("_version", F.lit(batch_id).cast("long")), batch_id, table)

    run_available_now(agg_stream.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return table


def _current(spark: SparkSession, table: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    changes = read_batches(spark, table, schema)
    return latest_by_key(changes, keys, ["_version"], values).drop("_version")


def reject_counts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct rejected events per channel, field and violation type.

    Each micro-batch appends the counts of its new events; the table is their sum.
    """
    keys = ("channel", "field", "type")

    def write(events: DataFrame, batch_id: int) -> None:
        found = ev.violations(ev.with_checks(events), ("channel",))
        write_batch(found.groupBy(*keys).agg(F.count(F.lit(1)).alias("events")), batch_id, f"{out}/counts")

    run_on_new_events(spark, source, out, max_files_per_trigger, write)
    counts = read_batches(spark, f"{out}/counts", "channel string, field string, type string, events bigint")
    return counts.groupBy(*keys).agg(F.sum("events").alias("events"))


def hourly_counts() -> list[Column]:
    """Counts of events, of valid ones and of flagged ones."""
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if("valid").alias("valid"),
        F.count_if(F.col("valid") & (F.col("churn_prediction") == 1)).alias("flagged"),
    ]


def flagged_share() -> Column:
    """Flagged events in percent of the valid ones, null without any."""
    return F.when(F.col("valid") > 0, round_half_away(F.col("flagged") * 100.0 / F.col("valid"), 2))


def hourly_scoring_summary(
    spark: SparkSession,
    source: str,
    model: LinearChurnModel,
    out: str,
    delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per UTC arrival hour: events, valid, flagged and flagged percentage.

    Each micro-batch appends the counts of its new events; the table is their
    sum, so events count however late they arrive. Hours that ended ``delay``
    before the newest arrival go to ``<out>/closed_hours``, each once (see
    :func:`closed_hours`).
    """
    parts = f"{out}/hours"

    def write(events: DataFrame, batch_id: int) -> None:
        hours = ev.event_outcomes(ev.with_checks(events), model).groupBy(F.date_trunc("hour", "received_at").alias("window_start"))
        write_batch(hours.agg(*hourly_counts()), batch_id, parts)

    run_on_new_events(spark, source, out, max_files_per_trigger, write)
    closed_hours(spark, source, model, f"{out}/closed_hours", delay, max_files_per_trigger)
    sums = [F.sum(c).alias(c) for c in ("events", "valid", "flagged")]
    return read_batches(spark, parts, HOURS_SCHEMA).groupBy("window_start").agg(*sums).withColumn("flagged_pct", flagged_share())


def closed_hours(
    spark: SparkSession,
    source: str,
    model: LinearChurnModel,
    out: str,
    delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A feed of hourly summaries that are final: an hour is emitted once, when arrivals are ``delay`` past its end.

    Only the event ids of open hours are kept as state, to count redelivered
    events once; they go when their hour closes. Events that first arrive after
    that are not in the feed. A later run with the same folder goes on where
    this one stopped.
    """
    events = read_events(spark, source, max_files_per_trigger).withWatermark("received_at", delay)
    outcomes = ev.event_outcomes(ev.with_checks(events), model)
    once = outcomes.groupBy(F.window("received_at", "1 hour").alias("hour"), "event_id").agg(
        F.max("valid").alias("valid"), F.max("churn_prediction").alias("churn_prediction")
    )
    hours = once.groupBy(F.window("hour", "1 hour").alias("w")).agg(*hourly_counts())
    rows = hours.select(F.col("w.start").alias("window_start"), "events", "valid", "flagged")
    writer = rows.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, f"{out}/feed"))
    run_available_now(writer, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/feed", HOURS_SCHEMA).drop("batch_id").withColumn("flagged_pct", flagged_share())


def event_time_hourly(spark: SparkSession, source: str, out: str, lateness: str = "24 hours") -> DataFrame:
    """Requests per UTC hour of the client send time; events later than ``lateness`` are dropped.

    The watermark on the send time bounds the open windows: an hour stops
    accepting events once the newest send time seen is ``lateness`` past it.
    Events without a send time are not counted.
    """
    events = read_events(spark, source).where(F.col("sent_at").isNotNull())
    deduped = events.withWatermark("sent_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    hourly = deduped.groupBy(F.window("sent_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("requests")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests"
    )
    table = _running_aggregate(hourly, out)
    return _current(
        spark, table, ["window_start"], ["window_end", "requests"],
        "window_start timestamp, window_end timestamp, requests bigint, _version bigint",
    )
