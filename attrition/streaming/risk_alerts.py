"""Alerts for customers whose streamed score turns to at risk: one for each turn, closed when the risk has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import round_half_away
from attrition.operators import events as ev
from attrition.operators.scoring import LinearChurnModel
from attrition.streaming.scoring_stream import run_on_new_events
from attrition.streaming.sinks import read_batches, write_batch

RISK_SCHEMA = "customer_ref string, received_at timestamp, event_id bigint, churn_probability double, at_risk boolean"


def alerts(scores: DataFrame) -> DataFrame:
    """The alerts in a customer's scores, ordered by arrival, then event id.

    An alert begins with a score at risk that is the customer's first or
    follows one not at risk, and ends with the next one not at risk. A customer
    may have any share of all scores, so they are put in order within each day
    only; one row a day carries a customer's state and open alert onwards.
    """
    moment = F.struct("received_at", "event_id")
    day_keys = ["customer_ref", "day"]
    by_day = scores.withColumn("day", F.to_date("received_at"))
    days = Window.partitionBy("customer_ref").orderBy("day")
    in_day = Window.partitionBy(*day_keys).orderBy("received_at", "event_id")

    ends = by_day.groupBy(*day_keys).agg(F.max_by("at_risk", moment).alias("last"))
    carried = ends.select(*day_keys, F.lag("last", 1, False).over(days).alias("risk_before"))
    before = F.coalesce(F.lag("at_risk").over(in_day), "risk_before")
    marked = by_day.join(carried, day_keys).withColumn("start", F.when(F.col("at_risk") & ~before, moment))

    starts = marked.groupBy(*day_keys).agg(F.max("start").alias("start"))
    earlier = F.max("start").over(days.rowsBetween(Window.unboundedPreceding, -1))
    latest = F.coalesce(F.max("start").over(in_day), "earlier")
    placed = marked.join(starts.select(*day_keys, earlier.alias("earlier")), day_keys).withColumn("alert", latest)
    return (
        placed.where("alert is not null")
        .groupBy("customer_ref", "alert")
        .agg(
            F.count_if("at_risk").alias("scores"),
            F.max(F.when(F.col("at_risk"), F.col("churn_probability"))).alias("peak_probability"),
            F.min(F.when(~F.col("at_risk"), F.col("received_at"))).alias("resolved_at"),
        )
        .select("alert.event_id", "customer_ref", "alert.received_at", "scores", "peak_probability", "resolved_at")
    )


def stream_alerts(
    spark: SparkSession, source: str, model: LinearChurnModel, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The alerts of all events read so far.

    Each micro-batch adds the scores of its new events; alerts follow from the
    scores when read, so a score that comes late takes its place by arrival
    time and corrects earlier alerts. A later run with the same ``out`` goes on
    where this one stopped.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        known = ev.with_checks(events).where(F.col("_valid") & F.col("customer_ref").isNotNull())
        scored = ev.with_probability(known, model).select(
            "customer_ref", "received_at", "event_id", round_half_away(F.col("_p"), 4).alias("churn_probability"),
            (F.col("_p") >= schema.DEFAULT_THRESHOLD).alias("at_risk"),
        )
        write_batch(scored, batch_id, f"{out}/risk")

    run_on_new_events(spark, source, out, max_files_per_trigger, write)
    return alerts(read_batches(spark, f"{out}/risk", RISK_SCHEMA).drop("batch_id"))
