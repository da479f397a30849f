"""Batch jobs over scoring traffic: contract checks, fixed-model scores, envelopes and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import events as ev
from attrition.operators import requests as rq
from attrition.operators.scoring import LinearChurnModel, score_table, scoring_summary
from attrition.plans.common import log, write_and_reload
from attrition.sources.tables import read_table


def fixed_model(spark: SparkSession, folder: str) -> LinearChurnModel:
    return LinearChurnModel.from_table(read_table(spark, folder, "score_weights"))


def checked_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.with_checks(ev.distinct_events(read_table(spark, folder, "score_events")))


def contract_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every contract violation of every distinct scoring event."""
    return ev.violations(checked_events(spark, folder))


def score_customer_batch(spark: SparkSession, folder: str, threshold: float = 0.5, write: bool = True) -> DataFrame:
    """Score every customer row with the fixed model; writes the scored table and logs a summary."""
    scored = score_table(read_table(spark, folder, "customer_snapshot"), fixed_model(spark, folder), threshold)
    if write:
        scored = write_and_reload(scored, spark, "score_customer_batch")
    s = scoring_summary(scored.where(F.col("churn_probability").isNotNull())).first()
    log.info("score_customer_batch: scored %s, flagged %s (%s%%)", s["scored"], s["flagged"], s["flagged_pct"])
    return scored


def scoring_summary_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored, flagged and flagged percentage of the scored event stream per channel."""
    scored = ev.scored_events(checked_events(spark, folder), fixed_model(spark, folder))
    return scoring_summary(scored, ["channel"]).select("channel", "scored", "flagged", "flagged_pct")


def customer_scoring_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: events, valid, flagged, first and last arrival, latest valid probability.

    All aggregates combine partially before the shuffle, so a customer
    polled far more than others adds one record per partition, not per event.
    """
    out = ev.event_outcomes(checked_events(spark, folder), fixed_model(spark, folder)).where(F.col("customer_ref").isNotNull())
    latest_key = F.struct("received_at", "event_id")
    return out.groupBy("customer_ref").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("valid").alias("valid"),
        F.count_if(F.col("valid") & (F.col("churn_prediction") == 1)).alias("flagged"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max_by(F.col("churn_probability"), F.when(F.col("valid"), latest_key)).alias("last_probability"),
    )


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    # Repeated request ids are exact copies (double logging), so a whole-row distinct suffices.
    return read_table(spark, folder, "score_requests").distinct()


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per customer record of each distinct envelope, in record order."""
    return rq.envelope_records(distinct_requests(spark, folder))


def score_request_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each whole envelope, then score its records in order or reject it."""
    return rq.score_envelopes(distinct_requests(spark, folder), fixed_model(spark, folder)).select(
        "request_id", "client_id", "status", "scored", "predictions"
    )


def request_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected envelopes per calling application and first reason."""
    checked = rq.with_envelope_checks(distinct_requests(spark, folder))
    return checked.where(F.col("reason").isNotNull()).groupBy("client_id", "reason").agg(F.count(F.lit(1)).alias("requests"))
