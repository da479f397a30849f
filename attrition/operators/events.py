"""Single-record scoring requests: dedup, contract check and fixed-model scores.

Only stateless projections plus a dedup on the event id, so the same
functions serve a batch table and a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition import schema
from attrition.operators import validation as val
from attrition.operators.scoring import LinearChurnModel, decision_columns, probability


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; a redelivered event repeats its row exactly.

    Because copies are exact, a whole-row distinct gives the same rows and runs
    as a hash aggregation that drops copies inside each partition before the shuffle.
    """
    return events.distinct()


def with_checks(events: DataFrame) -> DataFrame:
    """Adds the contract check columns (``_valid``, ``_violations``, ``_t_<field>``) to each event."""
    return val.check_payload_column(events, "payload", "threshold")


def violations(checked: DataFrame, keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """One row per event and violated field."""
    return checked.select(*keep, F.inline("_violations"))


def with_probability(checked: DataFrame, model: LinearChurnModel) -> DataFrame:
    """Adds ``_p``, the fixed model's churn probability of the checked record."""
    return checked.withColumn("_p", probability(model, lambda f: val.record_field(f)))


def scored_events(checked: DataFrame, model: LinearChurnModel) -> DataFrame:
    """Valid events with the threshold (default 0.5) and their scores."""
    t = F.coalesce(F.col("threshold"), F.lit(schema.DEFAULT_THRESHOLD))
    cols = decision_columns(F.col("_p"), t)
    return with_probability(checked.where(F.col("_valid")), model).select(
        "event_id",
        "received_at",
        "customer_ref",
        "channel",
        t.alias("threshold"),
        cols["churn_probability"].alias("churn_probability"),
        cols["churn_prediction"].alias("churn_prediction"),
        cols["churn_label"].alias("churn_label"),
    )


def event_outcomes(checked: DataFrame, model: LinearChurnModel) -> DataFrame:
    """Every event with valid flag and, when valid, its probability and decision."""
    t = F.coalesce(F.col("threshold"), F.lit(schema.DEFAULT_THRESHOLD))
    cols = decision_columns(F.col("_p"), t)
    valid = F.col("_valid")
    return with_probability(checked, model).select(
        "event_id",
        "received_at",
        "sent_at",
        "customer_ref",
        "channel",
        valid.alias("valid"),
        F.when(valid, cols["churn_probability"]).alias("churn_probability"),
        F.when(valid, cols["churn_prediction"]).alias("churn_prediction"),
    )
