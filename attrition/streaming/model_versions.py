"""Published model versions, and a scoring stream that takes up new ones while it runs.

A registry is a table with one row per version: the path of the saved model
and the arrival time from which it is in force. The stream reads the registry
anew in every micro-batch, so a version published meanwhile is used without a
restart. Which version scores an event depends on its arrival time alone;
publish a version before it comes into force, as events already scored keep
theirs.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import schema
from attrition.operators import events as ev
from attrition.operators.scoring import decision_columns
from attrition.operators.training import churn_probability, load_model
from attrition.operators.validation import record_field
from attrition.streaming.scoring_stream import run_on_new_events
from attrition.streaming.sinks import read_batches, write_batch

SCORE_SCHEMA = (
    "event_id bigint, received_at timestamp, customer_ref string, threshold double, model_version int, "
    "probability double, churn_probability double, churn_prediction int, churn_label string"
)
REGISTRY_SCHEMA = "version int, since_micros bigint, model_path string"


def publish(registry: str, version: int, model: PipelineModel, spark: SparkSession, since: datetime | None = None) -> str:
    """Save a model that scores records of the 19 fields, and register it; returns its path.

    It is in force for events received from ``since`` on, a time with a time
    zone, or from the start. The registry gets its row after the model is
    complete, in one write. Publishing a version again replaces it.
    """
    path = f"{registry}_models/{version}-{uuid.uuid4().hex}"
    model.write().save(path)
    micros = None if since is None else (since - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    write_batch(spark.createDataFrame([(version, micros, path)], REGISTRY_SCHEMA).coalesce(1), version, registry)
    return path


def versions(spark: SparkSession, registry: str) -> list[tuple[int, int | None, int | None, str]]:
    """(version, first, end, path) of each version, in force for arrivals in [first, end) microseconds; None is open.

    Of versions that start at the same time, the highest counts.
    """
    rows = read_batches(spark, registry, REGISTRY_SCHEMA).collect()
    starts = {r.since_micros: r for r in sorted(rows, key=lambda r: r.version)}
    ordered = sorted(starts.values(), key=lambda r: (r.since_micros is not None, r.since_micros))
    ends = [*(r.since_micros for r in ordered[1:]), None]
    return [(r.version, r.since_micros, end, r.model_path) for r, end in zip(ordered, ends, strict=False)]


def score_records(events: DataFrame, model: PipelineModel, version: int) -> DataFrame:
    """The valid ones of some events, scored with one version."""
    threshold = F.coalesce("threshold", F.lit(schema.DEFAULT_THRESHOLD))
    records = ev.with_checks(events).where("_valid").select(
        "event_id", "received_at", "customer_ref", threshold.alias("threshold"), *[record_field(f).alias(f) for f in schema.SCORING_FIELDS]
    )
    scored = churn_probability(model.transform(records), "_p").withColumns(decision_columns(F.col("_p"), F.col("threshold")))
    return scored.select(
        "event_id", "received_at", "customer_ref", "threshold", F.lit(version).alias("model_version"),
        F.col("_p").alias("probability"), "churn_probability", "churn_prediction", "churn_label",
    )


def score_across_versions(
    spark: SparkSession, source: str, registry: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score each valid event of the stream once, with the version in force when it arrived.

    Events from before the first version's time are not scored. A registered
    model that is gone fails the stream with its path; the micro-batch is done
    again on the next run with the same ``out``.
    """
    loaded: dict[str, PipelineModel] = {}

    def write(events: DataFrame, batch_id: int) -> None:
        arrival = F.unix_micros("received_at")
        parts = [spark.createDataFrame([], SCORE_SCHEMA)]
        for version, first, end, path in versions(spark, registry):
            own = events
            if first is not None:
                own = own.where(arrival >= first)
            if end is not None:
                own = own.where(arrival < end)
            # the micro-batch is held in memory, so a version without events in it costs little, and no model is loaded
            if not own.isEmpty():
                loaded[path] = loaded.get(path) or load_model(spark, path)
                parts.append(score_records(own, loaded[path], version))
        write_batch(reduce(DataFrame.unionByName, parts), batch_id, f"{out}/scores")

    run_on_new_events(spark, source, out, max_files_per_trigger, write)
    return read_batches(spark, f"{out}/scores", SCORE_SCHEMA).drop("batch_id")
