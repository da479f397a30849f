"""Streaming jobs over the scoring request table, each run to completion.

Each job reads ``score_events`` as a stream, processes everything available,
stops, and returns its final table. With an ``output_dir``, a job goes on where
its last run with that folder stopped; otherwise it starts in a fresh folder
under the session's checkpoint folder. ``max_files`` limits the files of a
micro-batch, so that a backlog is worked off in parts.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from attrition.operators.features import FeatureDeriver
from attrition.operators.scoring import LinearScorer
from attrition.operators.training import load_model
from attrition.plans.scoring import fixed_model
from attrition.plans.training import train_logistic
from attrition.session import run_folder
from attrition.sources.tables import stream_path
from attrition.streaming import model_versions, risk_alerts
from attrition.streaming import scoring_stream as ss


def score_event_stream(
    spark: SparkSession, folder: str, output_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Valid events scored exactly once; invalid ones quarantined beside them."""
    out = output_dir or run_folder(spark, "score_event_stream")
    ss.score_event_stream(spark, stream_path(folder, "score_events"), fixed_model(spark, folder), out, max_files)
    return ss.read_scores(spark, out).select(
        "event_id", "received_at", "customer_ref", "threshold", "churn_probability", "churn_prediction", "churn_label"
    )


def latest_customer_score(
    spark: SparkSession, folder: str, output_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    out = output_dir or run_folder(spark, "latest_customer_score")
    table = ss.latest_customer_scores(spark, stream_path(folder, "score_events"), fixed_model(spark, folder), out, max_files)
    return ss.read_latest(spark, table)


def stream_reject_counts(
    spark: SparkSession, folder: str, output_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    return ss.reject_counts(spark, stream_path(folder, "score_events"), output_dir or run_folder(spark, "stream_reject_counts"), max_files)


def stream_hourly_scoring_summary(
    spark: SparkSession, folder: str, output_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    out = output_dir or run_folder(spark, "stream_hourly_scoring_summary")
    source = stream_path(folder, "score_events")
    return ss.hourly_scoring_summary(spark, source, fixed_model(spark, folder), out, max_files_per_trigger=max_files)


def stream_hourly_closed_hours(
    spark: SparkSession, folder: str, output_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Summaries of the hours that can no longer change, for readers that cannot take revisions."""
    out = output_dir or run_folder(spark, "stream_hourly_closed_hours")
    source = stream_path(folder, "score_events")
    return ss.closed_hours(spark, source, fixed_model(spark, folder), out, max_files_per_trigger=max_files)


def stream_event_time_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return ss.event_time_hourly(spark, stream_path(folder, "score_events"), run_folder(spark, "stream_event_time_hourly"))


def score_stream_across_versions(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    retrained_since: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Score the stream with the fixed model, and events received from ``retrained_since`` on with a newly trained one.

    Both are published as versions with all their preprocessing, once for each
    ``output_dir``: version 1 is the fixed model, version 2 the logistic
    regression fitted on the customer table.
    """
    out = output_dir or run_folder(spark, "score_stream_across_versions")
    registry = f"{out}/model_versions"
    published = {version for version, *_ in model_versions.versions(spark, registry)}
    if 1 not in published:
        model_versions.publish(registry, 1, PipelineModel([LinearScorer.of(fixed_model(spark, folder))]), spark)
    if 2 not in published:
        fitted = f"{run_folder(spark, 'score_stream_across_versions')}/logistic"
        train_logistic(spark, folder, fitted)
        retrained = PipelineModel([FeatureDeriver(), *load_model(spark, fitted).stages])
        model_versions.publish(registry, 2, retrained, spark, retrained_since)
    return model_versions.score_across_versions(spark, stream_path(folder, "score_events"), registry, out, max_files)


def stream_risk_alerts(
    spark: SparkSession, folder: str, output_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """One alert for each time a customer's score turned to at risk, with its end if the risk has passed."""
    out = output_dir or run_folder(spark, "stream_risk_alerts")
    return risk_alerts.stream_alerts(spark, stream_path(folder, "score_events"), fixed_model(spark, folder), out, max_files)
