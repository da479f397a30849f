"""A scoring stream that changes models between two micro-batches."""

import shutil
from datetime import UTC, datetime

import pytest
from pyspark.ml import PipelineModel

from attrition import schema
from attrition.operators.scoring import LinearChurnModel, LinearScorer
from attrition.operators.validation import record_field
from attrition.streaming import model_versions
from tests.test_streaming import made_up_events


def constant(odds: float) -> PipelineModel:
    return PipelineModel([LinearScorer.of(LinearChurnModel(intercept=odds))])


def test_a_version_published_while_the_stream_runs_is_used(spark, scratch, monkeypatch):
    landing, registry = f"{scratch}/landing", f"{scratch}/registry"
    days = ["2026-01-01 10:00:00", "2026-01-02 00:00:00", "2026-01-03 10:00:00"]
    for i, day in enumerate(days):
        rows = [(i, day, True), (10 + i, day, False), (0, days[0], True)]
        made_up_events(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    model_versions.publish(registry, 1, constant(-1.0), spark)
    written = []

    def write_then_publish(df, batch_id, path, *within):
        plain(df, batch_id, path, *within)
        if path.endswith("/scores") and not written:
            written.append(batch_id)
            model_versions.publish(registry, 2, constant(1.0), spark, datetime(2026, 1, 2, tzinfo=UTC))

    plain = model_versions.write_batch
    monkeypatch.setattr(model_versions, "write_batch", write_then_publish)
    got = model_versions.score_across_versions(spark, landing, registry, f"{scratch}/out", 1).collect()
    assert sorted((r.event_id, r.model_version, r.churn_label) for r in got) == [(0, 1, "No Churn"), (1, 2, "Churn"), (2, 2, "Churn")]

    # a model that is gone stops the stream with its path, and the events are scored once it is back
    path = model_versions.publish(registry, 3, constant(2.0), spark, datetime(2026, 1, 4, tzinfo=UTC))
    shutil.move(path, f"{scratch}/away")
    made_up_events(spark, [(7, "2026-01-05 10:00:00", True)]).coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match=path):
        model_versions.score_across_versions(spark, landing, registry, f"{scratch}/out", 1)
    shutil.move(f"{scratch}/away", path)
    again = model_versions.score_across_versions(spark, landing, registry, f"{scratch}/out", 1).collect()
    assert sorted((r.event_id, r.model_version) for r in again) == [(0, 1), (1, 2), (2, 2), (7, 3)]
