"""Streams equal batch, and a restart neither loses nor repeats events."""

import json
import shutil
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from attrition import schema
from attrition.operators import events
from attrition.operators.scoring import LinearChurnModel
from attrition.plans.scoring import fixed_model
from attrition.sources.tables import read_table
from attrition.streaming import scoring_stream as ss
from attrition.streaming.sinks import changes_since_base, latest_by_key, read_batches


def test_stream_restart_is_exactly_once(spark, sf001, scratch):
    all_events = read_table(spark, sf001, "score_events")
    ids = [r[0] for r in all_events.select("event_id").distinct().orderBy("event_id").collect()]
    cut = ids[len(ids) // 2]
    landing = f"{scratch}/landing"
    all_events.where(F.col("event_id") <= cut).write.parquet(f"{landing}/part1")
    model = fixed_model(spark, sf001)
    out = f"{scratch}/run"
    ss.score_event_stream(spark, f"{landing}/*", model, out)
    first = ss.read_scores(spark, out).count()
    all_events.where(F.col("event_id") > cut).write.parquet(f"{landing}/part2")
    # Replaying the first part again under a new name would be new input; the same files are not re-read.
    ss.score_event_stream(spark, f"{landing}/*", model, out)
    scores = ss.read_scores(spark, out)
    batch = events.scored_events(events.with_checks(events.distinct_events(all_events)), model)
    assert scores.count() == batch.count() > first
    assert scores.select("event_id").distinct().count() == scores.count()
    cols = ["event_id", "churn_probability", "churn_prediction", "churn_label", "threshold"]
    assert scores.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    rejects = ss.read_rejects(spark, out)
    assert rejects.select("event_id", "field", "type").exceptAll(
        events.violations(events.with_checks(events.distinct_events(all_events)))
    ).count() == 0
    shutil.rmtree(scratch, ignore_errors=True)


def test_latest_score_ignores_older_events(spark, scratch):
    payload = '{"gender":"Male","seniorcitizen":0,"partner":"No","dependents":"No","tenure":%d,"phoneservice":"Yes","multiplelines":"No","internetservice":"DSL","onlinesecurity":"No","onlinebackup":"No","deviceprotection":"No","techsupport":"No","streamingtv":"No","streamingmovies":"No","contract":"One year","paperlessbilling":"No","paymentmethod":"Mailed check","monthlycharges":50,"totalcharges":100}'
    rows = [
        (1, "2026-01-02 10:00:00", "c1", payload % 1),
        (2, "2026-01-02 11:00:00", "c1", payload % 50),
        (3, "2026-01-02 10:30:00", "c1", payload % 2),
        (2, "2026-01-02 11:00:00", "c1", payload % 50),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, received_at string, customer_ref string, payload string").select(
        "event_id", F.to_timestamp("received_at").alias("received_at"), F.lit(None).cast("timestamp").alias("sent_at"),
        "customer_ref", F.lit("web").alias("channel"), F.lit(None).cast("double").alias("threshold"), "payload",
    )
    df.where("event_id <> 3").write.parquet(f"{scratch}/landing/a")
    model = LinearChurnModel(intercept=0.0, numeric={"tenure": -0.1})
    table = ss.latest_customer_scores(spark, f"{scratch}/landing/*", model, f"{scratch}/out")
    df.where("event_id = 3").write.parquet(f"{scratch}/landing/b")
    ss.latest_customer_scores(spark, f"{scratch}/landing/*", model, f"{scratch}/out")
    latest = ss.read_latest(spark, table).collect()
    assert len(latest) == 1 and latest[0]["event_id"] == 2


def test_event_time_hourly_counts_never_exceed_batch(spark, sf001):
    from attrition.plans import streams

    got = {r["window_start"]: r["requests"] for r in streams.stream_event_time_hourly(spark, sf001).collect()}
    distinct = events.distinct_events(read_table(spark, sf001, "score_events")).where(F.col("sent_at").isNotNull())
    batch = {
        r["h"]: r["n"]
        for r in distinct.groupBy(F.date_trunc("hour", "sent_at").alias("h")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert got and all(got[h] <= batch.get(h, 0) for h in got)
    assert sum(got.values()) >= 0.9 * sum(batch.values())


def made_up_events(spark, rows):
    """Events made up for the test, from (event_id, received_at, valid)."""
    fields = {f: "x" for f in schema.TEXT_FIELDS} | {"seniorcitizen": 0, "tenure": 5, "monthlycharges": 1, "totalcharges": 9}
    full = [(i, datetime.fromisoformat(t), None, None, "web", None, json.dumps(fields if valid else {})) for i, t, valid in rows]
    return spark.createDataFrame(full, ss.EVENT_SCHEMA)


def test_streams_survive_batches_without_output(spark, scratch):
    """Only valid events, then only rejected ones; no hour closes at first."""
    first = [(1, "2026-01-01 10:05:00", True), (2, "2026-01-01 10:10:00", True), (1, "2026-01-01 10:05:00", True)]
    files = [first, [(3, "2026-01-01 11:59:00", False)], [(4, "2026-01-01 12:00:00", False), (1, "2026-01-01 10:05:00", True)], []]
    model = LinearChurnModel(intercept=1.0)
    source = f"{scratch}/landing/*"
    seen = []
    for i, rows in enumerate(files):
        made_up_events(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        hours = ss.hourly_scoring_summary(spark, source, model, f"{scratch}/hours").orderBy("window_start").collect()
        rejects = ss.reject_counts(spark, source, f"{scratch}/rejects").agg(F.count("*"), F.max("events")).first()
        feed = ss.closed_hours(spark, source, model, f"{scratch}/hours/closed_hours").collect()
        seen.append(([tuple(r)[1:] for r in hours], tuple(rejects), [tuple(r)[1:] for r in feed]))
    ten, eleven = (2, 2, 2, 100.0), (1, 0, 0, None)
    assert seen[0] == ([ten], (0, None), [])
    assert seen[1] == ([ten, eleven], (19, 1), [])
    # at 12:00 the hour from ten is an hour past its end
    assert seen[2] == seen[3] == ([ten, eleven, eleven], (19, 2), [ten])


def test_rejected_events_leave_empty_score_tables(spark, scratch):
    made_up_events(spark, [(1, "2026-01-01 10:05:00", False)]).write.parquet(f"{scratch}/landing/a")
    model = LinearChurnModel(intercept=1.0)
    ss.score_event_stream(spark, f"{scratch}/landing/*", model, f"{scratch}/scores")
    assert ss.read_scores(spark, f"{scratch}/scores").count() == 0 and ss.read_rejects(spark, f"{scratch}/scores").count() == 19
    table = ss.latest_customer_scores(spark, f"{scratch}/landing/*", model, f"{scratch}/latest")
    assert ss.read_latest(spark, table).count() == 0


def test_compaction_changes_no_latest_score(spark, odd, scratch):
    """Five micro-batches with a new base after every second: only the last one is left to read beside the base."""
    table, model = read_table(spark, odd, "score_events"), fixed_model(spark, odd)
    for i in range(5):
        table.where(F.pmod(F.xxhash64("event_id"), F.lit(5)) == i).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    path = ss.latest_customer_scores(spark, f"{scratch}/landing", model, f"{scratch}/out", 1, compact_every=2)
    scored = events.scored_events(events.with_checks(table), model).where("customer_ref is not null")
    expected = latest_by_key(scored, *ss.LATEST)
    got = ss.read_latest(spark, path).select(*expected.columns)
    assert got.exceptAll(expected).isEmpty() and got.count() == expected.count()
    assert len(spark.read.parquet(f"{path}_base_log").collect()) == 2
    assert changes_since_base(spark, path, ss.LATEST_SCHEMA).count() < read_batches(spark, path, ss.LATEST_SCHEMA).count()


def test_closed_hours_do_not_depend_on_micro_batches(spark, odd, scratch):
    """Events in order of arrival, in one file and in four with a stop midway, give the closed hours of the full summary."""
    events_table = read_table(spark, odd, "score_events")
    model = fixed_model(spark, odd)
    latest = events_table.agg(F.max("received_at")).first()[0]
    expected = {
        r.window_start: tuple(r)
        for r in ss.hourly_scoring_summary(spark, odd + "/{score_events.parquet}", model, f"{scratch}/all").collect()
        if r.window_start + timedelta(hours=2) <= latest
    }
    quarter = F.ntile(4).over(Window.orderBy("received_at"))
    for i in range(4):
        part = events_table.withColumn("q", quarter).where(F.col("q") == i + 1).drop("q")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if i % 2:
            feed = ss.closed_hours(spark, f"{scratch}/landing", model, f"{scratch}/feed", max_files_per_trigger=1)
    got = [tuple(r) for r in feed.collect()]
    assert len(got) == len(expected) > 0 and {r[0]: r for r in got} == expected


def test_late_first_deliveries_count_in_every_stream(spark, odd, scratch):
    """Files out of arrival order, one per micro-batch and with a stop midway, give what a batch job gives."""
    from attrition.plans import streams

    folder = f"{scratch}/tables"
    table = read_table(spark, odd, "score_events")
    read_table(spark, odd, "score_weights").write.parquet(f"{folder}/score_weights.parquet")
    part = F.pmod(F.xxhash64("event_id"), F.lit(2))
    once = events.with_checks(events.distinct_events(table))
    model = fixed_model(spark, odd)
    jobs = {"scores": streams.score_event_stream, "hours": streams.stream_hourly_scoring_summary}
    for i in range(2):
        table.where(part == i).coalesce(1).write.mode("append").parquet(f"{folder}/score_events.parquet")
        table.where(part == 0).limit(50).coalesce(1).write.mode("append").parquet(f"{folder}/score_events.parquet")
        got = {name: job(spark, folder, f"{scratch}/{name}", 1) for name, job in jobs.items()}
    expected = events.scored_events(once, model)
    assert got["scores"].select("event_id").exceptAll(expected.select("event_id")).count() == 0
    assert got["scores"].count() == expected.count()
    hours = got["hours"].agg(F.sum("events"), F.sum("valid")).first()
    assert tuple(hours) == (once.count(), expected.count())
