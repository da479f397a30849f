"""Votes of similar texts: held-out accuracy, a plain comparison with all labelled texts, and odd rows."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from attrition.llm import jobs, neighbour_votes
from attrition.llm.neighbour_votes import neighbour_scores
from attrition.sources.tables import read_table


def test_held_out_documents_are_rated_right(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rated = jobs.document_ratings(spark, folder)
    assert rated.count() == read_table(spark, folder, "documents").count()
    rows = rated.where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert len(rows) > 500 and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    for quality in (0, 1):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(own) >= 0.95 * len(own)


def test_every_labelled_text_is_compared(spark):
    texts = [f"{'plain words of prose ' * (i % 5 + 1)} number {i}" if i % 2 else f"spam spam !! {i} " * (i % 7 + 1) for i in range(600)]
    counts = neighbour_votes.term_counts([t.encode() for t in texts[:400]])
    judge = neighbour_votes.NeighbourVotes(counts, np.arange(400) % 2, 5)
    own = neighbour_votes.unit(neighbour_votes.term_counts([t.encode() for t in texts[400:]]) * judge.weights)
    near = neighbour_votes.unit(own @ judge.space) @ judge.vectors.T
    for row, score in zip(near, judge.scores([t.encode() for t in texts[400:]])):
        best = sorted(range(400), key=lambda i: -row[i])[:5]
        votes = [max(row[i], 0) ** 8 for i in best]
        assert abs(score - sum(v * (i % 2) for v, i in zip(votes, best)) / sum(votes)) < 1e-4
    assert (judge.scores([t.encode() for t in texts[400:]]).round() == np.arange(200) % 2).all()


def test_odd_rows_get_a_score(spark):
    rows = [(1, "good prose here"), (2, None), (3, ""), (None, "good prose"), (5, "x" * 3_000_000), (6, "bad bad bad"), (6, "bad bad bad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (6, 0), (None, 1), (5, None), (99, 1)], "doc_id long, label int")
    got = neighbour_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in neighbour_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert neighbour_scores(docs.limit(0), labels).count() == 0
