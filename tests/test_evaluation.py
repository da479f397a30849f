"""Ranking metrics, curves and gates on small fixed scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.functions.ranking import cumulative_sums
from attrition.operators import evaluation as ev


def scores(spark, rows):
    return spark.createDataFrame([(1, "m", f"c{i}", y, p) for i, (y, p) in enumerate(rows)],
                                 "run_id bigint, model_name string, customer_ref string, churn int, probability double")


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    total_pos = sum(y for y, _ in rows)
    out = 0.0
    for v in sorted({p for _, p in rows}, reverse=True):
        tp = sum(1 for y, p in rows if y == 1 and p >= v)
        fp = sum(1 for y, p in rows if y == 0 and p >= v)
        out += sum(1 for y, p in rows if y == 1 and p == v) * tp / (tp + fp)
    return out / total_pos


def test_small_example(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
    m = ev.classification_metrics(scores(spark, rows), digits=None).first()
    assert m["roc_auc"] == pytest.approx(0.75) and m["avg_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_ties_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.5, 0.5, 0.7, 0.9])) for _ in range(300)]
    m = ev.classification_metrics(scores(spark, rows), digits=None).first()
    assert m["roc_auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert m["avg_precision"] == pytest.approx(brute_ap(rows), abs=1e-12)


def test_one_class_gives_null_auc(spark):
    m = ev.classification_metrics(scores(spark, [(0, 0.2), (0, 0.9)]), digits=None).first()
    assert m["roc_auc"] is None and m["avg_precision"] is None


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_running_sums_exact_for_any_bucket_count(spark, buckets):
    rng = random.Random(buckets)
    rows = [(g, float(v), rng.randint(1, 5)) for g in range(3) for v in rng.sample(range(1000), 100)]
    df = spark.createDataFrame(rows, "g int, v double, n int")
    got = {(r["g"], r["v"]): (r["n_cum"], r["n_total"]) for r in cumulative_sums(df, ["g"], ["v"], ["n"], descending=True, n_buckets=buckets).collect()}
    for g in range(3):
        mine = sorted([(v, n) for gg, v, n in rows if gg == g], reverse=True)
        run = np.cumsum([n for _, n in mine])
        for (v, _), c in zip(mine, run):
            assert got[(g, v)] == (c, run[-1])


def test_curves_start_and_end(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, 0.8)]
    table = ev.score_table(scores(spark, rows))
    roc = ev.roc_curve(table).orderBy(F.col("threshold").desc_nulls_first()).collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    pr = ev.pr_curve(table).where("threshold IS NULL").first()
    assert (pr["precision"], pr["recall"], pr["baseline"]) == (1.0, 0.0, 0.6)


def test_approx_auc_within_tolerance(spark):
    rng = random.Random(3)
    rows = [(y, min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2)))) for y in (rng.randint(0, 1) for _ in range(2000))]
    approx = ev.approx_roc_auc(scores(spark, rows), bins=64).first()
    assert abs(approx["roc_auc"] - brute_auc(rows)) <= 0.002
    assert approx["n_pos"] + approx["n_neg"] == 2000


def test_gate_and_leaderboard(spark):
    rows = [(1, "logistic_regression", 0.8, 0.7), (1, "random_forest", 0.8, 0.5), (1, "xgboost", None, 0.9), (2, "xgboost", 0.7, 0.9)]
    m = spark.createDataFrame(rows, "run_id bigint, model_name string, roc_auc double, recall double")
    gate = {(r["run_id"], r["model_name"]): (r["passed"], r["reason"]) for r in ev.quality_gate(m).collect()}
    assert gate[(1, "logistic_regression")] == (True, None)
    assert gate[(1, "random_forest")] == (False, "recall")
    assert gate[(1, "xgboost")] == (False, "roc_auc") and gate[(2, "xgboost")] == (False, "roc_auc")
    with pytest.raises(ev.QualityGateError):
        ev.enforce_quality_gate(ev.quality_gate(m))
    board = {r["model_name"]: r["rank"] for r in ev.leaderboard(m).where("run_id = 1").collect()}
    assert board == {"logistic_regression": 1, "random_forest": 2, "xgboost": 3}
