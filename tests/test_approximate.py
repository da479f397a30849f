"""Approximate profiles stay within their stated bounds of the exact values."""

import numpy as np

from attrition.operators import cleaning, profiling
from attrition.plans import customer


def test_approx_describe_rank_error(spark, sf001):
    num = profiling.numeric_view(customer.snapshot(spark, sf001))
    approx = {r["column_name"]: r for r in profiling.approx_numeric_describe(num).collect()}
    pdf = num.toPandas()
    for c in num.columns:
        xs = np.sort(pdf[c].dropna().to_numpy())
        n = len(xs)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = approx[c][key]
            ranks = np.nonzero(xs == v)[0]
            assert len(ranks) > 0
            target = p * (n - 1)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n
        assert approx[c]["count"] == n and approx[c]["min"] == xs[0] and approx[c]["max"] == xs[-1]


def test_approx_distinct_within_five_percent(spark, sf001):
    df = customer.approx_distinct_values(spark, sf001).collect()
    snap = customer.snapshot(spark, sf001)
    exact = {f"customer_snapshot.{c}": snap.select(c).dropna().distinct().count() for c in cleaning.text_columns(snap)}
    for r in df:
        if r["column_name"] in exact:
            assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * max(exact[r["column_name"]], 1)
    assert len(df) == len(exact) + 3


def test_checklist_findings(spark, sf001):
    rows = {(r["check"], r["column_name"]): r for r in customer.eda_checklist(spark, sf001).collect()}
    assert ("missing_total", None) in rows
    assert ("high_missing", "Notes") in rows
    assert rows[("encoding", "customerID")]["finding"].endswith("drop")
    assert ("blank_totalcharges", "TotalCharges") in rows
