"""The outreach list and its reasons against plain code over the scored rows."""

import math

import pytest

from attrition import schema
from attrition.functions.numeric import parse_decimal
from attrition.operators.scoring import with_probability
from attrition.plans.monitoring import outreach_reasons, retention_outreach_list
from attrition.plans.scoring import fixed_model
from attrition.sources.tables import read_table


def test_outreach_list_matches_a_plain_sort(spark, odd):
    rows = with_probability(read_table(spark, odd, "customer_snapshot"), fixed_model(spark, odd)).collect()
    gone = {r["customerid"] for r in rows if (r["churn"] or "").strip().lower() == "yes"}
    best = {}
    for r in rows:
        if r["_p"] is not None and r["customerid"] not in gone:
            best[r["customerid"]] = max(best.get(r["customerid"], (-99, 0.0)), (r["tenure"], r["_p"]))
    listed = [(int(p * 10000 + 0.5) / 10000, name, tenure) for name, (tenure, p) in best.items() if p >= 0.35]
    listed.sort(key=lambda x: (-x[0], x[1]))
    expected = [(i, name, tenure, p) for i, (p, name, tenure) in enumerate(listed, 1)]
    result = retention_outreach_list(spark, odd)
    assert result.columns == ["rank", "customerID", "tenure", "churn_probability"]
    assert expected and sorted(map(tuple, result.collect())) == expected


def test_reasons_match_a_plain_comparison_with_the_mean(spark, odd):
    weights = {(r["feature"].lower(), r["level"]): r["weight"] for r in read_table(spark, odd, "score_weights").collect()}
    rows = with_probability(read_table(spark, odd, "customer_snapshot"), fixed_model(spark, odd))
    rows = rows.withColumn("totalcharges", parse_decimal("totalcharges")).collect()
    gone = {r["customerid"] for r in rows if (r["churn"] or "").strip().lower() == "yes"}
    chosen = {}
    for r in rows:
        if r["_p"] is not None and r["customerid"] not in gone:
            chosen[r["customerid"]] = max(chosen.get(r["customerid"], r), r, key=lambda x: (x["tenure"], x["_p"]))

    def points(row, field):
        if field in schema.MODEL_NUMERIC_FIELDS:
            return weights.get((field, None), 0.0) * row[field]
        return weights.get((field, (row[field] or "").strip().lower()), 0.0)

    fields = schema.SCORING_FIELDS
    mean = {f: math.fsum(points(r, f) for r in chosen.values()) / len(chosen) for f in fields}
    expected = {}
    for name, r in chosen.items():
        if r["_p"] >= 0.35:
            lifts = [(-int((points(r, f) - mean[f]) * 10000 + 0.5) / 10000, f) for f in fields if points(r, f) > mean[f]]
            for i, (fall, f) in enumerate(sorted(x for x in lifts if x[0] < 0)[:3], 1):
                expected[name, i] = (f, pytest.approx(-fall, abs=1.01e-4))
    got = {(r["customerID"], r["reason"]): (r["field"], r["lift"]) for r in outreach_reasons(spark, odd).collect()}
    assert expected and got == expected
