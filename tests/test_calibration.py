"""Isotonic calibration against pooling neighbours one by one, and its use on new scores."""

import random
from fractions import Fraction

import pytest

from attrition.operators import calibration

KEYS = ["run_id", "model_name"]
SCHEMA = "run_id long, model_name string, churn int, probability double"


def pooled(rows):
    """Calibrated value by probability: blocks are merged while an earlier one has the higher churn rate."""
    blocks = []
    for p in sorted({p for _, p in rows}):
        labels = [churn for churn, q in rows if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and Fraction(*blocks[-2][:2]) >= Fraction(*blocks[-1][:2]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {p: churned / n for churned, n, members in blocks for p in members}


@pytest.mark.parametrize(("part_size", "growth"), [(7, 3), (500_000, 200)])
def test_isotonic_matches_pooling(spark, part_size, growth):
    draw = random.Random(5)
    groups = {
        (1, "forest"): [(int(draw.random() < p), p) for p in (draw.randint(0, 60) / 60 for _ in range(600))],
        (1, "linear"): [(int(draw.random() < p**2), p) for p in (draw.random() for _ in range(200))],
        (2, "falling"): [(int(p < 0.5), p) for p in (draw.random() for _ in range(50))],
        (3, "single"): [(1, 0.2)],
    }
    rows = [(*key, *r) for key, own in groups.items() for r in own]
    odd = [(1, "forest", 1, float("nan")), (1, "forest", 1, None)]
    got = calibration.isotonic(spark.createDataFrame(rows + odd, SCHEMA), KEYS, part_size, growth).collect()
    found = {(r.run_id, r.model_name, r.probability): r.calibrated for r in got}
    expected = {(*key, p): v for key, own in groups.items() for p, v in pooled(own).items()}
    assert len(got) == len(expected) and found == pytest.approx(expected, abs=1e-12)
    assert sum(r.customers for r in got) == len(rows) and sum(r.churned for r in got) == sum(r[2] for r in rows)


def test_new_scores_take_the_value_of_the_known_score_below(spark):
    known = [(1, "m", 0, 0.2), (1, "m", 1, 0.4), (1, "m", 0, 0.4), (1, "m", 1, 0.8)]
    saved = calibration.steps(calibration.isotonic(spark.createDataFrame(known, SCHEMA), KEYS), KEYS)
    new = [0.1, 0.2, 0.5, 0.8, 1.0, None, float("nan")]
    scores = spark.createDataFrame([(i, 1, "m", p) for i, p in enumerate(new)] + [(9, 2, "m", 0.5)], "i int, run_id long, model_name string, probability double")
    got = {r.i: r.calibrated for r in calibration.calibrate(scores, saved, KEYS).collect()}
    assert got == {0: 0.0, 1: 0.0, 2: 0.5, 3: 1.0, 4: 1.0, 5: None, 6: None, 9: None}


def test_no_scores_give_no_calibration(spark):
    assert calibration.isotonic(spark.createDataFrame([], SCHEMA), KEYS).count() == 0
