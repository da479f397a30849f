"""Risk alerts against a walk through each customer's scores in order."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from attrition.operators import events
from attrition.plans.scoring import checked_events, fixed_model
from attrition.sources.tables import read_table
from attrition.streaming import risk_alerts


def walked(scores):
    """Alerts of (customer_ref, received_at, event_id, churn_probability, at_risk) rows."""
    done, current = [], {}
    for who, at, event, p, risk in sorted(scores, key=lambda r: r[:3]):
        if risk and who in current:
            current[who][3:5] = [current[who][3] + 1, max(current[who][4], p)]
        elif risk:
            current[who] = [event, who, at, 1, p, None]
        elif who in current:
            done.append((*current.pop(who)[:5], at))
    return sorted(done + [tuple(a) for a in current.values()])


def test_alerts_match_a_walk(spark):
    draw = random.Random(3)
    start = datetime(2026, 1, 1)
    rows = []
    for event in range(1_500):
        # half the scores are one customer's; some come at the same moment, and many days have none
        who = "c0" if event % 2 else f"c{draw.randint(1, 120)}"
        p = draw.choice([0.1, 0.4, 0.5, 0.7, 0.9])
        rows.append((who, start + timedelta(hours=6 * draw.randint(0, 400)), event, p, p >= 0.5))
    got = risk_alerts.alerts(spark.createDataFrame(rows, risk_alerts.RISK_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == walked(rows)


def test_the_stream_gives_the_alerts_of_all_events(spark, odd, scratch):
    """Events in no order of arrival, redeliveries and a stop midway."""
    table, model = read_table(spark, odd, "score_events"), fixed_model(spark, odd)
    part = F.pmod(F.xxhash64("event_id"), F.lit(2))
    for i in range(2):
        table.where(part == i).unionByName(table.where(part == 0)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        got = risk_alerts.stream_alerts(spark, f"{scratch}/landing", model, f"{scratch}/out")
    valid = events.with_probability(checked_events(spark, odd).where("_valid and customer_ref is not null"), model)
    rows = [(r.customer_ref, r.received_at, r.event_id, int(r.p * 10000 + 0.5) / 10000, r.p >= 0.5)
            for r in valid.select("customer_ref", "received_at", "event_id", F.col("_p").alias("p")).collect()]
    expected = walked(rows)
    assert expected and sorted(map(tuple, got.collect())) == expected
