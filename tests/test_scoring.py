"""The scoring-record contract, fixed-model decisions and envelopes, on payloads made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from attrition import schema
from attrition.operators import events, requests
from attrition.operators.scoring import LinearChurnModel, decision_columns
from attrition.operators.validation import check_payload_column

GOOD = {
    "gender": "Female", "seniorcitizen": 0, "partner": "Yes", "dependents": "No", "tenure": 12,
    "phoneservice": "Yes", "multiplelines": "No", "internetservice": "DSL", "onlinesecurity": "No",
    "onlinebackup": "Yes", "deviceprotection": "No", "techsupport": "No", "streamingtv": "No",
    "streamingmovies": "No", "contract": "Month-to-month", "paperlessbilling": "Yes",
    "paymentmethod": "Electronic check", "monthlycharges": 29.85, "totalcharges": 358.2,
}


def with_(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def check(spark, payloads, thresholds=None):
    thresholds = thresholds or [None] * len(payloads)
    df = spark.createDataFrame(
        [(i, p, t) for i, (p, t) in enumerate(zip(payloads, thresholds))], "event_id bigint, payload string, threshold double"
    )
    out = events.violations(events.with_checks(df)).collect()
    return {(r["event_id"], r["field"]): r["type"] for r in out}


def test_contract_rules(spark):
    payloads = [
        json.dumps(GOOD),
        with_(tenure=KeyError),
        with_(tenure="twelve"),
        with_(tenure="12", totalcharges=" 358.2 "),
        with_(seniorcitizen=2, monthlycharges=-1),
        with_(contract=None),
        json.dumps({**GOOD, "Tenure": 3, "tenure": KeyError and 3, "extra": "x" * 500}),
        '{"gender": "Female", "tenure": ',
        "",
        "null",
        "{}",
        with_(tenure=12.5),
    ]
    v = check(spark, payloads, [0.5, None, None, None, None, None, None, None, None, None, None, 1.5])
    assert not any(k[0] in (0, 3, 6) for k in v)
    assert v[(1, "tenure")] == "missing" and v[(2, "tenure")] == "wrong_type"
    assert v[(4, "seniorcitizen")] == "out_of_range" and v[(4, "monthlycharges")] == "out_of_range"
    assert v[(5, "contract")] == "wrong_type"
    assert v[(7, "payload")] == v[(8, "payload")] == v[(9, "payload")] == "bad_json"
    assert sum(1 for k in v if k[0] == 10) == 19
    assert v[(11, "tenure")] == "wrong_type" and v[(11, "threshold")] == "out_of_range"


def test_mixed_case_keys_are_matched(spark):
    raw = {k.title().replace("charges", "Charges"): v for k, v in GOOD.items()}
    assert check(spark, [json.dumps(raw), json.dumps({f" {k.upper()}\t": v for k, v in GOOD.items()})]) == {}


@pytest.mark.parametrize("p,t,flag", [(0.40, 0.35, 1), (0.40, 0.5, 0), (0.5, 0.5, 1), (0.49996, 0.5, 0)])
def test_threshold_on_unrounded_probability(spark, p, t, flag):
    df = spark.createDataFrame([(p, t)], "p double, t double")
    row = df.select(*[c.alias(n) for n, c in decision_columns(F.col("p"), F.col("t")).items()]).first()
    assert row["churn_prediction"] == flag
    assert row["churn_label"] == ("Churn" if flag else "No Churn")
    assert row["churn_probability"] == round(p + 1e-12, 4)


def test_envelopes_keep_order_and_reject_whole(spark):
    model = LinearChurnModel(intercept=0.0, numeric={"tenure": -0.1}, levels={("contract", "month-to-month"): 1.0})
    bodies = [
        json.dumps({"threshold": 0.4, "customers": [json.loads(with_(tenure=1)), json.loads(with_(tenure=40)), json.loads(with_(tenure=3))]}),
        json.dumps({"customers": [json.loads(with_(tenure=1)), json.loads(with_(tenure=-4))]}),
        json.dumps({"customers": []}),
        json.dumps({"threshold": "high", "customers": [GOOD]}),
        "[1, 2]",
    ]
    df = spark.createDataFrame([(i, "app", b) for i, b in enumerate(bodies)], "request_id bigint, client_id string, body string")
    out = {r["request_id"]: r for r in requests.score_envelopes(df, model).collect()}
    first = out[0]
    assert first["status"] == "ok" and first["scored"] == 3
    probs = [p["probability"] for p in first["predictions"]]
    assert probs == sorted(probs, reverse=True)[:1] + probs[1:] and probs[0] > probs[1] < probs[2]
    assert all(p["threshold"] == 0.4 for p in first["predictions"])
    assert [out[i]["status"] for i in (1, 2, 3, 4)] == ["rejected"] * 4
    reasons = {r["request_id"]: r["reason"] for r in requests.with_envelope_checks(df).collect()}
    assert reasons == {0: None, 1: "bad_record", 2: "no_customers", 3: "bad_threshold", 4: "bad_json"}


def test_batch_score_keeps_every_row(spark):
    model = LinearChurnModel(intercept=-1.0, numeric={"tenure": 0.1})
    from attrition.operators.scoring import score_table

    df = spark.createDataFrame(
        [("a", 0, 5, 10.0, "50", "Yes"), ("a", 0, 5, 10.0, "50", "Yes"), ("b", 0, 5, 10.0, " ", "No")],
        "customerID string, SeniorCitizen int, tenure int, MonthlyCharges double, TotalCharges string, Churn string",
    )
    out = score_table(df, model).collect()
    assert len(out) == 3 and out[0]["churn_probability"] == out[1]["churn_probability"]
    assert out[2]["churn_probability"] is None and out[2]["churn_label"] is None


def test_keys_in_other_spellings_and_mistyped_values(spark):
    # records made up for this test
    full = {f: "x" for f in schema.TEXT_FIELDS} | {"seniorcitizen": 1, "tenure": 2, "monthlycharges": 3.5, "totalcharges": "4.5"}
    spelled = {f" {k.title()} ": v for k, v in full.items()}
    mixed = full | {"Tenure": -1, "tenure ": -2, "gender": None, "partner": 5, "note": "n"}
    del mixed["contract"]
    rows = [(1, json.dumps(full)), (2, json.dumps(spelled)), (3, json.dumps(mixed)), (4, "[1]")]
    checked = check_payload_column(spark.createDataFrame(rows, "id int, payload string"), "payload")
    found = {r["id"]: r for r in checked.collect()}
    assert found[1]["_valid"] and found[2]["_valid"] and found[2]["_t_totalcharges"] == 4.5 and found[2]["_t_gender"] == "x"
    assert [tuple(v) for v in found[3]["_violations"]] == [
        ("gender", "wrong_type"), ("partner", "wrong_type"), ("tenure", "out_of_range"), ("contract", "missing"),
    ]
    assert found[3]["_t_tenure"] == -2
    assert [tuple(v) for v in found[4]["_violations"]] == [("payload", "bad_json")]


def test_keys_of_many_records_are_standardised_once(spark):
    # records made up for this test
    body = json.dumps({"customers": [{f" {k.title()}": v for k, v in GOOD.items()}, GOOD | {"Tenure ": -1}]})
    checked = requests.with_envelope_checks(spark.createDataFrame([(1, body)], "request_id int, body string"))
    first, second = checked.first()["_checks"]
    assert first["valid"] and first["record"]["tenure"] == 12
    assert second["valid"] == (second["record"]["tenure"] >= 0)
    # a look-up that holds the step itself would repeat it for each field
    plan = checked._jdf.queryExecution().analyzed().toString()
    assert plan.count("reverse(") < 40
