"""Batch scoring envelopes: ``{"threshold": t, "customers": [record, ...]}``.

An envelope is checked and scored where it stands: ``transform`` walks its
records in order inside the row, so neither exploding nor regrouping by
request id (and no shuffle) is needed, and record order is kept by
construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import schema
from attrition.operators import validation as val
from attrition.operators.scoring import LinearChurnModel, decision_columns, probability


def with_envelope_parts(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds _obj, _records (array<variant> or null), _t_present and _t_value."""
    staged = (
        requests.withColumn("_v", val.parse_json(F.col(body)))
        .withColumn("_pairs", val.entries(F.col("_v")))
        .withColumn("_obj", F.col("_pairs").isNotNull())
        .withColumn("_found", val.lookups(F.col("_pairs"), ("customers", "threshold")))
    )
    cust = F.col("_found.customers.v")
    t = F.col("_found.threshold.v")
    return staged.select(
        *requests.columns,
        "_obj",
        F.when(val.variant_type(cust).startswith("ARRAY"), F.try_variant_get(cust, "$", "array<variant>")).alias("_records"),
        (F.col("_found.threshold.present") & F.col("_obj")).alias("_t_present"),
        F.when(val._is_number(val.variant_type(t)), F.try_variant_get(t, "$", "double")).alias("_t_value"),
    )


def envelope_threshold() -> Column:
    """The numeric threshold, the default when absent, null when present but not a number."""
    return F.when(~F.col("_t_present"), F.lit(schema.DEFAULT_THRESHOLD)).otherwise(F.col("_t_value"))


def reject_reason(checks: Column) -> Column:
    """First reason that applies, or null when the envelope is accepted."""
    t_bad = F.col("_t_present") & (F.col("_t_value").isNull() | ~val.threshold_ok(F.col("_t_value")))
    any_bad = F.exists(checks, lambda c: ~c["valid"])
    return (
        F.when(~F.col("_obj"), F.lit("bad_json"))
        .when(F.col("_records").isNull() | (F.size("_records") == 0), F.lit("no_customers"))
        .when(t_bad, F.lit("bad_threshold"))
        .when(any_bad, F.lit("bad_record"))
    )


def with_envelope_checks(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds _checks (per record: valid, violations, record) and reason (null when accepted)."""
    out = with_envelope_parts(requests, body).withColumn("_checks", val.check_records(F.col("_records")))
    return out.withColumn("reason", reject_reason(F.col("_checks")))


def score_envelopes(requests: DataFrame, model: LinearChurnModel, body: str = "body") -> DataFrame:
    """status 'ok' with predictions in record order, or 'rejected' with nulls."""
    checked = with_envelope_checks(requests, body).withColumn("_t", envelope_threshold())
    with_p = checked.withColumn(
        "_probs", F.transform("_checks", lambda c: probability(model, lambda f: c["record"][f]))
    )

    def predict(p: Column) -> Column:
        cols = decision_columns(p, F.col("_t"))
        return F.struct(
            cols["churn_prediction"].alias("churn"),
            cols["churn_probability"].alias("probability"),
            cols["churn_label"].alias("label"),
            F.col("_t").alias("threshold"),
        )

    ok = F.col("reason").isNull()
    return with_p.select(
        *[c for c in requests.columns if c != body],
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        F.when(ok, F.size("_checks")).alias("scored"),
        F.when(ok, F.transform("_probs", predict)).alias("predictions"),
    )


def envelope_records(requests: DataFrame, body: str = "body", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One typed row per record of each envelope whose body is an object with a customers array."""
    parts = with_envelope_parts(requests.select(*keep, body), body).where(F.col("_obj") & F.col("_records").isNotNull())
    exploded = parts.select(
        *keep,
        envelope_threshold().alias("threshold"),
        F.posexplode("_records").alias("position", "_rec"),
    )
    found = exploded.withColumn("_found", val.lookups(val.entries(F.col("_rec"))))
    fields = [val.typed_value(f, F.col("_found")[f]["v"]).alias(f) for f in schema.SCORING_FIELDS]
    return found.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        "threshold",
        val.typed_text(F.col("_found.customer_ref.v")).alias("customer_ref"),
        *fields,
    )
