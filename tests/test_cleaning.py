"""Cleaning rules on small tables built here, including odd rows."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from attrition.functions.numeric import parse_decimal, round_half_away
from attrition.functions.ranking import exact_quantiles
from attrition.functions.text import standard_name
from attrition.operators import cleaning


def test_standard_names():
    assert standard_name("Plan Start-Date") == "plan_start_date"
    assert standard_name("\tRoamingMinutes ") == "roamingminutes"
    assert standard_name(standard_name("A - b\tc")) == standard_name("A - b\tc")


def test_name_collision_fails():
    with pytest.raises(ValueError):
        cleaning.name_mapping(["Tenure", "tenure "])


def test_decimal_parsing_rejects_junk(spark):
    values = [" ", "", "NA", "nan", "NaN", "1,204.50", "1d", "0x1p3", "1,000", " 12.5 ", "-3", "612.0", "\t7\t"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got[:9] == [None] * 9
    assert got[9:] == [12.5, -3.0, 612.0, 7.0]


def test_exact_median_and_quartile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "x double")
    q = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.5]).collect()}
    assert q[0.5] == 3.0 and q[0.25] == 1.75


@pytest.mark.parametrize("buckets", [1, 2, 7, 1024])
def test_quantiles_do_not_depend_on_bucket_count(spark, buckets):
    rows = [(float(i % 13) * 0.5, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "x double, g int")
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, ["x"], [0.1, 0.5, 0.9], ["g"], n_buckets=buckets).collect()}
    import numpy as np

    for g in range(3):
        xs = np.array([x for x, gg in rows if gg == g])
        for p in (0.1, 0.5, 0.9):
            assert math.isclose(got[(g, p)], float(np.quantile(xs, p)), rel_tol=1e-12)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("a",), (None,)], "v string")
    row = cleaning.mode_table(df, ["v"]).first()
    assert row["mode"] == "a" and row["top_count"] == 2 and row["distinct"] == 3


def test_exactly_half_null_is_kept(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, None), (4, "y")], "a int, b string")
    shares = {r["column_name"]: r["dropped"] for r in cleaning.null_shares(df).collect()}
    assert shares == {"a": False, "b": False}
    df2 = spark.createDataFrame([(1, None), (2, None), (3, None), (4, "y")], "a int, b string")
    assert cleaning.sparse_columns(df2) == ["b"]


def test_label_encoding_fails_on_other_values(spark):
    ok = spark.createDataFrame([("Yes",), (" no",), ("YES\t",), ("No",)], "churn string")
    assert [r[0] for r in ok.select(cleaning.label_to_int("churn")).collect()] == [1, 0, 1, 0]
    bad = spark.createDataFrame([("Yes",), ("maybe",)], "churn string")
    with pytest.raises(PySparkException):
        bad.select(cleaning.label_to_int("churn")).collect()


def test_unknown_strategies_fail(spark):
    df = spark.createDataFrame([(1.0, "a")], "x double, s string")
    with pytest.raises(ValueError):
        cleaning.numeric_fill_table(df, ["x"], "medain")
    with pytest.raises(ValueError):
        cleaning.categorical_fill_table(df, ["s"], "mode")


def test_clean_table_fills_after_dedup(spark):
    # Four rows: one exact repeat; tenure 12, null, 36, 36. After dedup the median of 12 and 36 is 24.
    cols = "customerID string, tenure int, Contract string, TotalCharges string, Churn string"
    rows = [
        ("1-A", 12, "One year", "100.5", "Yes"),
        ("2-B", None, None, " ", "No"),
        ("3-C", 36, "Two year", "300", "no"),
        ("3-C", 36, "Two year", "300", "no"),
    ]
    clean, removed = cleaning.clean_table(spark.createDataFrame(rows, cols))
    assert removed == 1
    out = clean.collect()
    assert len(out) == 3 and "customerid" not in clean.columns
    assert sorted(r["tenure"] for r in out) == [12.0, 24.0, 36.0]
    filled = [r for r in clean.collect() if r["totalcharges"] == 200.25][0]
    assert filled["tenure"] == 24.0 and filled["contract"] == "One year"
    assert clean.where(" OR ".join(f"{c} IS NULL" for c in clean.columns)).count() == 0


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()][:2] == [3.0, -3.0]
