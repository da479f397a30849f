"""Results at the edges of what numbers can hold, on values made up for the tests."""

from pyspark.sql import functions as F

from attrition.functions.numeric import round_half_away
from attrition.functions.ranking import BUCKETS_PER_OCTAVE, _bucket, exact_quantiles
from attrition.functions.text import strip_ws
from attrition.operators.evaluation import ranking_metrics
from attrition.operators.profiling import correlation_matrix
from attrition.operators.validation import is_object, parse_json


def test_constant_column_has_no_correlation(spark):
    rows = correlation_matrix(spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")).collect()
    assert [(r["n_pairs"], r["corr"]) for r in rows] == [(3, None)]


def test_large_values_are_not_capped(spark):
    df = spark.createDataFrame([(1e18,), (-1e300,), (2.345,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()] == [1e18, -1e300, 2.0, -3.0]


def test_metrics_of_billions_of_rows(spark):
    n = 4 * 10**9
    table = spark.createDataFrame([(1, 0.9, n, 0, n, 0, n, n), (1, 0.1, 0, n, n, n, n, n)],
                                  "g int, threshold double, pos long, neg long, tp long, fp long, P long, N long")
    row = ranking_metrics(table, ["g"]).first()
    assert (row["roc_auc"], row["avg_precision"]) == (1.0, 1.0)


def test_text_after_an_object_is_malformed(spark):
    texts = ['{"a":1}', ' {"a":[1]} ', '{"a":1} more', '{"a":1}}', '{"a":1}]', '{"a":1},2', "", "[1]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(is_object(parse_json(F.col("t"))))
    assert [r[0] for r in df.collect()] == [True, True] + [False] * 7


def test_an_outlier_does_not_fill_one_bucket(spark):
    df = spark.range(100_000).select((F.lit(20.0) + F.col("id") / 1000).alias("x")).union(spark.sql("select 1e13D"))
    largest = df.groupBy(_bucket(F.col("x"), BUCKETS_PER_OCTAVE)).count().agg(F.max("count")).first()[0]
    assert largest < 100
    assert exact_quantiles(df, ["x"], [0.5]).first()["value"] == 70.0


def test_white_space_of_any_kind_is_stripped_without_a_pattern(spark):
    wide = spark.createDataFrame([("\u3000\t a b \xa0\r\n",), (" \x85",), ("\u200b",), (None,)], "c string").select(strip_ws("c"))
    assert [r[0] for r in wide.collect()] == ["a b", "", "\u200b", None]
    # a pattern for every cell took most of the time of jobs on text columns
    assert "regexp" not in wide._jdf.queryExecution().analyzed().toString()
