"""The design-matrix encoder and the fixed model on tables with very many levels."""

import pytest
from pyspark.sql import functions as F
from attrition.operators.scoring import LinearChurnModel


def many_plans(spark, levels: int):
    """A level per row, and another text column on either side of it."""
    return spark.range(levels).select(
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("before"),
        F.format_string("plan-%07d", "id").alias("plan"),
        F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("later"),
        F.col("id").cast("double").alias("fee"),
    )


def test_a_model_of_many_levels_scores(spark):
    rows = [("intercept", None, -1.0), *[("contract", f"offer {i}", i / 1000) for i in range(12_000)]]
    model = LinearChurnModel.from_table(spark.createDataFrame(rows, "feature string, level string, weight double"))
    df = spark.createDataFrame([(" Offer 11999",), ("none such",), (None,)], "contract string")
    fields = {"contract": F.col("contract")}
    odds = df.select(model.log_odds(lambda name: fields.get(name, F.lit(0)))).collect()
    assert [round(r[0], 9) for r in odds] == [10.999, -1.0, -1.0]
