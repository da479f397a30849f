"""Scoring with a fixed linear churn model and with a trained pipeline.

The fixed model is a table of additive log-odds weights: an intercept, one
weight per numeric field, and one weight per (text field, level). It is
compiled into a single column expression, so scoring is a projection inside
whole-stage code generation, with no join and no shuffle, identical in batch
and streaming.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import parse_decimal, round_half_away, sigmoid
from attrition.functions.text import norm


@dataclass
class LinearChurnModel:
    intercept: float = 0.0
    numeric: dict[str, float] = field(default_factory=dict)
    levels: dict[tuple[str, str], float] = field(default_factory=dict)

    @classmethod
    def from_table(cls, weights: DataFrame) -> "LinearChurnModel":
        """Load (feature, level, weight) rows: the model's parameters, one for each field or level that it knows."""
        model = cls()
        for r in weights.select("feature", "level", "weight").collect():
            feat = r["feature"].strip().lower()
            if feat == "intercept":
                model.intercept += r["weight"]
            elif r["level"] is None:
                model.numeric[feat] = model.numeric.get(feat, 0.0) + r["weight"]
            else:
                key = (feat, r["level"])
                model.levels[key] = model.levels.get(key, 0.0) + r["weight"]
        return model

    def points(self, value) -> dict[str, Column]:
        """What each field that the model knows adds to the log-odds, from a field accessor ``value(name) -> Column``."""
        out = {f: F.lit(self.numeric.get(f, 0.0)) * value(f).cast("double") for f in schema.MODEL_NUMERIC_FIELDS}
        by_field: dict[str, list[Column]] = {}
        for (f, level), w in self.levels.items():
            by_field.setdefault(f, []).extend((F.lit(level), F.lit(w)))
        return out | {f: F.coalesce(F.create_map(*pairs)[norm(value(f))], F.lit(0.0)) for f, pairs in by_field.items()}

    def log_odds(self, value) -> Column:
        """Log-odds from a field accessor; null if a numeric input is missing."""
        missing = F.lit(False)
        for f in schema.MODEL_NUMERIC_FIELDS:
            x = value(f).cast("double")
            missing = missing | x.isNull() | F.isnan(x)
        total = F.lit(self.intercept)
        for part in self.points(value).values():
            total = total + part
        return F.when(~missing, total)


def decision_columns(probability: Column, threshold: Column) -> dict[str, Column]:
    """Rounded probability, 0/1 decision on the unrounded value (p ≥ threshold) and its label."""
    flagged = probability >= threshold
    return {
        "churn_probability": round_half_away(probability, 4),
        "churn_prediction": F.when(probability.isNotNull(), flagged.cast("int")),
        "churn_label": F.when(probability.isNotNull(), F.when(flagged, "Churn").otherwise("No Churn")),
    }


def probability(model: LinearChurnModel, value) -> Column:
    """Churn probability from a field accessor; null when a numeric input is missing."""
    return sigmoid(model.log_odds(value))


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """The fixed model as a pipeline stage, saved and applied like a trained classifier.

    Adds ``probability``, a vector of both classes' probabilities, to complete records.
    """

    weights = Param(Params._dummy(), "weights", "intercept and weights as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, weights: str = "[0.0, {}, []]"):
        super().__init__()
        self._setDefault(weights="[0.0, {}, []]")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, model: LinearChurnModel) -> "LinearScorer":
        return cls(weights=json.dumps([model.intercept, model.numeric, [[*key, w] for key, w in model.levels.items()]]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, numeric, levels = json.loads(self.getOrDefault(self.weights))
        model = LinearChurnModel(intercept, numeric, {(f, level): w for f, level, w in levels})
        with_p = dataset.withColumn("_churn", probability(model, F.col))
        return with_p.withColumn("probability", array_to_vector(F.array(1 - F.col("_churn"), F.col("_churn")))).drop("_churn")


def table_fields(df: DataFrame) -> Callable[[str], Column]:
    """The field accessor of a customer table with lower-case names; totalcharges may be text."""
    types = dict(df.dtypes)
    return lambda f: parse_decimal(F.col(f)) if f == "totalcharges" and types[f] == "string" else F.col(f)


def with_probability(df: DataFrame, model: LinearChurnModel) -> DataFrame:
    """A customer table with lower-case names and ``_p``, each row's unrounded probability."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.withColumn("_p", probability(model, table_fields(lowered)))


def score_table(df: DataFrame, model: LinearChurnModel, threshold: float = schema.DEFAULT_THRESHOLD) -> DataFrame:
    """Score every row of a customer table; one row out per row in, no dedup."""
    scored = with_probability(df, model)
    return scored.withColumns(decision_columns(F.col("_p"), F.lit(float(threshold)))).drop("_p")


def scoring_summary(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Rows scored, rows flagged and flagged percentage (optionally per group)."""
    aggs = [
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("churn_prediction") == 1).alias("flagged"),
    ]
    out = scored.groupBy(*(group or [])).agg(*aggs)
    return out.withColumn("flagged_pct", round_half_away(F.col("flagged") * 100.0 / F.col("scored"), 2))
