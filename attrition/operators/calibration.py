"""Calibration of model scores by isotonic regression, for groups of any size.

The calibrated value of a score is the slope, at that score, of the lower
convex hull of the diagram that has the running count of customers on one axis
and that of churned ones on the other. Corners of the hull of a whole group are
corners of the hull of each part, so parts are reduced first, and larger parts
next. A hull has few corners: about the 2/3rd power of the number of customers
at the very most, and in practice some hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.ranking import cumulative_sums
from attrition.session import cut_lineage

#: Customers in the parts that are reduced first, and how many parts make one of the next size.
PART_SIZE = 500_000
GROWTH = 200


def lower_hull(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the lower convex hull of points in order of x, without those inside a straight edge."""
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while len(hull) > 1:
            (ax, ay), (bx, by) = hull[-2:]
            if (by - ay) * (x - bx) < (y - by) * (bx - ax):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def _part(x: Column, size: int) -> Column:
    """The part of a group that the customer with running number ``x`` (from 1 on) is in."""
    return F.floor((x - 1) / F.lit(size))


def _reduced(points: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """The hull corners of each part of ``size`` customers, each with the corner before it; a group starts at (0, 0)."""
    types = dict(points.dtypes)

    def corners(part: pd.DataFrame) -> pd.DataFrame:
        ordered = part.sort_values("x")
        origin = [(0, 0)] if part["_part"].iat[0] == 0 else []
        hull = lower_hull(origin + list(zip(ordered["x"].tolist(), ordered["y"].tolist())))
        edges = list(zip(hull, hull[1:])) if origin else list(zip([hull[0], *hull], hull))
        out = pd.DataFrame([(x, y, px, py) for (px, py), (x, y) in edges], columns=["x", "y", "from_x", "from_y"])
        for i, k in enumerate(keys):
            out.insert(i, k, part[k].iat[0])
        return out

    schema = ", ".join([*[f"`{k}` {types[k]}" for k in keys], "x bigint, y bigint, from_x bigint, from_y bigint"])
    parts = points.select(*keys, "x", "y", _part(F.col("x"), size).alias("_part"))
    return parts.groupBy(*keys, "_part").applyInPandas(corners, schema)


def isotonic(scores: DataFrame, keys: Sequence[str], part_size: int = PART_SIZE, growth: int = GROWTH) -> DataFrame:
    """(keys, probability, customers, churned, calibrated) for each distinct probability of a group.

    ``calibrated`` never falls as the probability rises and has the smallest
    squared distance to ``churn`` (0 or 1) of all such functions. Rows with a
    missing or NaN probability are left out. The sizes only change how the work
    is spread.
    """
    keys = list(keys)
    counts = cut_lineage(
        scores.where(F.col("probability").isNotNull() & ~F.isnan("probability"))
        .groupBy(*keys, "probability")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"))
    )
    running = cumulative_sums(counts, keys, ["probability"], ["customers", "churned"])
    points = cut_lineage(
        running.select(*keys, "probability", "customers", "churned", F.col("customers_cum").alias("x"), F.col("churned_cum").alias("y"))
    )
    largest = points.agg(F.max("x")).first()[0] or 0
    hull, size = _reduced(points, keys, part_size), part_size
    while size < largest:
        size *= growth
        hull = _reduced(hull, keys, size)
    slope = (F.col("y") - F.col("from_y")) / (F.col("x") - F.col("from_x"))
    # an edge belongs to every part that it crosses; there, each score takes the first edge that ends at it or later
    parts = F.sequence(_part(F.col("from_x") + 1, part_size), _part(F.col("x"), part_size))
    edges = hull.select(*keys, "x", slope.alias("calibrated"), F.explode(parts).alias("_part"))
    both = points.withColumn("_part", _part(F.col("x"), part_size)).unionByName(edges, allowMissingColumns=True)
    downwards = Window.partitionBy(*keys, "_part").orderBy(F.desc("x"), F.col("calibrated").isNull())
    value = F.last("calibrated", ignorenulls=True).over(downwards.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("calibrated", value).where("probability is not null")
    return found.select(*keys, "probability", "customers", "churned", "calibrated")


def steps(calibrated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A calibration in short: for each group its ``steps``, the lowest probability of each calibrated value."""
    starts = calibrated.groupBy(*keys, "calibrated").agg(F.min("probability").alias("probability"))
    return starts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("probability", "calibrated"))).alias("steps"))


def calibrate(scores: DataFrame, calibration: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``calibrated`` to new scores, by the saved :func:`steps` of their group.

    A score takes the value of the highest known one not above it, and one below
    all known ones the lowest value. It is null without a probability or a
    calibration.
    """
    reached = F.filter("steps", lambda s: s["probability"] <= F.col("probability"))
    value = F.coalesce(F.try_element_at(reached, F.lit(-1)), F.get("steps", F.lit(0)))["calibrated"]
    known = F.col("probability").isNotNull() & ~F.isnan("probability")
    return scores.join(calibration, list(keys), "left").withColumn("calibrated", F.when(known, value)).drop("steps")
