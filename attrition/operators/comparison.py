"""Compare how values are distributed in two tables, without sorting either.

Both tables are reduced to one count per field, distinct value and table;
distances are worked out from these counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.ranking import cumulative_sums
from attrition.session import cut_lineage

SIDES = ("first", "second")


def value_counts(tables: Mapping[str, tuple[DataFrame, Mapping[str, Column]]]) -> DataFrame:
    """``field, value, first, second``: how often each non-null value of a field occurs in either table.

    ``tables`` gives for "first" and "second" a table and its fields, all of one type.
    """
    parts = []
    for side, (table, fields) in tables.items():
        pairs = F.array(*[F.struct(F.lit(name).alias("field"), c.alias("value")) for name, c in fields.items()])
        long = table.select(F.inline(pairs)).where(F.col("value").isNotNull())
        parts.append(long.select("field", "value", *[F.lit(int(side == s)).alias(s) for s in SIDES]))
    both = parts[0].unionByName(parts[1])
    return cut_lineage(both.groupBy("field", "value").agg(*[F.sum(s).alias(s) for s in SIDES]))


def _distances(shares_apart: DataFrame, distance: Column) -> DataFrame:
    """One row per field; the distance is null if a table has no values."""
    known = (F.col("first_total") > 0) & (F.col("second_total") > 0)
    return shares_apart.groupBy("field", "first_total", "second_total").agg(distance.alias("distance")).select(
        "field", "first_total", "second_total", F.when(known, F.col("distance")).alias("distance")
    )


def _share(count: str, side: str) -> Column:
    return F.try_divide(F.col(count), F.col(f"{side}_total"))


def number_distances(counts: DataFrame) -> DataFrame:
    """``field, first_total, second_total, distance``: the largest gap, over all numbers v, between the shares of values ≤ v."""
    running = cumulative_sums(counts, ["field"], ["value"], list(SIDES))
    return _distances(running, F.max(F.abs(_share("first_cum", "first") - _share("second_cum", "second"))))


def text_distances(counts: DataFrame) -> DataFrame:
    """``field, first_total, second_total, distance``: half the summed difference between the shares of every text."""
    totals = counts.groupBy("field").agg(*[F.sum(s).alias(f"{s}_total") for s in SIDES])
    shared = counts.join(F.broadcast(totals), "field")  # one row for each field
    return _distances(shared, F.sum(F.abs(_share("first", "first") - _share("second", "second"))) / 2)
