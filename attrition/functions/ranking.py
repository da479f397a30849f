"""Exact running sums and exact quantiles without single-task windows.

A window partitioned only by a group key sends the whole group to one task;
one key may hold a large share of all rows. Here a group's rows are cut into
value-ordered buckets, each bucket's total is summed (a small table), bucket
offsets are prefix-summed over those totals, and the per-row running sum is a
window partitioned by (group, bucket). The result is exact for any bucket count;
the bucket count only changes how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import cut_lineage

# Buckets for each doubling of a value's size. Their width is a fixed share of the value, about
# 0.02%, so one outlier does not push all other values into one bucket.
BUCKETS_PER_OCTAVE = 1 << 12
# Values below this size share the buckets around zero.
SMALLEST = 2.0**-20


def _bucket(order: Column, per_octave: int) -> Column:
    size = F.log2(F.lit(1.0) + F.abs(order) / F.lit(SMALLEST))
    return F.floor(F.signum(order) * size * F.lit(per_octave))


def cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    descending: bool = False,
    n_buckets: int = BUCKETS_PER_OCTAVE,
    suffix: str = "_cum",
) -> DataFrame:
    """Add inclusive running sums of ``measures`` within each ``keys`` group.

    Rows are ordered by the ``order`` columns (ascending, or descending when
    ``descending``); the first order column must be numeric and non-null, and
    the order columns together must be unique within a group. ``n_buckets`` is
    how many buckets each doubling of a value's size has. Adds
    ``<measure><suffix>`` (sum over this row and all rows before it) and
    ``<measure>_total`` (sum over the group).
    """
    keys = list(keys)
    order = list(order)
    first = order[0]
    bucket = _bucket(F.col(first).cast("double"), n_buckets)
    with_bucket = df.withColumn("_bucket", -bucket if descending else bucket)

    totals = with_bucket.groupBy(*keys, "_bucket").agg(*[F.sum(m).alias(f"_b_{m}") for m in measures])
    w_prev = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{m}").over(w_prev), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_b_{m}").over(w_all).alias(f"{m}_total") for m in measures],
    )
    joined = with_bucket.join(offsets, [*keys, "_bucket"], "inner")
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *[c for c in joined.columns if not c.startswith("_off_") and c != "_bucket"],
        *[(F.col(f"_off_{m}") + F.sum(m).over(w_in)).alias(f"{m}{suffix}") for m in measures],
    )
    return out


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    n_buckets: int = BUCKETS_PER_OCTAVE,
) -> DataFrame:
    """Exact linearly interpolated quantiles of several numeric columns.

    For each group and column the p-quantile of its n non-null values is the
    value at 0-based position p·(n−1), interpolated between the two order
    statistics around it (pandas' and NumPy's default). Values are first
    counted per distinct value, so repeated values cost nothing, and order
    statistics are located with :func:`cumulative_sums`, so no task holds a
    whole column. Returns (group..., column_name, p, value, n).
    """
    group_cols = list(group_cols)
    long = (
        df.select(
            *group_cols,
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                        for c in value_cols
                    ]
                )
            ).alias("_kv"),
        )
        .select(*group_cols, "_kv.column_name", "_kv.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    counts = long.groupBy(*group_cols, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return quantiles_of_counts(counts, [*group_cols, "column_name"], probs, n_buckets)


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float], n_buckets: int = BUCKETS_PER_OCTAVE) -> DataFrame:
    """The quantiles of :func:`exact_quantiles` from (keys..., value, n), how often each value of a group occurs."""
    cum = cumulative_sums(counts, keys, ["value"], ["n"], n_buckets=n_buckets)
    # Each target has a lower and an upper order statistic; a distinct value
    # covers 0-based ranks [n_cum - n, n_cum).
    targets = F.array(*[F.struct(F.lit(float(p)).alias("p")) for p in probs])
    pos = F.col("_t.p") * (F.col("n_total") - 1)
    lo_k = F.floor(pos)
    hi_k = F.ceil(pos)
    start = F.col("n_cum") - F.col("n")
    end = F.col("n_cum")
    hits = (
        cum.select(*keys, "value", "n", "n_cum", "n_total", F.explode(targets).alias("_t"))
        .where(((lo_k >= start) & (lo_k < end)) | ((hi_k >= start) & (hi_k < end)))
        .select(
            *keys,
            F.col("_t.p").alias("p"),
            F.col("n_total").alias("n"),
            pos.alias("_pos"),
            F.when((lo_k >= start) & (lo_k < end), F.col("value")).alias("_lo_v"),
            F.when((hi_k >= start) & (hi_k < end), F.col("value")).alias("_hi_v"),
        )
    )
    agg = hits.groupBy(*keys, "p", "n").agg(
        F.max("_lo_v").alias("_lo_v"), F.max("_hi_v").alias("_hi_v"), F.max("_pos").alias("_pos")
    )
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return agg.select(
        *keys,
        "p",
        (F.col("_lo_v") + frac * (F.col("_hi_v") - F.col("_lo_v"))).alias("value"),
        "n",
    )


def numbered(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``number``, each row's place from 0 on in the ``order`` of columns, which tell all rows apart.

    The sorted rows are written with their place in their own partition; the
    partitions' sizes, one row each, then tell where each one starts.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    start = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = sizes.select("_part", start.alias("_start"))
    number = F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_part", part).join(starts, "_part").select(*df.columns, number.alias("number"))
