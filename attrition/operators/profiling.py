"""Profiling tables behind the exploration charts and checks.

Every profile is a handful of wide aggregations over the raw table: one job
covers all columns (never one job per column), and text columns are counted
through one unpivot with a partially aggregated grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema
from attrition.functions.numeric import nan_to_null, parse_decimal, round_half_away
from attrition.functions.ranking import exact_quantiles
from attrition.functions.text import is_blank
from attrition.operators.cleaning import missing_flag, mode_table, text_columns


def numeric_view(
    df: DataFrame,
    columns: Sequence[str] = schema.RAW_NUMERIC_COLUMNS,
    text_numeric: Sequence[str] = ("TotalCharges",),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The numeric columns as doubles (numeral text parsed, NaN as null), plus any ``extra`` columns."""
    exprs = []
    for c in columns:
        col = parse_decimal(c) if c in text_numeric else F.col(c).cast("double")
        exprs.append(nan_to_null(col).alias(c))
    exprs += [e.alias(n) for n, e in (extra or {}).items()]
    return df.select(*exprs)


def _explode_structs(entries: list[Column]) -> Column:
    return F.explode(F.array(*entries)).alias("e")


def dataset_summary(df: DataFrame, label: str | None = schema.LABEL_COLUMN) -> DataFrame:
    """Rows, columns, null cells, positive rate in percent and column names, in one row.

    A text label counts rows whose lower-cased (not stripped) value is 'yes'; a
    numeric label uses its mean; without a label the rate is null.
    """
    missing = F.lit(0).cast("long")
    for c in df.columns:
        missing = missing + F.count_if(missing_flag(df, c))
    if label is not None and label in df.columns:
        if isinstance(df.schema[label].dataType, T.StringType):
            rate = F.avg(F.when(F.lower(F.col(label)) == "yes", 1.0).otherwise(0.0)) * 100
        else:
            rate = F.avg(F.col(label).cast("double")) * 100
        rate = round_half_away(rate, 2)
    else:
        rate = F.lit(None).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_cols"),
        missing.alias("n_missing"),
        rate.alias("churn_rate_pct"),
        F.array(*[F.lit(c) for c in df.columns]).alias("source_columns"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count, null count (NaN included) and null percentage."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing_flag(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("nulls"))
        for i, f in enumerate(df.schema.fields)
    ]
    return (
        agg.select("_rows", _explode_structs(entries))
        .select(
            F.col("e.column_name").alias("column_name"),
            F.col("e.data_type").alias("data_type"),
            (F.col("_rows") - F.col("e.nulls")).alias("non_null"),
            F.col("e.nulls").alias("null_count"),
            round_half_away(F.col("e.nulls") * 100.0 / F.col("_rows"), 2).alias("null_pct"),
        )
    )


def blank_strings(df: DataFrame) -> DataFrame:
    """Per text column: non-null values that are empty or only white space."""
    cols = text_columns(df)
    agg = df.agg(*[F.count_if(is_blank(c)).alias(f"_b{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("blank_count")) for i, c in enumerate(cols)]
    return agg.select(_explode_structs(entries)).select("e.*")


def _moments(num: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long table of count, mean, sample std, min, max, population skewness per column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
            F.skewness(c).alias(f"sk{i}"),
        ]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("position"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
            F.col(f"sk{i}").alias("g1"),
        )
        for i, c in enumerate(columns)
    ]
    return num.agg(*aggs).select(_explode_structs(entries)).select("e.*")


def numeric_describe(num: DataFrame, digits: int | None = 2) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    columns = num.columns
    mom = _moments(num, columns)
    q = exact_quantiles(num, columns, [0.25, 0.5, 0.75]).groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    q = q.toDF("column_name", "q25", "q50", "q75")
    out = mom.join(q, "column_name", "left").orderBy("position")
    r = (lambda c: round_half_away(c, digits)) if digits is not None else (lambda c: c)
    return out.select(
        "column_name",
        "count",
        r(F.col("mean")).alias("mean"),
        r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"),
        r(F.col("q25")).alias("q25"),
        r(F.col("q50")).alias("q50"),
        r(F.col("q75")).alias("q75"),
        r(F.col("max")).alias("max"),
    )


def approx_numeric_describe(num: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, std, min and max with approximate quartiles (rank error ≤ 1/accuracy).

    The quantile sketch is mergeable and of fixed size, so no task holds a
    column's distinct values.
    """
    columns = num.columns
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    qs = num.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("q")) for i, c in enumerate(columns)]
    qlong = qs.select(_explode_structs(entries)).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.q")[0].alias("q25"),
        F.col("e.q")[1].alias("q50"),
        F.col("e.q")[2].alias("q75"),
    )
    return (
        _moments(num, columns)
        .join(qlong, "column_name", "left")
        .orderBy("position")
        .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def skewness_profile(num: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Bias-corrected skewness G1 = g1·√(n(n−1))/(n−2) with a direction flag.

    Spark's skewness is the uncorrected g1 and is null for a constant column;
    here a constant column gives 0 and fewer than three values give null.
    """
    return skewness_of_moments(_moments(num, num.columns), threshold)


def skewness_of_moments(mom: DataFrame, threshold: float = 1.0) -> DataFrame:
    """The skewness profile from each column's count, least and greatest value and population skewness."""
    n = F.col("count").cast("double")
    g1 = F.col("g1")
    skew = (
        F.when(F.col("count") < 3, F.lit(None).cast("double"))
        .when(F.col("min") == F.col("max"), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return mom.orderBy("position").select(
        "column_name",
        F.col("count").alias("n"),
        skew.alias("skew"),
    ).withColumn(
        "direction",
        F.when(F.col("skew") > threshold, "right").when(F.col("skew") < -threshold, "left").otherwise("symmetric"),
    ).select("column_name", "n", "skew", "direction")


def numeric_histogram(num: DataFrame, bins: int = 30, skip: Sequence[str] = ("SeniorCitizen",)) -> DataFrame:
    """Equal-width bins from min to max per column, empty bins included, last bin closed.

    A constant column is widened by ±0.5. Bin edges are a + k·w; a value goes
    to the bin whose [lower, upper) holds it, checked against those edges so
    rounding in (v − a)/w never moves a value across an edge.
    """
    columns = [c for c in num.columns if c not in skip]
    ranges = num.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    found = [(c, ranges[f"lo{i}"], ranges[f"hi{i}"]) for i, c in enumerate(columns) if ranges[f"lo{i}"] is not None]
    specs = bin_specs(found, bins)
    if not specs:
        return num.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    entries = [F.struct(F.lit(c).alias("column_name"), bin_number(F.col(c), a, w, bins).alias("bin")) for c, a, w in specs]
    counts = (
        num.select(_explode_structs(entries))
        .where(F.col("e.bin").isNotNull())
        .groupBy(F.col("e.column_name").alias("column_name"), F.col("e.bin").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return histogram_table(counts, specs, bins)


def bin_specs(ranges: Sequence[tuple[str, float, float]], bins: int) -> list[tuple[str, float, float]]:
    """(column, start, width) of the equal bins over each column's least to greatest value."""
    wide = [(c, a, b) if a != b else (c, a - 0.5, b + 0.5) for c, a, b in ranges]
    return [(c, a, (b - a) / bins) for c, a, b in wide]


def bin_number(v: Column, start: float, width: float, bins: int) -> Column:
    """The bin of a value, null for null."""
    k = F.floor((v - F.lit(start)) / F.lit(width)).cast("int")
    k = F.when(v < F.lit(start) + k * F.lit(width), k - 1).when(v >= F.lit(start) + (k + 1) * F.lit(width), k + 1).otherwise(k)
    return F.when(v.isNotNull(), F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1)))


def histogram_table(counts: DataFrame, specs: Sequence[tuple[str, float, float]], bins: int) -> DataFrame:
    """Counts by column and bin with the bins' edges, and the empty bins."""
    grid = counts.sparkSession.createDataFrame(
        [(c, k, a + k * w, a + (k + 1) * w) for c, a, w in specs for k in range(bins)],
        "column_name string, bin int, lower double, upper double",
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count")
    )


def boxplot_by_label(num_with_class: DataFrame, columns: Sequence[str], class_col: str = "churn") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per column and class."""
    q = exact_quantiles(num_with_class, columns, [0.25, 0.5, 0.75], group_cols=[class_col])
    quart = q.groupBy(class_col, "column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value")).toDF(
        class_col, "column_name", "q1", "median", "q3"
    )
    long = num_with_class.select(
        class_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("e"),
    ).select(class_col, "e.column_name", "e.v").where(F.col("v").isNotNull())
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    joined = long.join(quart, [class_col, "column_name"], "inner")
    inside = (F.col("v") >= lo_fence) & (F.col("v") <= hi_fence)
    return joined.groupBy("column_name", class_col, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    ).select("column_name", class_col, "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def categorical_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct count, most frequent value ('N/A' when all null) and its share of non-null rows."""
    spark = df.sparkSession
    modes = mode_table(df, columns)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")
    return (
        names.join(modes, "column_name", "left")
        .orderBy("position")
        .select(
            "column_name",
            F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("unique_vals"),
            F.coalesce(F.col("mode"), F.lit("N/A")).alias("top_value"),
            round_half_away(F.col("top_count") * 100.0 / F.col("non_null"), 1).alias("top_freq_pct"),
        )
    )


def category_by_label(
    df: DataFrame, columns: Sequence[str], class_expr: Column | None, max_levels: int = 6, screen_levels: int = 64
) -> DataFrame:
    """Counts per (column, value, class) for text columns with at most ``max_levels`` distinct values.

    High-cardinality columns are screened out first with a cardinality sketch
    (a column whose estimate is above ``screen_levels`` cannot have ≤
    ``max_levels`` values), so ids and free text never enter the grouped shuffle.
    The survivors are then checked exactly.
    """
    est = {r["column_name"]: r["approx_distinct"] for r in approx_distinct(df, columns, rsd=0.05).collect()}
    candidates = [c for c in columns if est[c] <= screen_levels]
    spark = df.sparkSession
    if not candidates:
        return spark.createDataFrame([], "column_name string, value string, churn string, count bigint")
    cls = class_expr if class_expr is not None else F.lit(None).cast("string")
    long = df.select(
        cls.alias("churn"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in candidates])).alias("e"),
    ).where(F.col("e.v").isNotNull())
    counts = long.groupBy(F.col("e.k").alias("column_name"), F.col("e.v").alias("value"), "churn").agg(
        F.count(F.lit(1)).alias("count")
    )
    levels = counts.groupBy("column_name").agg(F.countDistinct("value").alias("levels")).where(F.col("levels") <= max_levels)
    return counts.join(levels.select("column_name"), "column_name", "left_semi")


def class_balance(df: DataFrame, class_expr: Column) -> DataFrame:
    """Rows and share per class, majority-to-minority ratio and a severity grade."""
    return grade_balance(df.groupBy(class_expr.alias("churn")).agg(F.count(F.lit(1)).alias("count")))


def grade_balance(counts: DataFrame) -> DataFrame:
    """The class balance from the rows of each class."""
    w = Window.partitionBy()  # over the handful of class rows left after grouping
    total = F.sum("count").over(w)
    ratio = F.max("count").over(w) / F.min("count").over(w)
    return counts.select(
        "churn",
        "count",
        round_half_away(F.col("count") * 100.0 / total, 2).alias("pct"),
        round_half_away(ratio, 2).alias("ratio"),
        F.when(ratio < 3, "mild").when(ratio < 10, "moderate").otherwise("severe").alias("severity"),
    )


def correlation_matrix(num: DataFrame) -> DataFrame:
    """Pearson correlation on pairwise-complete rows for each pair (lower triangle).

    Null when fewer than two complete rows or either column is constant over them.
    """
    cols = num.columns
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [
            F.regr_count(b, a).alias(f"n{k}"),
            F.regr_sxy(b, a).alias(f"sxy{k}"),
            F.regr_sxx(b, a).alias(f"sxx{k}"),
            F.regr_syy(b, a).alias(f"syy{k}"),
        ]
    agg = num.agg(*aggs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}"))
        clamped = F.least(F.greatest(F.col(f"sxy{k}") / denom, F.lit(-1.0)), F.lit(1.0))
        corr = F.when((F.col(f"n{k}") >= 2) & (denom > 0), clamped)
        entries.append(
            F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{k}").cast("long").alias("n_pairs"), corr.alias("corr")
            )
        )
    return agg.select(_explode_structs(entries)).select("e.*")


def approx_distinct(df: DataFrame, columns: Sequence[str], prefix: str = "", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate and exact non-null count per text column.

    Columns are unpivoted and grouped by name, so there is one sketch per
    group rather than one wide aggregation buffer per column.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(prefix + c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns])).alias("e")
    )
    return long.groupBy(F.col("e.k").alias("column_name")).agg(
        F.approx_count_distinct("e.v", rsd).alias("approx_distinct"), F.count("e.v").alias("non_null")
    )
