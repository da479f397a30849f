"""Cleaning: standard names, exact dedup, numeric coercion, label encoding,
sparse-column dropping and imputation.

Statistics (null shares, medians, modes) are computed by distributed
aggregations; only one value per column reaches the driver, where it becomes
a literal in the fill expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema
from attrition.functions.numeric import is_missing, nan_to_null, parse_decimal
from attrition.functions.ranking import exact_quantiles
from attrition.functions.text import norm, standard_name
from attrition.session import cut_lineage

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def name_mapping(columns: Sequence[str]) -> list[tuple[int, str, str]]:
    """(position, source name, standard name) per column; raises when two standard names collide."""
    out = [(i, c, standard_name(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, src, clean in out:
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {src!r} both standardise to {clean!r}")
        seen[clean] = src
    return out


def standardise_names(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name (a projection, no data movement)."""
    return df.toDF(*[clean for _, _, clean in name_mapping(df.columns)])


def missing_flag(df: DataFrame, column: str) -> Column:
    """Null, or NaN when the column is floating point."""
    return is_missing(F.col(column), isinstance(df.schema[column].dataType, FLOATING_TYPES))


def dedup_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row with the number of input rows equal to it.

    Null equals null and NaN equals NaN, as in Spark's grouping. The partial
    aggregation collapses copies inside each input partition before the
    shuffle, so a heavily repeated row costs one record per partition.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.dropDuplicates()


def coerce_decimal_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column by its value as a double; blanks and junk become null."""
    if column not in df.columns:
        return df
    return df.withColumn(column, parse_decimal(column))


def label_to_int(c: Column | str, name: str = "label") -> Column:
    """'yes' → 1 and 'no' → 0 after stripping and lower-casing; anything else fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    n = norm(col)
    return (
        F.when(n == "yes", F.lit(1))
        .when(n == "no", F.lit(0))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: cannot encode label value "), F.coalesce(col.cast("string"), F.lit("NULL"))))
        )
        .cast("int")
    )


def encode_label_column(df: DataFrame, column: str) -> DataFrame:
    """Text label to 0/1, numeric label cast to int after a 0/1 check."""
    if column not in df.columns:
        return df
    if is_numeric(df.schema[column].dataType):
        c = F.col(column)
        checked = F.when(c.isin(0, 1), c.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit(f"{column}: label must be 0 or 1, got "), F.coalesce(c.cast("string"), F.lit("NULL"))))
        )
        return df.withColumn(column, checked)
    return df.withColumn(column, label_to_int(column, column))


def null_shares(df: DataFrame, drop_threshold: float = 0.5) -> DataFrame:
    """(column_name, null_share, dropped) for every column, in one pass.

    NaN counts as null; blank text does not. A column is dropped when its
    null share is strictly above the threshold.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing_flag(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.lit(i).alias("position"))
            for i, c in enumerate(df.columns)
        ]
    )
    share = F.col("e.nulls") / F.col("_rows")
    return counts.select("_rows", F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        share.alias("null_share"),
        (share > F.lit(drop_threshold)).alias("dropped"),
    )


def sparse_columns(df: DataFrame, drop_threshold: float = 0.5) -> list[str]:
    """Names of the columns whose null share is strictly above the threshold (one small action)."""
    return [r["column_name"] for r in null_shares(df, drop_threshold).where("dropped").collect()]


NUMERIC_STRATEGIES = ("median", "mean", "zero")
CATEGORICAL_STRATEGIES = ("most_frequent", "constant")
CONSTANT_FILL = "unknown"


def numeric_fill_table(df: DataFrame, columns: Sequence[str], strategy: str = "median") -> DataFrame:
    """(column_name, null_count, fill_value) for numeric columns.

    median is the exact interpolated median of the non-null values; mean their
    mean; zero fills with 0. Unknown strategies raise instead of silently
    meaning zero.
    """
    if strategy not in NUMERIC_STRATEGIES:
        raise ValueError(f"unknown numeric strategy {strategy!r}; use one of {NUMERIC_STRATEGIES}")
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, null_count bigint, fill_value double")
    stats = df.agg(
        *[F.count_if(missing_flag(df, c)).alias(f"_null{i}") for i, c in enumerate(columns)],
        *[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"_mean{i}") for i, c in enumerate(columns)],
    )
    nulls = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_null{i}").alias("null_count"),
                        F.col(f"_mean{i}").alias("mean"),
                        F.lit(i).alias("position"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("e")
    ).select("e.*")
    if strategy == "median":
        med = exact_quantiles(df, columns, [0.5]).select("column_name", F.col("value").alias("median"))
        return (
            nulls.join(med, "column_name", "left")
            .orderBy("position")
            .select("column_name", "null_count", F.col("median").alias("fill_value"))
        )
    fill = F.col("mean") if strategy == "mean" else F.lit(0.0)
    return nulls.orderBy("position").select("column_name", "null_count", fill.cast("double").alias("fill_value"))


def mode_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mode, top_count, distinct, non_null) per text column, values compared exactly.

    Counts come from one unpivot and one grouped count, so a column costs a
    partially aggregated shuffle, never a per-column job. Ties go to the
    smallest value by code point.
    """
    columns = list(columns)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns])
        ).alias("e")
    ).where(F.col("e.v").isNotNull())
    counts = long.groupBy(F.col("e.k").alias("column_name"), F.col("e.v").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    return counts.groupBy("column_name").agg(
        best["value"].alias("mode"),
        (-best["neg"]).alias("top_count"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum("n").alias("non_null"),
    )


def categorical_fill_table(df: DataFrame, columns: Sequence[str], strategy: str = "most_frequent") -> DataFrame:
    """(column_name, null_count, fill_value) for text columns."""
    if strategy not in CATEGORICAL_STRATEGIES:
        raise ValueError(f"unknown categorical strategy {strategy!r}; use one of {CATEGORICAL_STRATEGIES}")
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, null_count bigint, fill_value string")
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.lit(i).alias("position"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("e")
    ).select("e.*")
    if strategy == "constant":
        return nulls.orderBy("position").select("column_name", "null_count", F.lit(CONSTANT_FILL).alias("fill_value"))
    modes = mode_table(df, columns).select("column_name", F.col("mode").alias("fill_value"))
    return nulls.join(modes, "column_name", "left").orderBy("position").select("column_name", "null_count", "fill_value")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def prepare_raw(df: DataFrame, label: str = schema.CLEAN_LABEL, numeric_text: Sequence[str] = ("totalcharges",)) -> DataFrame:
    """Standard names, numeric text read as numbers, label as 0/1; no rows dropped.

    NaN in floating columns becomes null so that every later statistic treats it as missing.
    """
    out = standardise_names(df)
    for c in numeric_text:
        out = coerce_decimal_column(out, c)
    out = encode_label_column(out, label)
    floats = [f.name for f in out.schema.fields if isinstance(f.dataType, FLOATING_TYPES)]
    if floats:
        out = out.withColumns({c: nan_to_null(c) for c in floats})
    return out


class CleaningStats:
    """Fill values learned from one table, applied as literals to any other.

    Keeping the fitted values apart from the data they came from is what lets
    training fit on its training side and scoring use the training fills.
    """

    def __init__(self, dropped: list[str], numeric: dict[str, float | None], text: dict[str, str | None]):
        self.dropped = dropped
        self.numeric = numeric
        self.text = text

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = schema.CLEAN_LABEL,
        keep: Sequence[str] = (),
        drop_threshold: float = 0.5,
        numeric_strategy: str = "median",
        categorical_strategy: str = "most_frequent",
        skip: Sequence[str] = (),
    ) -> "CleaningStats":
        dropped = [c for c in sparse_columns(df, drop_threshold) if c not in keep and c != label]
        kept = df.drop(*dropped)
        num_cols = [c for c in numeric_columns(kept, exclude=[label]) if c not in skip]
        txt_cols = [c for c in text_columns(kept) if c != label and c not in skip]
        num = {r["column_name"]: r["fill_value"] for r in numeric_fill_table(kept, num_cols, numeric_strategy).collect()}
        txt = {r["column_name"]: r["fill_value"] for r in categorical_fill_table(kept, txt_cols, categorical_strategy).collect()}
        return cls(dropped, num, txt)

    def apply(self, df: DataFrame, int_columns: Sequence[str] = schema.INTEGER_FLAG_COLUMNS) -> DataFrame:
        out = df.drop(*[c for c in self.dropped if c in df.columns])
        fills: dict[str, Column] = {}
        for c, v in self.numeric.items():
            if c not in out.columns:
                continue
            filled = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(v).cast("double"))
            fills[c] = filled.cast("int") if c in int_columns else filled
        for c, v in self.text.items():
            if c in out.columns and v is not None:
                fills[c] = F.coalesce(F.col(c), F.lit(v))
        return out.withColumns(fills) if fills else out


def clean_table(
    df: DataFrame,
    label: str = schema.CLEAN_LABEL,
    drop_cols: Sequence[str] | None = None,
    drop_threshold: float = 0.5,
    numeric_strategy: str = "median",
    categorical_strategy: str = "most_frequent",
) -> tuple[DataFrame, int]:
    """The clean modelling table and the number of repeated rows removed.

    Standard names; exact dedup on stored values with the id present; numeric
    text as doubles; label 0/1 (failing on other values); columns more than
    ``drop_threshold`` null dropped; numeric nulls take the interpolated
    median and text nulls the most frequent value, both over the deduplicated
    rows; identifier columns dropped (``drop_cols`` replaces the default).
    """
    std = standardise_names(df)
    counted = cut_lineage(dedup_with_counts(std, "_copies"))
    removed = counted.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0
    prepared = prepare_raw(counted.drop("_copies"), label)
    ids = [schema.CLEAN_ID] if drop_cols is None else list(drop_cols)
    stats = CleaningStats.fit(
        prepared, label, drop_threshold=drop_threshold, numeric_strategy=numeric_strategy,
        categorical_strategy=categorical_strategy, skip=ids,
    )
    clean = stats.apply(prepared).drop(*[c for c in ids if c in prepared.columns])
    return clean, removed
