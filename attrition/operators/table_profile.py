"""All profiles of single columns from one pass over a table.

The pass counts each column's values by class, which shrinks every column but
ids and free text to a few rows. The profiles are then sums over these counts
and give the same tables as the functions of :mod:`attrition.operators.profiling`,
which suit a single profile better.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema
from attrition.functions.numeric import nan_to_null, parse_decimal, round_half_away
from attrition.functions.ranking import quantiles_of_counts
from attrition.functions.text import is_blank, norm
from attrition.operators import profiling
from attrition.operators.cleaning import missing_flag, text_columns
from attrition.session import run_folder

QUARTILES = (0.25, 0.5, 0.75)


def _once(profile: Callable[["TableProfile"], DataFrame]) -> Callable[["TableProfile"], DataFrame]:
    """Compute a profile with one row for each column the first time only, and keep its rows."""

    @wraps(profile)
    def kept(self: "TableProfile") -> DataFrame:
        if profile.__name__ not in self.kept:
            found = profile(self)
            self.kept[profile.__name__] = self.spark.createDataFrame(found.collect(), found.schema)
        return self.kept[profile.__name__]

    return kept


class TableProfile:
    """Counts of a table's values by column and class, and the profiles derived from them.

    ``numeric`` names the columns read as numbers, also when they hold numerals
    as text. A missing value, NaN included, counts as null.
    """

    def __init__(self, df: DataFrame, label: str = schema.LABEL_COLUMN, numeric: Sequence[str] = schema.RAW_NUMERIC_COLUMNS):
        self.spark, self.fields, self.label, self.numeric = df.sparkSession, df.schema.fields, label, list(numeric)
        self.text = text_columns(df)
        self.kept: dict[str, DataFrame] = {}

        def number(f: T.StructField) -> Column:
            if f.name not in self.numeric:
                return F.lit(None).cast("double")
            return nan_to_null(parse_decimal(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("double"))

        values = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.when(~missing_flag(df, f.name), F.col(f.name).cast("string")).alias("value"),
                number(f).alias("number"),
            )
            for f in self.fields
        ]
        keys = ["column_name", "value", "number", "label"]
        counts = df.select(F.col(label).alias("label"), F.inline(F.array(*values))).groupBy(*keys).agg(F.count("*").alias("n"))
        path = run_folder(self.spark, "table_profile")
        # a folder for each column, so that a profile reads only the columns that it is about
        counts.hint("rebalance", "column_name").write.partitionBy("column_name").parquet(path)
        self.counts = self.spark.read.schema("value string, number double, label string, n long, column_name string").parquet(path)

    def _of(self, columns: Sequence[str]) -> DataFrame:
        return self.counts.where(F.col("column_name").isin(list(columns)))

    def _positions(self, columns: Sequence[str]) -> DataFrame:
        return self.spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")

    @_once
    def missing(self) -> DataFrame:
        types = self.spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in self.fields], "column_name string, data_type string")
        sums = self.counts.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"))
        rows, nulls = (F.coalesce(c, F.lit(0)) for c in ("rows", "nulls"))
        return types.join(sums, "column_name", "left").select(
            "column_name", "data_type", (rows - nulls).alias("non_null"), nulls.alias("null_count"),
            round_half_away(F.try_divide(nulls * 100.0, rows), 2).alias("null_pct"),
        )

    @_once
    def blanks(self) -> DataFrame:
        found = self._of(self.text).where(is_blank("value")).groupBy("column_name").agg(F.sum("n").alias("blanks"))
        names = self._positions(self.text)
        return names.join(found, "column_name", "left").select("column_name", F.coalesce("blanks", F.lit(0)).alias("blank_count"))

    @_once
    def moments(self) -> DataFrame:
        """Count, mean, sample deviation, least and greatest value and population skewness of each numeric column."""
        own = self._of(self.numeric).where("number is not null")
        means = own.groupBy("column_name").agg(
            F.sum("n").alias("count"), (F.sum(F.col("number") * F.col("n")) / F.sum("n")).alias("mean"),
            F.min("number").alias("min"), F.max("number").alias("max"),
        )
        off = F.col("number") - F.col("mean")
        sums = own.join(means.select("column_name", "mean"), "column_name").groupBy("column_name").agg(
            F.sum(off**2 * F.col("n")).alias("m2"), F.sum(off**3 * F.col("n")).alias("m3")
        )
        both = self._positions(self.numeric).join(means, "column_name", "left").join(sums, "column_name", "left")
        count = F.coalesce("count", F.lit(0))
        return both.select(
            "column_name", "position", count.alias("count"), "mean", F.when(count > 1, F.sqrt(F.col("m2") / (count - 1))).alias("std"),
            "min", "max", F.when(F.col("m2") > 0, F.sqrt(count) * F.col("m3") / F.col("m2") ** 1.5).alias("g1"),
        )

    def _quartiles(self, counts: DataFrame, keys: list[str], names: Sequence[str]) -> DataFrame:
        found = quantiles_of_counts(counts.groupBy(*keys, F.col("number").alias("value")).agg(F.sum("n").alias("n")), keys, QUARTILES)
        return found.groupBy(*keys).pivot("p", list(QUARTILES)).agg(F.first("value")).toDF(*keys, *names)

    def describe(self) -> DataFrame:
        quartiles = self._quartiles(self._of(self.numeric).where("number is not null"), ["column_name"], ("q25", "q50", "q75"))
        measures = ("mean", "std", "min", "q25", "q50", "q75", "max")
        return self.moments().join(quartiles, "column_name", "left").select(
            "column_name", "count", *[round_half_away(F.col(m), 2).alias(m) for m in measures]
        )

    def skewness(self) -> DataFrame:
        return profiling.skewness_of_moments(self.moments())

    def histogram(self, bins: int = 30, skip: Sequence[str] = ("SeniorCitizen",)) -> DataFrame:
        ranges = {r["column_name"]: (r["min"], r["max"]) for r in self.moments().where("count > 0").collect()}
        specs = profiling.bin_specs([(c, *ranges[c]) for c in self.numeric if c in ranges and c not in skip], bins)
        own = self._of([c for c, *_ in specs]).where("number is not null")
        bin_of = F.lit(None).cast("int")
        for c, start, width in specs:
            bin_of = F.when(F.col("column_name") == c, profiling.bin_number(F.col("number"), start, width, bins)).otherwise(bin_of)
        counts = own.groupBy("column_name", bin_of.alias("bin")).agg(F.sum("n").alias("count"))
        return profiling.histogram_table(counts, specs, bins)

    def boxplot(self, columns: Sequence[str] = ("tenure", "MonthlyCharges", "TotalCharges")) -> DataFrame:
        own = self._of(columns).where("number is not null").withColumn("churn", norm("label"))
        keys = ["column_name", "churn"]
        quartiles = self._quartiles(own, keys, ("q1", "median", "q3"))
        reach = 1.5 * (F.col("q3") - F.col("q1"))
        inside = F.col("number").between(F.col("q1") - reach, F.col("q3") + reach)
        return own.join(quartiles, keys).groupBy(*keys, "q1", "median", "q3").agg(
            F.min(F.when(inside, F.col("number"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("number"))).alias("whisker_high"),
            F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )

    @_once
    def categories(self) -> DataFrame:
        columns = [c for c in self.text if c != self.label]
        values = self._of(columns).where("value is not null").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("less"), "value"))
        found = values.groupBy("column_name").agg(F.count("*").alias("levels"), F.sum("n").alias("rows"), best.alias("best"))
        return self._positions(columns).join(found, "column_name", "left").select(
            "column_name", F.coalesce("levels", F.lit(0)).alias("unique_vals"), F.coalesce("best.value", F.lit("N/A")).alias("top_value"),
            round_half_away(-F.col("best.less") * 100.0 / F.col("rows"), 1).alias("top_freq_pct"),
        )

    def category_by_label(self, skip: Sequence[str] = (schema.ID_COLUMN,), max_levels: int = 6) -> DataFrame:
        columns = [r["column_name"] for r in self.categories().where(f"unique_vals between 1 and {max_levels}").collect()]
        own = self._of([c for c in columns if c not in skip]).where("value is not null")
        return own.groupBy("column_name", "value", norm("label").alias("churn")).agg(F.sum("n").alias("count"))

    def class_balance(self) -> DataFrame:
        return profiling.grade_balance(self._of([self.label]).groupBy(norm("value").alias("churn")).agg(F.sum("n").alias("count")))

    def label_counts(self) -> DataFrame:
        """Rows with exactly ``Yes`` as their label, and all others."""
        yes = F.when(F.col("value") == "Yes", "Yes").alias("value")
        return self._of([self.label]).groupBy(yes).agg(F.sum("n").alias("n"))

    def summary(self) -> DataFrame:
        """One row: rows, columns, null cells, and the share of rows labelled yes in percent."""
        own = F.col("column_name") == self.label
        rows, yes = F.sum(F.when(own, F.col("n"))), F.sum(F.when(own, F.when(F.lower("label") == "yes", F.col("n")).otherwise(0)))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
        return self.counts.agg(
            F.coalesce(rows, F.lit(0)).alias("n_rows"), F.lit(len(self.fields)).cast("long").alias("n_cols"),
            F.coalesce(nulls, F.lit(0)).alias("n_missing"), round_half_away(yes * 100.0 / rows, 2).alias("churn_rate_pct"),
        )


def checklist(
    profile: TableProfile,
    blank_column: str = "TotalCharges",
    high_missing_pct: float = 20.0,
    skew_limit: float = 1.0,
    drop_above: int = 20,
    imbalance_pct: float = 30.0,
) -> DataFrame:
    """Rule-based findings: missing data, blanks, skew, encoding advice, imbalance."""
    missing = {r["column_name"]: r for r in profile.missing().collect()}
    rows: list[tuple] = []
    total = sum(r["null_count"] for r in missing.values())
    rows.append(("missing_total", None, float(total), f"{total} missing cells in total"))
    for f in profile.fields:
        r = missing[f.name]
        n = r["non_null"] + r["null_count"]
        share = 100.0 * r["null_count"] / n if n else 0.0
        if share > high_missing_pct:
            rows.append(("high_missing", f.name, share, f"{share:.2f}% missing; consider dropping or imputing"))
    for r in profile.blanks().where(F.col("column_name") == blank_column).collect():
        rows.append(("blank_totalcharges", blank_column, float(r["blank_count"]), f"{r['blank_count']} blank values hide missing data"))
    for r in profile.skewness().collect():
        if r["skew"] is not None and abs(r["skew"]) > skew_limit:
            rows.append(("skew", r["column_name"], float(r["skew"]), f"{r['direction']}-skewed; consider a log transform"))
    for r in profile.categories().collect():
        k = r["unique_vals"]
        advice = "drop" if k > drop_above else "binary" if k == 2 else "one-hot"
        rows.append(("encoding", r["column_name"], float(k), f"{k} distinct values: {advice}"))
    labels = {r["value"]: r["n"] for r in profile.label_counts().collect()}
    share = 100.0 * labels.get("Yes", 0) / (sum(labels.values()) or 1)
    if share < imbalance_pct:
        rows.append(("imbalance", profile.label, share, f"positive class is {share:.2f}% of rows; use class weights"))
    return profile.spark.createDataFrame(rows, "check string, column_name string, value double, finding string")
