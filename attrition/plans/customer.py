"""Jobs over the raw customer export: profiling, cleaning and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import parse_decimal, round_half_away
from attrition.functions.text import norm
from attrition.operators import cleaning, features, profiling
from attrition.operators.table_profile import TableProfile, checklist
from attrition.plans.common import log, write_and_reload
from attrition.sources.tables import read_table

SNAPSHOT = "customer_snapshot"


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOT)


# ---------------------------------------------------------------- profiling


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row ingest summary of the raw export."""
    return profiling.dataset_summary(snapshot(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_profile(snapshot(spark, folder))


def blank_strings(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.blank_strings(snapshot(spark, folder))


def numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_describe(profiling.numeric_view(snapshot(spark, folder)))


def approx_numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_numeric_describe(profiling.numeric_view(snapshot(spark, folder)))


def numeric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_histogram(profiling.numeric_view(snapshot(spark, folder)))


def skewness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.skewness_profile(profiling.numeric_view(snapshot(spark, folder)))


def boxplot_by_label(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    cols = ["tenure", "MonthlyCharges", "TotalCharges"]
    num = profiling.numeric_view(df, cols, extra={"churn": norm(F.col(schema.LABEL_COLUMN))})
    return profiling.boxplot_by_label(num, cols, "churn")


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    cols = [c for c in cleaning.text_columns(df) if c != schema.LABEL_COLUMN]
    return profiling.categorical_summary(df, cols)


def category_by_label(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    cols = [c for c in cleaning.text_columns(df) if c not in (schema.LABEL_COLUMN, schema.ID_COLUMN)]
    return profiling.category_by_label(df, cols, norm(F.col(schema.LABEL_COLUMN)))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    return profiling.class_balance(df, norm(F.col(schema.LABEL_COLUMN)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(profiling.numeric_view(snapshot(spark, folder)))


def eda_checklist(spark: SparkSession, folder: str) -> DataFrame:
    return checklist(TableProfile(snapshot(spark, folder)))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cardinality estimates for the text columns of the snapshot and the scoring stream."""
    snap = snapshot(spark, folder)
    events = read_table(spark, folder, "score_events")
    a = profiling.approx_distinct(snap, cleaning.text_columns(snap), prefix=f"{SNAPSHOT}.")
    b = profiling.approx_distinct(events, cleaning.text_columns(events), prefix="score_events.")
    return a.unionByName(b)


def eda_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every exploration profile in one long table of (section, column_name, metric, value, text).

    The table is read twice: once to count the values that all profiles of
    single columns derive from, and once for the correlations. The long form
    lets one table carry numbers and findings together.
    """
    df = snapshot(spark, folder)
    profile = TableProfile(df)
    parts: list[DataFrame] = []

    def longify(section: str, frame: DataFrame, key: str, numbers: list[str], texts: list[str] = ()) -> DataFrame:
        entries = [
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
            for m in numbers
        ] + [
            F.struct(F.lit(m).alias("metric"), F.lit(None).cast("double").alias("value"), F.col(m).cast("string").alias("text"))
            for m in texts
        ]
        return frame.select(
            F.lit(section).alias("section"), F.col(key).cast("string").alias("column_name"), F.explode(F.array(*entries)).alias("e")
        ).select("section", "column_name", "e.*")

    summary = profile.summary().withColumn("column_name", F.lit(None).cast("string"))
    parts.append(longify("summary", summary, "column_name", ["n_rows", "n_cols", "n_missing", "churn_rate_pct"]))
    parts.append(longify("missing", profile.missing(), "column_name", ["non_null", "null_count", "null_pct"], ["data_type"]))
    parts.append(longify("blanks", profile.blanks(), "column_name", ["blank_count"]))
    parts.append(longify("describe", profile.describe(), "column_name", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]))
    hist = profile.histogram().withColumn("metric_key", F.concat_ws(":", "column_name", F.col("bin").cast("string")))
    parts.append(longify("histogram", hist, "metric_key", ["lower", "upper", "count"]))
    parts.append(longify("skew", profile.skewness(), "column_name", ["n", "skew"], ["direction"]))
    box = profile.boxplot().withColumn("k", F.concat_ws(":", "column_name", "churn"))
    parts.append(longify("boxplot", box, "k", ["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]))
    parts.append(longify("categories", profile.categories(), "column_name", ["unique_vals", "top_freq_pct"], ["top_value"]))
    cbl = profile.category_by_label().withColumn("k", F.concat_ws(":", "column_name", "value", "churn"))
    parts.append(longify("category_by_label", cbl, "k", ["count"]))
    parts.append(longify("class_balance", profile.class_balance(), "churn", ["count", "pct", "ratio"], ["severity"]))
    corr = profiling.correlation_matrix(profiling.numeric_view(df)).withColumn("k", F.concat_ws(":", "col_a", "col_b"))
    parts.append(longify("correlation", corr, "k", ["n_pairs", "corr"]))
    chk = checklist(profile).withColumn("k", F.concat_ws(":", "check", F.coalesce("column_name", F.lit(""))))
    parts.append(longify("checklist", chk, "k", ["value"], ["finding"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cleaning


def standardise_names(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    return spark.createDataFrame(cleaning.name_mapping(df.columns), "position int, source_name string, clean_name string")


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_with_counts(snapshot(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    return df.select(
        F.col(schema.ID_COLUMN), F.col("TotalCharges").alias("raw_text"), parse_decimal("TotalCharges").alias("value")
    )


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    df = snapshot(spark, folder)
    return df.select(
        F.col(schema.ID_COLUMN), F.col(schema.LABEL_COLUMN).alias("raw_label"), cleaning.label_to_int(schema.LABEL_COLUMN).alias("label")
    )


def drop_sparse_columns(spark: SparkSession, folder: str, drop_threshold: float = 0.5) -> DataFrame:
    return cleaning.null_shares(snapshot(spark, folder), drop_threshold)


def _deduped_typed(spark: SparkSession, folder: str) -> DataFrame:
    std = cleaning.standardise_names(snapshot(spark, folder))
    return cleaning.coerce_decimal_column(cleaning.drop_duplicate_rows(std), "totalcharges")


def impute_numeric(spark: SparkSession, folder: str, strategy: str = "median") -> DataFrame:
    df = _deduped_typed(spark, folder)
    return cleaning.numeric_fill_table(df, list(schema.CLEAN_NUMERIC_COLUMNS), strategy)


def impute_categorical(spark: SparkSession, folder: str, strategy: str = "most_frequent") -> DataFrame:
    df = _deduped_typed(spark, folder)
    dropped = set(cleaning.sparse_columns(df))
    cols = [c for c in cleaning.text_columns(df) if c not in dropped and c not in (schema.CLEAN_LABEL, "totalcharges")]
    return cleaning.categorical_fill_table(df, cols, strategy)


def clean_customer_snapshot(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """The clean modelling table; logs the repeated rows removed and writes the table."""
    clean, removed = cleaning.clean_table(snapshot(spark, folder))
    log.info("clean_customer_snapshot: removed %d repeated rows", removed)
    return write_and_reload(clean, spark, "clean_customer_snapshot") if write else clean


def build_feature_table(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Clean table plus the five derived features: the table models train on."""
    clean, removed = cleaning.clean_table(snapshot(spark, folder))
    log.info("build_feature_table: removed %d repeated rows", removed)
    feat = features.engineer_features(clean)
    return write_and_reload(feat, spark, "build_feature_table") if write else feat


def feature_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of each discrete derived feature by churn class."""
    feat = build_feature_table(spark, folder, write=False)
    names = ["tenure_group", "service_count", "contract_risk_score", "is_digital_only"]
    long = feat.select(
        "churn", F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("string").alias("value")) for n in names])).alias("e")
    )
    return long.groupBy(F.col("e.feature").alias("feature"), F.col("e.value").alias("value"), "churn").agg(
        F.count(F.lit(1)).alias("count")
    )


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Which contract and tenure segments churn most: customers, churn rate and mean spend per segment.

    Built on the clean feature table; one partially aggregated grouped count.
    """
    feat = build_feature_table(spark, folder, write=False)
    return feat.groupBy("contract", "tenure_group").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_away(F.avg("churn"), 4).alias("churn_rate"),
        round_half_away(F.avg("avg_monthly_spend"), 2).alias("mean_monthly_spend"),
    )
