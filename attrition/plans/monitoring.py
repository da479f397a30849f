"""Jobs that watch the served model and put its scores to use: drift, outcomes and the outreach list."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import nan_to_null, parse_decimal, round_half_away
from attrition.functions.text import norm
from attrition.operators import comparison, evaluation
from attrition.operators.events import scored_events
from attrition.operators.scoring import table_fields, with_probability
from attrition.operators.validation import record_field
from attrition.plans.scoring import checked_events, fixed_model
from attrition.session import cut_lineage
from attrition.sources.tables import read_table


def has_churned() -> Column:
    """Whether a row of the customer table marks its customer as churned."""
    return F.coalesce(norm("churn") == "yes", F.lit(False))


def model_drift_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and week: how served probabilities spread over ten bins, and how far that is from the first week.

    Weeks begin on Monday, 00:00 UTC. ``shift`` is half the summed difference
    between the shares of the bins, from 0 (as in the channel's first week)
    to 1. Only the weekly counts are compared, never single scores.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    # probabilities have four decimals, so whole numbers give exact bins and sums
    units = F.round(F.col("churn_probability") * 10000).cast("long")
    weekly = (
        scored_events(checked_events(spark, folder), fixed_model(spark, folder))
        .select("channel", F.date_sub(day, F.weekday(day)).alias("week_start"), units.alias("units"))
        .withColumn("bin", F.least(F.floor(F.col("units") / 1000), F.lit(9)))
        .groupBy("channel", "week_start")
        .agg(
            F.count("*").alias("scored"),
            (F.sum("units") / (F.count("*") * 10000)).alias("mean_probability"),
            F.array(*[F.count_if(F.col("bin") == k) for k in range(10)]).alias("bins"),
        )
    )
    shares = F.transform("bins", lambda n: n / F.col("scored"))
    first = F.first("_shares").over(Window.partitionBy("channel").orderBy("week_start"))
    apart = F.aggregate(F.zip_with("_shares", "_first", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, d: total + d)
    return (
        weekly.withColumn("_shares", shares).withColumn("_first", first).withColumn("shift", apart / 2).drop("_shares", "_first")
    )


def served_score_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: precision, recall and ROC-AUC of the latest served score of each customer with a known outcome."""
    outcomes = (
        read_table(spark, folder, "customer_snapshot")
        .groupBy(F.col("customerID").alias("customer_ref"))
        .agg(F.max(has_churned().cast("int")).alias("churn"))
    )
    latest = (
        scored_events(checked_events(spark, folder), fixed_model(spark, folder))
        .where("customer_ref is not null")
        .groupBy("channel", "customer_ref")
        .agg(F.max(F.struct("received_at", "event_id", "churn_probability", "churn_prediction")).alias("last"))
        .select("channel", "customer_ref", "last.churn_probability", "last.churn_prediction")
    )
    judged = cut_lineage(latest.join(outcomes, "customer_ref").drop("customer_ref"))
    auc = evaluation.ranking_metrics(evaluation.score_table(judged, ["channel"], prob="churn_probability"), ["channel"])
    churned, flagged = F.col("churn") == 1, F.col("churn_prediction") == 1
    counts = judged.groupBy("channel").agg(
        F.count("*").alias("customers"),
        F.count_if(churned).alias("churned"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(churned & flagged).alias("_both"),
    )
    share = lambda of: F.when(F.col(of) > 0, F.col("_both") / F.col(of)).otherwise(0.0)
    return counts.join(auc, "channel", "left").select(
        "channel", "customers", "churned", "flagged",
        share("flagged").alias("precision"), share("churned").alias("recall"), "roc_auc",
    )


def current_customers(rows: DataFrame, *carried: str) -> DataFrame:
    """(customerid, now) of the customers who haven't left, from rows with ``_p``.

    A customer with any row marked as churned has left. The others stand by
    their scored row of longest tenure: ``now`` has its tenure, its ``_p`` and
    the ``carried`` columns. Customers without a scored row are left out.
    """
    scored = F.when(F.col("_p").isNotNull(), F.struct("tenure", "_p", *carried))
    customers = rows.groupBy("customerid").agg(F.max(has_churned()).alias("left"), F.max(scored).alias("now"))
    return customers.where(~F.col("left") & F.col("now").isNotNull()).drop("left")


#: The probability from which on a current customer is on the outreach list, lower than that of single decisions.
OUTREACH_THRESHOLD = 0.35


def retention_outreach_list(spark: SparkSession, folder: str, threshold: float = OUTREACH_THRESHOLD) -> DataFrame:
    """Current customers at risk, ranked by probability, at a lower threshold than that of single decisions.

    Probabilities have four decimals, so rows are ranked within each value,
    which starts where the higher ones end; no task sorts the whole list.
    """
    rows = with_probability(read_table(spark, folder, "customer_snapshot"), fixed_model(spark, folder))
    listed = cut_lineage(
        current_customers(rows)
        .where(F.col("now._p") >= threshold)
        .select(
            F.col("customerid").alias("customerID"), "now.tenure", round_half_away(F.col("now._p"), 4).alias("churn_probability")
        )
    )
    # one row for each probability value: at most 10,001
    sizes = listed.groupBy("churn_probability").agg(F.count("*").alias("n"))
    ahead = (F.sum("n").over(Window.orderBy(F.desc("churn_probability"))) - F.col("n")).alias("ahead")
    place = F.row_number().over(Window.partitionBy("churn_probability").orderBy("customerID"))
    return (
        listed.withColumn("place", place)
        .join(sizes.select("churn_probability", ahead), "churn_probability")
        .select((F.col("ahead") + F.col("place")).alias("rank"), "customerID", "tenure", "churn_probability")
    )


def outreach_reasons(spark: SparkSession, folder: str, threshold: float = OUTREACH_THRESHOLD, reasons: int = 3) -> DataFrame:
    """Why each customer is on the outreach list: the fields that raise the score most against the average current customer.

    A field's lift is what it adds to the customer's log-odds, less the mean of
    that over all current customers. Fields that don't raise the score are no
    reason, so a customer may have fewer than ``reasons``. Apart from
    the means, one number for each field, only the customer's own row is needed.
    """
    model = fixed_model(spark, folder)
    rows = with_probability(read_table(spark, folder, "customer_snapshot"), model)
    points = model.points(table_fields(rows))
    rows = rows.withColumn("points", F.struct(*[points[f].alias(f) for f in points]))
    current = cut_lineage(current_customers(rows, "points").select("customerid", "now._p", "now.points.*"))
    means = current.agg(*[F.avg(f).alias(f) for f in points]).first()
    lift = lambda f: round_half_away(F.col(f) - F.lit(means[f]), 4)
    # the highest lift comes first, then the name that is first in the alphabet
    ranked = F.array_sort(F.array(*[F.struct((-lift(f)).alias("fall"), F.lit(f).alias("field")) for f in points]))
    top = F.slice(F.filter(ranked, lambda r: r["fall"] < 0), 1, reasons)
    return (
        current.where(F.col("_p") >= threshold)
        .select(F.col("customerid").alias("customerID"), F.posexplode(top).alias("place", "reason"))
        .select("customerID", (F.col("place") + 1).alias("reason"), "reason.field", (-F.col("reason.fall")).alias("lift"))
    )


def retention_curve_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """The share of customers still subscribed after each month of tenure, per contract (the Kaplan-Meier estimate).

    Customers who haven't left count as at risk up to the tenure they have
    reached, and not as lost. A customer stands by the row of longest tenure;
    one without a tenure is left out. Windows run over the counts by contract
    and month only.
    """
    contract = norm("Contract")
    longest = F.struct((-F.col("tenure")).alias("less"), contract.isNull().alias("unknown"), contract.alias("contract"))
    customers = (
        read_table(spark, folder, "customer_snapshot")
        .groupBy("customerID")
        .agg(F.min(F.when(F.col("tenure") >= 0, longest)).alias("last"), F.max(has_churned()).alias("left"))
        .where("last is not null")
    )
    months = customers.groupBy(F.coalesce("last.contract", F.lit("unknown")).alias("contract"), (-F.col("last.less")).alias("tenure")).agg(
        F.count("*").alias("customers"), F.count_if("left").alias("churned")
    )
    longer = Window.partitionBy("contract").orderBy(F.desc("tenure"))
    so_far = Window.partitionBy("contract").orderBy("tenure")
    at_risk = months.withColumn("at_risk", F.sum("customers").over(longer))
    retained = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return at_risk.select("contract", "tenure", "at_risk", "churned", retained.alias("retained"))


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of each scoring field in served requests are from those the models were trained on.

    Training values are those of the distinct customer rows, served ones those
    of valid distinct events. ``distance`` goes from 0, the same distribution,
    to 1; numbers are compared by their running shares, texts, whatever their
    case and padding, by the share of each.
    """
    trained = read_table(spark, folder, "customer_snapshot").distinct()
    trained = trained.toDF(*[c.lower() for c in trained.columns])
    served = checked_events(spark, folder).where("_valid").select(*[record_field(f).alias(f) for f in schema.SCORING_FIELDS])

    def number(table: DataFrame, name: str) -> Column:
        return parse_decimal(name) if dict(table.dtypes)[name] == "string" else nan_to_null(F.col(name).cast("double"))

    def counted(fields: Sequence[str], value: Callable[[DataFrame, str], Column]) -> DataFrame:
        sides = zip(comparison.SIDES, (trained, served), strict=True)
        return comparison.value_counts({side: (t, {f: value(t, f) for f in fields}) for side, t in sides})

    numbers = comparison.number_distances(counted(schema.MODEL_NUMERIC_FIELDS, number))
    texts = comparison.text_distances(counted(schema.TEXT_FIELDS, lambda _, name: norm(name)))
    fields = spark.createDataFrame([(f,) for f in schema.SCORING_FIELDS], "field string")
    return fields.join(numbers.unionByName(texts), "field", "left").select(
        "field",
        F.coalesce("first_total", F.lit(0)).cast("long").alias("training_values"),
        F.coalesce("second_total", F.lit(0)).cast("long").alias("served_values"),
        "distance",
    )
