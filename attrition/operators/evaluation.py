"""Evaluation of scored tables: confusion counts, metrics, curves, gates and rankings.

Every function takes a scored table with group columns (for example run and
model), a 0/1 label and a probability, so any model's held-out predictions can
be evaluated, and exact checks can run on fixed scores.

Ranking metrics share one *score table*: one row per group and distinct
probability with the positives and negatives at that value and their running
sums from the highest score down, computed with the bucketed running sum so
that no group is funnelled into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import round_half_away
from attrition.functions.ranking import cumulative_sums
from attrition.session import cut_lineage

GROUP = ("run_id", "model_name")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "avg_precision")


def _div0(num: Column, den: Column) -> Column:
    """num/den, 0 on a zero denominator."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _div_null(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def confusion_counts(
    scores: DataFrame, keys: Sequence[str] = GROUP, label: str = "churn", prob: str = "probability", cut: float = 0.5
) -> DataFrame:
    """tn, fp, fn, tp per group with prediction ``prob > cut``; empty cells are 0."""
    pred = F.col(prob) > F.lit(cut)
    pos = F.col(label) == 1
    return scores.groupBy(*keys).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def score_table(
    scores: DataFrame,
    keys: Sequence[str] = GROUP,
    label: str = "churn",
    prob: str = "probability",
    materialize: bool = True,
) -> DataFrame:
    """(keys, threshold, pos, neg, tp, fp, P, N): per distinct score, running sums from the top.

    tp and fp count positives and negatives with probability ≥ threshold.
    The per-score counts feed several branches of the running-sum plan; with
    ``materialize`` they are checkpointed once (to the shared checkpoint
    folder) so the scored rows are scanned a single time.
    """
    keys = list(keys)
    counts = scores.groupBy(*keys, F.col(prob).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    if materialize:
        counts = cut_lineage(counts)
    cum = cumulative_sums(counts, keys, ["threshold"], ["pos", "neg"], descending=True)
    return cum.select(
        *keys,
        "threshold",
        "pos",
        "neg",
        F.col("pos_cum").alias("tp"),
        F.col("neg_cum").alias("fp"),
        F.col("pos_total").alias("P"),
        F.col("neg_total").alias("N"),
    )


def ranking_metrics(table: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Exact ROC-AUC (ties count one half) and average precision per group, from the score table."""
    above = F.col("tp") - F.col("pos")
    return table.groupBy(*keys).agg(
        F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap_num"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    ).select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc_num") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap_num") / F.col("P")).alias("avg_precision"),
    )


def metrics_from_confusion(cm: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    return cm.select(
        *keys,
        _div0(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _div0(2 * precision * recall, precision + recall).alias("f1"),
        (tp + fp + tn + fn).alias("n"),
    )


def classification_metrics(
    scores: DataFrame, keys: Sequence[str] = GROUP, digits: int | None = 4, table: DataFrame | None = None
) -> DataFrame:
    """accuracy, precision, recall, f1 (at probability > 0.5), roc_auc and avg_precision per group.

    Rounded half away from zero to ``digits`` (None keeps full precision).
    """
    keys = list(keys)
    base = metrics_from_confusion(confusion_counts(scores, keys), keys)
    rank = ranking_metrics(table if table is not None else score_table(scores, keys), keys)
    out = base.join(rank, keys, "left")
    r = (lambda c: round_half_away(F.col(c), digits)) if digits is not None else F.col
    return out.select(*keys, *[r(m).alias(m) for m in METRICS], "n")


def roc_curve(table: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """One point per distinct score plus the origin (threshold null, 0, 0)."""
    keys = list(keys)
    point = F.struct(
        F.col("threshold").alias("threshold"),
        _div_null(F.col("fp"), F.col("N")).alias("fpr"),
        _div_null(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = F.struct(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    # The top score of a group is the row whose running sums equal its own counts;
    # it also emits the group's origin point, so no second pass is needed.
    top = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    return table.select(*keys, F.inline(F.when(top, F.array(point, origin)).otherwise(F.array(point))))


def pr_curve(table: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Precision and recall per distinct score, plus the end point (null, 1, 0), with the no-skill baseline."""
    keys = list(keys)
    baseline = F.col("P") / (F.col("P") + F.col("N"))
    point = F.struct(
        F.col("threshold").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        _div_null(F.col("tp"), F.col("P")).alias("recall"),
        baseline.alias("baseline"),
    )
    end = F.struct(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("recall"),
        baseline.alias("baseline"),
    )
    top = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    return table.select(*keys, F.inline(F.when(top, F.array(point, end)).otherwise(F.array(point))))


def classification_report(scores: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Per class precision, recall, f1 and support; accuracy; macro and support-weighted means."""
    keys = list(keys)
    cm = confusion_counts(scores, keys)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1 = _div0(2 * p1 * r1, p1 + r1)
    f1_0 = _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _div0(tp + tn, n)

    def w(a: Column, b: Column) -> Column:
        return _div0(a * s0 + b * s1, n)

    entries = F.array(
        F.struct(F.lit("0").alias("entry"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("entry"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("entry"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("entry"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("entry"), w(p0, p1).alias("precision"), w(r0, r1).alias("recall"), w(f1_0, f1_1).alias("f1"), n.alias("support")),
    )
    return cm.select(*keys, F.inline(entries))


def quality_gate(metrics: DataFrame, keys: Sequence[str] = GROUP, min_roc_auc: float = 0.75, min_recall: float = 0.60) -> DataFrame:
    """passed and reason per group; AUC is checked first and a null AUC fails."""
    auc_bad = F.col("roc_auc").isNull() | (F.col("roc_auc") < F.lit(min_roc_auc))
    rec_bad = F.col("recall") < F.lit(min_recall)
    return metrics.select(
        *keys,
        "roc_auc",
        "recall",
        (~auc_bad & ~rec_bad).alias("passed"),
        F.when(auc_bad, "roc_auc").when(rec_bad, "recall").alias("reason"),
    )


class QualityGateError(AssertionError):
    """A model fell below a quality floor."""


def enforce_quality_gate(gate: DataFrame, keys: Sequence[str] = GROUP) -> None:
    """Raise on the first failing group (in key order); return quietly when all pass."""
    failing = gate.where(~F.col("passed")).orderBy(*keys).limit(1).collect()
    if failing:
        row = failing[0].asDict()
        raise QualityGateError(f"quality gate failed on {row['reason']}: {row}")


def catalogue_position(model: Column) -> Column:
    """Position of a model name in the catalogue; unknown names go last."""
    expr = None
    for i, name in enumerate(schema.MODEL_CATALOGUE):
        pos = min(i, 2)  # either boosting backend takes the third slot
        expr = F.when(model == name, F.lit(pos)) if expr is None else expr.when(model == name, F.lit(pos))
    return expr.otherwise(F.lit(len(schema.MODEL_CATALOGUE)))


def leaderboard(metrics: DataFrame, run_key: str = "run_id", model_key: str = "model_name") -> DataFrame:
    """Rank models within a run by rounded ROC-AUC (desc), ties by catalogue order, null last.

    The window runs over the few metric rows of each run, never over scored rows.
    """
    w = Window.partitionBy(run_key).orderBy(
        F.col("roc_auc").desc_nulls_last(), catalogue_position(F.col(model_key)), F.col(model_key)
    )
    return metrics.withColumn("rank", F.row_number().over(w)).withColumn("is_best", F.col("rank") == 1)


def threshold_grid(steps: int = 20) -> list[float]:
    """The doubles nearest to k/steps for k = 1..steps−1."""
    return [k / steps for k in range(1, steps)]


def threshold_sweep(
    scores: DataFrame, keys: Sequence[str] = GROUP, label: str = "churn", prob: str = "probability", thresholds: Sequence[float] | None = None
) -> DataFrame:
    """Confusion counts, precision and recall at each grid threshold (flagged when p ≥ t).

    One grouped aggregation counts every threshold at once, so rows are read
    once and never multiplied by the grid.
    """
    keys = list(keys)
    ts = list(thresholds) if thresholds is not None else threshold_grid()
    pos = F.col(label) == 1
    aggs = [F.count_if(pos).alias("P"), F.count_if(~pos).alias("N")]
    for i, t in enumerate(ts):
        flagged = F.col(prob) >= F.lit(t)
        aggs += [F.count_if(pos & flagged).alias(f"tp{i}"), F.count_if(~pos & flagged).alias(f"fp{i}")]
    agg = scores.groupBy(*keys).agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp")) for i, t in enumerate(ts)]
    )
    tp, fp = F.col("e.tp"), F.col("e.fp")
    tn, fn = F.col("N") - fp, F.col("P") - tp
    return agg.select(*keys, "P", "N", F.explode(entries).alias("e")).select(
        *keys,
        F.col("e.threshold").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        tn.alias("tn"),
        fn.alias("fn"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
    )


def approx_roc_auc(
    scores: DataFrame,
    keys: Sequence[str] = GROUP,
    label: str = "churn",
    prob: str = "probability",
    bins: int = 1 << 16,
    tolerance: float = 0.002,
) -> DataFrame:
    """ROC-AUC from fixed-width score bins, with a certified error bound and exact fallback.

    Scores are counted per (group, bin) with a partially aggregated grouped
    count, so there is no sort of the scored rows; the AUC over bins treats
    scores inside a bin as tied. The largest possible error is
    Σ pos_b·neg_b / (2·P·N); groups whose bound exceeds ``tolerance`` are
    recomputed exactly from their own rows. n_pos and n_neg are exact.
    """
    keys = list(keys)
    rng = scores.groupBy(*keys).agg(F.min(prob).alias("_lo"), F.max(prob).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((F.col(prob) - F.col("_lo")) / width * bins), F.lit(bins - 1))).otherwise(F.lit(0))
    binned = scores.join(rng, keys, "inner").groupBy(*keys, b.cast("long").alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    cum = cumulative_sums(binned, keys, ["bin"], ["pos", "neg"], descending=True)
    above = F.col("pos_cum") - F.col("pos")
    est = cum.groupBy(*keys).agg(
        F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("_num"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_tied"),
        F.first("pos_total").alias("n_pos"),
        F.first("neg_total").alias("n_neg"),
    )
    pn = F.col("n_pos").cast("double") * F.col("n_neg")
    est = est.select(
        *keys,
        F.when(pn > 0, F.col("_num") / pn).alias("roc_auc"),
        F.when(pn > 0, F.col("_tied") / (2.0 * pn)).otherwise(F.lit(0.0)).alias("_bound"),
        "n_pos",
        "n_neg",
    )
    loose = est.where(F.col("_bound") > tolerance).select(*keys)
    exact = ranking_metrics(score_table(scores.join(loose, keys, "left_semi"), keys, label, prob, materialize=False), keys).select(
        *keys, F.col("roc_auc").alias("_exact")
    )
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce("_exact", "roc_auc").alias("roc_auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long")
    )
