"""Jobs that fit the encoder, split, weight, train, compare, tune, save and score with the churn models."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import nan_to_null
from attrition.operators import encoding, evaluation, splitting, training
from attrition.operators.cleaning import FLOATING_TYPES, coerce_decimal_column, standardise_names
from attrition.operators.scoring import decision_columns, scoring_summary
from attrition.operators.training import Candidate
from attrition.plans import model_log
from attrition.plans.common import log, write_and_reload
from attrition.plans.customer import build_feature_table, snapshot
from attrition.plans.evaluation import append_run_history, run_summary
from attrition.session import checkpoint_root, run_folder
from attrition.sources import csv_lines
from attrition.sources.tables import read_table

LABEL = schema.CLEAN_LABEL


def fit_preprocessor(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit the encoder on the feature table, save it, check a reloaded copy, and return it as a table."""
    feats = build_feature_table(spark, folder)
    model = encoding.ChurnEncoder(label=LABEL, asVector=False).fit(feats)
    path = model_dir or f"{run_folder(spark, 'fit_preprocessor')}/encoder"
    model.write().overwrite().save(path)
    reloaded = encoding.ChurnEncoderModel.load(path)
    if reloaded.entries() != model.entries():
        raise RuntimeError("reloaded encoder differs from the fitted one")
    return reloaded.positions(spark)


def encode_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature row as (churn, features array) with the encoder fitted on the whole feature table."""
    feats = build_feature_table(spark, folder)
    model = encoding.ChurnEncoder(label=LABEL, asVector=False).fit(feats)
    return model.transform(feats).select(LABEL, "features")


def _distinct_labelled(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The distinct rows of the export with a 0/1 label, written once: splitting reads them several times."""
    return write_and_reload(training.training_rows(snapshot(spark, folder)), spark, job, "rows")


def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """customerID, churn and side for each distinct row of the export."""
    rows = _distinct_labelled(spark, folder, "stratified_split")
    return splitting.stratified_split(rows, LABEL, test_size, seed).select(
        F.col(schema.CLEAN_ID).alias("customerID"), LABEL, "side"
    )


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.balanced_weights(training.training_rows(snapshot(spark, folder)), LABEL)


def train_logistic(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Weighted L2 logistic regression on all encoded rows; returns (position, coefficient), −1 the intercept."""
    out = model_dir or f"{run_folder(spark, 'train_logistic')}/model"
    feats = build_feature_table(spark, folder)
    counts = training.class_counts(feats)
    weights = training.class_weights(feats, counts=counts)
    encoder = encoding.ChurnEncoder(label=LABEL, outputCol="features", asVector=True).fit(feats)
    rows = encoder.transform(feats).select(LABEL, splitting.weight_column(weights, LABEL).alias(training.WEIGHT), "features")
    data = write_and_reload(rows, spark, "train_logistic", "encoded")
    total_weight = sum(weights[c] * k for c, k in counts.items())
    lr = training.LOGISTIC.estimator(total_weight).fit(data)
    PipelineModel(stages=[encoder, lr]).write().overwrite().save(out)
    coefs = [(-1, float(lr.intercept))] + [(i, float(c)) for i, c in enumerate(lr.coefficients.toArray())]
    return spark.createDataFrame(coefs, "position int, coefficient double")


# ------------------------------------------------------------------ training runs


@dataclass(frozen=True)
class Sides:
    """The sides of a split, as raw rows and encoded by a preprocessing fitted on the training side."""

    raw: dict[str, DataFrame]
    encoded: dict[str, DataFrame]
    preprocessing: PipelineModel
    total_weight: float

    def fit(self, candidates: Sequence[Candidate]) -> list[Model]:
        return training.fit_all(candidates, self.encoded["train"], self.total_weight)


def split_rows(spark: SparkSession, folder: str, out: str, test_size: float = 0.2, seed: int = 42) -> dict[str, DataFrame]:
    """The training and test side of the export's distinct rows, written under ``out``."""
    rows = _distinct_labelled(spark, folder, "split_rows")
    splitting.stratified_split(rows, LABEL, test_size, seed).write.partitionBy("side").parquet(f"{out}/split")
    return read_sides(spark, f"{out}/split", rows, ["train", "test"])


def read_sides(spark: SparkSession, path: str, like: DataFrame, names: Sequence[str]) -> dict[str, DataFrame]:
    """The named sides of a written split; one without rows is empty."""
    both = spark.read.schema(f"{like._jdf.schema().toDDL()}, side string").parquet(path)
    return {side: both.where(F.col("side") == side).drop("side") for side in names}


def encode_sides(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> Sides:
    """Fit the preprocessing on the training side, and write every side encoded under ``out``."""
    counts = training.class_counts(raw["train"])
    weights = training.class_weights(raw["train"], counts=counts)
    preprocessing = training.fit_preprocessing(raw["train"])
    done = {}
    for side, rows in raw.items():
        training.encoded(preprocessing, rows, weights).write.parquet(f"{out}/encoded/{side}")
        done[side] = spark.read.parquet(f"{out}/encoded/{side}")
    return Sides(raw, done, preprocessing, float(sum(counts.values())))


def _held_out_quality(spark: SparkSession, folder: str, candidate: Candidate) -> DataFrame:
    """Fit one classifier on the training side; its exact held-out ROC-AUC and recall."""
    out = run_folder(spark, candidate.name)
    sides = encode_sides(spark, split_rows(spark, folder, out), out)
    scores = training.held_out_scores(sides.fit([candidate])[0], sides.encoded["test"], candidate.name)
    m = evaluation.classification_metrics(write_and_reload(scores, spark, candidate.name), ["model_name"], digits=None)
    return m.select("model_name", F.col("n").cast("long").alias("n_test"), "roc_auc", "recall")


def train_random_forest(spark: SparkSession, folder: str, num_trees: int = 200) -> DataFrame:
    return _held_out_quality(spark, folder, training.FOREST.changed(n_estimators=num_trees))


def train_gbt(spark: SparkSession, folder: str, rounds: int = 200) -> DataFrame:
    return _held_out_quality(spark, folder, training.BOOSTING.changed(n_estimators=rounds))


def table_mark(spark: SparkSession, folder: str) -> str:
    """A mark of the customer table that changes with its files, their sizes and times.

    Spark sums the files up, so a long list of them stays off the driver.
    """
    files = snapshot(spark, folder).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    marks = files.distinct().agg(F.count("*"), F.expr("bit_xor(xxhash64(file_path, file_size, file_modification_time))")).first()
    return hashlib.sha1(repr(tuple(marks)).encode()).hexdigest()[:16]


def train_churn_models(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    run_id: int | None = None,
    run_gate: bool = False,
    candidates: Sequence[Candidate] = (training.LOGISTIC, training.FOREST, training.BOOSTING),
) -> DataFrame:
    """Validate, clean, derive, split, encode once, fit the classifiers, compare them and save them all.

    Every model is saved with its preprocessing as one PipelineModel, under
    ``<output_dir>/models``. Then the run is added to two
    tables: the log of models (see :mod:`attrition.plans.model_log`) and
    the run history. The log is written last, in one step, so a run that
    stopped midway has no record. A run gets a new id; passing the id of an
    earlier run replaces what the tables say of it. The optional quality gate
    stops a run before any model is saved.
    """
    run_id = run_id if run_id is not None else model_log.new_run_id()
    home = output_dir or f"{checkpoint_root(spark)}/attrition"
    work = run_folder(spark, "train_churn_models")
    mark = table_mark(spark, folder)
    sides = encode_sides(spark, split_rows(spark, folder, work), work)
    models = sides.fit(candidates)
    log.info("train_churn_models: fitted %s", ", ".join(c.name for c in candidates))
    parts = [training.held_out_scores(m, sides.encoded["test"], c.name) for c, m in zip(candidates, models, strict=True)]
    held_out = write_and_reload(reduce(DataFrame.unionByName, parts), spark, "train_churn_models", "held_out_scores")
    scored = held_out.withColumn("run_id", F.lit(run_id).cast("long"))
    metrics = write_and_reload(evaluation.classification_metrics(scored), spark, "train_churn_models", "metrics")
    board = evaluation.leaderboard(metrics)
    if run_gate:
        evaluation.enforce_quality_gate(evaluation.quality_gate(board.where("is_best")))
    store = f"{home}/models/{run_id}-{uuid.uuid4().hex}"
    paths = {c.name: f"{store}/{c.name}" for c in candidates}
    for candidate, model in zip(candidates, models, strict=True):
        training.whole_model(sides.preprocessing, model).write().save(paths[candidate.name])
    check_saved(spark, paths[board.where("is_best").first()["model_name"]], sides.raw["test"], held_out)
    append_run_history(run_summary(metrics), f"{home}/run_history")
    model_log.add(board, {c.name: c.params for c in candidates}, paths, mark, f"{home}/model_runs")
    log.info("train_churn_models: run %s saved in %s", run_id, home)
    return board.select("model_name", "accuracy", "precision", "recall", "f1", "roc_auc", "is_best")


def check_saved(spark: SparkSession, path: str, test: DataFrame, held_out: DataFrame) -> None:
    """Fail unless the model saved in ``path`` gives the raw test rows the scores that were evaluated."""
    name = path.rsplit("/", 1)[-1]
    again = training.held_out_scores(training.load_model(spark, path), test, name)
    saved = held_out.where(F.col("model_name") == name).select(*again.columns)
    # customer ids repeat (re-exported customers), so the scored rows are compared as multisets
    if not again.exceptAll(saved).unionByName(saved.exceptAll(again)).isEmpty():
        raise RuntimeError(f"the model saved in {path} does not reproduce its held-out scores")


def current_run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The log's records of the newest training run on this customer table; trains first if there is none."""
    log_path = f"{output_dir or f'{checkpoint_root(spark)}/attrition'}/model_runs"
    mark = table_mark(spark, folder)
    found = model_log.latest(spark, log_path, mark)
    if found is None:
        train_churn_models(spark, folder, output_dir)
        found = model_log.latest(spark, log_path, mark)
    return found


def model_run_records(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """What the newest training run on this table logged: settings, held-out metrics and path of each model."""
    return current_run(spark, folder, output_dir).select(
        "run_id", "model_name", "params", *model_log.METRICS, "is_best", "model_path"
    )


def best_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The winner of the newest training run on this table."""
    return training.load_model(spark, current_run(spark, folder).where("is_best").first()["model_path"])


#: The settings that tuning tries for each classifier, from small to large.
TUNING_GRID = (
    (training.LOGISTIC, "C", (0.1, 1.0, 10.0)),
    (training.FOREST, "max_depth", (5, 10)),
    (training.BOOSTING, "max_depth", (2, 4)),
)


def tune_churn_models(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    grid: Sequence[tuple[Candidate, str, Sequence[float]]] = TUNING_GRID,
) -> DataFrame:
    """Try settings of each classifier on validation rows, and measure each one's best on the test rows.

    The validation side is a fifth of the training side. Preprocessing and
    models are fitted on the remainder, encoded once for all of them; test rows
    have no part in a fit or a choice. The best setting of each classifier is
    saved with its preprocessing as ``<output_dir>/<name>``.
    """
    out = output_dir or run_folder(spark, "tune_churn_models")
    work = run_folder(spark, "tune_churn_models")
    sides = split_rows(spark, folder, work)
    inner = splitting.stratified_split(sides["train"], LABEL)
    inner.write.partitionBy("side").parquet(f"{work}/inner")
    fitting = read_sides(spark, f"{work}/inner", sides["train"], ["train", "test"])
    raw = {"train": fitting["train"], "valid": fitting["test"], "test": sides["test"]}
    encoded = encode_sides(spark, raw, work)
    tries = [(c, name, value) for c, name, values in grid for value in values]
    models = encoded.fit([c.changed(**{name: value}) for c, name, value in tries])

    def roc_auc(side: str, chosen: Sequence[int]) -> dict[int, float | None]:
        """The exact ROC-AUC on a side of the chosen tries, by number."""
        parts = [
            training.held_out_scores(models[i], encoded.encoded[side], tries[i][0].name).withColumn("try", F.lit(i)) for i in chosen
        ]
        scores = write_and_reload(reduce(DataFrame.unionByName, parts), spark, "tune_churn_models", side)
        return {r["try"]: r["roc_auc"] for r in evaluation.classification_metrics(scores, ["try"]).collect()}

    valid = roc_auc("valid", range(len(tries)))

    def merit(i: int) -> tuple[float, float]:
        """Higher is better: the ROC-AUC (none is lowest), then the smaller value."""
        score = valid.get(i)
        return (-1.0 if score is None else score, -tries[i][2])

    winners = [max((i for i, t in enumerate(tries) if t[0].name == name), key=merit) for name in dict.fromkeys(t[0].name for t in tries)]
    test = roc_auc("test", winners)
    for i in winners:
        training.whole_model(encoded.preprocessing, models[i]).write().overwrite().save(f"{out}/{tries[i][0].name}")
    rows = [(c.name, name, float(value), valid.get(i), i in winners, test.get(i)) for i, (c, name, value) in enumerate(tries)]
    return spark.createDataFrame(
        rows, "model_name string, parameter string, value double, valid_roc_auc double, is_best boolean, test_roc_auc double"
    )


def score_with_model(model: PipelineModel, raw: DataFrame, threshold: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """Score every raw row with a saved pipeline: one row out per row in, training fills only; ``keep`` names columns to pass on."""
    std = standardise_names(raw)
    typed = coerce_decimal_column(std, "totalcharges")
    floats = [f.name for f in typed.schema.fields if isinstance(f.dataType, FLOATING_TYPES)]
    typed = typed.withColumns({c: nan_to_null(c) for c in floats}).drop(LABEL)
    scored = training.churn_probability(model.transform(typed), "_p")
    return scored.select(*keep, schema.CLEAN_ID, "_p").withColumns(decision_columns(F.col("_p"), F.lit(threshold)))


def score_snapshot_with_trained_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Score every customer row with the model saved in ``model_dir``, or else with the table's newest trained one."""
    model = training.load_model(spark, model_dir) if model_dir else best_model(spark, folder)
    scored = score_with_model(model, snapshot(spark, folder))
    return scored.select(
        F.col(schema.CLEAN_ID).alias("customerID"), "churn_probability", "churn_prediction", "churn_label"
    )


def score_export_files(spark: SparkSession, folder: str, output_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score the rows of new CSV exports with the saved model, and write the scored table.

    A file needs the 19 scoring fields, in any order, case and padding; a label
    is not used. Files that lack one are listed with every missing name under
    ``<output_dir>/rejected_files``, malformed lines under
    ``<output_dir>/quarantine``.
    """
    out = output_dir or run_folder(spark, "score_export_files")
    model = training.load_model(spark, model_dir) if model_dir else best_model(spark, folder)
    lines = read_table(spark, folder, "export_lines")
    parts = csv_lines.load_lines(lines, schema.SCORING_FIELDS, (schema.CLEAN_ID,), standard=True)
    for name in ("quarantine", "rejected_files"):
        parts[name].write.mode("overwrite").parquet(f"{out}/{name}")
    for r in spark.read.parquet(f"{out}/rejected_files").limit(20).collect():
        log.warning("score_export_files: %s rejected; missing: %s", r.file_name, ", ".join(r.missing_columns) or "none, but a column repeats")
    scored = score_with_model(model, parts["rows"], keep=["file_name"]).withColumnRenamed(schema.CLEAN_ID, "customerID")
    scored.drop("_p").write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    log.info("score_export_files: %s", scoring_summary(scored).first().asDict())
    return scored.select("file_name", "customerID", "churn_probability", "churn_prediction", "churn_label")
