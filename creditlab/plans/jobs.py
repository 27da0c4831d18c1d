"""Encoding reports and model jobs: feature preparation, training, evaluation, batch
scoring and the full report.

Everything is fitted on training rows only (fills, category indexes, scaling and models).
The encoding reports return lazy long-format views; each job writes its outputs as tables
under one run folder and returns a table read back from there, so the returned DataFrame's
lineage starts at a written table rather than at the fits.

Functions take `(spark, base_dir)` plus an optional output folder; without one, a fresh
folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.operators import evaluate as ev
from creditlab.operators import bands, explore, features, models, prepare, shapley
from creditlab.operators.profile import validate_columns
from creditlab.operators.records import current_records
from creditlab.plans.workspace import run_dir, written
from creditlab.sources.feed import FIELD_COLUMNS
from creditlab.sources.reports import read_report, write_report, write_reports
from creditlab.sources.tables import read_table
from creditlab.spec import LOAN_SPEC, TableSpec

# Iterations for the coefficient report, which must reach the log-loss optimum.
COEFFICIENT_MAX_ITER = 1000
# The applicant attributes that explanations speak of.
EXPLAINED_COLUMNS = (*LOAN_SPEC.numeric_slots, *LOAN_SPEC.categorical)
# Loan applications as headed CSV: one row per application, under the intake files' header names.
LOAN_CSV_SPEC = replace(LOAN_SPEC, version_order=())
LOAN_CSV_HEADERS = dict(FIELD_COLUMNS) | {"Loan_ID": LOAN_SPEC.key}


def read_table_csv(spark: SparkSession, path: str, spec: TableSpec, headers: dict[str, str] | None = None) -> DataFrame:
    """The columns that `spec` requires from headed CSV files, without a pass to infer types: its
    numeric columns become doubles (null where they aren't numbers), the others stay text.

    `headers` maps the files' header names to those of `spec`, where they differ. Fails naming
    every required column that the files lack; other columns are not read.
    """
    header_of = {column: header for header, column in (headers or {}).items()}
    wanted = {c: header_of.get(c, c) for c in spec.required}
    table = validate_columns(spark.read.option("header", True).csv(path), wanted.values())
    cells = {c: F.col("`" + h.replace("`", "``") + "`") for c, h in wanted.items()}
    return table.select(*[(v.try_cast("double") if c in spec.numeric else v).alias(c) for c, v in cells.items()])


def current_rows(table: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """The newest row of every key with the columns that models and reports read, written down
    once, as fills, indexes, scaling and reports each take a pass over them."""
    checked = validate_columns(table, spec.required)
    newest = current_records(checked, spec.key, spec.version_order) if spec.version_order else checked
    return written(newest.select(*spec.required), "current-rows")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_rows(read_table(spark, base_dir, "loan_applications"))


@dataclass
class PreparedFeatures:
    """Labelled current applications encoded with preprocessing fitted on training rows."""

    fitted: features.FittedFeatures
    encoded: DataFrame  # key, split, label, features (persisted)

    def train(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "test")

    def release(self) -> None:
        self.encoded.unpersist()


def prepare_features(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> PreparedFeatures:
    """Fit preprocessing on the training rows and encode every labelled row.

    The labelled rows are persisted while the fills, the indexer and the scaler each take
    a pass over them, then released once the encoded frame is materialised.
    """
    labelled = prepare.labelled_split(current, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = features.fit_features(labelled.where(F.col("split") == "train"), spec)
        encoded = (fitted.transform(labelled)
                   .select(spec.key, "split", "label", "features")
                   .persist(StorageLevel.MEMORY_AND_DISK))
        encoded.count()
    finally:
        labelled.unpersist()
    return PreparedFeatures(fitted, encoded)


def _save_preprocessing_and_features(prepared: PreparedFeatures, out: str) -> None:
    """Save the fitted preprocessing and write the feature table side by side."""
    wide = prepared.encoded.select(prepared.fitted.spec.key, "split", "label", vector_to_array("features").alias("features"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        saved = pool.submit(prepared.fitted.save, f"{out}/preprocessing")
        written = pool.submit(write_report, wide, f"{out}/features")
        saved.result()
        written.result()


def _entries(spark: SparkSession, base_dir: str, names=None) -> list[models.ModelEntry]:
    entries = models.catalog_entries(read_table(spark, base_dir, "model_catalog"))
    return [e for e in entries if names is None or e.name in names]


# Encoding reports -------------------------------------------------------------------------

def _raw_encoding(spark: SparkSession, base_dir: str):
    """Indexer and encoder fitted on raw training values (nothing filled, nothing scaled)."""
    cur = _current(spark, base_dir)
    fitted = features.fit_features(prepare.training_rows(cur), impute=False, scale=False)
    return fitted, fitted.transform(cur)


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    _, encoded = _raw_encoding(spark, base_dir)
    return features.category_index_rows(encoded)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    _, encoded = _raw_encoding(spark, base_dir)
    return features.one_hot_rows(encoded)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    fitted, encoded = _raw_encoding(spark, base_dir)
    return features.long_slots(encoded, "raw_features", fitted.slot_names)


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir)
    labelled = prepare.labelled_split(cur)
    fitted = features.fit_features(labelled.where(F.col("split") == "train"))
    return features.long_slots(fitted.transform(labelled), "features", fitted.slot_names)


def feature_slot_names(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current(spark, base_dir)
    fitted = features.fit_features(prepare.training_rows(cur), scale=False)
    return features.slot_table(spark, fitted)


def feature_preparation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit preprocessing on training rows, write the feature table of every labelled
    application and the fitted preprocessing; return the long (row, slot) feature table."""
    out = out_dir or run_dir(spark, "feature_preparation")
    prepared = prepare_features(_current(spark, base_dir))
    try:
        _save_preprocessing_and_features(prepared, out)
    finally:
        prepared.release()
    table = read_report(spark, f"{out}/features").withColumn("features", array_to_vector("features"))
    names = prepared.fitted.slot_names
    return features.long_slots(table, "features", names, keep=(LOAN_SPEC.key, "split", "label"))


# Training ---------------------------------------------------------------------------------

def _train_and_score(spark: SparkSession, base_dir: str, names, out: str):
    prepared = prepare_features(_current(spark, base_dir))
    try:
        trained = models.train_models(prepared.train(), _entries(spark, base_dir, names))
        scored = models.score_all(trained, prepared.test())
        write_report(scored, f"{out}/scored")
        write_report(models.failures_table(spark, trained), f"{out}/failures")
    finally:
        prepared.release()
    return prepared, trained, read_report(spark, f"{out}/scored")


def _single_model(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    out = run_dir(spark, name)
    _, trained, scored = _train_and_score(spark, base_dir, [name], out)
    if name not in trained.models:
        raise RuntimeError(f"{name} failed to fit: {trained.failures}")
    return scored.select("application_id", "label", "score", "prediction")


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_model(spark, base_dir, "logistic_regression")


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_model(spark, base_dir, "decision_tree")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_model(spark, base_dir, "random_forest")


def linear_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_model(spark, base_dir, "linear_svc")


def gradient_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_model(spark, base_dir, "gradient_boosted_trees")


def model_training_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train every catalog model on training features; write holdout predictions, failures,
    the fitted models and the preprocessing; return the predictions."""
    out = out_dir or run_dir(spark, "model_training")
    prepared, trained, scored = _train_and_score(spark, base_dir, None, out)
    prepared.fitted.save(f"{out}/preprocessing")
    models.save_models(trained, f"{out}/models")
    return scored


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = prepare_features(_current(spark, base_dir))
    try:
        trained = models.train_models(prepared.train(), _entries(spark, base_dir, models.TREE_MODELS))
    finally:
        prepared.release()
    return models.importance_table(spark, trained, prepared.fitted.slot_names)


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised logistic regression fitted to its optimum on training features."""
    prepared = prepare_features(_current(spark, base_dir))
    try:
        trained = models.train_models(
            prepared.train(), _entries(spark, base_dir, ["logistic_regression"]),
            adjust=lambda est: est.setMaxIter(COEFFICIENT_MAX_ITER).setTol(1e-12))
    finally:
        prepared.release()
    if "logistic_regression" not in trained.models:
        raise RuntimeError(f"logistic regression failed to fit: {trained.failures}")
    model = trained.models["logistic_regression"]
    if model.summary.totalIterations >= COEFFICIENT_MAX_ITER:
        raise RuntimeError(f"logistic regression did not converge in {COEFFICIENT_MAX_ITER} iterations")
    return models.coefficient_table(spark, model, prepared.fitted.slot_names)


# Evaluation and the whole job ------------------------------------------------------------

def evaluation_tables(scored: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    board = ev.leaderboard(scored, catalog)
    return {
        "confusion_matrix": ev.confusion_matrix(scored),
        "roc_curve": ev.roc_curve(scored),
        "leaderboard": ev.with_best_flag(board),
    }


def model_evaluation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate stored prediction frames; write confusion, ROC, comparison, leaderboard and
    best-model tables; return the leaderboard with its best-model flag."""
    out = out_dir or run_dir(spark, "model_evaluation")
    scored = ev.scored_from_frames(read_table(spark, base_dir, "model_scores"))
    catalog = read_table(spark, base_dir, "model_catalog")
    tables = evaluation_tables(scored, catalog)
    write_reports(tables, out)
    board = read_report(spark, f"{out}/leaderboard")
    write_reports({"model_comparison": ev.model_comparison(board),
                   "best_model": ev.best_model(board)}, out)
    return board.select("model", "listing_order", "n", *ev.METRICS, "auc", "is_best")


@dataclass
class ClassificationRun:
    """A finished run: the folder of its tables, what was fitted, and the leaderboard."""

    out: str
    prepared: PreparedFeatures
    trained: models.TrainedModels
    board: DataFrame


def classify_table(table: DataFrame, catalog: DataFrame, out: str, spec: TableSpec = LOAN_SPEC,
                   explored: Callable[[DataFrame], dict[str, DataFrame]] = lambda current: {}) -> ClassificationRun:
    """The whole job on any table whose columns `spec` names: validate, prepare, train every model
    of `catalog`, score the holdout, evaluate and write every report table under `out`, those of
    `explored` (by name, from the current rows) included."""
    spark = table.sparkSession
    current = current_rows(table, spec)
    prepared = prepare_features(current, spec)
    try:
        _save_preprocessing_and_features(prepared, out)
        trained = models.train_models(prepared.train(), models.catalog_entries(catalog), key=spec.key)
        models.save_models(trained, f"{out}/models")
        write_report(models.score_all(trained, prepared.test(), spec.key), f"{out}/scored")
        write_report(models.failures_table(spark, trained), f"{out}/failures")
    finally:
        prepared.release()
    tables = evaluation_tables(read_report(spark, f"{out}/scored"), catalog)
    tables |= {"feature_importance": models.importance_table(spark, trained, prepared.fitted.slot_names),
               "class_distribution": explore.class_distribution(current, spec.target)}
    write_reports(tables | explored(current), out)
    board = read_report(spark, f"{out}/leaderboard")
    write_reports({"model_comparison": ev.model_comparison(board), "best_model": ev.best_model(board)}, out)
    return ClassificationRun(out, prepared, trained, board)


def loan_reports(current: DataFrame) -> dict[str, DataFrame]:
    """The exploratory reports of a table with the loan columns."""
    return {"income_box_stats": explore.income_box_stats(current),
            "approval_rate_by_credit_history": explore.approval_rate_by_credit_history(current)}


def run_classification(spark: SparkSession, base_dir: str, out: str) -> ClassificationRun:
    """The whole job on the landed loan applications, with their exploratory reports."""
    return classify_table(read_table(spark, base_dir, "loan_applications"), read_table(spark, base_dir, "model_catalog"),
                          out, explored=loan_reports)


def classify_csv(spark: SparkSession, path: str, catalog: DataFrame, out: str, spec: TableSpec = LOAN_CSV_SPEC,
                 headers: dict[str, str] | None = LOAN_CSV_HEADERS,
                 explored: Callable[[DataFrame], dict[str, DataFrame]] = loan_reports) -> DataFrame:
    """The whole job on headed CSV files: the leaderboard with the number of training and holdout
    rows. `spec` says what each column is for and `headers` which header names it (see
    `read_table_csv`); for other tables than loan applications, pass all three."""
    run = classify_table(read_table_csv(spark, path, spec, headers), catalog, out, spec, explored)
    trained_on = read_report(spark, f"{out}/features").where("split = 'train'").count()
    return run.board.select("model", F.lit(trained_on).cast("long").alias("n_train"), F.col("n").alias("n_holdout"), *ev.METRICS, "auc", "is_best")


def loan_classification_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    run = run_classification(spark, base_dir, out_dir or run_dir(spark, "loan_classification"))
    return run.board.select("model", *ev.METRICS, "auc", "is_best")


def undecided(table: DataFrame) -> DataFrame:
    """Current applications without a valid decision."""
    return current_records(table).where(~F.coalesce(F.col("status").isin("Y", "N"), F.lit(False)))


def best_scorer(spark: SparkSession, catalog: DataFrame, run_out: str) -> Callable[[DataFrame, str], DataFrame]:
    """Loads the best model of a finished run with its preprocessing, and returns a function that
    scores rows by key column. No row is dropped: missing numbers take the fitted fills and null or
    unseen categories give all-zero blocks."""
    best = read_report(spark, f"{run_out}/leaderboard").where("is_best").select("model").first()["model"]
    fitted = features.FittedFeatures.load(spark, f"{run_out}/preprocessing")
    model = models.load_model(best, f"{run_out}/models/{best}")
    entry = next(e for e in models.catalog_entries(catalog) if e.name == best)
    return lambda rows, key: models.score_with(model, entry, fitted.transform(rows), key, with_label=False)


def intake_scorer(spark: SparkSession, catalog: DataFrame, run_out: str) -> Callable[[DataFrame], DataFrame]:
    """A function that scores typed intake rows with the best model of a finished run, one prediction
    per file and line."""
    score = best_scorer(spark, catalog, run_out)
    line = F.struct("loan_ref", "source_file", "source_line")
    return lambda rows: score(rows.withColumn("_line", line), "_line").select("_line.*", "model", "score", "prediction")


def score_undecided(spark: SparkSession, base_dir: str, run_out: str) -> DataFrame:
    """Undecided current applications scored with the best model of a finished run."""
    score = best_scorer(spark, read_table(spark, base_dir, "model_catalog"), run_out)
    return score(undecided(read_table(spark, base_dir, "loan_applications")), LOAN_SPEC.key)


def batch_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      finished_run: str | None = None) -> DataFrame:
    """Score undecided current applications with the best model of `finished_run`, the folder of an
    earlier `loan_classification_report` (without one, that job runs first); write and return one
    prediction per application."""
    out = out_dir or run_dir(spark, "batch_scoring")
    if finished_run is None:
        finished_run = f"{out}/run"
        run_classification(spark, base_dir, finished_run)
    write_report(score_undecided(spark, base_dir, finished_run), f"{out}/predictions")
    return read_report(spark, f"{out}/predictions")


def fit_run(spark: SparkSession, base_dir: str, names: Sequence[str], out: str) -> str:
    """Fit preprocessing and the named models on the training rows, save both with the feature table
    under `out`, laid out as in a finished run, and return it."""
    prepared = prepare_features(_current(spark, base_dir))
    try:
        _save_preprocessing_and_features(prepared, out)
        trained = models.train_models(prepared.train(), _entries(spark, base_dir, names))
        if trained.failures:
            raise RuntimeError(f"models failed to fit: {trained.failures}")
        models.save_models(trained, f"{out}/models")
    finally:
        prepared.release()
    return out


def prediction_explanation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               finished_run: str | None = None) -> DataFrame:
    """Explain the predicted approval of every undecided application: how far each applicant
    attribute moves the logistic model's log-odds against the average training row. Takes model and
    preprocessing from `finished_run`, or fits them; writes and returns the explanations."""
    out = out_dir or run_dir(spark, "prediction_explanation")
    name = "logistic_regression"
    finished_run = finished_run or fit_run(spark, base_dir, [name], f"{out}/run")
    fitted = features.FittedFeatures.load(spark, f"{finished_run}/preprocessing")
    model = models.load_model(name, f"{finished_run}/models/{name}")
    train = read_report(spark, f"{finished_run}/features").where("split = 'train'")
    means = train.select(Summarizer.mean(array_to_vector("features")).alias("means")).first()["means"].toArray().tolist()
    encoded = fitted.transform(undecided(read_table(spark, base_dir, "loan_applications")))
    write_report(models.contribution_table(model, encoded, fitted.slot_names, means, EXPLAINED_COLUMNS), f"{out}/explanations")
    return read_report(spark, f"{out}/explanations")


def shapley_explanation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            finished_run: str | None = None) -> DataFrame:
    """Explain every tree model's prediction for every undecided application: the exact Shapley value
    of each applicant attribute, against all training rows. Takes models and preprocessing from
    `finished_run`, or fits them; writes and returns the explanations."""
    out = out_dir or run_dir(spark, "shapley_explanation")
    finished_run = finished_run or fit_run(spark, base_dir, models.TREE_MODELS, f"{out}/run")
    fitted = features.FittedFeatures.load(spark, f"{finished_run}/preprocessing")
    column_of = {slot: i for i, slots in enumerate(models.slots_by_column(fitted.slot_names, EXPLAINED_COLUMNS).values()) for slot in slots}
    trees = {name: shapley.read_leaves(spark, name, models.load_model(name, path), path, column_of)
             for name in models.TREE_MODELS for path in [f"{finished_run}/models/{name}"]}
    train = read_report(spark, f"{finished_run}/features").where("split = 'train'")
    rows = shapley.as_slots(fitted.transform(undecided(read_table(spark, base_dir, "loan_applications"))))
    write_report(shapley.explain(rows, train, trees, EXPLAINED_COLUMNS, LOAN_SPEC.key), f"{out}/explanations")
    return read_report(spark, f"{out}/explanations")


def approval_scorecard_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a scorecard that officers can add up by hand. Writes it, the total of every undecided
    application, and the holdout's totals with their AUC; returns the points per band."""
    out = out_dir or run_dir(spark, "approval_scorecard")
    labelled = prepare.labelled_split(_current(spark, base_dir))
    write_report(bands.fit_scorecard(labelled.where("split = 'train'")), f"{out}/scorecard")
    card = read_report(spark, f"{out}/scorecard")
    waiting = bands.total_points(card, undecided(read_table(spark, base_dir, "loan_applications")))
    tested = bands.total_points(card, labelled.where("split = 'test'"))
    write_reports({"undecided": waiting.select(LOAN_SPEC.key, "total"), "holdout": tested.select(LOAN_SPEC.key, "label", "total")}, out)
    scored = read_report(spark, f"{out}/holdout").select(F.lit("scorecard").alias("model"), "label", F.col("total").alias("score"))
    write_report(ev.roc_auc(scored), f"{out}/holdout_auc")
    return card.select("column_name", "band", "woe", "points")
