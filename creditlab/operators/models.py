"""The five classifiers, trained with Spark ML and scored into one long `scored` table.

Estimators are built from the model catalog (name and parameters per model). Training
is distributed by Spark ML: each iteration or tree level aggregates on the executors and
only model parameters reach the driver. The training features are persisted once and
shared by every fit, then released.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TREE_MODELS = ("decision_tree", "random_forest", "gradient_boosted_trees")
DEFAULT_SEED = 42
BOOSTING_ROUNDS = 20
# Every fit runs many short jobs, so partitions should be few but fit a task's memory.
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ModelEntry:
    """One catalog row: the model's name, listing order, probability support and settings. Variants
    of a model have names of their own and say in `kind` which model they are."""

    name: str
    listing_order: int
    has_probability: bool
    params: dict = field(default_factory=dict)
    kind: str = ""


def catalog_entries(catalog: DataFrame) -> list[ModelEntry]:
    """The catalog rows in listing order (a fixed, five-row dimension table)."""
    rows = catalog.orderBy("listing_order").collect()
    return [ModelEntry(r["model"], int(r["listing_order"]), bool(r["has_probability"]),
                       r["params"].asDict() if r["params"] is not None else {}) for r in rows]


def _p(params: dict, key: str, default):
    value = params.get(key)
    return default if value is None else value


def build_estimator(entry: ModelEntry, features_col: str = "features", label_col: str = "label_d"):
    """A Spark ML estimator for a catalog entry; penalties are off as the catalog prescribes."""
    p, kind = entry.params, entry.kind or entry.name
    common = {"featuresCol": features_col, "labelCol": label_col}
    seed = int(_p(p, "seed", DEFAULT_SEED))
    if kind == "logistic_regression":
        return LogisticRegression(maxIter=int(_p(p, "max_iter", 100)), regParam=0.0, elasticNetParam=0.0,
                                  fitIntercept=True, family="binomial", **common)
    if kind == "decision_tree":
        return DecisionTreeClassifier(maxDepth=int(_p(p, "max_depth", 5)), maxBins=int(_p(p, "max_bins", 32)),
                                      impurity="gini", seed=seed, **common)
    if kind == "random_forest":
        # Every level would otherwise walk each row down all trees from their roots. The model is the same.
        return RandomForestClassifier(numTrees=int(_p(p, "num_trees", 100)), maxDepth=int(_p(p, "max_depth", 5)),
                                      maxBins=int(_p(p, "max_bins", 32)), featureSubsetStrategy="auto",
                                      bootstrap=True, cacheNodeIds=True, seed=seed, **common)
    if kind == "linear_svc":
        return LinearSVC(maxIter=int(_p(p, "max_iter", 100)), regParam=0.0, fitIntercept=True, **common)
    if kind == "gradient_boosted_trees":
        return GBTClassifier(maxIter=int(_p(p, "max_iter", BOOSTING_ROUNDS)), stepSize=float(_p(p, "step_size", 0.1)),
                             maxDepth=int(_p(p, "max_depth", 5)), maxBins=int(_p(p, "max_bins", 32)),
                             lossType="logistic", seed=seed, **common)
    raise ValueError(f"no estimator for model {kind!r}")


@dataclass
class TrainedModels:
    """Fitted models by name (in listing order) and the models that failed to fit."""

    models: dict
    entries: dict
    failures: list = field(default_factory=list)


def training_frame(encoded: DataFrame, key: str = "application_id") -> DataFrame:
    """Only what the estimators read: key, double label and the feature vector."""
    return encoded.select(key, F.col("label").cast("double").alias("label_d"), "features")


def train_models(encoded_train: DataFrame, entries: list[ModelEntry], adjust=None,
                 parallelism: int = 4, key: str = "application_id",
                 rows_per_partition: int = ROWS_PER_PARTITION) -> TrainedModels:
    """Fit every entry on the same persisted rows; a failing model is recorded, not fatal.

    Up to `parallelism` fits run at once from a thread pool, as Spark ML's tuning does:
    their iterative jobs are short, so running them side by side keeps the executors busy.
    `adjust`, when given, may change each estimator before fitting (e.g. more iterations).
    Training rows are dealt by key to partitions of about `rows_per_partition` and sorted by it: tree
    models sample rows for their split points in that order, so a refit gives the same model whatever
    the session's settings. Raises when no model fits or when the training rows hold a single class.
    """
    rows = training_frame(encoded_train, key)
    classes = {r["label_d"]: r["count"] for r in rows.groupBy("label_d").count().collect()}
    if not classes.get(0.0) or not classes.get(1.0):
        raise ValueError("training rows hold a single class; nothing can be learned")
    partitions = -(-sum(classes.values()) // rows_per_partition)
    train = rows.repartition(partitions, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def fit(entry: ModelEntry):
            estimator = build_estimator(entry)
            return (adjust(estimator) if adjust else estimator).fit(train)

        fitted, failures = {}, []
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(entries)))) as pool:
            futures = [(entry, pool.submit(fit, entry)) for entry in entries]
            for entry, future in futures:
                try:
                    fitted[entry.name] = future.result()
                except Exception as exc:
                    failures.append((entry.name, f"{type(exc).__name__}: {exc}"))
        if not fitted:
            raise RuntimeError(f"no model could be fitted: {failures}")
        return TrainedModels(fitted, {e.name: e for e in entries}, failures)
    finally:
        train.unpersist()


@dataclass(frozen=True)
class FirstRounds:
    """The model that boosting gives after its first `rounds` rounds, taken from a longer fit: each
    round only adds a tree to those before it. For scoring; it can't be saved."""

    model: GBTClassificationModel
    rounds: int

    def transform(self, df: DataFrame) -> DataFrame:
        trees = list(zip(self.model.trees, self.model.treeWeights))[:self.rounds]
        out = df
        for i, (tree, _) in enumerate(trees):
            out = tree.setPredictionCol(f"_tree_{i}").transform(out)
        margin = sum((F.col(f"_tree_{i}") * F.lit(weight) for i, (_, weight) in enumerate(trees)), F.lit(0.0))
        approved = 1 / (1 + F.exp(-2 * margin))
        return out.select(*df.columns, array_to_vector(F.array(1 - approved, approved)).alias("probability"))


def train_settings(encoded_train: DataFrame, entries: list[ModelEntry], key: str = "application_id") -> TrainedModels:
    """Like `train_models`, for comparing settings: boosted models that differ in nothing but their
    number of rounds share one fit, the longest."""
    def settings(entry: ModelEntry):
        boosted = (entry.kind or entry.name) == "gradient_boosted_trees"
        return repr(sorted((entry.params | {"max_iter": None}).items())) if boosted else entry.name

    def rounds(entry: ModelEntry) -> int:
        return int(_p(entry.params, "max_iter", BOOSTING_ROUNDS))

    longest: dict[str, ModelEntry] = {}
    for e in entries:
        if settings(e) not in longest or rounds(e) > rounds(longest[settings(e)]):
            longest[settings(e)] = e
    trained = train_models(encoded_train, list(longest.values()), key=key)
    errors, fitted, failures = dict(trained.failures), {}, []
    for e in entries:
        source = longest[settings(e)].name
        if source in errors:
            failures.append((e.name, errors[source]))
        else:
            fitted[e.name] = trained.models[source] if source == e.name else FirstRounds(trained.models[source], rounds(e))
    return TrainedModels(fitted, {e.name: e for e in entries}, failures)


def save_models(trained: TrainedModels, path: str, parallelism: int = 4) -> None:
    """Save every fitted model under `path/<name>` (replacing an earlier save), several at once."""
    items = list(trained.models.items())
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        for future in [pool.submit(lambda m, n: m.write().overwrite().save(f"{path}/{n}"), model, name)
                       for name, model in items]:
            future.result()


def failures_table(spark: SparkSession, trained: TrainedModels) -> DataFrame:
    return spark.createDataFrame(trained.failures, "model string, error string")


def score_with(model, entry: ModelEntry, encoded: DataFrame, key: str = "application_id",
               with_label: bool = True) -> DataFrame:
    """Rows scored by one model: class-1 probability (or raw margin when the model has no
    probability) and prediction 1 above 0.5 (above 0 for a margin)."""
    out = model.transform(encoded)
    if entry.has_probability and "probability" in out.columns:
        score = F.get(vector_to_array(F.col("probability")), 1)
        threshold = 0.5
    else:
        score = F.get(vector_to_array(F.col("rawPrediction")), 1)
        threshold = 0.0
    cols = [key, F.lit(entry.name).alias("model")]
    if with_label:
        cols.append(F.col("label").cast("int").alias("label"))
    cols += [score.alias("score"), (score > F.lit(threshold)).cast("int").alias("prediction")]
    return out.select(*cols)


def score_all(trained: TrainedModels, encoded: DataFrame, key: str = "application_id",
              with_label: bool = True) -> DataFrame:
    """One long table of every fitted model's scores: (key, model, [label], score, prediction)."""
    frames = [score_with(m, trained.entries[name], encoded, key, with_label) for name, m in trained.models.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def importance_table(spark: SparkSession, trained: TrainedModels, slot_names: list[str], top: int = 15) -> DataFrame:
    """Top `top` features per tree model, importances normalised to sum to 1 over all slots;
    ties go to the smaller slot. Built from model parameters, which live on the driver."""
    rows = []
    for name, model in trained.models.items():
        if name not in TREE_MODELS:
            continue
        values = model.featureImportances.toArray().tolist()
        total = sum(values)
        normalised = [v / total if total > 0 else 0.0 for v in values]
        ranked = sorted(range(len(normalised)), key=lambda i: (-normalised[i], i))[:top]
        rows += [(name, r + 1, i, slot_names[i], float(normalised[i])) for r, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, slot int, feature string, importance double")


def coefficient_table(spark: SparkSession, model, slot_names: list[str]) -> DataFrame:
    """Intercept (slot -1) and one coefficient per named slot of a fitted logistic model."""
    coefs = model.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(model.intercept))]
    rows += [(i, slot_names[i], float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def slots_by_column(slot_names: list[str], columns: tuple[str, ...]) -> dict[str, list[int]]:
    """The slots of the feature vector that each of `columns` fills."""
    slots: dict[str, list[int]] = {c: [] for c in columns}
    for i, name in enumerate(slot_names):
        slots[name if name in slots else name.split("=", 1)[0]].append(i)
    return slots


def contribution_table(model, encoded: DataFrame, slot_names: list[str], means: list[float], columns: tuple[str, ...],
                       key: str = "application_id") -> DataFrame:
    """How far each of `columns` moves a logistic model's log-odds for every row of `encoded`, against
    a row whose slots all have their `means`: one row per row and column, ranked by absolute
    contribution, with the log-odds at the means (base) and the predicted probability (score)."""
    weights = model.coefficients.toArray().tolist()
    base = float(model.intercept) + sum(w * m for w, m in zip(weights, means))
    moved = {c: sum((F.lit(weights[i]) * (F.get(F.col("_slots"), F.lit(i)) - F.lit(means[i])) for i in own), F.lit(0.0))
             for c, own in slots_by_column(slot_names, columns).items()}
    # Sorted inside the row, by falling size and then in column order: no window needed.
    ranked = F.array_sort(F.array(*[F.struct((-F.abs(v)).alias("size"), F.lit(i).alias("place"), F.lit(c).alias("column_name"), v.alias("contribution"))
                                    for i, (c, v) in enumerate(moved.items())]))
    return (model.transform(encoded).select(key, F.get(vector_to_array("probability"), F.lit(1)).alias("score"), vector_to_array("features").alias("_slots"))
            .select(key, "score", F.posexplode(ranked).alias("_rank", "_cell"))
            .select(key, "_cell.column_name", "_cell.contribution", (F.col("_rank") + 1).alias("rank"), F.lit(base).alias("base"), "score"))


def load_model(name: str, path: str):
    """Load a fitted model saved by a training job, by catalog model name."""
    from pyspark.ml.classification import (
        DecisionTreeClassificationModel,
        GBTClassificationModel,
        LinearSVCModel,
        LogisticRegressionModel,
        RandomForestClassificationModel,
    )
    classes = {
        "logistic_regression": LogisticRegressionModel,
        "decision_tree": DecisionTreeClassificationModel,
        "random_forest": RandomForestClassificationModel,
        "linear_svc": LinearSVCModel,
        "gradient_boosted_trees": GBTClassificationModel,
    }
    return classes[name].load(path)
