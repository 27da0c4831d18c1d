"""The whole classification job on the sf0.01 tables: every model fits and beats the
majority class, the holdout is scored completely, reports obey their laws, and batch
scoring covers every undecided application once."""

from __future__ import annotations

import math

import numpy as np
import pytest
from support import sf_dir
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from creditlab.operators import models
from creditlab.plans import jobs, reports


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("classification"))
    return jobs.run_classification(spark, sf_dir("sf0.01"), out)


def test_every_model_fits(run):
    assert list(run.trained.models) == ["logistic_regression", "decision_tree", "random_forest", "linear_svc",
                                        "gradient_boosted_trees"]
    assert run.trained.failures == []


def test_holdout_is_scored_once_per_model(spark, run):
    scored = spark.read.parquet(f"{run.out}/scored")
    test_rows = run.prepared.test().count()
    per_model = {r.model: (r.n, r.ids) for r in scored.groupBy("model").agg(
        F.count("*").alias("n"), F.count_distinct("application_id").alias("ids")).collect()}
    assert all(v == (test_rows, test_rows) for v in per_model.values()) and len(per_model) == 5


def test_models_beat_majority_class_and_rank_well(spark, run):
    scored = spark.read.parquet(f"{run.out}/scored")
    share = scored.where("model = 'logistic_regression'").agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    for r in run.board.collect():
        assert r.accuracy > majority, r
        assert r.auc >= 0.65, r
        assert r.recall == r.accuracy
        assert all(0 <= v <= 1 for v in (r.accuracy, r.precision, r.recall, r.f1, r.auc))
    assert run.board.where("is_best").count() == 1


def test_importances_are_normalised_and_ranked(spark, run):
    table = spark.read.parquet(f"{run.out}/feature_importance")
    assert sorted(r.model for r in table.select("model").distinct().collect()) == sorted(models.TREE_MODELS)
    for name in models.TREE_MODELS:
        ranked = [r.importance for r in table.where(F.col("model") == name).orderBy("rank").collect()]
        assert len(ranked) == 15 and ranked == sorted(ranked, reverse=True) and min(ranked) >= 0
        assert sum(run.trained.models[name].featureImportances.toArray()) == pytest.approx(1.0)


def test_forest_keeps_each_row_s_place_in_its_trees_and_stays_the_same(spark):
    rows = (spark.range(400).select(F.when(F.col("id") * 7 % 10 + F.col("id") % 3 > 5, 1.0).otherwise(0.0).alias("label_d"),
                                    array_to_vector(F.array(F.col("id") * 7 % 10 + 0.0, F.col("id") % 3 + 0.0, F.col("id") % 11 + 0.0)).alias("features"))
            .coalesce(1))
    forest = models.build_estimator(models.ModelEntry("random_forest", 3, True, {"num_trees": 10}))
    assert forest.getCacheNodeIds()
    walked = forest.copy().setCacheNodeIds(False).fit(rows)
    assert [t.toDebugString.split("\n", 1)[1] for t in forest.fit(rows).trees] == [t.toDebugString.split("\n", 1)[1] for t in walked.trees]


def test_batch_scoring_covers_each_undecided_application_once(spark, run):
    base = sf_dir("sf0.01")
    scored = jobs.score_undecided(spark, base, run.out)
    cur = reports.current(spark, base)
    undecided = cur.where(~F.coalesce(F.col("status").isin("Y", "N"), F.lit(False))).select("application_id")
    assert scored.count() == undecided.count() == scored.select("application_id").distinct().count()
    assert scored.select("application_id").exceptAll(undecided).count() == 0
    assert scored.where(F.col("score").isNull()).count() == 0


def _log_loss(x, y, w, b):
    z = x @ w + b
    return float(np.mean(np.logaddexp(0.0, z) - y * z))


def test_logistic_coefficients_reach_the_log_loss_optimum(spark):
    base = sf_dir("sf0.001")
    coefs = {r.slot: r.coefficient for r in jobs.logistic_coefficients(spark, base).collect()}
    prepared = jobs.prepare_features(jobs._current(spark, base))
    rows = prepared.train().select("label", "features").collect()
    prepared.release()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([float(r.label) for r in rows])
    w = np.array([coefs[i] for i in range(x.shape[1])])
    ours = _log_loss(x, y, w, coefs[-1])
    # Damped Newton steps from zero as an independent optimiser.
    xa = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xa.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(xa @ theta)))
        grad = xa.T @ (p - y) / len(y)
        hess = (xa * (p * (1 - p))[:, None]).T @ xa / len(y) + 1e-9 * np.eye(xa.shape[1])
        theta -= np.linalg.solve(hess, grad)
    best = min(_log_loss(x, y, theta[:-1], theta[-1]), ours)
    assert ours <= best + 1e-4
    assert not math.isnan(ours)
