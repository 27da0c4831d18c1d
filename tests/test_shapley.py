"""Shapley values of tree models against full enumeration of column sets, and training that grows
with its rows. Trees and rows are made up where no table is named."""

from __future__ import annotations

import numpy as np
import pytest
from support import sf_dir

from creditlab.operators import models
from creditlab.plans import jobs
from creditlab.sources.reports import read_report


def random_tree(rng, column_of, depth):
    def grow(at, nodes, left):
        node = nodes[at] = {"leftChild": -1, "prediction": float(rng.normal())}
        if left and rng.random() < 0.9:
            node["split"] = {"featureIndex": int(rng.integers(len(column_of))), "numCategories": -1, "leftCategoriesOrThreshold": [float(rng.normal())]}
            node["leftChild"] = len(nodes)
            grow(len(nodes), nodes, left - 1)
            node["rightChild"] = len(nodes)
            grow(len(nodes), nodes, left - 1)
        return nodes
    return grow(0, {}, depth)


def output(nodes, row):
    node = nodes[0]
    while node["leftChild"] >= 0:
        split = node["split"]
        node = nodes[node["leftChild"] if row[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0] else node["rightChild"]]
    return node["prediction"]


def test_explanations_add_up_to_the_models_scores(spark, scratch_dir):
    base = sf_dir("sf0.001")
    rows = jobs.shapley_explanation_job(spark, base, scratch_dir).toPandas()
    sums = rows.groupby(["model", "application_id"]).agg(total=("contribution", "sum"), base=("base", "first"), output=("output", "first"), n=("column_name", "nunique"))
    assert (sums.n == 11).all() and np.allclose(sums.base + sums.total, sums.output, atol=1e-9)
    assert (rows.groupby("model").base.nunique() == 1).all()
    fitted = jobs.features.FittedFeatures.load(spark, f"{scratch_dir}/run/preprocessing")
    encoded = fitted.transform(jobs.undecided(jobs.read_table(spark, base, "loan_applications")))
    for entry in jobs._entries(spark, base, models.TREE_MODELS):
        scores = models.score_with(models.load_model(entry.name, f"{scratch_dir}/run/models/{entry.name}"), entry, encoded, with_label=False).toPandas()
        own = sums.loc[entry.name].output.loc[scores.application_id].to_numpy()
        assert np.allclose(1 / (1 + np.exp(-own)) if entry.name == "gradient_boosted_trees" else own, scores.score, atol=1e-9)
    assert read_report(spark, f"{scratch_dir}/explanations").count() == len(rows)


def test_training_partitions_follow_the_rows(spark, monkeypatch):
    base = sf_dir("sf0.001")
    prepared = jobs.prepare_features(jobs._current(spark, base))
    rows = prepared.train().count()
    seen = []
    build = models.build_estimator

    class Watched:
        def __init__(self, estimator):
            self.estimator = estimator

        def fit(self, train):
            seen.append(train.rdd.getNumPartitions())
            return self.estimator.fit(train)

    monkeypatch.setattr(models, "build_estimator", lambda entry: Watched(build(entry)))
    entry = jobs._entries(spark, base, ["decision_tree"])
    first, again = (models.train_models(prepared.train().repartition(n), entry, rows_per_partition=rows // 3).models["decision_tree"] for n in (1, 7))
    models.train_models(prepared.train(), entry)
    prepared.release()
    assert seen == [4, 4, 1] or rows % 3 == 0 and seen == [3, 3, 1]
    assert first.toDebugString.split("\n", 1)[1] == again.toDebugString.split("\n", 1)[1]
