"""Bands, scorecards and calibrated probabilities against exhaustive search and plain computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import duck, sf_dir

from creditlab.operators import scores
from creditlab.plans import reports


def isotonic(points):
    """Rising fit of (score, label) pairs as corner points, one block at a time."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        labels = [label for s, label in points if s == x]
        blocks.append([[x], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            xs, pos, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + pos, blocks[-1][2] + n]
    return [x for xs, _, _ in blocks for x in xs], [pos / n for xs, pos, n in blocks for _ in xs]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_calibration_equals_a_plain_fit(spark, data):
    scored = reports.scored(spark, sf_dir(data)).withColumn("fold", scores.split_bucket("application_id", 42, 5)).toPandas()
    got = scores.probability_calibration(reports.scored(spark, sf_dir(data)), ranges=7).toPandas()
    assert len(got) == len(scored)
    merged = scored.merge(got, on=["application_id", "model"], suffixes=("", "_read"))
    for (model, fold), own in merged.groupby(["model", "fold"]):
        others = merged[(merged.model == model) & (merged.fold != fold) & merged.label.notna()]
        xs, ys = isotonic(list(zip(others.score, others.label)))
        assert np.allclose(own.calibrated.to_numpy(float), np.interp(own.score, xs, ys), atol=1e-9)


def test_calibration_without_labels(spark):
    rows = spark.createDataFrame([(i, "m", None, i / 10, 1) for i in range(9)], "application_id long, model string, label int, score double, prediction int")
    assert scores.probability_calibration(rows).where(F.col("calibrated").isNull()).count() == 9
    assert scores.probability_calibration(rows.limit(0)).count() == scores.auto_decision_cutoffs(rows).count() == 0
