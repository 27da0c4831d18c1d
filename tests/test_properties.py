"""Laws and brute-force checks for the reports without a SQL reference: approximate
quantiles and distinct counts, binned AUC, split stability and ROC shape."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from support import sf_dir
from pyspark.sql import functions as F

from creditlab.functions.expressions import combined_income, is_usable_number, split_bucket
from creditlab.operators import evaluate, prepare, records
from creditlab.operators.ordered import exact_quantiles, running_totals
from creditlab.plans import reports
from creditlab.sources.tables import read_table


@pytest.fixture(scope="module")
def base():
    return sf_dir("sf0.01")


def test_income_quantiles_approx_rank_error(spark, base):
    out = {(r.column_name, r.quantile): r.value for r in reports.income_quantiles_approx(spark, base).collect()}
    cur = reports.current(spark, base)
    income = [r[0] for r in cur.select(combined_income().alias("v")).where(is_usable_number("v")).collect()]
    amount = [float(r[0]) for r in cur.where("loan_amount IS NOT NULL").select("loan_amount").collect()]
    for name, values in (("combined_income", income), ("loan_amount", amount)):
        values = np.sort(np.array(values))
        n = len(values)
        for q in (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99):
            v = out[(name, q)]
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert v in values
            # Some rank held by v lies within 0.001 n of q n.
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


def test_distinct_applications_approx_within_three_percent(spark, base):
    approx = {r.branch_id: r.approx_applications for r in reports.distinct_applications_approx(spark, base).collect()}
    exact = {r.branch_id: r.n for r in read_table(spark, base, "loan_applications")
             .groupBy("branch_id").agg(F.count_distinct("application_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.03 * n


def _exact_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_binned_auc_within_one_percent_of_exact_raw_score_auc(spark, base):
    scored = reports.scored(spark, base, keep_raw=True)
    binned = {r.model: r.auc_approx for r in evaluate.roc_auc_binned(scored).collect()}
    raw = scored.where("label IS NOT NULL").select("model", "label", F.col("raw_score").alias("score"),
                                                   "application_id", "prediction")
    exact = {r.model: r.auc for r in evaluate.roc_auc(raw).collect()}
    assert binned.keys() == exact.keys()
    for m, auc in exact.items():
        assert binned[m] == pytest.approx(auc, rel=0.01)


def test_exact_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame([(i, "m", lab, s, 0) for i, (lab, s) in enumerate(rows)],
                               "application_id long, model string, label int, score double, prediction int")
    assert evaluate.roc_auc(df, ranges=8).first().auc == pytest.approx(_exact_auc(rows))


def test_roc_is_monotone_and_ends_at_one(spark, base):
    curve = reports.roc_curve(spark, base).collect()
    by_model = {}
    for r in curve:
        by_model.setdefault(r.model, []).append(r)
    for points in by_model.values():
        points.sort(key=lambda r: r.point)
        assert points[0].threshold is None and (points[0].fpr, points[0].tpr) == (0.0, 0.0)
        assert [p.point for p in points] == list(range(len(points)))
        for a, b in zip(points, points[1:]):
            assert b.fpr >= a.fpr and b.tpr >= a.tpr
        assert (points[-1].fpr, points[-1].tpr) == pytest.approx((1.0, 1.0))


def test_running_totals_match_cumulative_sums(spark):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(0, 5)) for g in ("a", "b") for v in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = {(r.g, r.v): (r.cum_w, r._position) for r in running_totals(df, ["g"], "v", ["w"], ranges=7).collect()}
    for g in ("a", "b"):
        acc = 0
        for i, (_, v, w) in enumerate(sorted(r for r in rows if r[0] == g)):
            acc += w
            assert got[(g, v)] == (acc, i + 1)


def test_exact_quantiles_match_numpy_linear(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.randint(0, 50))) for g in ("x", "y", None) for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, ranges=5).collect()}
    for g in ("x", "y", None):
        values = [v for k, v in rows if k == g]
        want = np.quantile(values, probs, method="linear")
        assert [got[g][f"q_{i}"] for i in range(len(probs))] == pytest.approx(list(want))
        assert got[g].n == len(values)


def test_split_is_disjoint_complete_and_stable_under_repartitioning(spark, base):
    cur = reports.current(spark, base)
    a = {r.application_id: r.split for r in prepare.train_test_split(cur).collect()}
    b = {r.application_id: r.split for r in prepare.train_test_split(cur.repartition(3)).collect()}
    assert a == b
    labelled = cur.where(F.col("status").isin("Y", "N")).select("application_id").distinct().count()
    assert len(a) == labelled and set(a.values()) == {"train", "test"}


def test_fill_values_ignore_holdout_rows(spark, base):
    cur = reports.current(spark, base)
    before = sorted(prepare.fit_fill_values(cur).collect())
    holdout = split_bucket("application_id") >= 8000
    changed = cur.withColumn("loan_amount", F.when(holdout, F.lit(10 ** 6)).otherwise(F.col("loan_amount")))
    after = sorted(prepare.fit_fill_values(changed).collect())
    assert before == after


def test_upsert_is_order_independent_and_idempotent(spark, base, tmp_path):
    landed = read_table(spark, base, "loan_applications")
    part = F.pmod(F.xxhash64("record_id"), F.lit(3))
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    for b in (0, 1, 2):
        records.merge_into_current(landed.where(part == b), one)
    for b in (2, 1, 0, 1):
        records.merge_into_current(landed.where(part == b), two)
    x = records.read_current_table(spark, one).drop("version")
    y = records.read_current_table(spark, two).drop("version")
    assert x.count() == landed.select("application_id").distinct().count()
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    assert x.exceptAll(records.current_records(landed)).count() == 0


def test_scored_coverage_counts_every_stored_row(spark, base):
    stored = read_table(spark, base, "model_scores")
    cov = reports.scored_coverage(spark, base).collect()
    assert sum(r.n_rows for r in cov) == stored.count()
    assert all(r.n_repeat_rows >= 0 and r.n_applications <= r.n_rows for r in cov)
    assert math.isclose(sum(r.n_rows - r.n_repeat_rows for r in cov), stored.distinct().count())


def test_running_totals_without_broadcast_give_the_same_answer(spark, monkeypatch):
    from creditlab.operators import ordered
    rng = random.Random(5)
    rows = [(f"g{g}", float(v), 1) for g in range(12) for v in rng.sample(range(100), 20)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    # A tiny bound forces the shuffle-join path for the cut points and the offsets.
    monkeypatch.setattr(ordered, "BROADCAST_MAX_ROWS", 8)
    ranged, few_groups = ordered.assign_ranges(df, ["g"], "v", 4)
    assert not few_groups
    got = {(r.g, r.v): r.cum_w for r in running_totals(df, ["g"], "v", ["w"], ranges=4).collect()}
    for g in {g for g, _, _ in rows}:
        for i, v in enumerate(sorted(v for k, v, _ in rows if k == g)):
            assert got[(g, v)] == i + 1
    assert ranged.count() == len(rows)
