"""Whole jobs, checked by the tables they write. The customer table is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import sf_dir

from creditlab.operators.records import current_records
from creditlab.plans import jobs
from creditlab.sources.reports import read_report
from creditlab.sources.tables import read_csv, read_table
from creditlab.spec import TableSpec


def test_whole_job_runs_on_any_headed_csv(spark, scratch_dir):
    with open(f"{scratch_dir}/customers.csv", "w") as f:
        f.write("Customer,Visits,Spend,City,Left\n")
        f.writelines(f"{i},{i % 7 or ''},{i % 13}.5,{('Bonn', 'Köln', '')[i % 3]},{'yes' if i % 7 in (2, 3) else 'no'}\n" for i in range(600))
    spec = TableSpec(key="Customer", target="Left", positive="yes", negative="no", numeric=("Visits", "Spend"),
                     categorical=("City",), mode_filled=("City",), dropped=(), required=("Customer", "Visits", "Spend", "City", "Left"))
    catalog = read_table(spark, sf_dir("sf0.001"), "model_catalog").where("model IN ('decision_tree', 'logistic_regression')")
    out = f"{scratch_dir}/run"
    board = {r.model: r for r in jobs.classify_table(read_csv(spark, f"{scratch_dir}/customers.csv"), catalog, out, spec).board.collect()}
    assert set(board) == {"decision_tree", "logistic_regression"}
    assert board["decision_tree"].accuracy > 0.95 and board["decision_tree"].is_best
    # The answer hangs on the number of visits alone.
    top = read_report(spark, f"{out}/feature_importance").orderBy(F.desc("importance")).first()
    assert top.feature == "Visits" and top.importance == pytest.approx(1, abs=0.05)
    assert {r.Left: r.n for r in read_report(spark, f"{out}/class_distribution").collect()} == {
        "yes": sum(i % 7 in (2, 3) for i in range(600)), "no": sum(i % 7 not in (2, 3) for i in range(600))}
    scored = read_report(spark, f"{out}/scored")
    for row in read_report(spark, f"{out}/leaderboard").collect():
        own = scored.where(F.col("model") == row.model)
        assert row.accuracy == pytest.approx(own.where("label = prediction").count() / own.count(), abs=1e-4)


def test_undecided_applications_are_scored_by_a_finished_run(spark, scratch_dir):
    base, run = sf_dir("sf0.001"), f"{scratch_dir}/run"
    board = jobs.loan_classification_report(spark, base, run).collect()
    best = next(r.model for r in board if r.is_best)
    got = jobs.batch_scoring_job(spark, base, f"{scratch_dir}/scores", finished_run=run).collect()
    undecided = current_records(read_table(spark, base, "loan_applications")).where("status IS NULL OR status NOT IN ('Y', 'N')")
    assert sorted(r.application_id for r in got) == sorted(r.application_id for r in undecided.collect())
    assert {r.model for r in got} == {best} and {r.prediction for r in got} <= {0, 1}


def test_evaluation_job_writes_consistent_tables(spark, scratch_dir):
    board = {r.model: r for r in jobs.model_evaluation_job(spark, sf_dir("sf0.001"), scratch_dir).collect()}
    for cells in (read_report(spark, f"{scratch_dir}/confusion_matrix").toPandas().groupby("model")):
        model, rows = cells
        right = rows[rows.actual == rows.predicted].n.sum() / rows.n.sum()
        assert board[model].accuracy == pytest.approx(right, abs=1e-4)
    assert [r.model for r in read_report(spark, f"{scratch_dir}/best_model").collect()] == [m for m, r in board.items() if r.is_best]
