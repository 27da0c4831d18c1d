"""Cross-validation, explanations, configured CSV tables and scoring of streamed intake. The CSV
rows are made up."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.functions import array_to_vector
from support import sf_dir

from creditlab.operators import models, prepare
from creditlab.operators.profile import MissingColumnsError
from creditlab.plans import jobs
from creditlab.sources.tables import read_table


def test_contributions_add_up_to_the_score(spark, scratch_dir):
    rows = jobs.prediction_explanation_job(spark, sf_dir("sf0.001"), scratch_dir).toPandas()
    for _, own in rows.groupby("application_id"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 12)) and own.column_name.nunique() == 11
        assert own.contribution.abs().is_monotonic_decreasing
        assert own.score.iloc[0] == pytest.approx(1 / (1 + math.exp(-(own.base.iloc[0] + own.contribution.sum()))), abs=1e-6)


def test_csv_columns_are_read_by_configuration(spark, scratch_dir):
    headers = jobs.LOAN_CSV_HEADERS
    path = f"{scratch_dir}/loans.csv"
    with open(path, "w") as f:
        f.write("Extra," + ",".join(reversed(headers)) + "\n")
        f.write("x," + ",".join({"Loan_ID": "A1", "LoanAmount": "128.0", "Dependents": "3+", "ApplicantIncome": "5k"}.get(h, "") for h in reversed(headers)) + "\n")
    row = jobs.read_table_csv(spark, path, jobs.LOAN_CSV_SPEC, headers).first()
    assert (row.application_id, row.loan_amount, row.dependents, row.applicant_income, row.gender) == ("A1", 128.0, "3+", None, None)
    with pytest.raises(MissingColumnsError, match="Income, Area"):
        jobs.read_table_csv(spark, path, jobs.LOAN_CSV_SPEC, headers | {"Income": "applicant_income", "Area": "property_area"})


def test_boosting_settings_that_differ_in_rounds_share_a_fit(spark, monkeypatch):
    # Made-up rows: the label follows the first number, with some noise.
    rows = [(i, (i * 7 % 10 > 4) ^ (i % 11 == 0), [float(i * 7 % 10), float(i % 13), float(i % 5)]) for i in range(400)]
    encoded = spark.createDataFrame([(i, int(y), x) for i, y, x in rows], "application_id long, label int, x array<double>")
    encoded = encoded.select("application_id", "label", array_to_vector("x").alias("features"))
    entries = [models.ModelEntry(f"{n} rounds", 1, True, {"max_iter": n, "max_depth": 2}, "gradient_boosted_trees") for n in (3, 6)]
    apart = models.score_all(models.train_models(encoded, entries), encoded).collect()
    fits = []
    build = models.build_estimator
    monkeypatch.setattr(models, "build_estimator", lambda entry: fits.append(entry.name) or build(entry))
    together = models.score_all(models.train_settings(encoded, entries), encoded).collect()
    assert fits == ["6 rounds"]
    want = {(r.model, r.application_id): (r.score, r.prediction) for r in apart}
    assert len(together) == len(want) == 800
    for r in together:
        assert (r.score, r.prediction) == (pytest.approx(want[r.model, r.application_id][0], abs=1e-12), want[r.model, r.application_id][1])
