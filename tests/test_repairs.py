"""Odd input that intake, encoding, merging and calibration must survive. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck, sf_dir

from creditlab.operators import evaluate, features
from creditlab.operators.records import merge_into_current, read_current_table
from creditlab.plans import reports
from creditlab.sources.tables import read_if_exists, read_table

HEADER = ("Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,LoanAmount,"
          "Loan_Amount_Term,Credit_History,Property_Area,Loan_Status")


def test_empty_text_is_a_category_of_its_own(spark):
    rows = read_table(spark, sf_dir("sf0.001"), "loan_applications").limit(50)
    fitted = features.fit_features(rows.withColumn("gender", F.when(F.col("application_id") % 2 == 0, "").otherwise("Male")), impute=False)
    assert {"gender=", "gender=Male"} <= set(fitted.slot_names)


def test_merge_refuses_another_bucket_count(spark, scratch_dir):
    rows = read_table(spark, sf_dir("sf0.001"), "loan_applications")
    merge_into_current(rows, f"{scratch_dir}/t", buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        merge_into_current(rows, f"{scratch_dir}/t", buckets=8)
    assert read_current_table(spark, f"{scratch_dir}/t").count() == rows.select("application_id").distinct().count()


def test_merging_a_batch_again_writes_nothing(spark, scratch_dir):
    rows = spark.range(60).selectExpr("id % 50 AS application_id", "id AS record_id", "timestamp_seconds(id) AS ingested_at", "'Y' AS status")
    merge_into_current(rows, f"{scratch_dir}/t", buckets=4)
    files = sorted(read_current_table(spark, f"{scratch_dir}/t").inputFiles())
    merge_into_current(rows.where("application_id % 3 = 0"), f"{scratch_dir}/t")
    assert sorted(read_current_table(spark, f"{scratch_dir}/t").inputFiles()) == files
    newer = rows.where("record_id = 7").withColumns({"ingested_at": F.lit("2100-01-01").cast("timestamp"), "status": F.lit("made up")})
    merge_into_current(newer, f"{scratch_dir}/t")
    merged = read_current_table(spark, f"{scratch_dir}/t")
    assert merged.where("status = 'made up'").count() == 1
    assert merged.count() == 50
    assert 0 < len(set(files) - set(merged.inputFiles())) < len(files)


def test_only_a_missing_path_counts_as_no_table(spark, scratch_dir):
    assert read_if_exists(spark, f"{scratch_dir}/none", "a int") is None
    with open(f"{scratch_dir}/broken.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_if_exists(spark, f"{scratch_dir}/broken.parquet", "a int").count()


def test_score_calibration_matches_sql(spark):
    assert_same_rows(reports.score_calibration(spark, sf_dir()), duck(sf_dir()), evaluate.SCORE_CALIBRATION_SQL)


def test_branch_metrics_add_up_to_the_models(spark):
    rows = reports.holdout_metrics_by_branch(spark, sf_dir()).collect()
    accuracy = {r.model: r.accuracy for r in reports.model_accuracy(spark, sf_dir()).collect()}
    for model, whole in accuracy.items():
        own = [r for r in rows if r.model == model]
        assert sum(r.row_share for r in own) == pytest.approx(1)
        assert sum(r.row_share * r.accuracy for r in own) == pytest.approx(whole)
        assert all(r.auc is None or 0 <= r.auc <= 1 for r in own)


def test_reports_leave_no_cached_table(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = len(cached())
    for report in (reports.roc_curve, reports.roc_auc_binned, reports.income_box_stats, reports.income_outlier_rows,
                   reports.feed_file_inventory, reports.model_leaderboard):
        report(spark, sf_dir("sf0.001")).collect()
    assert len(cached()) == before
