"""Reports over the landed tables, one function per report: `(spark, base_dir) -> DataFrame`.

`base_dir` is the folder holding `<table>.parquet`. Each function returns a lazy
DataFrame; nothing runs until the caller acts on it (a few reports first fit a handful
of statistics, as Spark ML estimators do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlab.operators import evaluate as ev
from creditlab.operators import bands, drift, explore, prepare, profile, quality, records, review
from creditlab.operators import scores as score_use
from creditlab.plans.workspace import run_dir
from creditlab.sources.reports import read_report, write_report
from creditlab.sources.feed import feed_file_inventory as feed_inventory
from creditlab.sources.feed import first_delivery_rows
from creditlab.sources.tables import read_table


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_applications")


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.current_records(landed(spark, base_dir))


def scored(spark: SparkSession, base_dir: str, keep_raw: bool = False) -> DataFrame:
    return ev.scored_from_frames(read_table(spark, base_dir, "model_scores"), keep_raw)


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_catalog")


# Landed records -------------------------------------------------------------------------

def record_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.dedupe_records(landed(spark, base_dir))


def record_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.record_versions(landed(spark, base_dir))


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.correction_audit(landed(spark, base_dir))


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.late_record_report(landed(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.table_profile(landed(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_profile(landed(spark, base_dir))


def validate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.validate_columns(landed(spark, base_dir))


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.drop_columns(landed(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.preview_rows(landed(spark, base_dir))


def distinct_applications_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.distinct_applications_approx(landed(spark, base_dir))


# Current applications -------------------------------------------------------------------

def approval_rate_by_credit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.approval_rate_by_credit_history(current(spark, base_dir))


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.class_distribution(current(spark, base_dir))


def approval_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.approval_rate_by_segment(current(spark, base_dir))


def approval_rate_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.approval_rate_by_branch(current(spark, base_dir), read_table(spark, base_dir, "branches"))


def monthly_application_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.monthly_application_volume(current(spark, base_dir))


def income_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.income_box_stats(current(spark, base_dir))


def income_outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.income_outlier_rows(current(spark, base_dir))


def income_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.income_quantiles_approx(current(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.numeric_summary(current(spark, base_dir))


def category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.category_frequencies(current(spark, base_dir))


def category_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_normalize(current(spark, base_dir))


def invalid_application_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the current applications, write the quarantined and the accepted ones to tables of
    their own, and return the quarantined ones with their reasons."""
    quarantined, _ = quality.write_checked(current(spark, base_dir), run_dir(spark, "input_check"))
    return quarantined.select("application_id", "reasons")


def combined_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.combined_income_table(current(spark, base_dir))


def income_loan_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.income_loan_ratio_table(current(spark, base_dir))


def approval_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.approval_flag_table(current(spark, base_dir))


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.label_index_table(current(spark, base_dir))


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.impute_mean(current(spark, base_dir))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.impute_mode(current(spark, base_dir))


def fit_fill_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.fit_fill_values(current(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.train_test_split(current(spark, base_dir))


def split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.split_sizes(current(spark, base_dir))


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.split_class_balance(current(spark, base_dir))


# Stored prediction frames ---------------------------------------------------------------

def positive_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored(spark, base_dir))


def model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.model_accuracy(scored(spark, base_dir))


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.per_class_metrics(scored(spark, base_dir))


def weighted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.weighted_metrics(scored(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_curve(scored(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc(scored(spark, base_dir))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc_binned(scored(spark, base_dir, keep_raw=True))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.model_leaderboard(scored(spark, base_dir), catalog(spark, base_dir))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.model_comparison(model_leaderboard(spark, base_dir))


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.best_model(model_leaderboard(spark, base_dir))


def scored_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.scored_coverage(read_table(spark, base_dir, "model_scores"))


def misclassified_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.misclassified_applications(scored(spark, base_dir), current(spark, base_dir))


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.score_calibration(scored(spark, base_dir))


def holdout_metrics_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.holdout_metrics_by_branch(scored(spark, base_dir), current(spark, base_dir))


def prediction_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.prediction_fairness(scored(spark, base_dir), current(spark, base_dir))


def model_auc_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_use.model_auc_differences(read_table(spark, base_dir, "model_scores"))


def probability_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_use.probability_calibration(scored(spark, base_dir))


def auto_decision_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_use.auto_decision_cutoffs(scored(spark, base_dir))


def branch_decision_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.branch_decision_consistency(current(spark, base_dir))


def rejection_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.rejection_patterns(current(spark, base_dir))


def attribute_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return bands.attribute_bands(prepare.training_rows(current(spark, base_dir)))


def intake_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newly delivered applications against the training rows, column by column."""
    new = first_delivery_rows(read_table(spark, base_dir, "application_feed"))
    return drift.drift_report(prepare.training_rows(current(spark, base_dir)), new)


def report_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the stored prediction frames as a report folder and return what reads back."""
    path = out_dir or run_dir(spark, "report_write")
    write_report(read_table(spark, base_dir, "model_scores"), path)
    return read_report(spark, path)


def feed_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_inventory(read_table(spark, base_dir, "application_feed"))
