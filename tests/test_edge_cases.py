"""Small hand-built tables for the behaviours that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from creditlab.functions.expressions import combined_income, income_loan_ratio, strict_label
from creditlab.operators import evaluate, features, prepare, profile, records
from creditlab.operators.ordered import exact_quantiles
from creditlab.spec import LOAN_SPEC


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_mean_of_int_column_stays_fractional(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 15)], "id long, x int")
    fills = prepare.fit_fills(df, numeric=("x",), categorical=())
    out = {r.id: r.x for r in prepare.apply_fills(df, fills).collect()}
    assert out == {1: 10.0, 2: 12.5, 3: 15.0}


def test_nan_and_null_both_take_the_mean_of_usable_values(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, 3.0), (4, None)], "id long, x double")
    fills = prepare.fit_fills(df, numeric=("x",), categorical=())
    assert fills.means["x"] == 2.0
    out = {r.id: r.x for r in prepare.apply_fills(df, fills).collect()}
    assert out == {1: 1.0, 2: 2.0, 3: 3.0, 4: 2.0}


def test_all_null_numeric_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, x double")
    fills = prepare.fit_fills(df, numeric=("x",), categorical=())
    assert fills.means["x"] is None
    assert [r.x for r in prepare.apply_fills(df, fills).collect()] == [None, None]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,)], "c string")
    fills = prepare.fit_fills(df, numeric=(), categorical=("c",))
    assert fills.modes["c"] == "a"
    assert sorted(r.c for r in prepare.apply_fills(df, fills).collect()) == ["a", "a", "a", "b"]


@pytest.mark.parametrize("a, b, amount, income, ratio", [
    (3000, 1000.0, 100, 4000.0, 40.0),
    (3000, 1000.0, 0, 4000.0, 0.0),
    (3000, 1000.0, -5, 4000.0, 0.0),
    (3000, 1000.0, None, 4000.0, 0.0),
    (3000, None, 100, None, None),
    (2_000_000_000, 2_000_000_000.0, 100, 4e9, 4e7),
])
def test_income_and_ratio(spark, a, b, amount, income, ratio):
    df = spark.createDataFrame([(a, b, amount)], "a int, b double, amount int")
    ci = combined_income("a", "b")
    row = df.select(ci.alias("income"), income_loan_ratio(ci, "amount").alias("ratio")).first()
    assert row.income == income and row.ratio == ratio


def test_nan_coapplicant_income_propagates(spark):
    df = spark.createDataFrame([(3000, float("nan"), 100)], "a int, b double, amount int")
    ci = combined_income("a", "b")
    row = df.select(ci.alias("income"), income_loan_ratio(ci, "amount").alias("ratio")).first()
    assert math.isnan(row.income) and math.isnan(row.ratio)


def test_strict_label(spark):
    df = spark.createDataFrame([("Y",), ("Y",), ("N",), (None,), ("maybe",), ("y",), (" N",)], "s string")
    assert [r.label for r in df.select(strict_label("s").alias("label")).collect()] == [1, 1, 0, None, None, None,
                                                                                         None]


def _spec_one_category():
    return LOAN_SPEC.__class__(key="id", target="status", positive="Y", negative="N", numeric=(),
                               categorical=("c",), mode_filled=(), dropped=(), required=())


def test_category_index_and_one_hot_of_unseen_and_null(spark):
    spec = _spec_one_category()
    train = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a"), (4, "c")], "id long, c string")
    indexer = features.StringIndexer(inputCols=["c"], outputCols=["c_idx"], handleInvalid="keep",
                                     stringOrderType="frequencyDesc").fit(train)
    encoder = features.OneHotEncoder(inputCols=["c_idx"], outputCols=["c_vec"], dropLast=True).fit(
        indexer.transform(train))
    apply_to = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (5, "z"), (6, None)], "id long, c string")
    encoded = encoder.transform(indexer.transform(apply_to))
    index = {r.id: r.category_index for r in features.category_index_rows(encoded, spec).collect()}
    assert index == {1: 0, 2: 1, 3: 2, 5: 3, 6: 3}
    hot = {}
    for r in features.one_hot_rows(encoded, spec).collect():
        hot.setdefault(r.id, [0, 0, 0])[r.slot] = r.value
    assert hot == {1: [1, 0, 0], 2: [0, 1, 0], 3: [0, 0, 1], 5: [0, 0, 0], 6: [0, 0, 0]}


def test_scaling_divides_by_sample_deviation_and_zeroes_constant_slots(spark):
    df = spark.createDataFrame([(2.0, 5.0), (4.0, 5.0), (6.0, 5.0)], "x double, k double")
    assembled = features.VectorAssembler(inputCols=["x", "k"], outputCol="raw").transform(df)
    scaler = features.StandardScaler(inputCol="raw", outputCol="scaled", withMean=False, withStd=True)
    rows = [r.scaled.toArray().tolist() for r in scaler.fit(assembled).transform(assembled).collect()]
    assert rows == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def _scored(spark, rows, model="m"):
    return spark.createDataFrame([(i, model, lab, s, p) for i, (lab, s, p) in enumerate(rows)],
                                 "application_id long, model string, label int, score double, prediction int")


def test_roc_with_tied_scores(spark):
    scored = _scored(spark, [(1, .9, 1), (1, .8, 1), (0, .8, 1), (1, .4, 0), (0, .3, 0)])
    points = sorted((r.point, r.fpr, r.tpr) for r in evaluate.roc_curve(scored).collect())
    expected = [(0, 0, 0), (1, 0, 1 / 3), (2, 1 / 2, 2 / 3), (3, 1 / 2, 1), (4, 1, 1)]
    assert [(p, pytest.approx(f), pytest.approx(t)) for p, f, t in points] == expected
    assert evaluate.roc_auc(scored).first().auc == pytest.approx(0.75)


def test_auc_is_null_with_one_class(spark):
    scored = _scored(spark, [(1, .9, 1), (1, .2, 0)])
    row = evaluate.roc_auc(scored).first()
    assert (row.n_pos, row.n_neg, row.auc) == (2, 0, None)


def test_confusion_matrix_orientation(spark):
    scored = _scored(spark, [(1, .1, 0), (1, .1, 0), (0, .1, 0)])
    cells = {(r.actual, r.predicted): r.n for r in evaluate.confusion_matrix(scored).collect()}
    assert cells == {(1, 0): 2, (0, 1): 0, (0, 0): 1, (1, 1): 0}


def test_tied_f1_goes_to_the_model_listed_first(spark):
    board = spark.createDataFrame([("z", 1, 0.8, 0.6), ("a", 2, 0.8, 0.9)],
                                  "model string, listing_order int, f1 double, auc double")
    assert evaluate.best_model(board).first().model == "z"


def test_weighted_recall_equals_accuracy(spark):
    scored = _scored(spark, [(1, .9, 1), (1, .2, 0), (0, .7, 1), (0, .1, 0), (0, .3, 0), (1, .6, 1)])
    w = evaluate.weighted_metrics(scored).first()
    acc = evaluate.model_accuracy(scored).first()
    assert w.recall == pytest.approx(acc.accuracy)


def _records(spark, rows):
    return spark.createDataFrame(rows, "record_id long, application_id long, ingested_at timestamp, "
                                       "status string, coapplicant_income double")


def test_current_record_rule_and_repeats(spark):
    df = _records(spark, [
        (1, 10, _ts(1), "N", 1.0), (1, 10, _ts(1), "N", 1.0),  # a repeated delivery
        (2, 10, _ts(2), "Y", 1.0),                             # a later correction wins
        (3, 11, _ts(3), None, 2.0), (4, 11, _ts(3), "Y", 2.0),  # same instant: larger record_id
    ])
    current = {r.application_id: r.record_id for r in records.current_records(df).collect()}
    assert current == {10: 2, 11: 4}
    versions = {r.record_id: (r.version, r.n_versions, r.is_current)
                for r in records.record_versions(df).collect()}
    assert versions == {1: (1, 2, False), 2: (2, 2, True), 3: (1, 2, False), 4: (2, 2, True)}
    assert records.dedupe_records(df).count() == 4


def test_correction_audit_is_null_safe_and_nan_equal(spark):
    df = spark.createDataFrame([
        (1, 10, _ts(1), None, float("nan")), (2, 10, _ts(2), None, float("nan")),
        (3, 11, _ts(1), "N", 1.0), (4, 11, _ts(2), None, 1.0),
    ], "record_id long, application_id long, ingested_at timestamp, status string, coapplicant_income double")
    audit = {r.application_id: r.changed_columns
             for r in records.correction_audit(df, ("status", "coapplicant_income")).collect()}
    assert audit == {10: [], 11: ["status"]}


def test_validate_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, "Y")], "application_id long, Status string")
    with pytest.raises(profile.MissingColumnsError) as err:
        profile.validate_columns(df)
    message = str(err.value)
    for name in ("gender", "loan_amount", "status", "property_area"):
        assert name in message


def test_drop_columns_ignores_absent_names(spark):
    df = spark.createDataFrame([(1, "LP1", 2)], "record_id long, loan_ref string, x int")
    assert profile.drop_columns(df).columns == ["record_id", "x"]


def test_exact_quantiles_interpolate_with_repeated_values(spark):
    values = [5, 1, 1, 1, 9, 3, 7, 7]
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], ranges=4).first()
    ordered = sorted(values)

    def interp(p):
        pos = p * (len(ordered) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)

    assert [row.q_0, row.q_1, row.q_2, row.q_3, row.q_4] == pytest.approx([interp(p) for p in
                                                                             (0.0, 0.25, 0.5, 0.9, 1.0)])


def test_late_record_report_uses_first_landing(spark):
    df = spark.createDataFrame([
        # The current record's submission (day 1) and the first landing (day 3) are 48 h apart.
        (1, 10, _ts(2), _ts(3)), (2, 10, _ts(1), _ts(9)),
        (3, 11, _ts(5), _ts(5, 12)),                          # 12 h: not late
    ], "record_id long, application_id long, submitted_at timestamp, ingested_at timestamp")
    row = records.late_record_report(df).first()
    assert (row.month, row.n_applications, row.n_late, row.max_delay_hours) == (dt.date(2024, 1, 1), 2, 1, 48.0)


def test_split_bucket_matches_known_md5(spark):
    df = spark.createDataFrame([(1,)], "application_id long")
    import hashlib
    expected = int(hashlib.md5(b"42:1").hexdigest()[:8], 16) % 10_000
    got = prepare.with_split(df).first()
    assert got.bucket == expected and got.split == ("train" if expected < 8000 else "test")
