"""The drift report counts every column's values once, and works classes out per value."""

from __future__ import annotations

import math

from creditlab.operators import drift

SCHEMA = ", ".join([f"{c} double" for c in drift.NUMERIC] + [f"{c} string" for c in drift.TEXT])


def _rows(spark, pairs):
    """Rows whose numeric columns all hold the number of a pair, and whose text columns hold its text."""
    return spark.createDataFrame([(n,) * len(drift.NUMERIC) + (t,) * len(drift.TEXT) for n, t in pairs], SCHEMA)


def test_repeated_values_are_counted_once_per_value_before_they_are_classed(spark):
    train = _rows(spark, [(1.0, " male")] * 30 + [(2.0, None)] * 20 + [(math.nan, "Male")] * 5 + [(None, "Male")] * 5)
    new = _rows(spark, [(2.0, "MALE")] * 7 + [(None, None)] * 3)
    counts = drift.value_counts(train, new).where("column_name in ('loan_amount', 'gender')").collect()
    assert {(r.number, r.text): (r.train, r.new) for r in counts if r.column_name == "loan_amount"} == {
        (1.0, None): (30, 0), (2.0, None): (20, 7), (None, None): (10, 3)}
    assert {r.text: (r.train, r.new) for r in counts if r.column_name == "gender"} == {
        " male": (30, 0), None: (20, 3), "Male": (10, 0), "MALE": (0, 7)}

    found = {r.column_name: r for r in drift.drift_report(train, new).collect()}
    assert (found["loan_amount"].missing_train, found["loan_amount"].missing_new) == (10, 3)
    assert (found["gender"].missing_train, found["gender"].missing_new) == (20, 3)
    # Male, Female and missing
    shares = [((t + 0.5) / 61.5, (n + 0.5) / 11.5) for t, n in ((40, 7), (0, 0), (20, 3))]
    assert math.isclose(found["gender"].psi, sum((n - t) * math.log(n / t) for t, n in shares), rel_tol=1e-9)
