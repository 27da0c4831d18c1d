"""Property-based checks on generated inputs: ordered statistics, the split bucket and canonical spellings."""

from __future__ import annotations

import bisect

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlab.operators.ordered import assign_ranges, count_below, exact_quantiles, with_count_below

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(cuts=st.lists(st.integers(-5, 5), max_size=40), values=st.lists(st.integers(-7, 7), min_size=1, max_size=20))
def test_count_below_is_a_lower_bound_search(spark, cuts, values):
    cuts = sorted(float(c) for c in cuts)
    df = spark.createDataFrame([(float(v), cuts) for v in values], "v double, cuts array<double>")
    got = [r[0] for r in df.select(count_below(F.col("cuts"), F.col("v"), len(cuts))).collect()]
    assert got == [bisect.bisect_left(cuts, float(v)) for v in values]


@SETTINGS
@given(cuts=st.lists(st.integers(-5, 5), max_size=40), values=st.lists(st.integers(-7, 7), min_size=1, max_size=20), spare=st.integers(0, 9))
def test_compiled_count_below_is_a_lower_bound_search(spark, cuts, values, spare):
    cuts = sorted(float(c) for c in cuts)
    df = spark.createDataFrame([(float(v), cuts) for v in values], "v double, cuts array<double>")
    got = [r.n for r in with_count_below(df, "n", F.col("cuts"), F.col("v"), len(cuts) + spare).collect()]
    assert got == [bisect.bisect_left(cuts, float(v)) for v in values]


def test_ranges_are_found_without_a_fold_interpreted_per_row(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(100)], "g string, v double")
    ranged, _ = assign_ranges(df, ["g"], "v", 16)
    assert "lambda" not in ranged._jdf.queryExecution().toString()
    assert ranged.select("_range").distinct().count() == 16


@SETTINGS
@given(groups=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30)), min_size=1, max_size=120),
       ranges=st.integers(2, 9))
def test_exact_quantiles_equal_linear_interpolation(spark, groups, ranges):
    df = spark.createDataFrame([(g, float(v)) for g, v in groups], "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, ranges=ranges).collect()}
    for g in {g for g, _ in groups}:
        values = [v for k, v in groups if k == g]
        want = np.quantile(values, probs, method="linear")
        assert [got[g][f"q_{i}"] for i in range(len(probs))] == pytest.approx(list(want))


@SETTINGS
@given(ids=st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=30, unique=True))
def test_split_bucket_matches_md5_of_seeded_key(spark, ids):
    import hashlib

    from creditlab.functions.expressions import split_bucket
    df = spark.createDataFrame([(i,) for i in ids], "application_id long")
    got = {r.application_id: r.bucket for r in df.select("application_id", split_bucket("application_id").alias("bucket"))
           .collect()}
    assert got == {i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10_000 for i in ids}
