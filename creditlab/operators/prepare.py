"""Preparation: derived columns, labels, fill values and the reproducible split.

Fill values follow Spark ML's fit/transform split: `fit_fills` runs one aggregate over the
rows it is given (in the full job, training rows only) and brings back a handful of
statistics; `apply_fills` adds them as literals, so scoring new rows needs no data pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.functions.expressions import (
    approved_flag,
    combined_income,
    income_loan_ratio,
    is_usable_number,
    split_bucket,
    strict_label,
)
from creditlab.operators.records import CURRENT_APPLICATIONS_CTE
from creditlab.spec import LOAN_SPEC, TableSpec

# DuckDB text of the labelled rows with their md5 split bucket.
LABELLED_SPLIT_CTE = CURRENT_APPLICATIONS_CTE + """,
labelled AS (
  SELECT *, CASE status WHEN 'Y' THEN 1 ELSE 0 END AS label,
    CAST(CAST(('0x' || substr(md5('42:' || CAST(application_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS INTEGER)
      AS bucket
  FROM current_applications WHERE status IN ('Y', 'N')
),
split_rows AS (SELECT *, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS split FROM labelled)"""


def with_label(df: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    return df.withColumn("label", strict_label(spec.target, spec.positive, spec.negative))


def with_split(df: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """Add `bucket` (md5 of seed and key, mod 10,000) and `split` ('train' or 'test')."""
    threshold = int(round(spec.train_share * 10_000))
    return (df.withColumn("bucket", split_bucket(spec.key, spec.split_seed))
            .withColumn("split", F.when(F.col("bucket") < threshold, F.lit("train")).otherwise(F.lit("test"))))


def labelled_split(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """Current applications with a strict 0/1 label, each assigned to one side of the split."""
    return with_split(with_label(current, spec).where(F.col("label").isNotNull()), spec)


def training_rows(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    return labelled_split(current, spec).where(F.col("split") == "train")


def train_test_split(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    return labelled_split(current, spec).select(spec.key, "bucket", "split")


TRAIN_TEST_SPLIT_SQL = f"""
WITH {LABELLED_SPLIT_CTE}
SELECT application_id, bucket, split FROM split_rows
"""


def split_sizes(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """Rows on each side of the split; both sides are always reported."""
    counts = labelled_split(current, spec).agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"))
    total = F.col("train") + F.col("test")
    sides = [F.struct(F.lit(s).alias("split"), F.col(s).alias("n"),
                      F.coalesce(F.try_divide(F.col(s).cast("double"), total), F.lit(0.0)).alias("share"))
             for s in ("train", "test")]
    return counts.select(F.inline(F.array(*sides)))


SPLIT_SIZES_SQL = f"""
WITH {LABELLED_SPLIT_CTE},
sides AS (SELECT * FROM (VALUES ('train'), ('test')) AS t(split)),
c AS (SELECT split, count(*) AS n FROM split_rows GROUP BY 1)
SELECT s.split, coalesce(c.n, 0) AS n,
  CASE WHEN (SELECT count(*) FROM split_rows) = 0 THEN 0.0
       ELSE CAST(coalesce(c.n, 0) AS DOUBLE) / (SELECT count(*) FROM split_rows) END AS share
FROM sides s LEFT JOIN c USING (split)
"""


def split_class_balance(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """Rows per (split, label) with their share of that split; all four cells present."""
    rows = labelled_split(current, spec)
    cells = [(s, lab) for s in ("train", "test") for lab in (1, 0)]
    counts = rows.agg(*[
        F.count_if((F.col("split") == s) & (F.col("label") == lab)).alias(f"{s}_{lab}") for s, lab in cells])
    out = [F.struct(F.lit(s).alias("split"), F.lit(lab).alias("label"), F.col(f"{s}_{lab}").alias("n"),
                    F.coalesce(F.try_divide(F.col(f"{s}_{lab}").cast("double"),
                                            F.col(f"{s}_1") + F.col(f"{s}_0")), F.lit(0.0)).alias("share"))
           for s, lab in cells]
    return counts.select(F.inline(F.array(*out)))


SPLIT_CLASS_BALANCE_SQL = f"""
WITH {LABELLED_SPLIT_CTE},
cells AS (SELECT * FROM (VALUES ('train', 1), ('train', 0), ('test', 1), ('test', 0)) AS t(split, label)),
c AS (SELECT split, label, count(*) AS n FROM split_rows GROUP BY 1, 2),
t AS (SELECT split, count(*) AS total FROM split_rows GROUP BY 1)
SELECT cells.split, cells.label, coalesce(c.n, 0) AS n,
  CASE WHEN coalesce(t.total, 0) = 0 THEN 0.0 ELSE CAST(coalesce(c.n, 0) AS DOUBLE) / t.total END AS share
FROM cells LEFT JOIN c USING (split, label) LEFT JOIN t USING (split)
"""


@dataclass(frozen=True)
class FillValues:
    """Fitted fill values: column means for numerics, modes for categoricals."""

    means: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)


def fill_statistics(df: DataFrame, numeric, categorical) -> DataFrame:
    """One-row aggregate of every mean (null and NaN ignored) and every mode (nulls ignored,
    ties to the smallest value). One pass, partially aggregated per task."""
    aggs = []
    for c in numeric:
        v = F.col(c).cast("double")
        aggs.append(F.avg(F.when(~F.isnan(v), v)).alias(f"mean_{c}"))
    for c in categorical:
        aggs.append(F.mode(F.col(c), True).alias(f"mode_{c}"))
    return df.agg(*aggs)


def fit_fills(df: DataFrame, spec: TableSpec = LOAN_SPEC, numeric=None, categorical=None) -> FillValues:
    """Fit fill values on `df`; only the statistics reach the driver."""
    numeric = tuple(spec.numeric if numeric is None else numeric)
    categorical = tuple(spec.mode_filled if categorical is None else categorical)
    row = fill_statistics(df, numeric, categorical).first()
    return FillValues(means={c: row[f"mean_{c}"] for c in numeric},
                      modes={c: row[f"mode_{c}"] for c in categorical})


def apply_fills(df: DataFrame, fills: FillValues) -> DataFrame:
    """Numerics become doubles with null and NaN replaced by the mean; categorical nulls
    take the mode. A column whose statistic is null is left as it is."""
    updates = {}
    for c, mean in fills.means.items():
        v = F.col(c).cast("double")
        updates[c] = v if mean is None else F.when(is_usable_number(v), v).otherwise(F.lit(float(mean)))
    for c, mode in fills.modes.items():
        updates[c] = F.col(c) if mode is None else F.coalesce(F.col(c), F.lit(mode))
    return df.withColumns(updates)


def impute_mean(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    fills = fit_fills(current, spec, categorical=())
    return apply_fills(current, fills).select(spec.key, *spec.numeric)


IMPUTE_MEAN_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE},
m AS (
  SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS m_{c}"
                    for c in LOAN_SPEC.numeric)}
  FROM current_applications
)
SELECT application_id,
  {", ".join(f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN m_{c} ELSE CAST({c} AS DOUBLE) END AS {c}"
             for c in LOAN_SPEC.numeric)}
FROM current_applications, m
"""


def impute_mode(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    fills = fit_fills(current, spec, numeric=())
    return apply_fills(current, fills).select(spec.key, *spec.mode_filled)


def _sql_mode(c: str, source: str) -> str:
    return (f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE C ASC LIMIT 1)")


IMPUTE_MODE_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}
SELECT application_id,
  {", ".join(f"coalesce({c}, {_sql_mode(c, 'current_applications')}) AS {c}" for c in LOAN_SPEC.mode_filled)}
FROM current_applications
"""


def fit_fill_values(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """The fill values fitted on training rows only, one row per column, kept in Spark."""
    stats = fill_statistics(training_rows(current, spec), spec.numeric, spec.mode_filled)
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit("mean").alias("kind"),
                      F.col(f"mean_{c}").alias("mean_value"), F.lit(None).cast("string").alias("mode_value"))
             for c in spec.numeric]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit("mode").alias("kind"),
                       F.lit(None).cast("double").alias("mean_value"), F.col(f"mode_{c}").alias("mode_value"))
              for c in spec.mode_filled]
    return stats.select(F.inline(F.array(*cells)))


FIT_FILL_VALUES_SQL = f"""
WITH {LABELLED_SPLIT_CTE},
train AS (SELECT * FROM split_rows WHERE split = 'train')
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'mean' AS kind, "
    f"(SELECT avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) FROM train) AS mean_value, "
    f"CAST(NULL AS VARCHAR) AS mode_value" for c in LOAN_SPEC.numeric)}
UNION ALL
{" UNION ALL ".join(
    f"SELECT '{c}', 'mode', CAST(NULL AS DOUBLE), {_sql_mode(c, 'train')}" for c in LOAN_SPEC.mode_filled)}
"""


def derived_columns(df: DataFrame) -> DataFrame:
    """Add combined income and the income-to-loan ratio (see `functions.expressions`)."""
    income = combined_income()
    return df.withColumns({
        "combined_income": income,
        "income_loan_ratio": income_loan_ratio(income, "loan_amount"),
    })


def combined_income_table(current: DataFrame) -> DataFrame:
    return current.select("application_id", combined_income().alias("combined_income"))


COMBINED_INCOME_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}
SELECT application_id, CAST(applicant_income AS DOUBLE) + coapplicant_income AS combined_income
FROM current_applications
"""


def income_loan_ratio_table(current: DataFrame) -> DataFrame:
    return derived_columns(current).select("application_id", "combined_income", "income_loan_ratio")


INCOME_LOAN_RATIO_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE},
d AS (SELECT application_id, loan_amount, CAST(applicant_income AS DOUBLE) + coapplicant_income AS combined_income
      FROM current_applications)
SELECT application_id, combined_income,
  CASE WHEN loan_amount > 0 THEN combined_income / loan_amount ELSE 0.0 END AS income_loan_ratio
FROM d
"""


def approval_flag_table(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    return current.select(spec.key, spec.target, approved_flag(spec.target, spec.positive).alias("approved"))


APPROVAL_FLAG_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}
SELECT application_id, status, CASE WHEN status = 'Y' THEN 1 ELSE 0 END AS approved FROM current_applications
"""


def label_index_table(current: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    return with_label(current, spec).select(spec.key, spec.target, "label")


LABEL_INDEX_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}
SELECT application_id, status,
  CASE WHEN status = 'Y' THEN 1 WHEN status = 'N' THEN 0 END AS label
FROM current_applications
"""
