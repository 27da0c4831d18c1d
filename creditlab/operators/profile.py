"""Table checks: profile, missing values, numeric summary, category frequencies,
required columns, dropped columns and a fixed preview.

Whole-table statistics are one aggregate each (partial per task, merged once); the
per-column rows are produced from that single row with `inline`, so no statistic needs a
separate job or a trip through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlab.functions.expressions import is_blank, is_usable_number
from creditlab.operators.records import CURRENT_APPLICATIONS_CTE
from creditlab.spec import LOAN_SPEC

SUMMARY_COLUMNS = ("applicant_income", "coapplicant_income", "loan_amount", "loan_term", "credit_history")
FREQUENCY_COLUMNS = ("gender", "married", "dependents", "education", "self_employed", "property_area")

# Columns of the landed applications table and their SQL types, in table order.
LANDED_COLUMNS = (
    ("record_id", "bigint"), ("application_id", "bigint"), ("loan_ref", "string"), ("branch_id", "bigint"),
    ("submitted_at", "timestamp"), ("ingested_at", "timestamp"), ("gender", "string"), ("married", "string"),
    ("dependents", "string"), ("education", "string"), ("self_employed", "string"),
    ("applicant_income", "int"), ("coapplicant_income", "double"), ("loan_amount", "int"),
    ("loan_term", "int"), ("credit_history", "int"), ("property_area", "string"), ("status", "string"),
    ("officer_notes", "string"),
)


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; names every missing one."""


def validate_columns(df: DataFrame, required=LOAN_SPEC.required) -> DataFrame:
    """Return `df` unchanged when it has every required column (exact, case-sensitive
    names); otherwise fail once, naming all missing columns. Values are not inspected."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df


def drop_columns(df: DataFrame, names=LOAN_SPEC.dropped) -> DataFrame:
    """Drop the listed columns; names the table lacks are ignored."""
    return df.drop(*[c for c in names if c in df.columns])


def preview_rows(df: DataFrame, order_by: str = "record_id", n: int = 5) -> DataFrame:
    """The first `n` rows by `order_by`: a top-k, planned without a full sort."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and each column's position and SQL type."""
    fields = df.schema.fields
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                      F.lit(f.dataType.simpleString()).alias("data_type"))
             for i, f in enumerate(fields)]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*cells)), "row_count",
                          F.lit(len(fields)).alias("column_count"))


TABLE_PROFILE_SQL = f"""
WITH t AS (SELECT count(*) AS row_count FROM loan_applications),
c AS (SELECT * FROM (VALUES {", ".join(f"('{n}', {i + 1}, '{t}')" for i, (n, t) in enumerate(LANDED_COLUMNS))})
      AS v(column_name, position, data_type))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, row_count,
  CAST({len(LANDED_COLUMNS)} AS INTEGER) AS column_count
FROM c, t
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs (double columns) and blank strings, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_{f.name}"))
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append((F.count_if(F.isnan(c)) if is_double else F.lit(0).cast("bigint")).alias(f"nan_{f.name}"))
        is_string = isinstance(f.dataType, T.StringType)
        aggs.append((F.count_if(is_blank(c)) if is_string else F.lit(0).cast("bigint")).alias(f"blank_{f.name}"))
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("n_rows"),
                      F.col(f"null_{f.name}").alias("n_null"), F.col(f"nan_{f.name}").alias("n_nan"),
                      F.col(f"blank_{f.name}").alias("n_blank"))
             for f in df.schema.fields]
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def _null_profile_sql_row(name: str, sql_type: str) -> str:
    nan = f"count(*) FILTER (WHERE isnan({name}))" if sql_type == "double" else "CAST(0 AS BIGINT)"
    blank = (f"count(*) FILTER (WHERE regexp_matches({name}, '^\\s*$'))" if sql_type == "string"
             else "CAST(0 AS BIGINT)")
    return (f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null, "
            f"{nan} AS n_nan, {blank} AS n_blank FROM loan_applications")


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_profile_sql_row(n, t) for n, t in LANDED_COLUMNS)


def numeric_summary(current: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column over its
    values that are neither null nor NaN."""
    aggs = []
    for c in columns:
        v = F.when(is_usable_number(c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"mean_{c}"), F.stddev_samp(v).alias(f"sd_{c}"),
                 F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"mean_{c}").alias("mean"),
                      F.col(f"sd_{c}").alias("stddev"), F.col(f"min_{c}").alias("min"),
                      F.col(f"max_{c}").alias("max"))
             for c in columns]
    return current.agg(*aggs).select(F.inline(F.array(*cells)))


NUMERIC_SUMMARY_SQL = f"WITH {CURRENT_APPLICATIONS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT CAST({c} AS DOUBLE) AS v FROM current_applications "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"
    for c in SUMMARY_COLUMNS)


def category_frequencies(current: DataFrame, columns=FREQUENCY_COLUMNS) -> DataFrame:
    """Every value of each categorical column with its count and a dense-free rank:
    falling count, ties by ascending value, null unranked.

    The ranking window runs over the aggregated (column, value) table only.
    """
    long = current.select(*columns).unpivot([], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name", F.col("value").isNull()).orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value", "n",
                         F.when(F.col("value").isNotNull(), F.row_number().over(w)).cast("int").alias("rank"))


CATEGORY_FREQUENCIES_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE},
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM current_applications"
                          for c in FREQUENCY_COLUMNS)}),
g AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY 1, 2)
SELECT column_name, value, n,
  CASE WHEN value IS NULL THEN NULL ELSE CAST(row_number() OVER (
    PARTITION BY column_name, value IS NULL ORDER BY n DESC, value COLLATE C ASC) AS INTEGER) END AS rank
FROM g
"""


VALIDATE_COLUMNS_SQL = "SELECT * FROM loan_applications"

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (loan_ref) FROM loan_applications"

PREVIEW_ROWS_SQL = "SELECT * FROM loan_applications ORDER BY record_id LIMIT 5"
