"""How far newly delivered applications have moved from the rows that models were trained on.

Each column's values are put into classes: missing, then canonical spellings of a text column
or tenths of a numeric one, cut on the training rows. The population stability index compares
the class shares of both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.functions.expressions import is_usable_number
from creditlab.operators.ordered import running_totals
from creditlab.operators.prepare import LABELLED_SPLIT_CTE
from creditlab.operators.quality import canonical, canonical_sql
from creditlab.plans.workspace import written
from creditlab.sources.feed import APPLICATION_CSV_LOAD_SQL
from creditlab.spec import CANONICAL_VALUES

NUMERIC = ("applicant_income", "coapplicant_income", "loan_amount", "loan_term", "credit_history")
TEXT = ("gender", "married", "dependents", "education", "self_employed", "property_area")
MISSING = "missing"


def value_counts(train: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows of each side hold each value of each column: numbers in `number`, null where not
    usable, and texts in `text`. Classes are then worked out once per value, not once per row."""
    def cell(c: str) -> Column:
        number = F.col(c).cast("double") if c in NUMERIC else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column_name"), F.when(is_usable_number(number), number).alias("number"),
                        (F.lit(None).cast("string") if c in NUMERIC else F.col(c)).alias("text"))

    cells = F.inline(F.array(*[cell(c) for c in (*NUMERIC, *TEXT)]))
    sides = train.select(F.lit(1).alias("old"), cells).unionByName(new.select(F.lit(0).alias("old"), cells))
    return sides.groupBy("column_name", "number", "text").agg(F.sum("old").alias("train"), F.sum(1 - F.col("old")).alias("new"))


def tenth_cuts(counts: DataFrame) -> dict[str, list[float]]:
    """Per numeric column the distinct exact cuts between tenths of the training rows: cut d is the
    smallest value with at least d tenths of the usable values at or below it. At most nine numbers a column."""
    reached = running_totals(counts.where("number is not null and train > 0").select("column_name", "number", "train"), ["column_name"], "number", ["train"])
    tenths = [F.min(F.when(10 * F.col("cum_train") >= d * F.col("_group_train"), F.col("number"))) for d in range(1, 10)]
    found = {r["column_name"]: r["cuts"] for r in reached.groupBy("column_name").agg(F.array(*tenths).alias("cuts")).collect()}
    return {c: sorted(set(found.get(c, ()))) for c in NUMERIC}


def class_of(column: str, cuts: dict[str, list[float]]) -> Column:
    """The class of a counted value of `column`: its canonical spelling, or the number of cuts below it."""
    if column in cuts:
        above = sum((F.when(F.col("number") > cut, 1).otherwise(0) for cut in cuts[column]), F.lit(0))
        return F.when(F.col("number").isNotNull(), above.cast("string")).otherwise(MISSING)
    return F.coalesce(canonical("text", CANONICAL_VALUES[column]), F.lit(MISSING))


def drift_report(train: DataFrame, new: DataFrame) -> DataFrame:
    """One row per column: missing values on both sides and the stability index of `new` against
    `train`. Half a row is added to every class, so that an empty one has a share too."""
    values = written(value_counts(train, new), "value-counts")  # read for the cuts and for the shares
    cuts = tenth_cuts(values)
    classed = F.coalesce(*[F.when(F.col("column_name") == c, class_of(c, cuts)) for c in (*NUMERIC, *TEXT)])
    counts = values.groupBy("column_name", classed.alias("class")).agg(F.sum("train").alias("train"), F.sum("new").alias("new"))
    classes = [(c, k) for c in NUMERIC for k in (MISSING, *map(str, range(len(cuts[c]) + 1)))]
    classes += [(c, k) for c in TEXT for k in (MISSING, *CANONICAL_VALUES[c])]
    every = train.sparkSession.createDataFrame(classes, "column_name string, class string")
    filled = every.join(counts, ["column_name", "class"], "left").fillna(0, ["train", "new"])
    totals = filled.groupBy("column_name").agg(F.count("*").alias("k"), F.sum("train").alias("all_train"), F.sum("new").alias("all_new"))
    was, now = ((F.col(s) + 0.5) / (F.col(f"all_{s}") + 0.5 * F.col("k")) for s in ("train", "new"))

    def missing(side: str) -> Column:
        return F.sum(F.when(F.col("class") == MISSING, F.col(side)).otherwise(0)).alias(f"missing_{side}")

    return (filled.join(totals, "column_name").groupBy("column_name")
            .agg(missing("train"), missing("new"), F.sum((now - was) * F.log(now / was)).alias("psi")))


def _sql_numeric(c: str) -> str:
    value = f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
    return f"SELECT '{c}' AS column_name, old, {value} AS value FROM sides"


INTAKE_DRIFT_REPORT_SQL = f"""
WITH {LABELLED_SPLIT_CTE},
new_rows AS ({APPLICATION_CSV_LOAD_SQL}),
sides AS (
  SELECT 1 AS old, {", ".join((*NUMERIC, *TEXT))} FROM split_rows WHERE split = 'train'
  UNION ALL SELECT 0, {", ".join((*NUMERIC, *TEXT))} FROM new_rows
),
numbers AS ({" UNION ALL ".join(_sql_numeric(c) for c in NUMERIC)}),
ranked AS (
  SELECT column_name, value, count(*) OVER (PARTITION BY column_name ORDER BY value) AS reached,
    count(*) OVER (PARTITION BY column_name) AS n
  FROM numbers WHERE old = 1 AND value IS NOT NULL
),
cuts AS (SELECT DISTINCT column_name, d, min(value) AS cut FROM ranked, range(1, 10) AS t(d) WHERE 10 * reached >= d * n GROUP BY 1, 2),
lists AS (SELECT column_name, list(DISTINCT cut) AS cut_list FROM cuts GROUP BY 1),
cells AS (
  SELECT column_name, old, CASE WHEN value IS NULL THEN 'missing'
    ELSE CAST(len(list_filter(cut_list, lambda c: c < value)) AS VARCHAR) END AS class
  FROM numbers JOIN lists USING (column_name)
  {" ".join(f"UNION ALL SELECT '{c}', old, coalesce({c}, 'missing') FROM (SELECT old, {canonical_sql(c)} FROM sides)" for c in TEXT)}
),
classes AS (
  SELECT column_name, 'missing' AS class FROM lists
  UNION ALL SELECT column_name, CAST(unnest(range(len(cut_list) + 1)) AS VARCHAR) FROM lists
  {" ".join(f"UNION ALL SELECT '{c}', '{v}'" for c in TEXT for v in (MISSING, *CANONICAL_VALUES[c]))}
),
counts AS (
  SELECT k.column_name, k.class, count(*) FILTER (WHERE old = 1) AS t, count(*) FILTER (WHERE old = 0) AS w
  FROM classes k LEFT JOIN cells c ON c.column_name = k.column_name AND c.class = k.class GROUP BY 1, 2
),
shares AS (
  SELECT *, (t + 0.5) / (sum(t) OVER c + 0.5 * count(*) OVER c) AS was, (w + 0.5) / (sum(w) OVER c + 0.5 * count(*) OVER c) AS now
  FROM counts WINDOW c AS (PARTITION BY column_name)
)
SELECT column_name, CAST(sum(t) FILTER (WHERE class = 'missing') AS BIGINT) AS missing_train,
  CAST(sum(w) FILTER (WHERE class = 'missing') AS BIGINT) AS missing_new, sum((now - was) * ln(now / was)) AS psi
FROM shares GROUP BY 1
"""
