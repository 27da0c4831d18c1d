"""Reviews of past decisions: whether branches decide alike, and which applicants are rejected
more often than simpler attributes explain.

Applications are first counted by profile, the combination of their attributes. There are a few
thousand profiles whatever the number of applications, and everything else works on those counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlab.functions.expressions import wilson_bounds
from creditlab.operators.quality import canonical, canonical_sql
from creditlab.operators.records import CURRENT_APPLICATIONS_CTE
from creditlab.plans.workspace import written
from creditlab.spec import CANONICAL_VALUES, LOAN_SPEC

PROFILE = ("credit_history", *LOAN_SPEC.categorical)


def decided_profiles(current: DataFrame, *keys: str) -> DataFrame:
    """Decided applications, and those approved, per profile and `keys`."""
    decided = current.where(F.col("status").isin("Y", "N"))
    values = [F.col("credit_history"), *[canonical(c, CANONICAL_VALUES[c]).alias(c) for c in LOAN_SPEC.categorical]]
    return decided.select(*keys, "status", *values).groupBy(*keys, *PROFILE).agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "Y").alias("approved"))


DECIDED_CTE = f"""{CURRENT_APPLICATIONS_CTE},
decided AS (SELECT branch_id, status, credit_history, {", ".join(canonical_sql(c) for c in LOAN_SPEC.categorical)}
            FROM current_applications WHERE status IN ('Y', 'N'))"""


def branch_decision_consistency(current: DataFrame) -> DataFrame:
    """Each branch's approvals against those expected if it decided as other branches do.

    An application's expected approval is the approved share of its profile outside its branch;
    applications of profiles that no other branch has are unmatched. Applications without a branch
    count as others. Ratio and z are null where nothing was expected or could vary.
    """
    cells = decided_profiles(current, "branch_id")
    alike = Window.partitionBy(*PROFILE)
    others = F.sum("n").over(alike) - F.col("n")
    share = F.try_divide((F.sum("approved").over(alike) - F.col("approved")).cast("double"), others)
    per_branch = cells.withColumn("p", share).where("branch_id is not null").groupBy("branch_id").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("p").isNotNull(), F.col("n"))), F.lit(0)).alias("n_matched"),
        F.coalesce(F.sum(F.when(F.col("p").isNotNull(), F.col("approved"))), F.lit(0)).alias("n_approved"),
        F.coalesce(F.sum(F.col("n") * F.col("p")), F.lit(0.0)).alias("expected"),
        F.coalesce(F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))), F.lit(0.0)).alias("varies"))
    return per_branch.select("branch_id", "n", "n_matched", "n_approved", "expected", F.try_divide("n_approved", "expected").alias("ratio"),
                             F.try_divide(F.col("n_approved") - F.col("expected"), F.sqrt("varies")).alias("z"))


BRANCH_DECISION_CONSISTENCY_SQL = f"""
WITH {DECIDED_CTE},
cells AS (SELECT branch_id, {", ".join(PROFILE)}, count(*) AS n, count(*) FILTER (WHERE status = 'Y') AS approved FROM decided GROUP BY ALL),
outside AS (SELECT *, sum(n) OVER w - n AS others, sum(approved) OVER w - approved AS others_approved
            FROM cells WINDOW w AS (PARTITION BY {", ".join(PROFILE)})),
shares AS (SELECT *, CASE WHEN others > 0 THEN CAST(others_approved AS DOUBLE) / others END AS p FROM outside),
sums AS (SELECT branch_id, CAST(sum(n) AS BIGINT) AS n, CAST(coalesce(sum(n) FILTER (WHERE p IS NOT NULL), 0) AS BIGINT) AS n_matched,
  CAST(coalesce(sum(approved) FILTER (WHERE p IS NOT NULL), 0) AS BIGINT) AS n_approved,
  coalesce(sum(n * p), 0.0) AS expected, coalesce(sum(n * p * (1 - p)), 0.0) AS varies
  FROM shares WHERE branch_id IS NOT NULL GROUP BY branch_id)
SELECT branch_id, n, n_matched, n_approved, expected, CASE WHEN expected > 0 THEN n_approved / expected END AS ratio,
  CASE WHEN varies > 0 THEN (n_approved - expected) / sqrt(varies) END AS z
FROM sums
"""


def rejection_patterns(current: DataFrame) -> DataFrame:
    """Combinations of attribute values that are rejected clearly more often than each combination
    with one value less: the lower end of their rejection rate's 95% interval is above all of theirs.
    Attributes that a combination leaves open are null; missing values are never part of one."""
    profiles = written(decided_profiles(current), "decided-profiles")
    counts = [F.sum("n").alias("n"), F.sum(F.col("n") - F.col("approved")).alias("n_rejected")]
    # A bit per attribute left open, the last attribute lowest.
    cube = profiles.cube(*PROFILE).agg(*counts, F.grouping_id().alias("open"))
    bit = {c: 1 << (len(PROFILE) - 1 - i) for i, c in enumerate(PROFILE)}
    fixed = {c: F.col("open").bitwiseAND(bit[c]) == 0 for c in PROFILE}
    whole = F.lit(True)
    for c in PROFILE:
        whole = whole & (~fixed[c] | F.col(c).isNotNull())
    patterns = written(cube.where(whole).withColumn("rate", F.col("n_rejected") / F.col("n")), "rejection-patterns")
    # Each combination meets those with one value less, by their names.
    name = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PROFILE])
    without = [F.when(fixed[c], F.concat_ws("|", *[F.lit("") if o == c else F.coalesce(F.col(o).cast("string"), F.lit("")) for o in PROFILE])) for c in PROFILE]
    simpler = patterns.select(name.alias("simpler"), F.col("rate").alias("simpler_rate"))
    highest = (patterns.select(name.alias("name"), F.explode(F.array_compact(F.array(*without))).alias("simpler"))
               .join(simpler, "simpler").groupBy("name").agg(F.max("simpler_rate").alias("simpler_rate")))
    lower, _ = wilson_bounds("n_rejected", "n")
    return (patterns.withColumns({"name": name, "lower": lower}).join(highest, "name").where(F.col("lower") > F.col("simpler_rate"))
            .select(*PROFILE, "n", "n_rejected", F.col("rate").alias("rejection_rate"), "lower", "simpler_rate"))


def _patterns_sql() -> str:
    """The combinations of every set of attributes."""
    parts = []
    for size in range(1, len(PROFILE) + 1):
        for kept in combinations(PROFILE, size):
            values = ", ".join(c if c in kept else f"CAST(NULL AS {'INTEGER' if c == 'credit_history' else 'VARCHAR'}) AS {c}" for c in PROFILE)
            there = " AND ".join(f"{c} IS NOT NULL" for c in kept)
            parts.append(f"SELECT {values}, sum(n) AS n, sum(n_rejected) AS n_rejected FROM profiles WHERE {there} GROUP BY {', '.join(kept)}")
    return "\nUNION ALL ".join(parts)


REJECTION_PATTERNS_SQL = f"""
WITH {DECIDED_CTE},
profiles AS (SELECT {", ".join(PROFILE)}, count(*) AS n, count(*) FILTER (WHERE status = 'N') AS n_rejected FROM decided GROUP BY ALL),
patterns AS (
{_patterns_sql()}
UNION ALL SELECT {", ".join("NULL" for _ in PROFILE)}, sum(n), sum(n_rejected) FROM profiles HAVING count(*) > 0
),
rates AS (SELECT *, CAST(n_rejected AS DOUBLE) / n AS rate FROM patterns),
highest AS (
  SELECT {", ".join(f"p.{c}" for c in PROFILE)}, max(s.rate) AS simpler_rate
  FROM rates p JOIN rates s ON {" AND ".join(f"(s.{c} IS NULL OR s.{c} = p.{c})" for c in PROFILE)}
    AND {" + ".join(f"CAST(p.{c} IS NOT NULL AS INTEGER) - CAST(s.{c} IS NOT NULL AS INTEGER)" for c in PROFILE)} = 1
  GROUP BY ALL
),
bounds AS (
  SELECT r.*, h.simpler_rate,
    (rate + 1.959964 * 1.959964 / (2 * n) - 1.959964 * sqrt(rate * (1 - rate) / n + 1.959964 * 1.959964 / (4 * n * n)))
      / (1 + 1.959964 * 1.959964 / n) AS lower
  FROM rates r JOIN highest h ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM h.{c}" for c in PROFILE)}
)
SELECT {", ".join(PROFILE)}, CAST(n AS BIGINT) AS n, CAST(n_rejected AS BIGINT) AS n_rejected, rate AS rejection_rate, lower, simpler_rate
FROM bounds WHERE lower > simpler_rate
"""
