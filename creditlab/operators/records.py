"""Landed records: repeated deliveries, corrections, versions and the current application.

A landed table holds one row per delivery. A delivery can be repeated verbatim (same
record_id) and an application can receive later correction records (new record_id,
later ingested_at). Every report works on the *current* record of each application:
the greatest ingested_at, then the greatest record_id.

All operators here shuffle once, on the application key, which is uniformly spread
(an application has a handful of records) even when a branch or a day is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from creditlab.functions.expressions import MICROS_PER_HOUR, utc_month
from creditlab.plans.workspace import written
from creditlab.sources.tables import read_if_exists

KEY = "application_id"
ORDER = ("ingested_at", "record_id")
# Buckets of a new current-applications table, and the partition columns that place a row in it.
BUCKETS = 32
# A bucket's rows are merged and written by up to so many tasks.
TASKS_PER_BUCKET = 8
PLACE = (StructField("buckets", IntegerType()), StructField("bucket", IntegerType()))

# Fields compared between the first and the current record of a corrected application.
AUDITED_FIELDS = (
    "branch_id", "gender", "married", "dependents", "education", "self_employed",
    "applicant_income", "coapplicant_income", "loan_amount", "loan_term", "credit_history",
    "property_area", "status", "officer_notes",
)

# DuckDB text of the current-record rule, shared by the reference SQL of many reports.
CURRENT_APPLICATIONS_CTE = """current_applications AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, record_id DESC) = 1
)"""


def _newest_first(order: tuple[str, ...]) -> list[Column]:
    return [F.col(c).desc() for c in order]


def current_records(records: DataFrame, key: str = KEY, order: tuple[str, ...] = ORDER) -> DataFrame:
    """One row per key: the record with the greatest `order` tuple, all columns unchanged.

    `row_number() = 1` lets Spark insert a partial WindowGroupLimit before the shuffle,
    so each task forwards at most one row per key it has seen.
    """
    w = Window.partitionBy(key).orderBy(*_newest_first(order))
    return records.withColumn("_newest", F.row_number().over(w)).where("_newest = 1").drop("_newest")


def dedupe_records(records: DataFrame, record_key: str = "record_id") -> DataFrame:
    """Keep every distinct delivery once; rows sharing a record key are identical copies."""
    return records.dropDuplicates([record_key])


RECORD_DEDUPE_SQL = """
SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY record_id) = 1
"""


def with_versions(records: DataFrame, key: str = KEY, order: tuple[str, ...] = ORDER,
                  record_key: str = "record_id") -> DataFrame:
    """Distinct records numbered 1, 2, ... per key in landing order, with the version count.

    Copies of a delivery sort next to each other and share their rank, so they are dropped
    inside the same window pass: one shuffle on the key, no separate dedupe shuffle.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    whole = Window.partitionBy(key)
    numbered = (records
                .withColumn("_is_copy", F.coalesce(F.lag(record_key).over(w) == F.col(record_key), F.lit(False)))
                .withColumn("version", F.dense_rank().over(w).cast("int"))
                .where(~F.col("_is_copy"))
                .drop("_is_copy"))
    return (numbered
            .withColumn("n_versions", F.max("version").over(whole))
            .withColumn("is_current", F.col("version") == F.col("n_versions")))


def record_versions(records: DataFrame) -> DataFrame:
    """The version history behind the upsert: exactly one current record per application."""
    return with_versions(records).select(
        "record_id", KEY, "ingested_at", "version", "n_versions", "is_current")


RECORD_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT record_id, application_id, ingested_at FROM loan_applications)
SELECT record_id, application_id, ingested_at,
  CAST(row_number() OVER (PARTITION BY application_id ORDER BY ingested_at, record_id) AS INTEGER) AS version,
  CAST(count(*) OVER (PARTITION BY application_id) AS INTEGER) AS n_versions,
  row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, record_id DESC) = 1 AS is_current
FROM d
"""


def correction_audit(records: DataFrame, fields: tuple[str, ...] = AUDITED_FIELDS) -> DataFrame:
    """For applications with two or more distinct records, the fields whose current value
    differs from the first landed one.

    Comparison is null-safe and treats NaN as equal to NaN (Spark's `<=>` on doubles).
    """
    w_all = (Window.partitionBy(KEY).orderBy(*[F.col(c) for c in ORDER])
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = F.first(F.struct(*[F.col(c) for c in ("ingested_at", *fields)])).over(w_all)
    versions = with_versions(records).withColumn("_first", first)
    current = versions.where(F.col("is_current") & (F.col("n_versions") >= 2))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"_first.{f}")), F.lit(f)) for f in fields]))
    return current.select(
        KEY,
        F.col("n_versions").alias("n_records"),
        F.col("_first.ingested_at").alias("first_ingested_at"),
        F.col("ingested_at").alias("current_ingested_at"),
        changed.alias("changed_columns"),
    )


def _sql_changed_list(fields: tuple[str, ...]) -> str:
    parts = ",\n    ".join(
        f"CASE WHEN c.{f} IS DISTINCT FROM f.{f} THEN '{f}' END" for f in fields)
    return f"list_filter([\n    {parts}], lambda x: x IS NOT NULL)"


CORRECTION_AUDIT_SQL = f"""
WITH d AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
n AS (SELECT application_id, count(*) AS n_records FROM d GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at, record_id) = 1),
c AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, record_id DESC) = 1)
SELECT n.application_id, CAST(n.n_records AS INTEGER) AS n_records,
  f.ingested_at AS first_ingested_at, c.ingested_at AS current_ingested_at,
  {_sql_changed_list(AUDITED_FIELDS)} AS changed_columns
FROM n JOIN f USING (application_id) JOIN c USING (application_id)
"""


def late_record_report(records: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC month of submission: applications, those whose first landing came more than
    `late_after_hours` after submission, and the worst delay in hours.

    The first landing is the smallest ingested_at of the application; submitted_at is the
    current record's.
    """
    whole = Window.partitionBy(KEY)
    per_app = (with_versions(records)
               .withColumn("_first_landing", F.min("ingested_at").over(whole))
               .where("is_current")
               .select("submitted_at", (F.unix_micros("_first_landing") - F.unix_micros("submitted_at"))
                       .alias("_delay_us")))
    return (per_app
            .groupBy(utc_month("submitted_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_applications"),
                 F.count_if(F.col("_delay_us") > F.lit(int(late_after_hours * MICROS_PER_HOUR))).alias("n_late"),
                 (F.max("_delay_us").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours")))


LATE_RECORD_REPORT_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE},
firsts AS (SELECT application_id, min(ingested_at) AS first_landing FROM loan_applications GROUP BY 1),
d AS (
  SELECT c.submitted_at, epoch_us(f.first_landing) - epoch_us(c.submitted_at) AS delay_us
  FROM current_applications c JOIN firsts f USING (application_id)
)
SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS n_applications,
  count(*) FILTER (WHERE delay_us > 86400000000) AS n_late,
  CAST(max(delay_us) AS DOUBLE) / 3600000000 AS max_delay_hours
FROM d GROUP BY 1
"""



def previous_version(spark, table: str, version: int, schema: str) -> DataFrame | None:
    """What a versioned table held before `version` (None if nothing). Versions follow each other,
    so the one before is read from its own folder, without listing the others."""
    if version == 0:
        return None
    found = read_if_exists(spark, f"{table}/version={version - 1}", schema)
    if found is None and (latest := latest_version(spark, table, version)) is not None:
        found = spark.read.schema(schema).parquet(f"{table}/version={latest}")
    return found


def latest_version(spark, table: str, below: int = 2**62) -> int | None:
    """Highest `version=<n>` partition of a versioned table below `below` (None if none)."""
    versions = read_if_exists(spark, table, "version long")
    if versions is None:
        return None
    return versions.where(F.col("version") < below).agg(F.max("version")).first()[0]


def key_bucket(key: str = KEY, buckets: int = 64) -> Column:
    """Hash bucket of the key: the unit a merge rewrites."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_into_current(batch: DataFrame, target: str, key: str = KEY, order: tuple[str, ...] = ORDER,
                       buckets: int | None = None) -> None:
    """Merge a batch of landed records into a current-applications table, partitioned by key bucket.

    Keys are hashed into `buckets` buckets, a number that a table is made with (by default
    `BUCKETS`) and keeps; more buckets let a batch of few keys rewrite less. A merge first compares
    keys and order alone to find the buckets that the batch changes, reduces these with the batch to
    one row per key by the current-record rule, and replaces those partitions. The rule is a maximum,
    so merge order does not matter and merging a batch again writes nothing. The merged rows are written
    to the shared folder first and stay there, so a merge that was stopped while it replaced partitions
    can be finished from them.
    """
    table = read_if_exists(batch.sparkSession, target, StructType([*batch.schema, *PLACE]))
    made_with = table.select("buckets").first() if table is not None else None
    if made_with and buckets and made_with["buckets"] != buckets:
        raise ValueError(f"the table was made with {made_with['buckets']} buckets, not {buckets}")
    buckets = made_with["buckets"] if made_with else buckets or BUCKETS
    placed = batch.withColumns({"buckets": F.lit(buckets), "bucket": key_bucket(key, buckets)})
    if made_with:
        changed = _changed_buckets(table, placed, key, order)
        if not changed:
            return
        placed = table.unionByName(placed).where(F.col("bucket").isin(changed))
    # One shuffle serves both the rule and the layout: rows of a bucket meet in a few tasks.
    part = F.pmod(F.hash(F.col(key)), F.lit(TASKS_PER_BUCKET))
    dealt = placed.withColumn("_part", part).repartition("bucket", "_part")
    newest = Window.partitionBy("bucket", "_part", key).orderBy(*_newest_first(order))
    merged = written(dealt.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest", "_part"), "merged-records")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("buckets", "bucket").parquet(target)


def _changed_buckets(table: DataFrame, placed: DataFrame, key: str, order: tuple[str, ...]) -> list[int]:
    """Buckets where `placed` has a new key, or a newer record of a key than `table` (at most all numbers)."""
    sides = [rows.select("bucket", F.col(key).alias("_key"), F.struct(*order, F.lit(kept).alias("_kept")).alias("_newest"))
             for rows, kept in ((table, True), (placed, False))]
    newest = sides[0].unionByName(sides[1]).groupBy("bucket", "_key").agg(F.max("_newest").alias("_newest"))
    return [r[0] for r in newest.where("not _newest._kept").select("bucket").distinct().collect()]


def read_current_table(spark, target: str) -> DataFrame:
    """The current table, one row per key."""
    return spark.read.parquet(target).drop("buckets", "bucket")


APPLICATION_UPSERT_SQL = f"WITH {CURRENT_APPLICATIONS_CTE}\nSELECT * FROM current_applications"
