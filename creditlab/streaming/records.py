"""Streaming jobs over landed application records.

Both jobs read landed records as a file stream and keep their state in Spark's
checkpointed state store, so a stop and restart resumes exactly where the last committed
micro-batch ended:

- `start_record_dedupe` drops repeated deliveries (same record_id) before the cleaned
  table; its Parquet sink is exactly-once through the sink's own commit log.
- `start_daily_decisions` keeps, per application, the order, day and outcome of its records
  in the state of a streaming aggregate and emits count changes (+1 for the new current
  record, the one with the greatest ingested_at, then record_id; -1 for the one it
  replaces). Each micro-batch folds
  those changes into the next version of a small per-day table; a replayed batch
  rewrites the same version, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlab.functions.expressions import utc_date
from creditlab.operators.records import latest_version, previous_version

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_COUNTS_SCHEMA = "day date, n_applications bigint, n_approved bigint, n_rejected bigint, n_other bigint"


def start_record_dedupe(records: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each distinct record once to `out_path` (Parquet).

    Every record id ever seen stays in the state store, so the session must use the one that
    keeps state on disk (RocksDB); fails otherwise.
    """
    provider = records.sparkSession.conf.get(STATE_STORE)
    if "RocksDB" not in provider:
        raise ValueError(f"set {STATE_STORE} to {ROCKSDB}: seen record ids outgrow memory")
    writer = (records.dropDuplicates(["record_id"]).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_changes(records: DataFrame) -> DataFrame:
    """Stream of count changes caused by records that become their application's current one.

    The state of an application is the set of its records, each with the time of the micro-batch that
    brought it. That time is kept in the checkpoint, so a replayed batch has the same one. The current
    record is the greatest of the set, and the one it replaces the greatest that an earlier batch brought.
    """
    status = F.coalesce("status", F.lit(""))
    outcome = F.when(status == "Y", "approved").when(status == "N", "rejected").otherwise("other")
    record = F.struct(F.unix_micros("ingested_at").alias("ingested_us"), "record_id",
                      F.unix_date(utc_date("submitted_at")).alias("day"), outcome.alias("outcome"))
    this_batch = F.unix_micros(F.current_timestamp())
    landed = (records.select("application_id", F.struct(record.alias("record"), this_batch.alias("batch")).alias("landed"))
              .groupBy("application_id").agg(F.collect_set("landed").alias("landed")))
    earlier = F.filter("landed", lambda r: r["batch"] != this_batch)
    versions = landed.select(F.array_max("landed.record").alias("new"), F.array_max(earlier["record"]).alias("old"))
    changes = [F.struct(F.col(f"{side}.day").alias("day"), F.col(f"{side}.outcome").alias("outcome"), F.lit(delta).cast("long").alias("delta"))
               for side, delta in (("new", 1), ("old", -1))]
    return (versions.where(~F.col("new").eqNullSafe(F.col("old")))
            .select(F.inline(F.when(F.col("old").isNull(), F.array(changes[0])).otherwise(F.array(*changes)))))


def fold_changes(changes: DataFrame, batch_id: int, table: str) -> None:
    """Add one micro-batch of changes to the latest day table and write version `batch_id`."""
    spark = changes.sparkSession
    per_day = changes.groupBy(F.date_from_unix_date("day").alias("day")).agg(
        F.sum("delta").alias("n_applications"),
        F.sum(F.when(F.col("outcome") == "approved", F.col("delta")).otherwise(0)).alias("n_approved"),
        F.sum(F.when(F.col("outcome") == "rejected", F.col("delta")).otherwise(0)).alias("n_rejected"),
        F.sum(F.when(F.col("outcome") == "other", F.col("delta")).otherwise(0)).alias("n_other"))
    previous = previous_version(spark, table, batch_id, DAY_COUNTS_SCHEMA)
    merged = per_day if previous is None else previous.unionByName(per_day)
    counts = merged.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                         ("n_applications", "n_approved", "n_rejected", "n_other")])
    (counts.where(F.col("n_applications") != 0).withColumn("version", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(table))


def start_daily_decisions(records: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the per-day counts of current decisions in `table` up to date. Every application stays in
    the state store; set `STATE_STORE` to `ROCKSDB` where they outgrow memory."""
    writer = (current_changes(records).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: fold_changes(df, batch_id, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_decisions(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the per-day table."""
    latest = latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], DAY_COUNTS_SCHEMA)
    return spark.read.schema(DAY_COUNTS_SCHEMA).parquet(f"{table}/version={latest}")


STREAMING_DAILY_DECISIONS_SQL = """
WITH current_applications AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, record_id DESC) = 1
)
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_applications,
  count(*) FILTER (WHERE status = 'Y') AS n_approved, count(*) FILTER (WHERE status = 'N') AS n_rejected,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Y', 'N')) AS n_other
FROM current_applications GROUP BY 1
"""

STREAMING_RECORD_DEDUPE_SQL = """
SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY record_id) = 1
"""
