"""Where jobs write intermediate and report folders.

Jobs write under the session's shared checkpoint folder (`spark.checkpoint.dir`), which a
cluster points at storage every executor can reach. Each run takes a fresh sub-folder, so
concurrent runs never collide and nothing another run made is ever touched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the session names none."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and _is_local(spark):
        # A single-machine session may use a folder of its own; a cluster must name one.
        found = tempfile.mkdtemp(prefix="creditlab-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return found.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job `name` (created by its first write)."""
    return f"{shared_dir(spark)}/creditlab/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and return the table read back.

    Later steps start from these files, so their lineage is short and a lost executor costs
    no more than re-reading them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
