"""Report sink: one folder per result table, replaced on every run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result table to its own folder, replacing any earlier run's content.

    Parquet keeps column names, order, types, nulls, NaN and arrays, so reading the
    folder back returns exactly the table that was written.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_reports(tables: dict[str, DataFrame], base_path: str, parallelism: int = 4) -> dict[str, str]:
    """Write every table under `base_path/<name>`, up to `parallelism` at once (each is a
    separate Spark job); returns the folder of each."""
    paths = {name: f"{base_path.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        for future in [pool.submit(write_report, df, paths[name]) for name, df in tables.items()]:
            future.result()
    return paths


# What a report folder of the stored prediction frames reads back as: the table itself.
REPORT_WRITE_SQL = "SELECT * FROM model_scores"
