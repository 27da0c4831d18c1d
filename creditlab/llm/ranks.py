"""Numbering the rows of groups of any size without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], seed: int = 0,
                out: str = "row_index", rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add `out`: 0, 1, 2, ... within each distinct value of `groups` (null is a value too).

    Rows are ordered by a seeded hash of `order`, so the first n rows of a group are a
    reproducible random choice. The hash range is cut into equal slices of about
    `rows_per_slice` rows each; rows are numbered inside a slice, and the sizes of the slices
    before it are added. `df` is read three times, so pass a written or otherwise cheap table.
    """
    slices = max(1, -(-df.count() // rows_per_slice))
    mixed = F.xxhash64(F.lit(seed), *order)
    sliced = df.withColumn("_mixed", mixed).withColumn("_slice", F.pmod("_mixed", F.lit(slices)))
    in_group = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy(*groups, "_slice").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(in_group), F.lit(0)))
              .select(*[F.col(g).alias(f"_group_{g}") for g in groups],
                      F.col("_slice").alias("_slice_of"), "_before"))
    in_slice = Window.partitionBy(*groups, "_slice").orderBy("_mixed", *order)
    same: Column = F.col("_slice") == F.col("_slice_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    return (sliced.withColumn("_within", F.row_number().over(in_slice) - 1).join(before, same)
            .withColumn(out, F.col("_before") + F.col("_within")).select(*df.columns, out))
