"""Ordered aggregates that stay distributed: running totals and exact quantiles.

A window partitioned only by a low-cardinality group (a model, a decision value) puts
every row of that group into one task. Here the ordering is split in two levels:

1. approximate cut points per group (`percentile_approx`, a mergeable sketch) divide the
   ordered values into `ranges` contiguous ranges of similar size;
2. running sums are taken inside each (group, range), in parallel;
3. per-range totals (at most groups x ranges rows) give each range its offset, which is
   joined back.

Results are exact: the cut points only decide how work is divided, never the answer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlab.plans.workspace import written

# Largest number of rows a derived table may have to be broadcast; beyond it, a shuffle
# join (with adaptive skew handling) is used instead.
BROADCAST_MAX_ROWS = 1_000_000
# Ordered ranges per group: about this many pre-aggregated rows each, and at least so many ranges.
ROWS_PER_RANGE = 200_000
MIN_RANGES = 16


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that `small` has at most `max_rows` rows.

    The caller should write `small` down first when computing it twice would be costly.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def _join_on_keys(big: DataFrame, small: DataFrame, keys: Sequence[str], broadcast: bool) -> DataFrame:
    """Inner join on `keys` where a null key matches a null key (null is a group too)."""
    renamed = small.select(*[F.col(c).alias(f"_key_{i}") if c in keys else F.col(c)
                             for i, c in enumerate(small.columns)])
    names = {c: f"_key_{i}" for i, c in enumerate(small.columns) if c in keys}
    cond = [big[k].eqNullSafe(renamed[names[k]]) for k in keys]
    return big.join(F.broadcast(renamed) if broadcast else renamed, cond).drop(*names.values())


def range_cuts(df: DataFrame, keys: Sequence[str], order_col: str, ranges: int) -> DataFrame:
    """Per group, `ranges - 1` ascending cut points of `order_col` (approximate quantiles)."""
    fractions = [i / ranges for i in range(1, ranges)]
    return df.groupBy(*keys).agg(
        F.percentile_approx(F.col(order_col).cast("double"), fractions, 10_000).alias("_cuts"))


def count_below(cuts: Column, value: Column, size_hint: int) -> Column:
    """Number of elements of the ascending array `cuts` smaller than `value`.

    A binary search written as a fold over log2(size) steps, so each row costs
    O(log ranges) comparisons inside generated JVM code instead of a scan of all cuts.
    """
    steps = max(1, math.ceil(math.log2(size_hint + 1)) + 1)
    start = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(cuts, mid + 1) < value
        return F.when(acc["lo"] >= acc["hi"], acc).otherwise(F.struct(
            F.when(go_right, mid + 1).otherwise(acc["lo"]).alias("lo"),
            F.when(go_right, acc["hi"]).otherwise(mid).alias("hi")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def ranges_for(rows: int, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """How many ordered ranges to cut: about `rows_per_range` rows each."""
    return max(MIN_RANGES, math.ceil(rows / rows_per_range))


def with_count_below(df: DataFrame, name: str, cuts: Column, value: Column, size_hint: int) -> DataFrame:
    """Add `count_below` as column `name`, for large tables: every step of the search is a projection
    of its own, which Spark compiles, where a fold is interpreted for every row. `cuts` may have up to
    `size_hint` elements."""
    out, step = df.withColumn(name, F.lit(0)), 1 << max(0, size_hint.bit_length() - 1)
    while step:
        out = out.withColumn(name, F.col(name) + F.when(F.get(cuts, F.col(name) + (step - 1)) < value, step).otherwise(0))
        step //= 2
    return out


def assign_ranges(df: DataFrame, keys: Sequence[str], order_col: str,
                  ranges: int = 64) -> tuple[DataFrame, bool]:
    """Add `_range`, a non-decreasing function of `order_col` within each group.

    Equal values always land in the same range. The cut table has one row per group; it
    is broadcast only after its row count is checked. Returns the ranged frame and whether
    the group count was small enough to broadcast.
    """
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0)), True
    max_groups = max(1, BROADCAST_MAX_ROWS // ranges)
    cuts = written(range_cuts(df, keys, order_col, ranges), "range-cuts")
    few_groups = cuts.limit(max_groups + 1).count() <= max_groups
    ranged = _join_on_keys(df, cuts, keys, few_groups)
    value = F.col(order_col).cast("double")
    return with_count_below(ranged, "_range", F.col("_cuts"), value, ranges - 1).drop("_cuts"), few_groups


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str],
                   descending: bool = False, ranges: int | None = None) -> DataFrame:
    """Inclusive running sums of `measures` along `order_col` within each group of `keys`.

    The input must hold one row per (keys, order value), i.e. be pre-aggregated, so that
    ties form one step. Adds `cum_<m>` for every measure, `_position` (1-based rank of the
    row within its group) and `_group_<m>` / `_group_rows` totals of the group.

    Without `ranges`, the number of ranges grows with the input (about 200k rows each), so
    no window partition outgrows a task however large the groups are. Write `df` down first
    when it is costly to compute: it is read by the cut points, the sums and the totals.
    """
    keys = list(keys)
    if ranges is None:
        ranges = ranges_for(df.count())
    ranged, few_groups = assign_ranges(df, keys, order_col, ranges)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    local_w = (Window.partitionBy(*keys, "_range").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(
        "*",
        *[F.sum(m).over(local_w).alias(f"_local_{m}") for m in measures],
        F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order)).alias("_local_rows"),
    )

    range_order = F.col("_range").desc() if descending else F.col("_range").asc()
    before_w = (Window.partitionBy(*keys).orderBy(range_order)
                .rowsBetween(Window.unboundedPreceding, -1))
    whole_w = Window.partitionBy(*keys)
    totals = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(m).alias(f"_range_{m}") for m in measures], F.count(F.lit(1)).alias("_range_rows"))
    offsets = totals.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_range_{m}").over(before_w), F.lit(0)).alias(f"_offset_{m}") for m in measures],
        F.coalesce(F.sum("_range_rows").over(before_w), F.lit(0)).alias("_offset_rows"),
        *[F.sum(f"_range_{m}").over(whole_w).alias(f"_group_{m}") for m in measures],
        F.sum("_range_rows").over(whole_w).alias("_group_rows"),
    )
    joined = _join_on_keys(local, offsets, [*keys, "_range"], few_groups)
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_offset_{m}") + F.col(f"_local_{m}")).alias(f"cum_{m}") for m in measures],
        (F.col("_offset_rows") + F.col("_local_rows")).alias("_position"),
        *[F.col(f"_group_{m}") for m in measures],
        F.col("_group_rows"),
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float],
                    ranges: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    For n values of a group, quantile p sits at 0-based position p*(n-1); the result
    interpolates the values at its floor and ceiling. Null and NaN values must be removed
    by the caller. Returns one row per group with `q_<i>` columns in the order of `probs`
    and `n` (the number of values).

    Values are first counted per (group, value), so repeated values cost one row, and
    cumulative counts come from `running_totals`; no task ever holds a whole group.
    """
    keys = list(keys)
    # Written down: the cut points, the range totals and the running sums all read the counts.
    counts = written(df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    cum = running_totals(counts, keys, value_col, ["_c"], ranges=ranges)
    # Each distinct value covers 0-based positions [cum - c, cum - 1].
    cum = cum.select(*keys, F.col(value_col).cast("double").alias("_v"),
                     (F.col("cum__c") - F.col("_c")).alias("_from"),
                     (F.col("cum__c") - 1).alias("_to"), F.col("_group__c").alias("n"))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted.append((i, pos, lo, hi))
    # For each requested position, keep the value whose covered range contains it.
    picks = []
    for i, pos, lo, hi in wanted:
        picks.append(F.max(F.when((F.col("_from") <= lo) & (lo <= F.col("_to")), F.col("_v"))).alias(f"_lo_{i}"))
        picks.append(F.max(F.when((F.col("_from") <= hi) & (hi <= F.col("_to")), F.col("_v"))).alias(f"_hi_{i}"))
    agg = cum.groupBy(*keys).agg(F.max("n").alias("n"), *picks)
    out = [*keys, "n"]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(f"q_{i}"))
    return agg.select(*out)
