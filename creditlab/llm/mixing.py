"""Mixing the sources of a corpus to target weights by fitting word budgets.

Each source's target is its share of the whole corpus by weight, at most `max_repeats` times
what the source holds; what a capped source leaves is shared again among the others. Whole
passes over a source cover most of its target. What is left is a budget smaller than the
source, which a set of whole documents must add up to: a subset-sum problem. It is solved on
counts of documents by length, never on documents: an even share of every length is taken
first, a bounded-knapsack table fits the small rest, and a seeded numbering then says which
documents of each length are chosen. Where the short documents run out before the budget is met, a
wider table weighs the long ones too, and may go over the budget if that comes nearer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlab.llm.ranks import number_rows
from creditlab.plans.workspace import written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Words that the last step of fitting a budget should be about, whatever the size of the corpus.
TABLE = 1 << 15
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size), one row per source.

    Sources take `weights` in turn by code point order, null last. Sorted by how early they
    reach their cap, the capped sources are a prefix, so running sums find the common rate per
    unit of weight; the windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = (totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
                .withColumn("cap", F.col("source_size") * float(max_repeats)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    # Once no further source is above its cap, later rates only fall: the largest one holds.
    return (weighted.withColumn("rate", rate)
            .withColumn("rate", F.max(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))).over(everything))
            .select("source", "source_size", F.coalesce(F.least("cap", F.col("rate") * F.col("weight")), "cap").alias("target")))


def nearest_sum(lengths: np.ndarray, counts: np.ndarray, budget: int, most: int) -> np.ndarray:
    """How many documents of each length to take so that their sum comes as near to `budget` as
    the table can tell, without going over `most`. The table spans several of the longest documents,
    and what lies beyond it is filled by an even share of every length."""
    longest = int(lengths.max())
    span = max(TABLE, 4 * longest)
    whole, share = int((lengths * counts).sum()), max(0, budget - span)
    taken = np.array([int(c) * share // whole for c in counts], "int64")
    rest = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        more = min(int(counts[i] - taken[i]), max(0, rest - span) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # The step that first reached each sum; a sum's steps are found by going back from it.
    by = np.full(min(rest + longest, most - budget + rest) + 1, -1, "int32")
    by[0], steps = 0, [(0, 0, 0)]
    for i in np.argsort(lengths, kind="stable"):
        left, batch = int(counts[i] - taken[i]), 1
        while left > 0 and by[rest] < 0:
            batch = min(batch, left)
            words = batch * int(lengths[i])
            if words >= len(by):
                break
            by[np.flatnonzero((by[:-words] >= 0) & (by[words:] < 0)) + words] = len(steps)
            steps.append((i, batch, words))
            left, batch = left - batch, batch * 2
    sums = np.flatnonzero(by >= 0)
    total = int(sums[np.abs(sums - rest).argmin()])
    while total:
        i, batch, words = steps[by[total]]
        taken[i] += batch
        total -= words
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, most: int | None = None) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to `budget`, or to
    the nearest reachable sum up to `most`, which is the budget itself unless given. Lengths are
    distinct and positive, and the budget is at most their whole sum."""
    lengths, counts = lengths.astype("int64"), counts.astype("int64")
    whole = int((lengths * counts).sum())
    taken = np.array([int(c) * budget // whole for c in counts], "int64") if whole else counts * 0
    rest = budget - int((lengths * taken).sum())
    # More documents of ever shorter lengths, until the rest fits a small table. A few times the
    # length at hand is left over, so that shorter documents can still make up the exact sum.
    for i in np.argsort(-lengths, kind="stable"):
        more = min(int(counts[i] - taken[i]), max(0, rest - max(TABLE, 4 * int(lengths[i]))) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # Bounded knapsack over bit sets: bit s is set once a sum of s can be reached. Copies of a
    # length come in powers of two; `steps` keeps the sums that each batch reached first.
    reached, steps, full = 1, [], (1 << (rest + 1)) - 1
    for i in np.argsort(lengths, kind="stable"):
        left, batch = int(counts[i] - taken[i]), 1
        while left > 0 and not reached >> rest & 1:
            batch = min(batch, left)
            new = (reached << batch * int(lengths[i])) & full & ~reached
            if new:
                steps.append((i, batch, new))
                reached |= new
            left, batch = left - batch, batch * 2
    total = reached.bit_length() - 1
    for i, batch, new in reversed(steps):
        if new >> total & 1:
            taken[i] += batch
            total -= batch * int(lengths[i])
    missed = budget - int((lengths * taken).sum())
    if missed:
        wider = nearest_sum(lengths, counts, budget, budget if most is None else most)
        if abs(budget - int((lengths * wider).sum())) < missed:
            return wider
    return taken


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: one row per row of `docs`, with the columns
    `id_col`, size (words), source_size, target (both of the row's source), repeats and
    taken (size times repeats).

    Null and empty texts have size 0 and are never taken; a null source is a source of its own,
    and repeated rows are documents of their own. Other columns are ignored. The same rows and
    seed give the same mix, however the rows are partitioned.
    """
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(text_col).alias("size")), "document-sizes")
    targets = written(source_targets(sizes, weights, max_repeats), "source-targets")
    passes = (targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
              .withColumn("budget", (F.round("target") - F.col("passes") * F.col("source_size")).cast("long"))
              # One more pass is within the cap, except where the whole passes already reach it.
              .withColumn("most", F.when(F.col("passes") < max_repeats, F.col("source_size")).otherwise(F.col("budget")))
              .withColumnRenamed("source", "of_source"))
    lengths = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        taken = fit_budget(rows["size"].to_numpy(), rows["documents"].to_numpy(), int(rows["budget"].iloc[0]), int(rows["most"].iloc[0]))
        return pd.DataFrame({"of_source": rows["source"], "of_size": rows["size"], "chosen": taken})

    # One row per distinct length and source: small however many documents there are.
    chosen = (lengths.join(passes, F.col("source").eqNullSafe(F.col("of_source")))
              .select("source", "size", "documents", "budget", "most").groupBy("source")
              .applyInPandas(fit, "of_source string, of_size long, chosen long"))
    numbered = number_rows(sizes, ["source", "size"], ["id"], seed)
    repeats = F.col("passes") + F.when(F.col("row_index") < F.col("chosen"), 1).otherwise(0)
    return (numbered.join(chosen, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")), "left")
            .drop("of_source").join(passes, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("repeats", F.when(F.col("size") > 0, repeats).otherwise(0).cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))
