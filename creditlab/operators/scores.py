"""What models' scores are good for: whether two models really differ, which probabilities their
scores stand for, and which decisions could be left to them.

All three work on the order of scores. Tied scores are counted together first, and running totals
over ranges of scores (see `operators.ordered`) replace a sort of all rows in one task.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.functions.expressions import Z_95, class_one_score, split_bucket
from creditlab.operators.evaluate import SCORED_CTE, labelled_only, score_steps
from creditlab.operators.ordered import assign_ranges, bounded_broadcast, count_below, ranges_for, running_totals
from creditlab.plans.workspace import written
from creditlab.spec import LOAN_SPEC

# Functions that run in Python workers are shipped by value: executors need only PySpark and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDS = 5
TARGETS = (80, 85, 90, 95)


def model_auc_differences(model_scores: DataFrame) -> DataFrame:
    """For each pair of models, their ROC AUC on the applications both scored with the same label, the
    difference, and its 95% interval by DeLong's method.

    A row's placement is the share of the other class that its score is on the right side of, ties
    counting half. AUCs are the mean placements of the positives, and the difference varies as the
    placements' differences do. AUCs need both classes, intervals two rows of each.
    """
    scored = model_scores.select("application_id", "model_id", "model", F.col("label").cast("int").alias("label"),
                                 class_one_score().alias("score")).dropDuplicates(["application_id", "model_id"])
    names = written(scored.select("model_id", "model").distinct(), "model-names")
    a, b = (scored.where("label is not null").select("application_id", *[F.col(c).alias(f"{c}_{side}") for c in ("model_id", "model", "label", "score")]) for side in "ab")
    both = written(a.join(b, "application_id").where("model_id_a < model_id_b and label_a = label_b")
                   .select("model_a", "model_b", F.col("label_a").alias("label"), "score_a", "score_b"), "scored-by-both")
    sides = [both.select("model_a", "model_b", F.lit(side).alias("side"), "label", F.col(f"score_{side}").alias("score")) for side in "ab"]
    steps = written(sides[0].unionByName(sides[1]).groupBy("model_a", "model_b", "side", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")), "score-steps")
    totals = running_totals(steps, ["model_a", "model_b", "side"], "score", ["pos", "neg"])
    places = written(totals.select(
        "model_a", "model_b", "side", "score",
        F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.col("_group_neg")).alias("of_positive"),
        F.try_divide(F.col("_group_pos") - F.col("cum_pos") + F.col("pos") / 2, F.col("_group_pos")).alias("of_negative")), "placements")
    placed = both
    for side in "ab":
        own = places.where(F.col("side") == side).select("model_a", "model_b", F.col("score").alias(f"score_{side}"), F.struct("of_positive", "of_negative").alias(f"at_{side}"))
        placed = placed.join(bounded_broadcast(own), ["model_a", "model_b", f"score_{side}"])
    positive = F.col("label") == 1
    place = {side: F.when(positive, F.col(f"at_{side}.of_positive")).otherwise(F.col(f"at_{side}.of_negative")) for side in "ab"}
    apart = place["a"] - place["b"]
    found = placed.groupBy("model_a", "model_b").agg(
        F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg"),
        *[F.avg(F.when(positive, place[side])).alias(f"auc_{side}") for side in "ab"],
        F.var_samp(F.when(positive, apart)).alias("of_pos"), F.var_samp(F.when(~positive, apart)).alias("of_neg"))
    pairs = names.alias("x").join(names.alias("y"), F.col("x.model_id") < F.col("y.model_id")).select(
        F.col("x.model").alias("model_a"), F.col("y.model").alias("model_b"))  # a row per pair of models
    error = F.sqrt(F.try_divide("of_pos", "n_pos") + F.try_divide("of_neg", "n_neg"))
    result = pairs.join(found, ["model_a", "model_b"], "left").withColumns({
        "n_pos": F.coalesce("n_pos", F.lit(0)), "n_neg": F.coalesce("n_neg", F.lit(0)), "difference": F.col("auc_a") - F.col("auc_b"), "std_error": error})
    return result.select("model_a", "model_b", "n_pos", "n_neg", "auc_a", "auc_b", "difference", "std_error",
                         (F.col("difference") - Z_95 * F.col("std_error")).alias("lower"), (F.col("difference") + Z_95 * F.col("std_error")).alias("upper"))


MODEL_AUC_DIFFERENCES_SQL = """
WITH scored AS (
  SELECT application_id, model_id, model, CAST(label AS INTEGER) AS label,
    CASE WHEN probability IS NOT NULL THEN probability[2] ELSE raw_prediction[2] END AS score
  FROM model_scores QUALIFY row_number() OVER (PARTITION BY application_id, model_id) = 1
),
names AS (SELECT DISTINCT model_id, model FROM scored),
pairs AS (SELECT a.model AS model_a, b.model AS model_b FROM names a JOIN names b ON a.model_id < b.model_id),
common AS (
  SELECT a.model AS model_a, b.model AS model_b, a.application_id, a.label, a.score AS score_a, b.score AS score_b
  FROM scored a JOIN scored b ON a.application_id = b.application_id AND a.model_id < b.model_id AND a.label = b.label
),
sides AS (
  SELECT model_a, model_b, 'a' AS side, application_id, label, score_a AS score FROM common
  UNION ALL SELECT model_a, model_b, 'b', application_id, label, score_b FROM common
),
placed AS (
  SELECT *, CASE WHEN label = 1
    THEN (count(*) FILTER (WHERE label = 0) OVER below - 0.5 * count(*) FILTER (WHERE label = 0) OVER tied) / nullif(count(*) FILTER (WHERE label = 0) OVER every, 0)
    ELSE (count(*) FILTER (WHERE label = 1) OVER above - 0.5 * count(*) FILTER (WHERE label = 1) OVER tied) / nullif(count(*) FILTER (WHERE label = 1) OVER every, 0)
    END AS place
  FROM sides WINDOW every AS (PARTITION BY model_a, model_b, side), tied AS (PARTITION BY model_a, model_b, side, score),
    below AS (PARTITION BY model_a, model_b, side ORDER BY score RANGE UNBOUNDED PRECEDING),
    above AS (PARTITION BY model_a, model_b, side ORDER BY score DESC RANGE UNBOUNDED PRECEDING)
),
rows AS (
  SELECT model_a, model_b, application_id, label, max(place) FILTER (WHERE side = 'a') AS a, max(place) FILTER (WHERE side = 'b') AS b
  FROM placed GROUP BY ALL
),
found AS (
  SELECT model_a, model_b, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
    avg(a) FILTER (WHERE label = 1) AS auc_a, avg(b) FILTER (WHERE label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
      + var_samp(a - b) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0)) AS std_error
  FROM rows GROUP BY ALL
)
SELECT model_a, model_b, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc_a, auc_b, auc_a - auc_b AS difference, std_error,
  auc_a - auc_b - 1.959964 * std_error AS lower, auc_a - auc_b + 1.959964 * std_error AS upper
FROM pairs LEFT JOIN found USING (model_a, model_b)
"""


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators: the fewest blocks (low, high, rows, pos) whose positive share strictly
    rises. Blocks of a part of the scores can be pooled again with those of the others."""
    done: list[list] = []
    for low, high, rows, pos in blocks.sort_values("low")[["low", "high", "rows", "pos"]].itertuples(index=False):
        while done and done[-1][3] * rows >= pos * done[-1][2]:
            before = done.pop()
            low, rows, pos = before[0], rows + before[2], pos + before[3]
        done.append([low, high, rows, pos])
    return pd.DataFrame(done, columns=["low", "high", "rows", "pos"])


def probability_calibration(scored: DataFrame, folds: int = FOLDS, ranges: int | None = None) -> DataFrame:
    """Every application's score with the approval probability it stands for, by isotonic regression.

    An application's fold is left out of the curve it is read from. Curves are pooled within ranges of
    scores first; the blocks that remain, far fewer than scores, are pooled again per curve.
    """
    table = written(scored.select("application_id", "model", "label", "score", split_bucket(LOAN_SPEC.key, LOAN_SPEC.split_seed, folds).alias("fold")), "scores-by-fold")
    own = labelled_only(table).groupBy("model", "fold", "score").agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("pos"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    steps = written(own.withColumn("fold", F.explode(others)).groupBy("model", "fold", "score").agg(F.sum("rows").alias("rows"), F.sum("pos").alias("pos")), "curve-steps")
    ranged, _ = assign_ranges(steps, ["model", "fold"], "score", ranges or ranges_for(steps.count()))
    schema = "model string, fold int, low double, high double, rows long, pos long"

    def pool(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        return pooled(blocks).assign(model=key[0], fold=key[1])[["model", "fold", "low", "high", "rows", "pos"]]

    blocks = ranged.select("model", "fold", "_range", F.col("score").alias("low"), F.col("score").alias("high"), "rows", "pos")
    blocks = blocks.groupBy("model", "fold", "_range").applyInPandas(pool, schema).groupBy("model", "fold").applyInPandas(pool, schema)
    # Corners of each curve: level within a block, straight between two.
    share = F.col("pos") / F.col("rows")
    corners = F.array(F.struct(F.col("low").alias("x"), share.alias("y")), F.struct(F.col("high").alias("x"), share.alias("y")))
    curves = written(blocks.groupBy("model", "fold").agg(F.array_sort(F.flatten(F.collect_list(corners))).alias("curve"))
                     .select("model", "fold", F.col("curve.x").alias("xs"), F.col("curve.y").alias("ys")), "curves")
    longest = curves.agg(F.max(F.size("xs"))).first()[0] or 1
    read = table.join(bounded_broadcast(curves, 1_000), ["model", "fold"], "left").withColumn("at", count_below(F.col("xs"), F.col("score"), longest))
    return read.select("application_id", "model", "score", _between(F.col("xs"), F.col("ys"), F.col("at"), F.col("score")).alias("calibrated"))


def _between(xs: Column, ys: Column, at: Column, x: Column) -> Column:
    """The value at x on the line through (xs, ys), of whose corners `at` lie below x."""
    x0, x1, y0, y1 = (F.get(c, i) for c in (xs, ys) for i in (at - 1, at))
    return (F.when(at == 0, F.get(ys, F.lit(0))).when(at == F.size(xs), y0).when(x1 == x, y1)
            .otherwise(y0 + (y1 - y0) * ((x - x0) / (x1 - x0))))


def auto_decision_cutoffs(scored: DataFrame, targets: tuple[int, ...] = TARGETS) -> DataFrame:
    """Per model and target, the scores from which its approvals, and up to which its rejections, are
    right often enough to go without review, how many these are, and the share left to review."""
    rows = written(labelled_only(scored), "labelled-scores")
    found = rows.groupBy("model").agg(F.count("*").alias("n"))
    for prediction, name, descending, edge in ((1, "approve_from", True, F.min), (0, "reject_to", False, F.max)):
        steps = written(score_steps(rows.where(F.col("prediction") == prediction)), "score-steps")
        totals = running_totals(steps, ["model"], "score", ["pos", "neg"], descending=descending)
        n, right = F.col("cum_pos") + F.col("cum_neg"), F.col("cum_pos" if prediction else "cum_neg")
        count = "n_approved" if prediction else "n_rejected"
        reached = [F.when(right * 100 >= n * t, F.struct((-F.col("score") if prediction else F.col("score")).alias("far"), n.alias("n"))) for t in targets]
        found = found.join(totals.groupBy("model").agg(*[F.max(r).alias(f"{count}_{t}") for r, t in zip(reached, targets)]), "model", "left")
    cells = [F.struct(F.lit(t).alias("target_percent"), (-F.col(f"n_approved_{t}.far")).alias("approve_from"), F.col(f"n_rejected_{t}.far").alias("reject_to"),
                      F.coalesce(f"n_approved_{t}.n", F.lit(0)).alias("n_approved"), F.coalesce(f"n_rejected_{t}.n", F.lit(0)).alias("n_rejected")) for t in targets]
    long = found.select("model", "n", F.inline(F.array(*cells)))
    return long.select("model", "target_percent", "approve_from", "reject_to", "n", "n_approved", "n_rejected",
                       ((F.col("n") - F.col("n_approved") - F.col("n_rejected")) / F.col("n")).alias("review_share"))


AUTO_DECISION_CUTOFFS_SQL = f"""
WITH {SCORED_CTE},
targets AS (SELECT unnest({list(TARGETS)}) AS target_percent),
models AS (SELECT model, count(*) AS n FROM labelled GROUP BY model),
approvals AS (SELECT model, score, count(*) OVER w AS n, sum(label) OVER w AS good FROM labelled WHERE prediction = 1
  WINDOW w AS (PARTITION BY model ORDER BY score DESC RANGE UNBOUNDED PRECEDING)),
rejections AS (SELECT model, score, count(*) OVER w AS n, sum(1 - label) OVER w AS good FROM labelled WHERE prediction = 0
  WINDOW w AS (PARTITION BY model ORDER BY score RANGE UNBOUNDED PRECEDING)),
a AS (SELECT model, target_percent, min(score) AS approve_from, max(n) AS n_approved FROM approvals, targets WHERE good * 100 >= n * target_percent GROUP BY ALL),
r AS (SELECT model, target_percent, max(score) AS reject_to, max(n) AS n_rejected FROM rejections, targets WHERE good * 100 >= n * target_percent GROUP BY ALL)
SELECT model, CAST(target_percent AS INTEGER) AS target_percent, approve_from, reject_to, n, coalesce(n_approved, 0) AS n_approved,
  coalesce(n_rejected, 0) AS n_rejected, CAST(n - coalesce(n_approved, 0) - coalesce(n_rejected, 0) AS DOUBLE) / n AS review_share
FROM models CROSS JOIN targets LEFT JOIN a USING (model, target_percent) LEFT JOIN r USING (model, target_percent)
"""
