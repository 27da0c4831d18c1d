"""Evaluation of prediction frames, for every model at once.

The input is a long `scored` table — (application_id, model, label, score, prediction),
one row per application and model — so one job evaluates all models. Counting metrics
reduce to a handful of conditional counts per model (partially aggregated per task);
ROC curves and exact AUC use the two-level running totals of `operators.ordered`, so no
task holds all scores of a model. Ratios with a zero denominator are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlab.functions.expressions import class_one_score
from creditlab.operators.ordered import bounded_broadcast, count_below, running_totals
from creditlab.operators.quality import canonical, canonical_sql
from creditlab.operators.records import CURRENT_APPLICATIONS_CTE
from creditlab.plans.workspace import written
from creditlab.spec import CANONICAL_VALUES

METRICS = ("accuracy", "precision", "recall", "f1")
# Applicant attributes whose groups a fair-lending review compares.
REVIEWED_ATTRIBUTES = ("gender", "married")

# DuckDB text of stored prediction frames reduced to the scored layout.
SCORED_CTE = """scored AS (
  SELECT application_id, model, CAST(label AS INTEGER) AS label,
    CASE WHEN probability IS NOT NULL THEN probability[2] ELSE raw_prediction[2] END AS score,
    CAST(prediction AS INTEGER) AS prediction, raw_prediction[2] AS raw_score
  FROM model_scores QUALIFY row_number() OVER (PARTITION BY application_id, model_id) = 1
),
labelled AS (SELECT * FROM scored WHERE label IS NOT NULL)"""


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def scored_from_frames(model_scores: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Stored prediction frames as `scored` rows: repeats dropped, class-1 score extracted
    (probability when present, else the raw score), label and prediction as ints.

    The score is taken before the dedupe, so the arrays never reach the shuffle and every
    carried value is fixed-width: the dedupe is a hash aggregate, combined map-side.
    """
    cols = [
        "application_id", "model_id", "model",
        F.col("label").cast("int").alias("label"),
        class_one_score("probability", "raw_prediction").alias("score"),
        F.col("prediction").cast("int").alias("prediction"),
    ]
    if keep_raw:
        cols.append(F.get(F.col("raw_prediction"), 1).alias("raw_score"))
    slim = model_scores.select(*cols)
    return slim.dropDuplicates(["application_id", "model_id", "model"]).drop("model_id")


POSITIVE_SCORE_SQL = f"""
WITH {SCORED_CTE}
SELECT application_id, model, label, score, prediction FROM scored
"""


def labelled_only(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("label").isNotNull())


def class_counts(scored: DataFrame) -> DataFrame:
    """Per model: labelled rows, correct rows, and per class support, predictions and hits."""
    lab, pred = F.col("label"), F.col("prediction")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(pred == lab).alias("correct")]
    for c in (0, 1):
        aggs += [F.count_if(lab == c).alias(f"support_{c}"), F.count_if(pred == c).alias(f"predicted_{c}"),
                 F.count_if((lab == c) & (pred == c)).alias(f"tp_{c}")]
    return labelled_only(scored).groupBy("model").agg(*aggs)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts by actual and predicted class per model; all four cells always present."""
    lab, pred = F.col("label"), F.col("prediction")
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = labelled_only(scored).groupBy("model").agg(
        *[F.count_if((lab == a) & (pred == p)).alias(f"c_{a}{p}") for a, p in cells])
    structs = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c_{a}{p}").alias("n"))
               for a, p in cells]
    return counts.select("model", F.inline(F.array(*structs)))


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
models AS (SELECT DISTINCT model FROM labelled),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(actual, predicted)),
c AS (SELECT model, label AS actual, prediction AS predicted, count(*) AS n FROM labelled GROUP BY 1, 2, 3)
SELECT m.model, cells.actual, cells.predicted, coalesce(c.n, 0) AS n
FROM models m CROSS JOIN cells LEFT JOIN c ON c.model = m.model AND c.actual = cells.actual
  AND c.predicted = cells.predicted
"""


def model_accuracy(scored: DataFrame) -> DataFrame:
    counts = class_counts(scored)
    return counts.select("model", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"))


MODEL_ACCURACY_SQL = f"""
WITH {SCORED_CTE}
SELECT model, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
  CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) AS accuracy
FROM labelled GROUP BY model
"""


def _class_metrics(c: int) -> dict[str, Column]:
    precision = _ratio(F.col(f"tp_{c}"), F.col(f"predicted_{c}"))
    recall = _ratio(F.col(f"tp_{c}"), F.col(f"support_{c}"))
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1}


def per_class_metrics(scored: DataFrame) -> DataFrame:
    counts = class_counts(scored)
    rows = []
    for c in (0, 1):
        m = _class_metrics(c)
        rows.append(F.struct(F.lit(c).alias("class"), F.col(f"support_{c}").alias("support"),
                             F.col(f"predicted_{c}").alias("predicted"), F.col(f"tp_{c}").alias("tp"),
                             m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1")))
    return counts.select("model", F.inline(F.array(*rows)))


_PER_CLASS_SQL_BODY = f"""
WITH {SCORED_CTE},
models AS (SELECT DISTINCT model FROM labelled),
classes AS (SELECT * FROM (VALUES (0), (1)) AS t(class)),
k AS (
  SELECT m.model, classes.class,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model AND l.label = classes.class) AS support,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model AND l.prediction = classes.class) AS predicted,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model AND l.label = classes.class
       AND l.prediction = classes.class) AS tp,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model) AS n
  FROM models m CROSS JOIN classes
),
p AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / support END AS recall
  FROM k
),
pc AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM p
)"""

PER_CLASS_METRICS_SQL = _PER_CLASS_SQL_BODY + """
SELECT model, CAST(class AS INTEGER) AS class, support, predicted, tp, precision, recall, f1 FROM pc
"""


def weighted_metrics(scored: DataFrame) -> DataFrame:
    """Class-weighted precision, recall and F1 (each class weighted by its support share);
    F1 is weighted per class, not derived from the weighted precision and recall."""
    counts = class_counts(scored)
    out = {}
    for name in ("precision", "recall", "f1"):
        out[name] = sum((F.col(f"support_{c}") / F.col("n")) * _class_metrics(c)[name] for c in (0, 1))
    return counts.select("model", *[v.alias(k) for k, v in out.items()])


WEIGHTED_METRICS_SQL = _PER_CLASS_SQL_BODY + """
SELECT model, sum(CAST(support AS DOUBLE) / n * precision) AS precision,
  sum(CAST(support AS DOUBLE) / n * recall) AS recall, sum(CAST(support AS DOUBLE) / n * f1) AS f1
FROM pc GROUP BY model
"""


def score_steps(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Positives and negatives per (model, distinct score): tied scores form one step."""
    lab = F.col("label")
    return labelled_only(scored).groupBy("model", F.col(score_col).alias("score")).agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg"))


def _roc_running(steps: DataFrame, ranges: int | None) -> DataFrame:
    return running_totals(steps, ["model"], "score", ["pos", "neg"], descending=True, ranges=ranges)


def roc_curve(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per model: the origin (point 0, null threshold) and one point per distinct score in
    falling order, with the true and false positive rates of scores at least that high."""
    steps = written(score_steps(scored), "score-steps")
    points = _roc_running(steps, ranges).select(
        "model", F.col("_position").cast("int").alias("point"), F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), F.col("_group_neg")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("_group_pos")).alias("tpr"))
    origin = steps.select("model").distinct().select(
        "model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


ROC_CURVE_SQL = f"""
WITH {SCORED_CTE},
s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM labelled GROUP BY 1, 2),
r AS (
  SELECT model, score,
    CAST(row_number() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER) AS point,
    sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp,
    sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cn,
    sum(pos) OVER (PARTITION BY model) AS p, sum(neg) OVER (PARTITION BY model) AS n
  FROM s
)
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM (SELECT DISTINCT model FROM s)
UNION ALL
SELECT model, point, score AS threshold,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST(cn AS DOUBLE) / n END AS fpr,
  CASE WHEN p = 0 THEN 0.0 ELSE CAST(cp AS DOUBLE) / p END AS tpr
FROM r
"""


def _auc_from_steps(rt: DataFrame) -> DataFrame:
    """Trapezoid area: each negative step adds its width times the mean height of its
    edges, which equals the share of positive-negative pairs ranked right (ties 1/2)."""
    above = F.col("cum_pos") - F.col("pos")
    area = F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0))
    return rt.groupBy("model").agg(
        F.max("_group_pos").alias("n_pos"), F.max("_group_neg").alias("n_neg"), F.sum(area).alias("_area"))


def roc_auc(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC per model; null when a class is absent."""
    agg = _auc_from_steps(_roc_running(written(score_steps(scored), "score-steps"), ranges))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select("model", "n_pos", "n_neg", auc.alias("auc"))


_AUC_SQL_BODY = f"""
WITH {SCORED_CTE},
s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM labelled GROUP BY 1, 2),
r AS (
  SELECT model, pos, neg,
    sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) - pos AS above
  FROM s
),
auc AS (
  SELECT model, sum(pos) AS n_pos, sum(neg) AS n_neg,
    CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
         ELSE sum(neg * (above + pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM r GROUP BY model
)"""

ROC_AUC_SQL = _AUC_SQL_BODY + """
SELECT model, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg, auc FROM auc
"""


def roc_auc_binned(scored_with_raw: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC area of the raw class-1 score after grouping the sorted scores into at most
    `bins` consecutive bins of about equal row counts; one pass plus a tiny window.

    Bin edges are approximate row quantiles per model; ties always share a bin.
    """
    labelled = labelled_only(scored_with_raw)
    steps = score_steps(labelled, "raw_score")
    cuts = labelled.groupBy("model").agg(
        F.percentile_approx("raw_score", [i / bins for i in range(1, bins)], 10 * bins).alias("_cuts"))
    cuts = bounded_broadcast(written(cuts, "score-cuts"), 1000)
    binned = steps.join(cuts, "model").select(
        "model", "pos", "neg", count_below(F.col("_cuts"), F.col("score"), bins - 1).alias("bin"))
    per_bin = binned.groupBy("model", "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy("model").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rt = per_bin.select("model", "pos", "neg", F.sum("pos").over(w).alias("cum_pos"),
                        F.sum("pos").over(Window.partitionBy("model")).alias("_group_pos"),
                        F.sum("neg").over(Window.partitionBy("model")).alias("_group_neg"))
    agg = _auc_from_steps(rt)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select("model", auc.alias("auc_approx"))


def all_metrics(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Unrounded accuracy, weighted precision/recall/F1 and exact AUC, one row per value of
    `model`, which may be a struct of a model and whatever else tells its runs apart."""
    counts = class_counts(scored)
    metrics = counts.select(
        "model", "n", (F.col("correct") / F.col("n")).alias("accuracy"),
        *[sum((F.col(f"support_{c}") / F.col("n")) * _class_metrics(c)[m] for c in (0, 1)).alias(m)
          for m in ("precision", "recall", "f1")])
    return metrics.join(roc_auc(scored, ranges).select("model", "auc"), "model", "left")


def leaderboard(scored: DataFrame, catalog: DataFrame, digits: int = 4, ranges: int | None = None) -> DataFrame:
    """One row per model present: accuracy, weighted precision/recall/F1 and exact AUC,
    rounded half away from zero, with the catalog's listing order."""
    order = bounded_broadcast(catalog.select("model", F.col("listing_order").cast("int")), 100_000)
    joined = all_metrics(scored, ranges).join(order, "model", "left")
    return joined.select("model", "listing_order", "n",
                         *[F.round(m, digits).alias(m) for m in (*METRICS, "auc")])


def model_leaderboard(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    return leaderboard(scored, catalog).select("model", "listing_order", *METRICS, "auc")


_LEADERBOARD_SQL_BODY = _AUC_SQL_BODY + """,
acc AS (SELECT model, count(*) AS n, CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) AS accuracy
        FROM labelled GROUP BY model),
models AS (SELECT DISTINCT model FROM labelled),
classes AS (SELECT * FROM (VALUES (0), (1)) AS t(class)),
k AS (
  SELECT m.model, classes.class,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model AND l.label = classes.class) AS support,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model AND l.prediction = classes.class) AS predicted,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model AND l.label = classes.class
       AND l.prediction = classes.class) AS tp,
    (SELECT count(*) FROM labelled l WHERE l.model = m.model) AS n
  FROM models m CROSS JOIN classes
),
p AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / support END AS recall
  FROM k
),
pc AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM p
),
w AS (
  SELECT model, sum(CAST(support AS DOUBLE) / n * precision) AS precision,
    sum(CAST(support AS DOUBLE) / n * recall) AS recall, sum(CAST(support AS DOUBLE) / n * f1) AS f1
  FROM pc GROUP BY model
),
board AS (
  SELECT acc.model, CAST(c.listing_order AS INTEGER) AS listing_order, acc.n,
    round(acc.accuracy, 4) AS accuracy, round(w.precision, 4) AS precision, round(w.recall, 4) AS recall,
    round(w.f1, 4) AS f1, round(auc.auc, 4) AS auc
  FROM acc JOIN w USING (model) LEFT JOIN auc USING (model) LEFT JOIN model_catalog c ON c.model = acc.model
)"""

MODEL_LEADERBOARD_SQL = _LEADERBOARD_SQL_BODY + """
SELECT model, listing_order, accuracy, precision, recall, f1, auc FROM board
"""


def model_comparison(board: DataFrame) -> DataFrame:
    """The model-by-metric series behind the comparison chart (AUC excluded)."""
    return board.select("model", *METRICS).unpivot(["model"], list(METRICS), "metric", "value")


MODEL_COMPARISON_SQL = _LEADERBOARD_SQL_BODY + """
SELECT model, metric, value FROM board
UNPIVOT (value FOR metric IN (accuracy, precision, recall, f1))
"""


def best_model(board: DataFrame) -> DataFrame:
    """The single model with the highest rounded F1; ties go to the smaller listing order."""
    ranked = board.orderBy(F.col("f1").desc(), F.col("listing_order").asc_nulls_last(), F.col("model").asc())
    return ranked.limit(1).select("model", "f1", "auc")


BEST_MODEL_SQL = _LEADERBOARD_SQL_BODY + """
SELECT model, f1, auc FROM board ORDER BY f1 DESC, listing_order ASC NULLS LAST, model LIMIT 1
"""


def with_best_flag(board: DataFrame) -> DataFrame:
    """Mark exactly one row of a (small) leaderboard as the best."""
    w = Window.partitionBy().orderBy(F.col("f1").desc(), F.col("listing_order").asc_nulls_last(),
                                     F.col("model").asc())
    return board.withColumn("is_best", F.row_number().over(w) == 1)


def scored_coverage(model_scores: DataFrame) -> DataFrame:
    """Per model: rows, distinct applications, repeated rows, missing labels and
    probabilities, and predictions other than 0 or 1 — every stored row counted."""
    copies = model_scores.groupBy(*model_scores.columns).agg(F.count(F.lit(1)).alias("_copies"))
    c = F.col("_copies")
    per_app = copies.groupBy("model", "application_id").agg(
        F.sum(c).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("label").isNull(), c).otherwise(0)).alias("null_label"),
        F.sum(F.when(F.col("probability").isNull(), c).otherwise(0)).alias("no_probability"),
        F.sum(F.when(~F.col("prediction").isin(0.0, 1.0), c).otherwise(0)).alias("bad_prediction"))
    return per_app.groupBy("model").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_applications"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeat_rows"),
        F.sum("null_label").alias("n_null_label"), F.sum("no_probability").alias("n_no_probability"),
        F.sum("bad_prediction").alias("n_bad_prediction"))


SCORED_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores),
dn AS (SELECT model, count(*) AS n_distinct FROM d GROUP BY model)
SELECT s.model, count(*) AS n_rows, count(DISTINCT application_id) AS n_applications,
  count(*) - max(dn.n_distinct) AS n_repeat_rows,
  count(*) FILTER (WHERE label IS NULL) AS n_null_label,
  count(*) FILTER (WHERE probability IS NULL) AS n_no_probability,
  count(*) FILTER (WHERE prediction NOT IN (0.0, 1.0)) AS n_bad_prediction
FROM model_scores s JOIN dn USING (model) GROUP BY s.model
"""


def misclassified_applications(scored: DataFrame, current: DataFrame) -> DataFrame:
    """Wrongly classified holdout rows with the applicant attributes behind the decision.

    Left join on the application key: the current-record window already partitions the
    applications by that key, so only the (smaller) error side is shuffled for the join.
    """
    wrong = labelled_only(scored).where(F.col("prediction") != F.col("label"))
    attrs = current.select("application_id", "credit_history", "property_area", "loan_amount", "status")
    return wrong.join(attrs, "application_id", "left").select(
        "application_id", "model", "label", "prediction", "score",
        "credit_history", "property_area", "loan_amount", "status")


MISCLASSIFIED_APPLICATIONS_SQL = f"""
WITH {SCORED_CTE}, {CURRENT_APPLICATIONS_CTE}
SELECT l.application_id, l.model, l.label, l.prediction, l.score,
  c.credit_history, c.property_area, c.loan_amount, c.status
FROM labelled l LEFT JOIN current_applications c USING (application_id)
WHERE l.prediction <> l.label
"""



def score_calibration(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per model and decile of its class-1 score: rows, approvals, approval share and score range.
    Tied scores share the decile of the lowest of them, so heavy ties can leave deciles out."""
    steps = written(score_steps(scored), "score-steps")
    rt = running_totals(steps, ["model"], "score", ["pos", "neg"], descending=False, ranges=ranges)
    n = F.col("pos") + F.col("neg")
    smaller, every = F.col("cum_pos") + F.col("cum_neg") - n, F.col("_group_pos") + F.col("_group_neg")
    return (rt.withColumn("n_rows", n).withColumn("decile", (F.floor(10 * smaller / every) + 1).cast("int"))
            .groupBy("model", "decile").agg(
                F.sum("n_rows").alias("n"), F.sum("pos").alias("n_approved"), (F.sum("pos") / F.sum("n_rows")).alias("approval_share"),
                F.min("score").alias("min_score"), (F.sum(F.col("score") * F.col("n_rows")) / F.sum("n_rows")).alias("mean_score"),
                F.max("score").alias("max_score")))


SCORE_CALIBRATION_SQL = f"""
WITH {SCORED_CTE},
d AS (SELECT model, score, label, CAST(1 + floor(10.0 * (rank() OVER (PARTITION BY model ORDER BY score) - 1)
        / count(*) OVER (PARTITION BY model)) AS INTEGER) AS decile FROM labelled)
SELECT model, decile, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_approved,
  count(*) FILTER (WHERE label = 1) / count(*) AS approval_share, min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score
FROM d GROUP BY 1, 2
"""


def holdout_metrics_by_branch(scored: DataFrame, current: DataFrame, ranges: int | None = None) -> DataFrame:
    """Accuracy and exact ROC AUC of each model per branch, with the branch's share of the model's
    rows. Applications without a known branch form one group."""
    located = labelled_only(scored).join(current.select("application_id", "branch_id"), "application_id", "left")
    steps = written(located.groupBy("model", "branch_id", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
        F.count_if(F.col("label") == F.col("prediction")).alias("right")), "branch-score-steps")
    rt = running_totals(steps, ["model", "branch_id"], "score", ["pos", "neg"], descending=True, ranges=ranges)
    area = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    sums = rt.groupBy("model", "branch_id").agg(F.sum("pos").alias("p"), F.sum("neg").alias("q"), F.sum("right").alias("right"),
                                                F.sum(area).alias("area")).withColumn("n", F.col("p") + F.col("q"))
    # One row per model and branch is left for this window.
    return sums.select("model", "branch_id", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("model"))).alias("row_share"),
                       (F.col("right") / F.col("n")).alias("accuracy"),
                       F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("area") / (F.col("p").cast("double") * F.col("q"))).alias("auc"))


def prediction_fairness(scored: DataFrame, current: DataFrame) -> DataFrame:
    """How each model treats the groups of every reviewed attribute: rows, predicted and observed
    approval shares, error rates, and the predicted share relative to the best-treated group.

    Spellings are canonical; applications without a recognised value form one null group, which
    has no relative share. A ratio without a denominator is null.
    """
    known = current.select("application_id", *[canonical(a, CANONICAL_VALUES[a]).alias(a) for a in REVIEWED_ATTRIBUTES])
    groups = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in REVIEWED_ATTRIBUTES]))
    approved, predicted = F.col("label") == 1, F.col("prediction") == 1
    counts = (labelled_only(scored).join(known, "application_id", "left").select("model", "label", "prediction", groups)
              .groupBy("model", "attribute", "group_value")
              .agg(F.count("*").alias("n"), F.count_if(predicted).alias("selected"), F.count_if(approved).alias("approved"),
                   F.count_if(predicted & approved).alias("hits")))

    def share(part: Column, whole: Column) -> Column:
        return F.try_divide(part.cast("double"), whole.cast("double"))

    n, selected, good, hits = (F.col(c) for c in ("n", "selected", "approved", "hits"))
    rates = counts.select("model", "attribute", "group_value", "n", share(selected, n).alias("selection_rate"),
                          share(good, n).alias("approval_rate"), share(hits, good).alias("true_positive_rate"),
                          share(selected - hits, n - good).alias("false_positive_rate"))
    # A handful of groups per model is left for this window.
    named = F.when(F.col("group_value").isNotNull(), F.col("selection_rate"))
    best = F.max(named).over(Window.partitionBy("model", "attribute"))
    return rates.withColumn("impact_ratio", F.try_divide(named, best))


PREDICTION_FAIRNESS_SQL = f"""
WITH {SCORED_CTE}, {CURRENT_APPLICATIONS_CTE},
known AS (SELECT application_id, {", ".join(canonical_sql(a) for a in REVIEWED_ATTRIBUTES)} FROM current_applications),
cells AS (
  {" UNION ALL ".join(f"SELECT model, '{a}' AS attribute, {a} AS group_value, label, prediction FROM labelled LEFT JOIN known USING (application_id)"
                      for a in REVIEWED_ATTRIBUTES)}
),
rates AS (
  SELECT model, attribute, group_value, count(*) AS n, avg(prediction) AS selection_rate, avg(label) AS approval_rate,
    avg(prediction) FILTER (WHERE label = 1) AS true_positive_rate, avg(prediction) FILTER (WHERE label = 0) AS false_positive_rate
  FROM cells GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN group_value IS NOT NULL THEN selection_rate / nullif(
    max(selection_rate) FILTER (WHERE group_value IS NOT NULL) OVER (PARTITION BY model, attribute), 0) END AS impact_ratio
FROM rates
"""


HOLDOUT_METRICS_BY_BRANCH_SQL = f"""
WITH {SCORED_CTE}, {CURRENT_APPLICATIONS_CTE},
l AS (SELECT model, branch_id, label, prediction, score FROM labelled LEFT JOIN current_applications USING (application_id)),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model, branch_id, score) - 1) / 2.0 AS mean_rank
      FROM l WINDOW w AS (PARTITION BY model, branch_id ORDER BY score)),
b AS (SELECT model, branch_id, count(*) AS n, avg(CAST(label = prediction AS INTEGER)) AS accuracy,
        CAST(sum(label) AS DOUBLE) AS p, sum(mean_rank) FILTER (WHERE label = 1) AS ranks FROM r GROUP BY 1, 2)
SELECT model, branch_id, n, n / sum(n) OVER (PARTITION BY model) AS row_share, accuracy,
  CASE WHEN p > 0 AND p < n THEN (ranks - p * (p + 1) / 2) / (p * (n - p)) END AS auc
FROM b
"""
