"""Feature encoding with Spark ML: category indexes, one-hot blocks, assembly and scaling.

Everything is fitted on training rows only and kept as one `FittedFeatures` object, which
is saved beside the models so that later scoring applies exactly the same preprocessing.

The feature vector has five numeric slots (amount, term, credit history, combined income,
income-to-loan ratio) followed by one one-hot block per categorical column. A block has
one slot per category seen in training, ordered by falling training count with ties by
ascending value; a null or unseen category is the dropped last index, i.e. all zeros.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.operators.prepare import FillValues, apply_fills, derived_columns, fit_fills
from creditlab.spec import LOAN_SPEC, NUMERIC_SLOTS, TableSpec


def _idx(c: str) -> str:
    return f"{c}_idx"


def _marked(c: str) -> str:
    return f"{c}_marked"


def _vec(c: str) -> str:
    return f"{c}_vec"


def with_slots(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the derived income columns if the feature vector has a slot for them."""
    return derived_columns(df) if {"combined_income", "income_loan_ratio"} & set(spec.numeric_slots) else df


def encoding_pipeline(spec: TableSpec = LOAN_SPEC, scale: bool = True) -> Pipeline:
    """One multi-column indexer and encoder, the assembler and (optionally) the scaler."""
    cats = list(spec.categorical)
    # Spark ML can't name a slot after an empty string, so values are indexed behind a mark.
    marked = ", ".join(f"concat('=', `{c}`) AS `{_marked(c)}`" for c in cats)
    stages = [
        SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__"),
        StringIndexer(inputCols=[_marked(c) for c in cats], outputCols=[_idx(c) for c in cats],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        # The indexer's extra "unknown" index is the dropped last category: all zeros.
        OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_vec(c) for c in cats], dropLast=True),
        VectorAssembler(inputCols=[*spec.numeric_slots, *[_vec(c) for c in cats]], outputCol="raw_features",
                        handleInvalid="keep"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    return Pipeline(stages=stages)


@dataclass
class FittedFeatures:
    """Fill values plus the fitted encoding pipeline and the name of every vector slot."""

    fills: FillValues | None
    model: PipelineModel
    slot_names: list[str]
    spec: TableSpec = LOAN_SPEC

    def prepare(self, df: DataFrame) -> DataFrame:
        """Fill (when fitted with fills), then derive income and ratio."""
        filled = apply_fills(df, self.fills) if self.fills is not None else df
        return with_slots(filled, self.spec)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.prepare(df))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/pipeline")
        # The active session is per thread; a save running in a worker thread uses the default.
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        meta = {"means": self.fills.means if self.fills else None,
                "modes": self.fills.modes if self.fills else None,
                "slot_names": self.slot_names}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: TableSpec = LOAN_SPEC) -> FittedFeatures:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        fills = None if meta["means"] is None else FillValues(meta["means"], meta["modes"])
        return cls(fills, PipelineModel.load(f"{path}/pipeline"), meta["slot_names"], spec)


def slot_names_of(model: PipelineModel, spec: TableSpec = LOAN_SPEC) -> list[str]:
    labels = model.stages[1].labelsArray
    names = list(spec.numeric_slots)
    for c, values in zip(spec.categorical, labels):
        names += [f"{c}{v}" for v in values]
    return names


def fit_features(train: DataFrame, spec: TableSpec = LOAN_SPEC, impute: bool = True,
                 scale: bool = True) -> FittedFeatures:
    """Fit fills (optional), indexer, encoder and scaler on training rows only."""
    fills = fit_fills(train, spec) if impute else None
    prepared = with_slots(apply_fills(train, fills) if fills is not None else train, spec)
    model = encoding_pipeline(spec, scale).fit(prepared)
    return FittedFeatures(fills, model, slot_names_of(model, spec), spec)


def long_slots(encoded: DataFrame, vector_col: str, names: list[str], keep=("application_id",)) -> DataFrame:
    """One row per (row, slot) with the slot's feature name and value."""
    exploded = encoded.select(*keep, F.posexplode(vector_to_array(F.col(vector_col))).alias("slot", "value"))
    name_array = F.array(*[F.lit(n) for n in names])
    return exploded.select(*keep, F.col("slot").cast("int").alias("slot"),
                           F.element_at(name_array, F.col("slot") + 1).alias("feature"), "value")


def category_index_rows(encoded: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """One row per (application, categorical column): the value as stored and its index."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                      F.col(_idx(c)).cast("int").alias("category_index")) for c in spec.categorical]
    return encoded.select(spec.key, F.inline(F.array(*cells)))


def _indicator_cell(column: str):
    def cell(value, slot):
        return F.struct(F.lit(column).alias("column_name"), slot.alias("slot"), value.cast("int").alias("value"))
    return cell


def one_hot_rows(encoded: DataFrame, spec: TableSpec = LOAN_SPEC) -> DataFrame:
    """One row per (application, categorical column, slot) with a 0/1 indicator."""
    blocks = [F.transform(vector_to_array(F.col(_vec(c))), _indicator_cell(c)) for c in spec.categorical]
    return encoded.select(spec.key, F.inline(F.concat(*blocks)))


def slot_table(spark: SparkSession, fitted: FittedFeatures) -> DataFrame:
    """The fitted slot names as a table: numeric slots first, then one-hot slots."""
    rows = []
    for i, name in enumerate(fitted.slot_names):
        source = name.split("=", 1)[0]
        rows.append((i, name, source, "numeric" if i < len(NUMERIC_SLOTS) else "one_hot"))
    return spark.createDataFrame(rows, "slot int, feature string, source_column string, kind string")


def _sql_union(template: str, columns) -> str:
    return "\n  UNION ALL ".join(template.format(c=c, i=i) for i, c in enumerate(columns))


def _sql_mode(c: str) -> str:
    return (f"(SELECT {c} FROM train WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE C LIMIT 1)")


def _sql_encoding_ctes(filled: bool) -> str:
    """DuckDB CTEs for training rows, (filled) categorical values, their indexes and slots.

    `filled` fills the mode-filled categoricals with training modes before indexing.
    """
    from creditlab.operators.prepare import LABELLED_SPLIT_CTE

    cats = LOAN_SPEC.categorical
    value = "coalesce(t.{c}, m.{c})" if filled else "t.{c}"
    mode_cols = ", ".join(f"{_sql_mode(c)} AS {c}" for c in LOAN_SPEC.mode_filled) or "1 AS none"
    value_of = {c: (value.format(c=c) if c in LOAN_SPEC.mode_filled else f"t.{c}") for c in cats}
    train_long = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS col_pos, {value_of[c]} AS value FROM train t, modes m"
        for i, c in enumerate(cats))
    rows_long = "\n  UNION ALL ".join(
        f"SELECT t.application_id, '{c}' AS column_name, {value_of[c]} AS value FROM rows t, modes m"
        for c in cats)
    return f"""WITH {LABELLED_SPLIT_CTE},
train AS (SELECT * FROM split_rows WHERE split = 'train'),
modes AS (SELECT {mode_cols}),
train_long AS (
  {train_long}
),
idx AS (
  SELECT column_name, value,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value COLLATE C) - 1 AS INTEGER)
      AS category_index
  FROM train_long WHERE value IS NOT NULL GROUP BY 1, 2
),
cols AS (SELECT DISTINCT column_name, col_pos FROM train_long),
k AS (
  SELECT c.column_name, c.col_pos, CAST(count(i.value) AS INTEGER) AS k
  FROM cols c LEFT JOIN idx i USING (column_name) GROUP BY 1, 2
),
offsets AS (
  SELECT column_name, k, CAST({len(NUMERIC_SLOTS)} + coalesce(sum(k) OVER (
    ORDER BY col_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS first_slot
  FROM k
),
slot_names AS (
  {_sql_union("SELECT {i} AS slot, '{c}' AS feature, '{c}' AS source_column, 'numeric' AS kind", NUMERIC_SLOTS)}
  UNION ALL
  SELECT o.first_slot + i.category_index, i.column_name || '=' || i.value, i.column_name, 'one_hot'
  FROM idx i JOIN offsets o USING (column_name)
)"""


def _sql_rows_long(source: str, filled: bool) -> str:
    cats = LOAN_SPEC.categorical
    fill = "coalesce(t.{c}, m.{c})"
    parts = []
    for c in cats:
        v = fill.format(c=c) if (filled and c in LOAN_SPEC.mode_filled) else f"t.{c}"
        parts.append(f"SELECT t.application_id, '{c}' AS column_name, {v} AS value FROM {source} t, modes m")
    return "\n  UNION ALL ".join(parts)


CATEGORY_INDEX_SQL = _sql_encoding_ctes(filled=False) + f""",
cur_long AS (
  {_sql_rows_long("current_applications", filled=False)}
)
SELECT c.application_id, c.column_name, c.value, coalesce(i.category_index, k.k) AS category_index
FROM cur_long c JOIN k USING (column_name) LEFT JOIN idx i ON i.column_name = c.column_name AND i.value = c.value
"""

ONE_HOT_ENCODE_SQL = _sql_encoding_ctes(filled=False) + f""",
cur_long AS (
  {_sql_rows_long("current_applications", filled=False)}
),
slots AS (SELECT column_name, CAST(unnest(range(k)) AS INTEGER) AS slot FROM k)
SELECT c.application_id, c.column_name, s.slot,
  CASE WHEN i.category_index = s.slot THEN 1 ELSE 0 END AS value
FROM cur_long c JOIN slots s USING (column_name)
LEFT JOIN idx i ON i.column_name = c.column_name AND i.value = c.value
"""

FEATURE_SLOT_NAMES_SQL = _sql_encoding_ctes(filled=True) + """
SELECT CAST(slot AS INTEGER) AS slot, feature, source_column, kind FROM slot_names
"""


def _sql_feature_values(source: str, filled: bool) -> str:
    """(application_id, slot, feature, value) of the unscaled vector for rows of `source`."""
    if filled:
        means = ", ".join(
            f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS {c}"
            for c in LOAN_SPEC.numeric)
        num = {c: f"CASE WHEN t.{c} IS NULL OR isnan(CAST(t.{c} AS DOUBLE)) THEN mu.{c} "
                  f"ELSE CAST(t.{c} AS DOUBLE) END" for c in LOAN_SPEC.numeric}
        means_cte = f"mu AS (SELECT {means} FROM train)"
    else:
        num = {c: f"CAST(t.{c} AS DOUBLE)" for c in LOAN_SPEC.numeric}
        means_cte = "mu AS (SELECT 1 AS none)"
    income = f"({num['applicant_income']} + {num['coapplicant_income']})"
    numeric_values = {
        "loan_amount": num["loan_amount"], "loan_term": num["loan_term"],
        "credit_history": num["credit_history"], "combined_income": income,
        "income_loan_ratio": f"CASE WHEN {num['loan_amount']} > 0 THEN {income} / {num['loan_amount']} ELSE 0.0 END",
    }
    numeric_long = "\n  UNION ALL ".join(
        f"SELECT t.application_id, {i} AS slot, coalesce({numeric_values[c]}, 'NaN'::DOUBLE) AS value "
        f"FROM {source} t, mu" for i, c in enumerate(NUMERIC_SLOTS))
    return f""",
{means_cte},
vals_long AS (
  {_sql_rows_long(source, filled)}
),
values_unscaled AS (
  {numeric_long}
  UNION ALL
  SELECT v.application_id, o.first_slot + s.n,
    CASE WHEN i.category_index = s.n THEN 1.0 ELSE 0.0 END
  FROM vals_long v JOIN offsets o USING (column_name)
  JOIN (SELECT column_name, CAST(unnest(range(k)) AS INTEGER) AS n FROM k) s USING (column_name)
  LEFT JOIN idx i ON i.column_name = v.column_name AND i.value = v.value
)"""


ASSEMBLE_FEATURES_SQL = _sql_encoding_ctes(filled=False) + _sql_feature_values("current_applications", False) + """
SELECT v.application_id, CAST(v.slot AS INTEGER) AS slot, n.feature, v.value
FROM values_unscaled v JOIN slot_names n USING (slot)
"""

_SCALED_SQL_BODY = _sql_encoding_ctes(filled=True) + _sql_feature_values("split_rows", True) + """,
deviation AS (
  SELECT v.slot, stddev_samp(v.value) AS sd FROM values_unscaled v
  JOIN split_rows r USING (application_id) WHERE r.split = 'train' GROUP BY v.slot
),
scaled AS (
  SELECT v.application_id, CAST(v.slot AS INTEGER) AS slot, n.feature,
    CASE WHEN d.sd IS NULL OR d.sd = 0 THEN 0.0 ELSE v.value / d.sd END AS value
  FROM values_unscaled v JOIN slot_names n USING (slot) JOIN deviation d USING (slot)
)"""

SCALE_FEATURES_SQL = _SCALED_SQL_BODY + """
SELECT application_id, slot, feature, value FROM scaled
"""

FEATURE_PREPARATION_JOB_SQL = _SCALED_SQL_BODY + """
SELECT s.application_id, r.split, r.label, s.slot, s.feature, s.value
FROM scaled s JOIN split_rows r USING (application_id)
"""
