"""From raw documents to packed training sequences.

Stages run in order, each on everything its predecessor kept, written as Parquet in between.
All but the last return documents with their columns (doc_id, text, lang, source, n_chars).
Null texts count as empty, and extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm import mixing, packing, quality, repeats, simhash
from creditlab.plans.workspace import written
from creditlab.sources.tables import read_table


# Repeated passages of more than 50 words go. So many words of prose take 150 bytes at the very least:
# three a word with its space.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 150


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return docs.where(quality.fit(docs).rated("text")["score"] >= quality.KEEP_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows stay
    once. Documents without an id stay."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of more than 50 words that occur more than once; a text may
    end up empty."""
    columns = [F.col(c) for c in docs.columns if c not in ("text", "n_chars")]
    kept = repeats.remove_repeats(docs.select("doc_id", "text", F.struct(*columns).alias("row")), length=PASSAGE_BYTES,
                                  whole_characters=True, min_words=PASSAGE_WORDS)
    size = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return kept.select("row.*", F.col("kept").alias("text"), size.alias("n_chars")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them. Documents without words
    are not taken."""
    # Rows are known by all their values, as ids may be null or shared. Equal rows stand in for each other.
    row = F.struct("doc_id", F.xxhash64(*docs.columns).alias("values"))
    taken = written(mixing.mix(docs.select(row.alias("row"), "text", "source"), id_col="row").groupBy("row")
                    .agg(F.sum("repeats").alias("repeats"), F.count("*").alias("rows")).where("repeats > 0"), "rows-taken")
    known = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    single, equal = (known.join(taken.where(which), "row") for which in ("rows = 1", "rows > 1"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))
    return single.unionByName(equal.dropDuplicates(["row"])).select("doc", copies).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's token ids in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", without_near_duplicates),
    ("suffix-array dedup", without_repeats),
    ("mixing sources", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
