"""Runnable jobs over the tables of one folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm import graph_search, mixing, packing, quality, repeats, sharding, simhash, warc, whitening, wrappers
from creditlab.sources.tables import read_table


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return wrappers.extract(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    return mixing.mix(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(read_table(spark, base_dir, "documents"), "doc_id")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's archive record, as read back from the archives."""
    return warc.archived_pages(read_table(spark, base_dir, "pages"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth."""
    return graph_search.nearest(read_table(spark, base_dir, "embeddings"), every=20, k=20)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score and whether to keep it."""
    return quality.classify(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's token ids in training sequences."""
    return packing.pack(read_table(spark, base_dir, "documents"))


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document: sizes, a digest, and the text itself,
    in which a replacement mark stands for a character cut in two."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = F.octet_length("text").cast("long")
    return repeats.remove_repeats(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the four strongest components of all, whitened."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))
