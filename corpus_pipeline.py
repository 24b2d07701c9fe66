"""A training corpus from raw documents: quality rules, deduplication, mixing, tokens.

Each stage takes (spark, documents, folder) and returns a DataFrame; it works on all rows that the
stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import bpe, line_dedup, mixing, ngram_join, quality
from vidpulse.llm.blocks import store


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return quality.kept_documents(documents, quality.fitted(plain, labels))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Deletes runs of lines that stand in an earlier document, and documents of which nothing is left."""
    return line_dedup.cleaned_documents(documents).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return ngram_join.first_of_each_group(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents so that sources have their target weights."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing.mixed_documents(documents, mixing.trusted_ratios(documents, labels))


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix, and whether they decode to its text: doc_id, source, n_tokens, token_ids, decodes."""
    ranks = bpe.read_ranks()
    coded = bpe.decode(bpe.encode(documents.select("doc_id", "source", F.col("text").cast("string")), ranks), ranks)
    decodes = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", decodes.alias("decodes"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next begins."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = store(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
