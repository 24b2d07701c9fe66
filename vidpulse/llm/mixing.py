"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of a token budget by its weight; a source that would be repeated more than
twice stops there, and the others share the excess. A target of, say, 1.4 times its source's size
means every document once and a sample of 40 % of the words. The sample is Efraimidis-Spirakis:
each document draws an exponential key, divided by its quality weight, and the documents with the
smallest keys are taken until their summed sizes reach the budget.

A document's quality weight is how likely its words and word pairs are in trusted text, against the whole
corpus: the exponential of its score by the quality rules (see quality.py), from 0.1 to 1. Without trusted
documents all weigh 1.

Keys are sorted within bands of the key range, and only the band in which a source's budget ends is
ranked row by row. So a source with a third of all documents is not sorted in one task. How a source's keys are
distributed follows from how many documents have each weight, so its bands are even whatever these are. The draw is a
hash of the document, so a second run takes the same documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm import quality
from vidpulse.llm.blocks import store

#: Weights of the sources in code point order (null last), repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and how often a source is used at most.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
#: Rows in one band of keys, about.
BAND_ROWS = 20_000
#: Quality weights go from 1 / WEIGHTS to 1 in steps of that size.
WEIGHTS = 10
SEED = 17


def size_of(text: Column) -> Column:
    """Number of words (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weight_of(score: Column) -> Column:
    """A document's quality weight in tenths, from 1 to 10, from its mean log-likelihood ratio (null: 10)."""
    return F.coalesce(F.greatest(F.round(F.exp(F.least(score, F.lit(0.0))) * WEIGHTS), F.lit(1)), F.lit(WEIGHTS)).cast("int")


def trusted_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """What the quality weights are made of: log ratios of n-grams between documents labelled as good and all."""
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return quality.log_ratios(plain, quality.judged(labels).where("good"))


def with_keys(documents: DataFrame, ratios: np.ndarray | None = None, *others: str, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, source, size, weight, draw (key, then ties), and the other columns named."""
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", "source", size_of(text).alias("size"), F.xxhash64(text).alias("tie"),
                            F.xxhash64("doc_id", text, F.lit(seed)).alias("random"), text.alias("text"), *others)
    rows = quality.with_scores(rows, ratios, keep_text=False).withColumn("weight", weight_of(F.col("score")))
    uniform = (F.pmod("random", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    draw = F.struct((-F.log(uniform) * WEIGHTS / F.col("weight")).alias("key"), F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"), "tie")
    return rows.select("doc_id", "source", "size", "weight", draw.alias("draw"), *others)


def band_of(bands: Column, shares: Column) -> Column:
    """The band of a document's key, from 0; keys of higher bands are larger.

    ``shares`` says which share of the source's documents has each weight. Their keys are exponential, so this
    gives the share of keys below a given one, and bands of equal width in it hold about as many documents.
    """
    above = sum((shares[i] * F.exp(-F.col("draw.key") * (i + 1) / WEIGHTS) for i in range(WEIGHTS)), F.lit(0.0))
    return F.floor((1 - above) * bands)


def source_targets(keyed: DataFrame) -> DataFrame:
    """One row per source: source, source_size, target, and shares (of its documents that have each quality weight)."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    shares = F.array(*[F.count_if(F.col("weight") == i + 1) / F.count("*") for i in range(WEIGHTS)])
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), shares.alias("shares"))
    sources = store(sizes.withColumn("weight", weight), "sources")
    limit, level = MOST_EPOCHS * F.col("source_size"), None
    budget = MIX_SHARE * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # share what the full sources leave, until no more become full
        full = F.lit(False) if level is None else limit <= level * F.col("weight")
        spent, weights = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (budget - (spent or 0.0)) / weights if weights else level or 0.0
        if new == level or not weights:
            break
        level = new
    return sources.select("source", "source_size", "shares", F.least(limit, F.lit(float(level or 0)) * F.col("weight")).alias("target"))


def mixing_plan(keyed: DataFrame) -> DataFrame:
    """One row per source: its target, how many whole epochs it takes, and the last draw of its sample."""
    targets = source_targets(keyed).withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    bands = keyed.count() // BAND_ROWS + 1
    banded = keyed.join(targets.select("source", "shares").toDF("of", "shares"), F.col("source").eqNullSafe(F.col("of")))
    banded = banded.withColumn("band", band_of(F.lit(bands), F.col("shares"))).drop("of", "shares")
    before = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    sums = banded.groupBy("source", "band").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    wanted = targets.select("source", "rest").where("rest > 0").toDF("of", "rest")
    last = sums.join(wanted, F.col("source").eqNullSafe(F.col("of"))).where("before <= rest and words > 0")
    last = last.groupBy("source").agg(F.max(F.struct("band", "before", "rest")).alias("l")).select("source", "l.*")
    last = last.toDF("of", "last_band", "before", "rest")
    rows = banded.where("size > 0").join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("last_band")))
    sizes_before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("draw").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    taken = rows.withColumn("start", F.col("before") + sizes_before).where("start + size / 2 <= rest")
    # If the first document of the band is too long already, the sample ends with the band before.
    ends = taken.groupBy("source").agg(F.max("draw").alias("last_draw")).toDF("source_2", "last_draw")
    plan = targets.join(last.select("of", "last_band"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("source_2")), "left").drop("source_2")
    return store(plan.select("source", "source_size", "shares", "target", "epochs", "last_draw",
                             "last_band", F.lit(bands).alias("bands")), "mixing-plan")


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds to each document how often the mix takes it (copies), and its source's plan."""
    plan = plan.withColumnRenamed("source", "of")
    sampled = (band_of(F.col("bands"), F.col("shares")) < F.col("last_band")) | (F.col("draw") <= F.col("last_draw"))
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long"))


def mixture(documents: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (of its source), taken (words, repeats counted).

    Needs doc_id, text and source; `ratios` (see trusted_ratios) give the quality weights. A document without
    words takes none; a null source is a source of its own.
    """
    keyed = store(with_keys(documents, ratios), "draws")
    return with_copies(keyed, mixing_plan(keyed)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes it."""
    plan = mixing_plan(store(with_keys(documents, ratios), "draws"))
    rows = documents.select("doc_id", "text", "source", F.struct(*documents.columns).alias("document"))
    copies = with_copies(with_keys(rows, ratios, "document"), plan)  # drawn again, so that texts aren't shuffled
    taken = copies.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return taken.select([F.col(f"document.{c}").alias(c) for c in documents.columns])


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How the mix uses all documents of a folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mixture(documents, trusted_ratios(documents, spark.read.parquet(f"{folder}/labels.parquet")))
