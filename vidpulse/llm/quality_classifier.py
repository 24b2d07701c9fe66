"""A quality score for every document: logistic regression on hashed word n-grams.

Features of a text are its distinct words, pairs of words, and words and pairs reduced to their shape
(`Aaaa,` for `They,`), so that shouting, tables and symbols are known in any language. All are hashed into
2^BITS buckets. A pair of equal words has a bucket of its own, whatever the word, and so has a text without words.

The weights are learned by follow-the-regularised-leader updates, one document after another, in one
task that reads a stream of feature lists. They take labelled documents in the order of a hash of their
ids, at most UPDATES of them; fewer are gone through several times. A score is the logistic function of a
sparse dot product. Labels that are null or contradict each other aren't used. Without any usable label
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.hashing import mix, recoded, slices, windows, words

BITS = 18
#: Labelled documents learned from at most, and updates made at least where fewer are labelled (up to PASSES each).
UPDATES = 20_000
PASSES = 20
#: Learning rate, its damping, and the two penalties on weights.
RATE = 1.0
DAMPING = 1.0
SPARSITY = 0.01
SHRINKAGE = 0.01
#: Documents with this score or more are predicted to be good.
GOOD_SCORE = 0.7

#: Byte classes of a shape: capital, other letter, digit; symbols stand for themselves.
_SHAPES = np.array([65 if chr(c).isupper() and c < 128 else 97 if c >= 128 or chr(c).isalpha() else 48 if chr(c).isdigit() else c
                    for c in range(256)], np.uint8)
_EQUAL_PAIR, _NO_WORDS, _ALWAYS = 0, 1, 2


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of every row, sorted by row, and how many each row has."""
    found = words(texts)
    rows, buckets = [], []
    for kind, hashes in enumerate((found.hash, recoded(found, _SHAPES))):
        found.hash = hashes
        pairs, first = windows(found, 2)
        for part, values in ((2 * kind, hashes), (2 * kind + 1, pairs)):
            buckets.append((mix(values + np.uint64(part)) >> np.uint64(64 - BITS)).astype(np.int64))
        if kind == 0:
            buckets[-1][hashes[first] == hashes[first + 1]] = _EQUAL_PAIR
        rows += [found.row, found.row[first]]
    all_rows = np.arange(len(texts))
    rows += [np.flatnonzero(found.counts == 0), all_rows]
    buckets += [np.full(len(rows[-2]), _NO_WORDS), np.full(len(texts), _ALWAYS)]
    keys = np.unique(np.concatenate(rows) << BITS | np.concatenate(buckets))
    return keys & ((1 << BITS) - 1), np.bincount(keys >> BITS, minlength=len(texts))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            buckets, sizes = _features(part["text"])
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(buckets.astype(np.int32)))
            yield pa.record_batch([part["place"], part["good"], lists], names=["place", "good", "buckets"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow-the-regularised-leader updates over a stream of examples."""
    leaders, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        held = -(z - np.sign(z) * SPARSITY) / ((DAMPING + np.sqrt(n)) / RATE + SHRINKAGE)
        return np.where(np.abs(z) <= SPARSITY, 0, held)

    for batch in batches:
        flat, ends = batch["buckets"].flatten().to_numpy(), np.cumsum(batch["buckets"].value_lengths().to_numpy())
        for start, end, good in zip([0, *ends[:-1].tolist()], ends.tolist(), batch["good"].to_pylist()):
            at = flat[start:end]
            z, n, value = leaders[at], squares[at], (end - start) ** -0.5
            w = weights(z, n)
            slope = (_logistic(value * w.sum()) - good) * value
            grown = n + slope * slope
            leaders[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / RATE * w
            squares[at] = grown
    yield pa.record_batch([[weights(leaders, squares).astype(np.float32).tobytes()]], names=["weights"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def learned(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """The weight of every bucket, learned from the `documents` (doc_id, text) that `labels` (doc_id, quality) rate."""
    rated = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most and good in (0, 1) and doc_id is not null")
    sample = rated.select("doc_id", F.col("good").cast("long"), F.xxhash64("doc_id").alias("place")).orderBy("place", "doc_id").limit(UPDATES)
    texts = documents.join(F.broadcast(sample), "doc_id").select("place", "good", "text")
    passes = min(PASSES, max(1, UPDATES // max(sample.count(), 1)))
    examples = texts.mapInArrow(_examples, "place long, good long, buckets array<int>")
    examples = examples.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    examples = examples.repartition(1).sortWithinPartitions("turn", "place", "buckets").select("good", "buckets")
    found = examples.mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(1 << BITS, np.float32)


def _scores(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            buckets, sizes = _features(part["text"])
            sums = np.add.reduceat(weights[buckets].astype(np.float64), np.cumsum(sizes) - sizes)
            yield pa.record_batch([part["doc_id"], _logistic(sums / np.sqrt(sizes))], names=["doc_id", "score"])


def scored(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """The score (0 to 1, higher is better) and prediction for each row of `documents` (doc_id, text).

    `held_out` is a condition on doc_id: labels of these documents aren't learned from. Null texts count as
    empty. Each row has a score, also where ids are null or repeated.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weights = learned(plain, labels.where(~held_out))
    found = plain.mapInArrow(partial(_scores, weights=weights), "doc_id long, score double")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder; a quarter of the labels is held out to measure them."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return scored(documents, labels, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
