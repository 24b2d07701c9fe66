"""Quality rules: plain counts, and a log-likelihood ratio between trusted text and the whole corpus.

Words and pairs of words are hashed into a fixed number of buckets. Two multinomials are counted over
them, one over documents that people marked as good and one over all documents. A document's score is
the mean log ratio of its words and pairs. Trusted prose scores about zero; text of another kind
(symbols, shouting, tables) is common in the corpus but rare in trusted text and scores far lower.
Every document is scored, and one threshold decides for all. It is set from every document that is clearly
labelled as good or bad. For this, a good one is scored against the other good ones only, its own words
taken out of the target multinomial, so that the threshold holds for documents without a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vidpulse.llm.blocks import store, total_vector
from vidpulse.llm.hashing import Words, lines, mix, slices, windows, words

#: Buckets of hashed words and of hashed pairs. Tasks send two vectors of this length, whatever they read.
BUCKETS = 1 << 17
#: Added to a bucket's count in trusted text and to the count expected there, so rare words say little.
PRIOR_COUNT = 1.0
#: Share of good and of bad documents that are left out as odd ones when the threshold is set.
ODD_SHARE = 0.01
#: Scores are rounded down to a multiple of 1 / SCORE_STEPS to find the threshold, so that a task counts a bounded number of them.
SCORE_STEPS = 10_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SCORES_DDL = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES) + ", score double, score_apart double"


@dataclass(frozen=True)
class Counts:
    """How often the words and pairs of every bucket occur in trusted documents, and in all."""

    trusted: np.ndarray
    corpus: np.ndarray

    def ratios(self) -> np.ndarray | None:
        """The log ratio of every bucket. None if no document is trusted."""
        total = self.trusted.sum()
        if not total:
            return None
        expected = self.corpus * (total / self.corpus.sum())
        return np.log((self.trusted + PRIOR_COUNT) / (expected + PRIOR_COUNT)).astype(np.float32)


@dataclass(frozen=True)
class Rules:
    """The log ratio of every bucket, and the least score of a kept document. Without ratios the counts decide."""

    ratios: np.ndarray | None = None
    least_score: float = -np.inf


def _buckets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, then of all pairs of consecutive words, and the row of each."""
    pairs, first = windows(found, 2)
    shift = np.uint64(65 - BUCKETS.bit_length() + 1)
    buckets = np.concatenate([mix(found.hash + np.uint64(1)) >> shift, (pairs >> shift) + np.uint64(BUCKETS // 2)])
    return buckets.astype(np.int64), np.concatenate([found.row, found.row[first]])


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Numbers of words and pairs per bucket: first in trusted documents, then in all."""
    trusted, corpus = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            buckets, row = _buckets(words(part["text"]))
            corpus += np.bincount(buckets, minlength=BUCKETS)
            trusted += np.bincount(buckets[part["trusted"].to_numpy(zero_copy_only=False)[row]], minlength=BUCKETS)
    return np.concatenate([trusted, corpus])


def counted(documents: DataFrame, trusted: DataFrame) -> Counts:
    """Counts over all documents and over those whose doc_id is in `trusted` (once each)."""
    # A hash join holds each task's trusted ids and lets texts pass unsorted, so it spills nothing.
    marks = trusted.select("doc_id", F.lit(True).alias("mark")).hint("shuffle_hash")
    marked = documents.select("doc_id", "text").join(marks, "doc_id", "left")
    marked = marked.select("text", F.coalesce("mark", F.lit(False)).alias("trusted"))
    return Counts(*np.split(total_vector(marked, _count, 2 * BUCKETS), 2))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray | None:
    """The log ratio of every bucket, from all documents and all those whose doc_id is in `trusted` (once each).

    None if no document is trusted.
    """
    return counted(documents, trusted).ratios()


def _least_score(measured: DataFrame, labelled: DataFrame, good_score: str = "score") -> float:
    """The least score of a kept document, from measure() of all documents and the labelled ones.

    `good_score` names the column with the score of good documents.
    """
    scores = [(F.floor(F.col(c) * SCORE_STEPS) / SCORE_STEPS).alias(kind) for c, kind in ((good_score, "if_good"), ("score", "if_bad"))]
    scored = measured.where("not base_failed").select("doc_id", *scores).join(labelled, "doc_id")
    good, bad = scored.agg(F.percentile(F.when(F.col("good"), F.col("if_good")), F.lit(ODD_SHARE)),
                           F.percentile(F.when(~F.col("good"), F.col("if_bad")), F.lit(1 - ODD_SHARE))).first()
    if good is None:
        return -np.inf
    return good if bad is None else min(good, (good + bad) / 2)


def fitted(documents: DataFrame, labels: DataFrame) -> Rules:
    """The rules for a corpus (doc_id long, text string) of which some documents are labelled.

    All good documents give the target multinomial. They and the bad ones give the threshold: halfway
    between the lowest good and the highest bad scores, or the lowest good score where these overlap or
    nothing is labelled as bad.
    """
    labelled = judged(labels)
    counts = counted(documents, labelled.where("good"))
    ratios = counts.ratios()
    # All documents are scored and then joined, as shuffling scores takes far less than shuffling texts.
    return Rules() if ratios is None else Rules(ratios, _least_score(measure(documents, counts), labelled, "score_apart"))


def _per_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive starts."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[starts[1:]] - sums[starts[:-1]]


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur in their row before, and which occur in it more than once."""
    keys = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1][same]] = True
    return later, several


def _measure(batches: Iterator[pa.RecordBatch], counts: Counts | None) -> Iterator[pa.RecordBatch]:
    ratios = None if counts is None else counts.ratios()
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part["text"])
            scores = [pa.nulls(part.num_rows, pa.float64())] * 2
            if ratios is not None:
                scores = [pa.array(_score(found, ratios)), pa.array(_score_apart(found, counts), from_pandas=True)]
            yield pa.record_batch([part["doc_id"], *(pa.array(c, pa.int64()) for c in _measures(part, found)), *scores],
                                  names=["doc_id", *MEASURES, "score", "score_apart"])


def _keep(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part["text"])
            n_words, _, _, _, n_repeat_words = _measures(part, found)
            kept = (n_words >= MIN_WORDS) & (100 * n_repeat_words <= MAX_REPEATED_PERCENT * n_words)
            if rules.ratios is not None:
                kept &= _score(found, rules.ratios) >= rules.least_score
            yield part.filter(pa.array(kept))


def _measures(part: pa.RecordBatch, found: Words) -> list[np.ndarray]:
    """The measures of each row, whose words are given, in the order of MEASURES."""
    rows = part.num_rows
    in_word = np.zeros(len(found.data) + 1, np.int8)
    in_word[found.start] = 1
    in_word[found.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    line = lines(part["text"])
    worded = np.searchsorted(found.start, line.start) < np.searchsorted(found.start, line.end)
    again, _ = _repeats(line.hash[worded], line.row[worded])
    triples, first = windows(found, 3)
    _, several = _repeats(triples, found.row[first])
    covered = np.zeros(len(found.hash), bool)
    for offset in range(3):
        covered[first[several] + offset] = True
    return [
        found.counts,
        _per_row(in_word & (found.data & 0xC0 != 0x80), found.row_starts),
        _per_row(_IS_SYMBOL[found.data], found.row_starts),
        np.bincount(line.row[worded][again], minlength=rows),
        np.bincount(found.row[covered], minlength=rows),
    ]


def _score(found: Words, ratios: np.ndarray) -> np.ndarray:
    """The mean log ratio of each row's words and pairs (0 without words)."""
    buckets, row = _buckets(found)
    rows = len(found.row_starts) - 1
    return np.bincount(row, ratios[buckets], minlength=rows) / np.maximum(np.bincount(row, minlength=rows), 1)


def _score_apart(found: Words, counts: Counts) -> np.ndarray:
    """The score of each row, taken for a trusted one, by the other trusted documents (NaN without any)."""
    buckets, row = _buckets(found)
    rows = len(found.row_starts) - 1
    length = np.bincount(row, minlength=rows)
    others = counts.trusted.sum() - length
    keys, own = np.unique(row * BUCKETS + buckets, return_counts=True)
    row, buckets = np.divmod(keys, BUCKETS)
    target = np.maximum(counts.trusted[buckets] - own, 0)
    expected = counts.corpus[buckets] * (np.maximum(others, 0)[row] / counts.corpus.sum())
    sums = np.bincount(row, own * np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT)), minlength=rows)
    return np.where(others > 0, sums / np.maximum(length, 1), np.nan)


def _add_score(batches: Iterator[pa.RecordBatch], ratios: np.ndarray, keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            scored = part.append_column("score", pa.array(_score(words(part["text"]), ratios)))
            yield scored if keep_text else scored.drop_columns(["text"])


def with_scores(documents: DataFrame, ratios: np.ndarray | None, keep_text: bool = True) -> DataFrame:
    """Documents (text string) with their score, null without ratios. The text is left out unless keep_text is set."""
    kept = documents if keep_text else documents.drop("text")
    if ratios is None:
        return kept.withColumn("score", F.lit(None).cast("double"))
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return documents.mapInArrow(partial(_add_score, ratios=ratios, keep_text=keep_text), schema)


def measure(documents: DataFrame, counts: Counts | None) -> DataFrame:
    """One row per document: its measures, its scores, and whether it fails by its measures alone.

    Of a trusted document, score_apart is the score by the other trusted ones; it means nothing for others.
    Both are null without trusted documents. A null or empty text has no words and fails.
    """
    measured = documents.select("doc_id", "text").mapInArrow(partial(_measure, counts=counts), _SCORES_DDL)
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return measured.withColumn("base_failed", F.expr(failed))


def kept_documents(documents: DataFrame, rules: Rules) -> DataFrame:
    """The documents that rated() keeps, with their own columns. Text is read once and not shuffled."""
    rows = documents.withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(partial(_keep, rules=rules), rows.schema)


def judged(labels: DataFrame) -> DataFrame:
    """Documents on which all labels agree: good (true: good and not toxic; false: bad)."""
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("least"), F.max("quality").alias("most"), F.max("toxic").alias("toxic"))
    good = F.when(F.expr("least = 1 and toxic = 0"), True).when(F.col("most") == 0, False)
    return marks.select("doc_id", good.alias("good")).where("doc_id is not null and good is not null")


def rated(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """measure() and whether the rules, fitted on labelled documents, keep each document.

    Without trusted documents scores are null and the counts decide.
    """
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labelled = judged(labels)
    counts = counted(plain, labelled.where("good"))
    if counts.ratios() is None:
        return measure(plain, None).drop("score_apart").withColumn("kept", ~F.col("base_failed"))
    measured = store(measure(plain, counts), "measures")
    least = _least_score(measured, labelled, "score_apart")
    return measured.drop("score_apart").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents of a folder."""
    found = rated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", *MEASURES, "base_failed", "kept", "score")
