"""How far the vocabularies of sources lie apart, within each language: an audit of a corpus by source.

Terms are indexed in one pass over the texts. A task counts postings (language, source, term) in memory
until that is full, then sends them on as a run sorted by term. Runs meet in shards by a hash of language
and term, where Spark's external sort merges them through a heap, and become frequencies. Rare terms go
there too. Two smoothed distributions are compared over all kept terms, also those that neither source
has: a closed form covers terms that one source lacks, and corrections for terms that both have are
summed while the merged postings stream by, so no pair of sources is sent once per term.

All arithmetic is on integers. For counts c of a term and N of all kept terms, and V kept terms, a term's
share is 1 + floor(10^9 (c + 2) / (N + 2 V)), and the difference of shares p and q is floor((p - q)^2 / (p + q)).

Null texts, languages and sources count as empty text. A source without terms still takes part. Every row is
a document, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.blocks import store
from vidpulse.llm.hashing import slices, words

#: A term is kept if at least this many documents of its language have it.
MIN_DOCUMENTS = 10
#: Most telling terms listed per source.
TOP_TERMS = 10
#: Postings that a task holds before it sends a run, and pairs of sources before it sends their sums.
HELD_POSTINGS = 400_000
HELD_PAIRS = 1_000_000

_LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_NOT_LETTERS = bytes(np.flatnonzero(~_LETTERS).tolist())
_KEY = ["lang", "source", "term"]
_RUN_DDL = "lang string, source string, term string, occurrences long, documents long"
_SUMS_DDL = "a long, b long, value long"


def _postings(part: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term, per language and source, in a slice of rows."""
    found = words(part["text"], breaks=_NOT_LETTERS)
    letters = _LOWER[found.data[_LETTERS[found.data]]]
    ends = np.concatenate([[0], np.cumsum(found.end - found.start)])
    terms = pa.LargeStringArray.from_buffers(len(found.start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    terms = terms.dictionary_encode()
    langs, sources = (part[name].dictionary_encode() for name in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    size = max(len(terms.dictionary), 1)
    in_row, counts = np.unique(found.row * size + terms.indices.to_numpy(), return_counts=True)
    row, term = np.divmod(in_row, size)
    key, place = np.unique(group[row] * size + term, return_inverse=True)
    group, term = np.divmod(key, size)
    lang, source = np.divmod(group, max(len(sources.dictionary), 1))
    occurrences = np.zeros(len(key), np.int64)
    np.add.at(occurrences, place, counts)
    return pa.table([langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                     terms.dictionary.take(pa.array(term)).cast(pa.string()), occurrences, np.bincount(place, minlength=len(key))],
                    names=[*_KEY, "occurrences", "documents"])


def _merged(held: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(held).group_by(_KEY).aggregate([("occurrences", "sum"), ("documents", "sum")])
    return sums.select([*_KEY, "occurrences_sum", "documents_sum"]).rename_columns([*_KEY, "occurrences", "documents"])


def _runs(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """Term-sorted runs of the postings of a task's rows, each made when the held postings fill their space."""
    held, count = [], 0
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            held.append(_postings(part))
            count += held[-1].num_rows
            if count >= room:
                held = [_merged(held)]
                count = held[0].num_rows
                if count >= room // 2:
                    yield from held[0].sort_by([(k, "ascending") for k in ("lang", "term", "source")]).to_batches(50_000)
                    held, count = [], 0
    if count:
        yield from _merged(held).sort_by([(k, "ascending") for k in ("lang", "term", "source")]).to_batches(50_000)


def frequencies(documents: DataFrame, room: int = HELD_POSTINGS) -> DataFrame:
    """Occurrences of every kept term per source that has it (lang, term, source, occurrences), and in its language."""
    term = Window.partitionBy("lang", "term")
    merged = documents.mapInArrow(partial(_runs, room=room), _RUN_DDL).repartition("lang", "term")
    merged = merged.withColumn("spread", F.sum("documents").over(term)).withColumn("in_lang", F.sum("occurrences").over(term))
    return merged.where(F.col("spread") >= MIN_DOCUMENTS).groupBy("lang", "term", "source", "in_lang").agg(
        F.sum("occurrences").alias("occurrences"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in units of 10^-9; null in a language without terms."""
    return F.when(terms > 0, F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"),
                                             (total + 2 * terms).cast("decimal(20,0)")) + 1)


def _apart(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def sources_of(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Every source of every language: id, its total and its share for absent terms, its language's terms and total."""
    langs = found.groupBy("lang", "term", "in_lang").count().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sources = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms", "lang_total"]).withColumn("id", F.monotonically_increasing_id())
    return sources.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms")))


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sums of values per pair of ids."""
    a, b, value = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((b, a))
    a, b, value = a[order], b[order], value[order]
    starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return a[starts], b[starts], np.add.reduceat(value, starts)


def _corrections(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """Sums per pair of sources over the terms that both have, for rows with the postings of one term each."""
    held, count = [], 0
    for batch in batches:
        ends = np.cumsum(batch["id"].value_lengths().to_numpy())
        source, share, absent = (batch[name].flatten().to_numpy() for name in ("id", "share", "absent"))
        later = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(source)) - 1  # partners after each posting
        chunk = np.cumsum(later) // room
        for rows in np.split(np.arange(len(source)), np.flatnonzero(np.diff(chunk)) + 1):
            left = np.repeat(rows, later[rows])
            if not len(left):
                continue
            firsts = np.repeat(np.cumsum(later[rows]) - later[rows], later[rows])
            right = left + 1 + np.arange(len(left)) - firsts
            value = (_difference(share[left], share[right]) - _difference(share[left], absent[right])
                     - _difference(absent[left], share[right]) + _difference(absent[left], absent[right]))
            held.append(_summed([(source[left], source[right], value)]))
            count += len(held[-1][0])
            if count >= room:
                held = [_summed(held)]
                count = len(held[0][0])
                if count >= room // 2:
                    yield pa.record_batch(list(held[0]), names=["a", "b", "value"])
                    held, count = [], 0
    if count:
        yield pa.record_batch(list(_summed(held)), names=["a", "b", "value"])


def between_sources(found: DataFrame, sources: DataFrame, room: int = HELD_PAIRS) -> DataFrame:
    """The difference of every two sources of a language, in both directions: lang, source, item, value."""
    shares = found.join(sources.select("lang", "source", "id", "total", "terms", "absent"), ["lang", "source"])
    shares = shares.withColumn("share", _share(F.col("occurrences"), F.col("total"), F.col("terms")))
    by_term = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("id", "share", "absent"))).alias("postings"))
    shared = by_term.where("size(postings) > 1").select("postings.id", "postings.share", "postings.absent").mapInArrow(
        partial(_corrections, room=room), _SUMS_DDL)

    others = sources.select("lang", F.col("source").alias("item"), F.col("id").alias("b"), F.col("absent").alias("absent_b"))
    own = shares.groupBy("lang", F.col("id").alias("a"), "share", "absent").agg(F.count("*").alias("n")).join(others, "lang").where("a != b")
    own = own.groupBy("a", "b").agg(F.sum(F.col("n") * (_apart("share", "absent_b") - _apart("absent", "absent_b"))).alias("value"))

    both_ways = F.explode(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value")))
    added = shared.unionByName(own).select(both_ways.alias("x")).select("x.*").groupBy("a", "b").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source", "terms", "absent", F.col("id").alias("a")).join(others, "lang").where("a != b")
    value = F.coalesce(F.col("terms") * _apart("absent", "absent_b"), F.lit(0)) + F.coalesce("value", F.lit(0))
    return pairs.join(added, ["a", "b"], "left").select("lang", "source", "item", value.alias("value"))


def telling_terms(found: DataFrame, sources: DataFrame) -> DataFrame:
    """The terms that a source has more often than its language as a whole: lang, source, item, value."""
    shares = found.join(sources, ["lang", "source"])
    shares = shares.withColumn("p", _share(F.col("occurrences"), F.col("total"), F.col("terms")))
    shares = shares.withColumn("q", _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")))
    return shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value"))


def differences(documents: DataFrame, held_postings: int = HELD_POSTINGS, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """The audit of `documents` (text, lang, source): lang, source, part, item, value, rank.

    Part `pair` ranks all other sources of the language by their difference, part `term` the first
    TOP_TERMS terms that set the source apart from its language. The two numbers bound a task's memory.
    """
    plain = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    found = store(frequencies(plain, held_postings), "frequencies")
    sources = store(sources_of(plain, found), "sources")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = between_sources(found, sources, held_pairs).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    terms = telling_terms(found, sources).select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
    return pairs.unionByName(terms.where(F.col("rank") <= TOP_TERMS))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder."""
    return differences(spark.read.parquet(f"{folder}/documents.parquet"))
