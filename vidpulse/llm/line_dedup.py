"""Deleting runs of lines that stand in an earlier document, or earlier in the same one.

A run is a line of at least 20 words, or two or more consecutive lines, blank ones aside. Comparing
every line with every other isn't needed. Lines are winnowed: of each two consecutive ones, the line with the smaller
hash is a fingerprint. Both copies of a repeated run choose the same lines, whatever stands around them, so
equal fingerprints meet in a join. From there a match is extended both ways, to the neighbours that
the line was chosen over. Neighbouring matches add up to the whole run.

The first occurrence of a run stays; documents are in order of doc_id (null last), then of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.blocks import store
from vidpulse.llm.hashing import lines, slices, words

LONG_LINE_WORDS = 20

#: A chosen line, and the lines before and after that it was chosen over (null: none), each with its number.
_DDL = "doc_id long, text_hash long, line long, number int, long_line boolean, before long, before_number int, after long, after_number int"
_SCHEMA = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[kind])
                     for name, kind in (field.split() for field in _DDL.split(", "))])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found, line = words(part["text"]), lines(part["text"])
            count = np.searchsorted(found.start, line.end) - np.searchsorted(found.start, line.start)
            number = np.arange(len(line.row)) - np.searchsorted(line.row, line.row)
            filled = count > 0
            hashes, row, number, long_line = line.hash[filled], line.row[filled], number[filled], count[filled] >= LONG_LINE_WORDS
            over_next, over_last = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
            window, first = row[1:] == row[:-1], hashes[:-1] <= hashes[1:]
            over_next[:-1], over_last[1:] = window & first, window & ~first
            chosen = np.flatnonzero(over_next | over_last | long_line)
            if not len(chosen):
                continue
            own, codes = pa.array(row[chosen]), hashes.view(np.int64)
            columns = [part["doc_id"].take(own), part["text_hash"].take(own), pa.array(codes[chosen]), pa.array(number[chosen], pa.int32()),
                       pa.array(long_line[chosen])]
            for step, wins in ((-1, over_last[chosen]), (1, over_next[chosen])):
                near = np.where(wins, chosen + step, 0)
                columns += [pa.array(codes[near], mask=~wins), pa.array(number[near], pa.int32(), mask=~wins)]
            yield pa.record_batch(columns, schema=_SCHEMA)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The line ranges to delete: doc_id, text_hash, and runs (an array of first and last line, from 0)."""
    rows = store(documents.select("doc_id", "text_hash", "text").mapInArrow(_fingerprints, _DDL), "fingerprints")
    met = rows.join(rows.groupBy("line").count().where("count > 1"), "line", "left_semi")
    # A match of a chosen line alone counts if it is long; else it must go on in a neighbour. Only the first place
    # of a line and its neighbour is looked for, so lines that stand everywhere don't make pairs of places.
    match = lambda side, near, first, last: F.struct(F.lit(side).alias("side"), near.alias("near"), first.alias("first_line"), last.alias("last_line"))
    number, nothing = F.col("number"), F.lit(0).cast("long")
    extended = F.array_compact(F.array(
        F.when(F.col("long_line"), match(0, nothing, number, number)),
        F.when(F.col("before").isNotNull(), match(-1, F.col("before"), F.col("before_number"), number)),
        F.when(F.col("after").isNotNull(), match(1, F.col("after"), number, F.col("after_number")))))
    matches = store(met.select("doc_id", "text_hash", "line", F.inline(extended)), "matches")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "first_line")
    key = ["line", "side", "near"]
    origin = matches.groupBy(*key).agg(F.min(place).alias("origin"), F.count("*").alias("n"))
    later = matches.join(origin.where("n > 1"), key).where(place > F.col("origin"))
    run = F.struct(F.col("first_line").alias("first"), F.col("last_line").alias("last"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(run).alias("runs"))


def _delete(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts, total, removed = part["text"].to_pylist(), [], []
            for i, runs in enumerate(part["runs"].to_pylist()):
                total.append(texts[i].count("\n") + 1 if texts[i] else 0)
                removed.append(0)
                if runs:
                    split, kept, at = texts[i].split("\n"), [], 0
                    for run in sorted(runs, key=lambda r: r["first"]):
                        kept += split[at : run["first"]]
                        at = max(at, run["last"] + 1)
                    kept += split[at:]
                    removed[-1] = len(split) - len(kept)
                    texts[i] = "\n".join(kept)
            yield pa.record_batch([part["document"], pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                                   pa.array(removed, pa.int64())], schema=schema)


def without_repeated_runs(documents: DataFrame) -> DataFrame:
    """The documents (struct column document, without text), their text without repeated runs, n_lines and n_removed.

    Every row stays, a null text stays null, and rows with the same doc_id and text count as one document.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    text = F.col("text").cast("string")
    rest = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"),
                            F.struct(*rest).alias("document"))
    runs = repeated_runs(rows).toDF("run_doc_id", "run_text_hash", "runs")
    joined = rows.join(runs, F.col("doc_id").eqNullSafe(F.col("run_doc_id")) & (F.col("text_hash") == F.col("run_text_hash")), "left")
    joined = joined.select("document", "text", "runs")
    out = joined.select("document", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(partial(_delete, schema=to_arrow_schema(out)), out)


def cleaned_documents(documents: DataFrame) -> DataFrame:
    """The same columns and rows, with repeated runs of lines deleted from text."""
    cleaned = without_repeated_runs(documents)
    return cleaned.select([F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without repeated runs of lines: doc_id, n_lines, n_removed, text."""
    cleaned = without_repeated_runs(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("document.doc_id", "n_lines", "n_removed", "text")
