"""Removing passages that stand in an earlier document, or earlier in the same one, word by word.

A passage counts when a window of 20 consecutive words has occurred before. Windows are found by
level-wise doubling: first, runs of half that length that repeat anywhere; then only the places around
these are extended to the full length, and so on while candidates survive. On the lower levels it is
enough to look at one run in each stretch: the one with the smallest hash, which equal stretches share.

The lower levels only choose candidates, so 48 bits of a hash do there; the last level compares all 64.

On each level, blocks of documents send packed hashes to buckets and get back which of them repeat
(see blocks.py), so no text is compared with text, and a passage in a third of all documents is sent
once a block. Documents are in order of doc_id (null last), then of text; the first occurrence stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.blocks import batch_of, blocks, filled_buckets, joined, joined48, packed, packed48, store, tag_of
from vidpulse.llm.hashing import Words, slices, windows, words

WINDOW_WORDS = 20
#: Lengths that are tried before the full one: it is halved as long as it stays this long.
LEAST_WORDS = 10
#: Text per bucket. On each level a word sends 6 or 8 bytes of hash and its place at most.
BUCKET_BYTES = 12 << 20

_SENT = pa.schema([("bucket", pa.int64()), ("tag", pa.int64())] + [(n, pa.binary()) for n in ("hashes", "ids", "texts", "starts")])
_SENT_DDL = "bucket long, tag long, hashes binary, ids binary, texts binary, starts binary"
_FOUND = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("starts", pa.binary())])
_NO_ID = 2**63 - 1


def _smallest(hashes: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Marks the smallest hash of every `width` consecutive ones of a row (the first, if equal)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(len(hashes), bool)
    least = np.lib.stride_tricks.sliding_window_view(hashes, width).argmin(axis=1) + np.arange(count)
    chosen = np.zeros(len(hashes), bool)
    chosen[least[row[:count] == row[width - 1 :]]] = True
    return chosen


def _candidates(part: pa.RecordBatch, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word (in its row) of the runs of `length` words to compare on this level."""
    found: Words = words(part["text"])
    hashes, first = windows(found, length)
    row = found.row[first]
    use = np.ones(len(hashes), bool) if length == window else _smallest(hashes, row, window - length + 1)
    offset = np.concatenate([[0], np.cumsum(found.counts)])
    if "starts" in part.schema.names:  # repeats of half the length: only windows that hold one go on
        halves, of = joined(pa.chunked_array([part["starts"]]), np.int32)
        marked = np.zeros(len(found.hash) + 1, np.int64)
        marked[offset[of] + halves] = 1
        before = np.concatenate([[0], np.cumsum(marked)])
        half = length // 2
        use &= before[first + length - half + 1] > before[first]
    first, row = first[use], row[use]
    return hashes[use] if length == window else hashes[use] >> np.uint64(16), row, (first - offset[row]).astype(np.int32)


def _send(batches: Iterator[pa.RecordBatch], length: int, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    bits, pack = (64, packed) if length == window else (48, packed48)
    for block in blocks(batches, "text"):
        parts = []
        for part in slices(block, "text"):
            hashes, row, start = _candidates(part, length, window)
            ids = part["doc_id"].fill_null(_NO_ID).to_numpy()[row]
            parts.append((hashes, ids, part["text_hash"].to_numpy()[row], start))
        hashes, ids, texts, starts = (np.concatenate(x) for x in zip(*parts))
        if not len(hashes):
            continue
        order = np.lexsort((starts, texts, ids, hashes))
        hashes, ids, texts, starts = hashes[order], ids[order], texts[order], starts[order]
        differs = np.ones(len(hashes), bool)  # rows with the same doc_id and text are one document
        differs[1:] = (np.diff(starts) != 0) | (texts[1:] != texts[:-1]) | (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
        hashes, ids, texts, starts = hashes[differs], ids[differs], texts[differs], starts[differs]
        tag = tag_of(texts[np.concatenate([[True], texts[1:] != texts[:-1]])])
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        rows = []
        # A block's first copy of a run goes to its bucket, the others stay: they repeat in any case.
        rest = ~new
        if rest.any():
            rows.append((tag % buckets, tag, None, packed(ids[rest]), packed(texts[rest]), packed(starts[rest])))
        several = np.concatenate([rest[1:], [False]])[new]
        hashes, ids, texts, starts = hashes[new], ids[new], texts[new], starts[new]
        places = np.where(several, -1 - starts, starts).astype(np.int32)  # below 0: repeats within the block
        for bucket, (part,) in filled_buckets(buckets, bits, hashes):
            by_document = np.lexsort((starts[part], texts[part], ids[part])) + part.start
            rows.append((bucket, tag, pack(hashes[by_document]), packed(ids[by_document]), packed(texts[by_document]),
                         packed(places[by_document])))
        for at in range(0, len(rows), 200):
            yield batch_of(_SENT, rows[at : at + 200])


def _answer(table: pa.Table, later_only: bool) -> pa.Table:
    """In a bucket: which runs repeat; with later_only, which have an earlier copy."""
    from pyarrow.compute import is_null, is_valid

    known, sent = table.filter(is_null(table["hashes"])), table.filter(is_valid(table["hashes"]))
    hashes, row = joined(sent["hashes"], np.uint64) if later_only else joined48(sent["hashes"])
    ids, texts, places = (joined(sent[c], t)[0] for c, t in (("ids", np.int64), ("texts", np.int64), ("starts", np.int32)))
    several, starts = places < 0, np.where(places < 0, -1 - places, places).astype(np.int32)
    order = np.lexsort((starts, texts, ids, hashes))
    same = hashes[order][1:] == hashes[order][:-1]
    repeats = np.zeros(len(hashes), bool)
    repeats[order[1:][same]] = True
    if later_only:  # equal rows of one document are one place, so none of them is later
        a, b = order[:-1], order[1:]
        head = np.concatenate([[0], np.where(same, 0, np.arange(1, len(order)))]) if len(order) else order
        first = order[np.maximum.accumulate(head)] if len(order) else order
        equal = (ids[first] == ids[order]) & (texts[first] == texts[order]) & (starts[first] == starts[order])
        repeats[order[equal]] = False
    else:
        repeats[order[:-1][same]] = True
        repeats |= several
    cuts = np.searchsorted(row, np.arange(sent.num_rows + 1))
    rows = []
    for bucket, tag, a, b in zip(sent["bucket"].to_pylist(), sent["tag"].to_pylist(), cuts, cuts[1:]):
        own = np.flatnonzero(repeats[a:b]) + a
        if len(own):
            rows.append((bucket, tag, None, packed(ids[own]), packed(texts[own]), packed(starts[own])))
    return pa.concat_tables([known.cast(_SENT), pa.Table.from_batches([batch_of(_SENT, rows)])])


def _repeated(table: pa.Table) -> pa.Table:
    return _answer(table, later_only=False)


def _later(table: pa.Table) -> pa.Table:
    return _answer(table, later_only=True)


def _gather(table: pa.Table) -> pa.Table:
    """In a block: the starts of repeated runs, per document."""
    ids, texts, starts = (joined(table[c], t)[0] for c, t in (("ids", np.int64), ("texts", np.int64), ("starts", np.int32)))
    order = np.lexsort((starts, texts, ids))
    ids, texts, starts = ids[order], texts[order], starts[order]
    cuts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])]))
    rows = [(None if ids[a] == _NO_ID else int(ids[a]), int(texts[a]), packed(starts[a:b]))
            for a, b in zip(cuts, [*cuts[1:], len(ids)])]
    return pa.Table.from_batches([batch_of(_FOUND, rows)])


def _joined_text(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Documents with the starts found in them (null: none)."""
    found = found.groupBy("doc_id", "text_hash").agg(F.first("starts").alias("starts")).toDF("of", "of_text", "starts")
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left").drop("of", "of_text")


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with `starts`: the first words of windows that occurred before (packed int32; null: none)."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, lengths = size // BUCKET_BYTES + 1, [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= LEAST_WORDS:
        lengths.insert(0, lengths[0] // 2)
    rows = documents
    for length in lengths:
        some = rows if length == lengths[0] else rows.where("starts is not null")
        sent = some.mapInArrow(partial(_send, length=length, window=window, buckets=buckets), _SENT_DDL)
        answer = _later if length == window else _repeated
        answered = sent.groupBy("bucket").applyInArrow(answer, _SENT_DDL)
        found = store(answered.groupBy("tag").applyInArrow(_gather, "doc_id long, text_hash long, starts binary"), f"repeats-{length}")
        rows = _joined_text(documents, found)
    return rows


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part["text"])
            offset = np.concatenate([[0], np.cumsum(found.counts)])
            starts, row = joined(pa.chunked_array([part["starts"]]), np.int32)
            edges = np.zeros(len(found.hash) + 1, np.int64)
            np.add.at(edges, offset[row] + starts, 1)
            np.add.at(edges, offset[row] + starts + window, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed = np.bincount(found.row[gone], minlength=part.num_rows)
            data, kept = found.data.tobytes(), []
            spans = list(zip(found.start[~gone].tolist(), found.end[~gone].tolist()))
            ends = np.cumsum(found.counts - removed).tolist()
            for a, b in zip([0, *ends], ends):
                kept.append(b" ".join([data[x:y] for x, y in spans[a:b]]).decode())
            yield pa.record_batch([part["doc_id"], pa.array(found.counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and the kept words joined by spaces.

    Rows with the same doc_id and text count as one document. A null text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return repeated_windows(rows, window).select("doc_id", "text", "starts").mapInArrow(
        partial(_kept, window=window), "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without repeated passages, their kept words as a digest."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
