"""Groups of documents with nearly the same text: an exact join of their sets of word n-grams.

Two documents link when the Jaccard similarity of their distinct five-word shingles is at least
0.8. The join finds every group without comparing all pairs:

1. Blocks of documents exchange the hashes of their shingles. Only shingles that occur in two
   places can be shared, and a document with fewer than 80 % of those links with nothing. This
   leaves the documents that have near copies, each with its short list of shared shingles.
2. Their sets are put in one global order, rarest shingle first. Linked sets share a shingle
   among their first 20 % (the prefix), so documents that share none are never compared.
3. In a group around one prefix shingle, every member is compared with one centre. Members that
   are in one component already need no further comparison; the rest take new centres, and in the last
   step all remaining pairs of different components are compared. So no link is lost, and a large
   group of near copies costs one comparison a document, not one a pair.
4. A centre is compared with its partners through a trie of their sets, ordered by hash: sets with the same
   first shingles share the count of the overlap so far, and a branch ends as soon as its remaining
   length can't reach the overlap that the threshold asks for.

Exact copies have one set and count as one document until the end. A null or empty text has an empty
set and links with nothing. A text of fewer than five words has one shingle, the whole sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.blocks import (batch_of, blocks, bucket_count, connected, filled_buckets, joined, joined48, packed,
                                 packed48, packed_places, places_of, store, tag_of)
from vidpulse.llm.hashing import mix, slices, windows, words

SHINGLE_WORDS = 5
#: Least similarity in percent.
PERCENT = 80
#: Partners of one centre that one task compares at once.
GROUP = 1000
#: Steps in which groups take one centre before all remaining pairs are compared.
CENTRE_STEPS = 2
#: Width of a band of set sizes. It is above the largest ratio of two linked sets' sizes, 100 / PERCENT.
BAND_RATIO = 1.01 * 100 / PERCENT
#: Sets are compared by the first 48 bits of their shingles' hashes. Two sets of 10,000 shingles differ
#: by one in their overlap then with a probability of 4e-7.
BITS = 48
_SHORTEN = np.uint64(64 - BITS)
#: Bytes of text in a block. A task needs about 40 times as much memory for the block's shingles.
BLOCK_BYTES = 2 << 20

_SETS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary())])
_SENT = pa.schema([("bucket", pa.int64()), ("tag", pa.int64()), ("keys", pa.binary()), ("sizes", pa.binary()),
                   ("docs", pa.binary()), ("hashes", pa.binary()), ("many", pa.binary()), ("counts", pa.binary())])
_SHARED = pa.schema([("set_key", pa.binary()), ("size", pa.int64()), ("shingles", pa.binary()),
                     ("prefix", pa.list_(pa.int64()))])
_SHARED_DDL = "set_key binary, size long, shingles binary, prefix array<long>"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_SENT_DDL = "bucket long, tag long, keys binary, sizes binary, docs binary, hashes binary, many binary, counts binary"


def _row_sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row's text."""
    found = words(part["text"], fold_case=True)
    counts = found.counts
    hashes, first = windows(found, SHINGLE_WORDS)
    ends = np.cumsum(np.maximum(counts - SHINGLE_WORDS + 1, 0))
    last_word = np.cumsum(counts)
    for row, count in enumerate(counts.tolist()):
        if count >= SHINGLE_WORDS:
            yield np.unique(hashes[ends[row] - (count - SHINGLE_WORDS + 1) : ends[row]])
        elif count:
            whole = np.uint64(count)
            for word in found.hash[last_word[row] - count : last_word[row]]:
                whole = mix(np.atleast_1d(whole) + word)[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _key(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    total = np.array([len(shingles), 0], np.uint64)
    if len(shingles):
        total[0] += np.add.reduce(mix(shingles))
        total[1] = np.bitwise_xor.reduce(mix(shingles + np.uint64(77)))
    return total.tobytes()


def _document_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = [(len(s), _key(s)) for s in _row_sets(part)]
            yield pa.record_batch([part["doc_id"], part["text_hash"], pa.array([n for n, _ in sets], pa.int64()),
                                   pa.array([k for _, k in sets], pa.binary())], schema=_SETS)


def document_sets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, a hash of its text, the size of its shingle set and the set's 128-bit name."""
    text = F.col("text").cast("string")
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(
        _document_sets, "doc_id long, text_hash long, n_shingles long, set_key binary")


def _send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Per block: one row that lists its sets, and one row per bucket with its share of the hashes.

    Hashes of one set alone go with their set's place in the block; those of several sets go once, with
    their number, and their sets stay in the first row.
    """
    for block in blocks(batches, "text", BLOCK_BYTES):
        sets: dict[bytes, np.ndarray] = {}
        for part in slices(block, "text"):
            for shingles in _row_sets(part):
                if len(shingles):
                    sets.setdefault(_key(shingles), shingles >> _SHORTEN)
        if not sets:
            continue
        names = np.frombuffer(b"".join(sets), np.uint64)
        sizes = np.array([len(s) for s in sets.values()], np.int64)
        tag = tag_of(names)
        hashes, docs = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sizes)).astype(np.uint16), sizes)
        sets.clear()
        order = np.argsort(hashes)
        hashes, docs = hashes[order], docs[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        runs = np.diff(np.append(starts, len(hashes)))
        here = np.repeat(runs > 1, runs)
        rows = [(tag % buckets, tag, packed(names), packed(sizes), packed(docs[here]), packed48(hashes[here]), None, None)]
        alone, of = hashes[~here], docs[~here]
        many, counts = hashes[starts[runs > 1]], runs[runs > 1].astype(np.int32)
        for bucket, (one, more) in filled_buckets(buckets, BITS, alone, many):
            by_set = np.argsort(of[one], kind="stable") + one.start
            rows.append((bucket, tag, None, None, packed_places(of[by_set]), packed48(alone[by_set]), packed48(many[more]), packed(counts[more])))
        for at in range(0, len(rows), 500):
            yield batch_of(_SENT, rows[at : at + 500])


def _answer(table: pa.Table) -> pa.Table:
    """In a bucket: tells each block which of its hashes occur in two sets or more, and in how many."""
    lists = table.filter(pc.is_valid(table["keys"]))
    sent = table.filter(pc.is_null(table["keys"]))
    alone, alone_row = joined48(sent["hashes"])
    many, many_row = joined48(sent["many"])
    counts, _ = joined(sent["counts"], np.int32)
    hashes = np.concatenate([alone, many])
    number = np.concatenate([np.ones(len(alone), np.int32), counts])
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    total = np.empty(len(hashes), np.int32)
    if len(starts):
        total[order] = np.repeat(np.minimum(np.add.reduceat(number[order], starts, dtype=np.int64), 2**31 - 1),
                                 np.diff(np.append(starts, len(ordered))))
    cuts, many_cuts = (np.searchsorted(x, np.arange(sent.num_rows + 1)) for x in (alone_row, many_row))
    rows = []
    for i, (bucket, tag, docs) in enumerate(zip(*(sent[c].to_pylist() for c in ("bucket", "tag", "docs")))):
        of = places_of(docs)
        a, b, c, d = cuts[i], cuts[i + 1], many_cuts[i], many_cuts[i + 1]
        shared = total[a:b] > 1
        known = np.concatenate([total[a:b][shared], total[len(alone) + c : len(alone) + d]])
        if len(known):
            rows.append((bucket, tag, None, None, packed_places(of[shared]), packed48(alone[a:b][shared]), packed48(many[c:d]), packed(known)))
    return pa.concat_tables([lists.cast(_SENT), pa.Table.from_batches([batch_of(_SENT, rows)])])


def _gather(table: pa.Table) -> pa.Table:
    """In a block: the sets with enough shared shingles, each with these shingles and its prefix."""
    head = table.filter(pc.is_valid(table["keys"])).slice(0, 1)
    answers = table.filter(pc.is_null(table["keys"]))
    # Blocks with equal rows have one tag and got equal answers.
    answers = answers.take(np.unique(answers["bucket"].to_numpy(), return_index=True)[1])
    names, sizes = head["keys"][0].as_py(), np.frombuffer(head["sizes"][0].as_py(), np.int64)
    own, _ = joined48(head["hashes"])
    own_docs, _ = joined(head["docs"], np.uint16)
    alone, alone_row = joined48(answers["hashes"])
    many, many_row = joined48(answers["many"])
    docs = np.concatenate([np.zeros(0, np.uint16), *map(places_of, answers["docs"].to_pylist())])
    known, known_row = joined(answers["counts"], np.int32)
    of_alone = np.arange(len(known)) - np.searchsorted(known_row, known_row) < np.bincount(
        alone_row, minlength=answers.num_rows)[known_row]
    order = np.argsort(many)
    own_counts = known[~of_alone][order][np.searchsorted(many[order], own)] if len(own) else np.zeros(0, np.int32)
    hashes, docs = np.concatenate([alone, own]), np.concatenate([docs, own_docs])
    counts = np.concatenate([known[of_alone], own_counts])
    order = np.lexsort((hashes, counts, docs))
    hashes, docs = hashes[order], docs[order]
    cuts = np.searchsorted(docs, np.arange(len(sizes) + 1))
    rows = []
    for i in np.flatnonzero(100 * np.diff(cuts) >= PERCENT * sizes).tolist():
        size, shingles = int(sizes[i]), hashes[cuts[i] : cuts[i + 1]]
        alone_here = size - len(shingles)
        length = size - -(-PERCENT * size // 100) + 1 - alone_here
        rows.append((names[16 * i : 16 * i + 16], size, packed48(np.sort(shingles)), shingles[:length].astype(np.int64).tolist()))
    return pa.Table.from_batches([batch_of(_SHARED, rows)])


def sets_with_shared_shingles(documents: DataFrame, buckets: int) -> DataFrame:
    """Distinct shingle sets of which at least 80 % occurs elsewhere: set_key, id, size, shingles (packed), prefix.

    The prefix has the shingles under which the set looks for partners, in the global order (number of
    sets with the shingle, shingle). Shingles of one set alone come first in it and are left out.
    """
    sent = documents.select(F.col("text").cast("string")).mapInArrow(partial(_send, buckets=buckets), _SENT_DDL)
    answered = sent.groupBy("bucket").applyInArrow(_answer, _SENT_DDL)
    shared = answered.groupBy("tag").applyInArrow(_gather, _SHARED_DDL)
    sets = shared.groupBy("set_key").agg(*(F.first(c).alias(c) for c in ("size", "shingles", "prefix")))
    return sets.withColumn("id", F.xxhash64("set_key"))


def prefixes(sets: DataFrame) -> DataFrame:
    """Rows id, size, shingle, place (in the global order, from 1) of the prefixes that meet another set there."""
    alone = F.col("size") - F.octet_length("shingles") / 6
    rows = sets.select("id", "size", alone.cast("long").alias("alone"), F.posexplode("prefix").alias("at", "shingle"))
    rows = rows.select("id", "size", "shingle", (F.col("alone") + F.col("at") + 1).alias("place"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(counts, "shingle").drop("n")


def trie_overlaps(probe: np.ndarray, probe_size: int, members: list[np.ndarray], sizes: list[int]) -> list[int]:
    """Which members are similar enough to the probe. All sets are sorted arrays; sizes are those of the whole sets.

    The sorted list of members is a trie walked depth first: a member continues from the depth at
    which it leaves the one before it, with the overlap counted up to there.
    """
    step, found, previous = 64, [], np.zeros(0, np.uint64)
    counted = [0]  # overlap of the current path after 0, 1, 2, ... steps
    order = sorted(range(len(members)), key=lambda i: members[i].astype(">u8").tobytes())
    for i in order:
        member = members[i]
        need = -(-PERCENT * (probe_size + sizes[i]) // (100 + PERCENT))
        common = min(len(member), len(previous))
        differs = np.flatnonzero(member[:common] != previous[:common])
        depth = min((int(differs[0]) if len(differs) else common) // step, len(counted) - 1)
        del counted[depth + 1 :]
        while True:
            at = depth * step
            passed = int(np.searchsorted(probe, member[at])) if at < len(member) else len(probe)
            if counted[depth] + min(len(member) - at, len(probe) - passed) < need or at >= len(member):
                break
            piece = member[at : at + step]
            where = np.minimum(np.searchsorted(probe, piece), len(probe) - 1)
            counted.append(counted[depth] + int((probe[where] == piece).sum()))
            depth += 1
        if depth * step >= len(member) and counted[depth] >= need:
            found.append(i)
        previous = member
    return found


def _compare(centre: pa.Table, partners: pa.Table) -> pa.Table:
    if centre.num_rows and partners.num_rows:
        probe = centre.slice(0, 1).to_pylist()[0]
        ids, sizes = partners["b"].to_pylist(), partners["size"].to_pylist()
        hashes, row = joined48(partners["shingles"])
        members = np.split(hashes, np.searchsorted(row, np.arange(1, len(ids))))
        found = trie_overlaps(joined48(centre["shingles"].slice(0, 1))[0], probe["size"], members, sizes)
        return pa.table({"a": [probe["a"]] * len(found), "b": [ids[i] for i in found]}, schema=_LINKS)
    return pa.table({"a": [], "b": []}, schema=_LINKS)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a: centre, b: partner) that link. A centre's set is sent once per group of partners."""
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n"))
    pairs = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / GROUP)).alias("part"))
    partners = pairs.join(sets.withColumnRenamed("id", "b"), "b").select("a", "part", "b", "size", "shingles")
    partners = partners.toDF("a", "part", "b", "size", "shingles")  # columns apart from those of the centres
    centres = pairs.select("a", "part").distinct().join(sets.withColumnRenamed("id", "a"), "a")
    centres = centres.select("a", "part", "size", "shingles").toDF("a", "part", "size", "shingles")
    return centres.groupBy("a", "part").cogroup(
        partners.groupBy("a", "part")).applyInArrow(_compare, "a long, b long")


def similar_sets(sets: DataFrame) -> DataFrame:
    """Components of similar sets: (node, component) for every set with a partner."""
    rows = store(prefixes(sets), "prefixes")
    fits = f"100 * least(a_size, size) >= {PERCENT} * greatest(a_size, size)"
    links, labels = None, None
    for step in range(CENTRE_STEPS + 1):
        open_rows = rows.withColumn("part_of", F.col("id"))
        if labels is not None:
            known = labels.withColumnRenamed("node", "id")
            open_rows = rows.join(known, "id", "left").withColumn("part_of", F.coalesce("component", "id")).drop("component")
            mixed = open_rows.groupBy("shingle").agg(F.min("part_of").alias("x"), F.max("part_of").alias("y"))
            open_rows = open_rows.join(mixed.where("x < y").select("shingle"), "shingle")
        if step < CENTRE_STEPS:
            # A text from which others were made has few rare shingles, so a common one comes early in its order.
            first = F.col("place") if step == 0 else F.xxhash64("id", F.lit(step))
            rank = F.struct(first.alias("r"), F.col("id").alias("a"),
                            F.col("size").alias("a_size"), F.col("part_of").alias("a_part"))
            centres = open_rows.groupBy("shingle").agg(F.min(rank).alias("c")).select("shingle", "c.*").drop("r")
            met = open_rows.join(centres, "shingle").where("a_part != part_of").where(fits).groupBy("id", "a").agg(F.count("*").alias("n"))
            pairs = met.groupBy("id").agg(F.max_by("a", F.struct("n", "a")).alias("a"))  # the centre met most often
        else:
            # Linked sets lie in one band of sizes or in neighbouring ones, so unlike sets under one shingle don't meet.
            band = F.floor(F.log("size") / math.log(BAND_RATIO))
            left = open_rows.select("shingle", F.explode(F.array(band, band + 1)).alias("band"), F.col("id").alias("a"),
                                    F.col("size").alias("a_size"), F.col("part_of").alias("a_part"), F.col("place").alias("a_place"))
            # What is left of both sets after this shingle bounds the overlap if it is the first common one.
            reach = f"{100 + PERCENT} * (1 + least(a_size - a_place, size - place)) >= {PERCENT} * (a_size + size)"
            pairs = open_rows.withColumn("band", band).join(left, ["shingle", "band"])
            pairs = pairs.where("struct(a_size, a) < struct(size, id) and a_part != part_of").where(fits).where(reach)
        pairs = store(pairs.select("a", F.col("id").alias("b")).distinct(), "pairs")
        if pairs.isEmpty():
            continue
        found = compare(pairs, sets)
        links = store(found if links is None else links.unionByName(found), "links")
        labels = connected(links)
    if labels is None:
        return sets.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())


def grouped(documents: DataFrame) -> DataFrame:
    """document_sets() with each document's group: component (the id of a set; null without words)."""
    all_sets = store(document_sets(documents), "document-sets")
    hashes = all_sets.agg(F.sum("n_shingles")).first()[0]
    shared = store(sets_with_shared_shingles(documents, bucket_count(hashes)), "shared-sets")
    labels = shared.select("set_key", "id").join(similar_sets(shared).withColumnRenamed("node", "id"), "id").drop("id")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", F.xxhash64("set_key")))
    return all_sets.join(labels, "set_key", "left").withColumn("component", own)


def near_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id of its group of near copies).

    `documents` needs doc_id and text; other columns are ignored. Rows that repeat a doc_id each get
    their own row. A document without words is a component of its own. A group in which no row has a
    doc_id has no component_id.
    """
    found = grouped(documents)
    firsts = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.join(firsts, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies (the first by doc_id, null last), and all without words.

    Columns stay as they are. Of rows with the same doc_id and text, one stays.
    """
    found = grouped(documents)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = found.where("component is not null").groupBy("component").agg(F.min(row).alias("kept")).select("kept.*")
    kept = kept.unionByName(found.where("component is null").select(row.alias("kept")).distinct().select("kept.*"))
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").cast("long").alias("id"),
                            F.xxhash64(F.col("text").cast("string")).alias("hash"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")), "left_semi")
    return rows.dropDuplicates(["id", "hash"]).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents of a folder."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
