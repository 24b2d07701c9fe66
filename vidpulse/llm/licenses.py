"""Which licence each file is under: notices in its text, or the licence file of the nearest folder above it.

Every line of every file, and each file as a whole, is compared with short notices by the cosine of
sparse TF-IDF vectors. Licence texts and standard headers (in license_texts) run over several lines, however
these are wrapped: where a file shares runs of three words with one, as many of its words as the text has are compared. Document frequencies are counted over all files, in hashed buckets. A file with no notice
of its own takes the licence that a licence file sets for its folder or the nearest one above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.blocks import store, total_vector
from vidpulse.llm.hashing import Words, lines, mix, slices, windows, words

#: Notices as they stand in file headers and licence files, by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "ISC": ["Licensed under the ISC License."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
LEAST_COSINE = 0.75
#: Names of files that set the licence of their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
BUCKETS = 1 << 17

_BREAKS = b",.;:()\"'-/*#<>!?"
_NAMES = [name for name, notices in TEMPLATES.items() for _ in notices]


def long_notices() -> list[tuple[str, str]]:
    """SPDX identifier and text of every licence text and standard header."""
    found = sorted((f for f in package_files("vidpulse.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(re.sub(r"(\.header|\.title)?\.txt$", "", f.name), f.read_text("utf-8")) for f in found]


def _buckets(found: Words) -> np.ndarray:
    return (mix(found.hash) >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int64)


class _Passages:
    """Finds long notices among the words of texts, wherever their lines break."""

    def __init__(self, notices: list[tuple[str, str]], weight: np.ndarray):
        self.names, self.weight = [name for name, _ in notices], weight
        found = words(pa.array([text for _, text in notices]), fold_case=True, breaks=_BREAKS)
        triples, first = windows(found, 3)
        self.lengths, bucket = found.counts, _buckets(found)
        begins = np.cumsum(self.lengths) - self.lengths
        self.buckets = [np.unique(bucket[a : a + n]) for a, n in zip(begins, self.lengths)]
        self.norms = [np.linalg.norm(weight[own]) for own in self.buckets]
        order = np.argsort(triples, kind="stable")
        self.triples, self.notice = triples[order], found.row[first][order]
        self.offset = (first - begins[found.row[first]])[order]

    def best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every text the most similar notice and its cosine; of equally similar ones the longest."""
        found = words(texts, fold_case=True, breaks=_BREAKS)
        triples, first = windows(found, 3)
        low, high = (np.searchsorted(self.triples, triples, side) for side in ("left", "right"))
        hit = high > low
        low, count, first = low[hit], (high - low)[hit], first[hit]
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        place = np.repeat(first, count)
        where = np.stack([found.row[place], self.notice[entry], place - self.offset[entry]])
        where, shared = np.unique(where, axis=1, return_counts=True)
        where = where[:, shared > self.lengths[where[1]] // 20]
        bucket, ends = _buckets(found), np.cumsum(found.counts)
        top, which = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for row, notice, start in where.T.tolist():
            own = np.unique(bucket[max(start, ends[row] - found.counts[row]) : min(start + self.lengths[notice], ends[row])])
            common = np.intersect1d(own, self.buckets[notice], assume_unique=True)
            cosine = round(float((self.weight[common] ** 2).sum() / np.linalg.norm(self.weight[own]) / self.norms[notice]), 9)
            if (cosine, self.lengths[notice]) > (top[row], self.lengths[which[row]] if top[row] else 0):
                top[row], which[row] = cosine, notice
        return top, which


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (line, word bucket) pairs of a slice, and the row of each line."""
    found, line = words(texts, fold_case=True, breaks=_BREAKS), lines(texts)
    # A word belongs to the last line that starts at or before it.
    of = np.searchsorted(line.start, found.start, side="right") - 1
    pairs = np.unique(of * BUCKETS + _buckets(found))
    return pairs // BUCKETS, pairs % BUCKETS, line.row


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            line, bucket, row = _pairs(part["text"])
            total[:-1] += np.bincount(np.unique(row[line] * BUCKETS + bucket) % BUCKETS, minlength=BUCKETS)
            total[-1] += part.num_rows
    return total


def _best(group: np.ndarray, bucket: np.ndarray, groups: int, weight: np.ndarray, templates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every group of words the most similar template and its cosine."""
    norm = np.sqrt(np.bincount(group, weight[bucket] ** 2, minlength=groups))
    best, which = np.zeros(groups), np.zeros(groups, np.int64)
    for i, template in enumerate(templates):
        used = template[bucket] > 0
        cosine = np.bincount(group[used], (weight * template)[bucket[used]], minlength=groups) / np.maximum(norm, 1e-9)
        which[cosine > best] = i
        best = np.maximum(best, cosine)
    return best, which


def _scan(batches: Iterator[pa.RecordBatch], weight: np.ndarray, notices: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    passages = _Passages(notices, weight)
    names = np.array(_NAMES + passages.names, object)
    line, bucket, _ = _pairs(pa.array([text for notices in TEMPLATES.values() for text in notices]))
    templates = np.zeros((len(_NAMES), BUCKETS))
    templates[line, bucket] = weight[bucket]
    templates /= np.linalg.norm(templates, axis=1, keepdims=True)
    known = templates.any(axis=0)
    for batch in batches:
        for part in slices(batch, "text"):
            line, bucket, row = _pairs(part["text"])
            whole = np.unique(row[line] * BUCKETS + bucket)
            hit = np.bincount(line, known[bucket], minlength=len(row)) >= 2  # other lines can't be similar
            near = hit[line]
            by_line, which = _best(line[near], bucket[near], len(row), weight, templates)
            score, of = _best(whole // BUCKETS, whole % BUCKETS, part.num_rows, weight, templates)
            order = np.argsort(by_line, kind="stable")
            top, top_of = np.zeros(part.num_rows), np.zeros(part.num_rows, np.int64)
            top[row[order]], top_of[row[order]] = by_line[order], which[order]
            of, score = np.where(top >= score, top_of, of), np.maximum(top, score)
            long_score, long_of = passages.best(part["text"])
            of, score = np.where(long_score >= score - 1e-9, long_of + len(_NAMES), of), np.maximum(score, long_score)
            found = score >= LEAST_COSINE
            yield pa.record_batch([part["path"], pa.array(names[of], pa.string(), mask=~found),
                                   pa.array(score)], names=["path", "license", "score"])


def licenses(files: DataFrame) -> DataFrame:
    """One row per file: path, license (SPDX identifier or null), score, inherited_from (a licence file's path or null).

    Files need path (folders separated by /) and text. A null text has no notice; a null path inherits nothing.
    Of several licence files in one folder the one most similar to its template counts.
    """
    rows = files.select(F.col("path").cast("string"), F.col("text").cast("string"))
    counts = total_vector(rows.select("text"), _count, BUCKETS + 1)
    weight = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    own = store(rows.mapInArrow(partial(_scan, weight=weight, notices=long_notices()), "path string, license string, score double"), "notices")
    own = own.withColumn("folder", F.regexp_replace("path", "/?[^/]*$", ""))
    name = F.element_at(F.split("path", "/"), -1)
    setting = own.where(name.rlike(LICENCE_FILE) & F.col("license").isNotNull())
    setting = setting.groupBy("folder").agg(F.max_by(F.struct("license", "path"), F.struct("score", "path")).alias("set"))
    # Folders, not files, look for the folders above them: as many rows as there are folders, times their depth.
    parts = F.split("folder", "/")
    above = own.select("folder").where("folder is not null").distinct().select(
        F.col("folder").alias("below"), F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts"))
    above = above.select("below", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("folder"))
    nearest = above.join(setting, "folder").groupBy("below").agg(F.max_by("set", "depth").alias("set"))
    found = own.join(nearest.withColumnRenamed("below", "folder"), "folder", "left")
    inherits = F.col("license").isNull()
    return found.select("path", F.coalesce("license", "set.license").alias("license"), "score",
                        F.when(inherits, F.col("set.path")).alias("inherited_from"))
