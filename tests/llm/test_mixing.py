import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, WORD, corpus
from vidpulse.llm import mixing


def targets(sizes):
    """Shares by weight; what full sources leave is shared again, one step at a time."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, budget = {}, 1.5 * sum(sizes.values())
    while True:
        left = budget - sum(full.values())
        open_ = [s for s in order if s not in full]
        shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: 2.0 * sizes[s] for s in open_ if shares[s] > 2 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def check(rows, found):
    size = lambda text: len(WORD.findall(text or ""))
    sizes, taken = Counter(), Counter()
    source = defaultdict(set)
    for r in rows:
        sizes[r[3]] += size(r[1])
    expected = targets(sizes)
    assert sorted((str(r[0]), size(r[1]), sizes[r[3]]) for r in rows) == sorted((str(r.doc_id), r.size, r.source_size) for r in found)
    longest = max(size(r[1]) for r in rows)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.target] += r.taken
        source[r.target].add(r.source_size)
    assert {round(t, 3) for t in expected.values()} == {round(t, 3) for t in taken}
    for target, words in taken.items():
        assert abs(words - target * len([t for t in expected.values() if abs(t - target) < 1e-6])) <= longest


@pytest.mark.parametrize("band", [5, 20_000])
def test_targets_and_samples(spark, monkeypatch, band):
    monkeypatch.setattr(mixing, "BAND_ROWS", band)
    for seed in (1, 2):
        rows = [r for r in corpus(seed) if len(r[1] or "") < 5000]
        docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 target", "2 size", "3 copies")
        found = mixing.mixture(docs).collect()
        check(rows, found)
        assert sorted(found, key=str) == sorted(mixing.mixture(docs.repartition(3)).collect(), key=str)


def test_bands_are_even_at_any_weight(spark, monkeypatch):
    """One source of good texts, one of poor ones, one of both."""
    monkeypatch.setattr(mixing, "weight_of", lambda score: F.when(F.expr("doc_id % 3 = 0 or doc_id % 3 = 2 and doc_id % 2 = 0"), 10).otherwise(1))
    keyed = mixing.with_keys(spark.range(60_000).selectExpr("id AS doc_id", "'words' AS text", "string(id % 3) AS source"))
    targets = mixing.source_targets(keyed).select("source", "shares")
    banded = keyed.join(targets, "source").withColumn("band", mixing.band_of(F.lit(40), F.col("shares")))
    counts = [r[2] for r in banded.groupBy("source", "band").count().collect()]
    assert len(counts) == 120 and max(counts) < 1.3 * 500 and min(counts) > 0.7 * 500


def two_kinds(spark, count):
    """Documents of one source, half of them like the trusted ones, and labels for some."""
    rng = random.Random(5)
    good, poor = ([f"{kind}{i}" for i in range(40)] for kind in ("fine", "junk"))
    rows = [(i, " ".join(rng.choices(poor if i % 2 else good, k=20)), "en", "s", 0) for i in range(count)]
    labels = [(i, int(i % 2 == 0), 0) for i in range(0, count, 5)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_samples_prefer_text_like_the_trusted(spark, monkeypatch):
    """The documents taken are those with the smallest exponential keys, drawn here one by one."""
    monkeypatch.setattr(mixing, "MIX_SHARE", 0.5)
    docs, labels = two_kinds(spark, 1000)
    ratios = mixing.trusted_ratios(docs, labels)
    keyed = mixing.with_keys(docs, ratios).collect()
    assert {r.weight for r in keyed if r.doc_id % 2 == 0} == {10} and max(r.weight for r in keyed if r.doc_id % 2) <= 3
    taken = {r.doc_id for r in mixing.mixture(docs, ratios).where("taken > 0").collect()}
    assert taken == {r.doc_id for r in sorted(keyed, key=lambda r: r.draw)[:500]}
    assert sum(i % 2 == 0 for i in taken) > 350
    assert taken == {r.doc_id for r in mixing.mixed_documents(docs, ratios).collect()}


def test_weights_come_from_all_good_documents(spark):
    """Where all documents are good, their words are as common in good text as in all, so all documents weigh the same."""
    docs = spark.range(21_000).selectExpr("id AS doc_id", "'word' || id AS text", "'s' AS source")
    ratios = mixing.trusted_ratios(docs, docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))
    assert [r.weight for r in mixing.with_keys(docs, ratios).select("weight").distinct().collect()] == [10]


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA).selectExpr("*", "1 target", "2 size")
    taken = {r[0]: r[1] for r in mixing.mixture(docs).groupBy("doc_id").sum("taken").collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text or ""))
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in words.items() if v}


def test_no_documents(spark):
    assert mixing.mixture(spark.createDataFrame([], SCHEMA)).count() == 0
