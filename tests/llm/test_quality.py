from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, WORD, corpus
from vidpulse.llm import quality

LABELS = "doc_id long, quality int, toxic int"


def plain_counts(text):
    text = text or ""
    found = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    triples = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    covered = {i + k for i in range(len(found) - 2) if triples[tuple(found[i : i + 3])] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered))


def test_counts(spark):
    rows = corpus() + [(800, "# a b\n# a b\n\n \n# a b \na | <b>é</b> | a", "en", "s", 1)]
    labels = spark.createDataFrame([(1, 1, 0), (1, None, None), (2, 1, 0), (2, 0, 0), (None, 1, 0)], LABELS)
    found = quality.rated(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 score", "2 trusted"), labels).collect()
    expected = []
    for row in rows:
        counts = plain_counts(row[1])
        expected.append((row[0], *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    assert sorted([(r.doc_id, *(r[m] for m in quality.MEASURES), r.base_failed) for r in found], key=str) == sorted(expected, key=str)
    assert not any(r.kept for r in found if r.base_failed)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], LABELS)
    found = quality.rated(spark.createDataFrame(corpus(), SCHEMA), none)
    assert found.where("kept = base_failed or score is not null").count() == 0
    assert quality.rated(spark.createDataFrame([], SCHEMA), none).count() == 0


def held_out_shares(spark, folder):
    """Shares of good (1) and bad (0) documents kept, among those whose labels the rules didn't see."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    found = quality.rated(documents, labels.where(~held_out)).where("not base_failed").join(labels.where(held_out), "doc_id")
    return {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}


def test_held_out_accuracy(spark, data_root):
    shares = held_out_shares(spark, f"{data_root}/sf0.1")
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_small_corpus_keeps_good_documents(spark, data_root):
    """With few labels, most words of an unlabelled document are unknown to the target; that must not reject it."""
    assert held_out_shares(spark, f"{data_root}/sf0.01")[1] > 0.98


def test_every_trusted_document_counts(spark):
    """Each document has a word of its own; where all are trusted, trusted text and the whole corpus are alike."""
    documents = spark.range(21_000).selectExpr("id AS doc_id", "'word' || id AS text")
    assert not quality.log_ratios(documents, documents.select("doc_id")).any()


def test_threshold_comes_from_all_other_labelled_documents(spark):
    """Halfway between the scores that 1 % of the good documents don't reach and that 1 % of the bad ones exceed."""
    measured = spark.range(50_000).selectExpr("id AS doc_id", "id / 1000 AS score", "false AS base_failed")
    labelled = measured.selectExpr("doc_id", "doc_id >= 25000 AS good")
    assert abs(quality._least_score(measured, labelled) - 24.9995) < 2e-4


def test_rules_learn_from_every_good_document(spark):
    """Each document has a word of its own; where all are good, good text and the whole corpus are alike."""
    documents = spark.range(200).selectExpr("id AS doc_id", "'word' || id AS text")
    rules = quality.fitted(documents, documents.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))
    assert not rules.ratios.any()


def test_good_documents_are_scored_by_the_others(spark):
    """The score apart is the one that a document gets when it isn't among the trusted ones."""
    documents = spark.createDataFrame([(i, f"all share this, word{i % 3} and own{i} own{i}") for i in range(6)], "doc_id long, text string")
    trusted = documents.select("doc_id").where("doc_id < 4")
    apart = {r.doc_id: r.score_apart for r in quality.measure(documents, quality.counted(documents, trusted)).collect()}
    for i in range(4):
        ratios = quality.log_ratios(documents, trusted.where(f"doc_id != {i}"))
        assert abs(apart[i] - quality.with_scores(documents.where(f"doc_id = {i}"), ratios).first().score) < 1e-6
    alone = trusted.where("doc_id = 1")
    assert quality.measure(documents, quality.counted(documents, alone)).where("doc_id = 1").first().score_apart is None
