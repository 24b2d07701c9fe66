from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, corpus
from vidpulse.llm.quality_classifier import document_scores, scored

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.97 and right[0] > 0.95


def test_held_out_labels_change_nothing(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA).selectExpr("*", "1 score", "2 place", "3 good")
    held_out = F.col("doc_id") % 2 == 1
    rows = [(i, i // 2 % 2, 0) for i in range(60)] + [(None, 1, 0), (2, 0, 0), (2, 1, 0), (4, None, None)]
    one = scored(documents, spark.createDataFrame(rows, LABELS), held_out).collect()
    flipped = [(i, 1 - q if i and i % 2 and q is not None else q, t) for i, q, t in rows]
    two = scored(documents, spark.createDataFrame(flipped, LABELS), held_out).collect()
    assert sorted(one, key=str) == sorted(two, key=str) and len(one) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in one)
    assert len({r.score for r in one}) > 10


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in scored(spark.createDataFrame(corpus(), SCHEMA), none).collect()} == {0.5}
    assert scored(spark.createDataFrame([], SCHEMA), none).count() == 0
