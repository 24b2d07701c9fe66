import corpus_pipeline
from tests.llm.texts import SCHEMA, corpus


def test_every_stage_keeps_columns_and_odd_rows(spark, scratch_dir):
    rows = [r if i % 2 else (*r[:1], (r[1] or "") + " tail" * (i % 3), *r[2:]) for i, r in enumerate(corpus(count=80))]
    folder = f"{scratch_dir}/in"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, documents, folder)
        if name != "tokens":
            assert found.columns == documents.columns
        path = f"{scratch_dir}/{name.replace(' ', '-')}"
        found.write.parquet(path)
        documents = spark.read.parquet(path)
        counts.append(documents.count())
    kept, cleaned, distinct, mixed, coded = counts
    assert len(rows) > kept >= cleaned >= distinct > 0 and mixed == coded
    assert documents.where("n_tokens != size(token_ids)").count() == 0
    assert documents.where("decodes").count() == coded


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    documents = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, scratch_dir).count() == 0
