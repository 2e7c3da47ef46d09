import corpus_pipeline


def test_each_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    counts = [kept]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.5 * counts[0]
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() == counts[4] and tokens.where("size(token_ids) > 0").count() >= counts[4] - 5


def test_odd_and_empty_documents(spark, corpus):
    odd = [(None, None), (1, ""), (1, ""), (2, "x" * 50_000), (2, "x" * 50_000)]
    assert corpus_pipeline.run(spark, corpus(documents=odd, labels=[(2, 1, 0)])).count() <= 3
    assert corpus_pipeline.run(spark, corpus()).count() == 0
