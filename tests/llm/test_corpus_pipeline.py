import os

import corpus_pipeline


def test_every_stage_runs_and_its_decisions_hold(spark, sf001):
    docs, kept = spark.read.parquet(os.path.join(sf001, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        kept.append(docs.select("doc_id").distinct().count())
    assert kept[0] > 900
    assert kept == sorted(kept, reverse=True)
    assert kept[1] == kept[2] > kept[3] == kept[4] > 0
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
