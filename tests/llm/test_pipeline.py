import os

import corpus_pipeline
from pyspark.sql import functions as F
from trackdensity.llm.tables import read_table


def test_stages_feed_each_other(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = corpus_pipeline.saved(stage(spark, docs, sf0001), "test")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    assert docs.count() == docs.select("doc_id").distinct().count()


def test_run_packs_everything_it_keeps(spark, sf0001):
    windows = corpus_pipeline.run(spark, sf0001)
    fill = windows.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert 0 < fill.max() <= 4096 and os.path.basename(sf0001) == "sf0.001"


def test_passages_go_and_the_rest_of_a_text_stays(spark, documents, prose):
    shared = prose[1][:90] + "é"
    kept = "caf\ufffd stands here. "  # the replacement character was in the text before any cut
    rows = [(1, shared + " first"), (2, kept + shared + "è"), (3, shared), (4, None), (5, ""), (6, kept)]
    docs = documents(rows).withColumnRenamed("bits", "kept").withColumn("n_spans", F.lit("mine"))
    after = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    found = {r["doc_id"]: r for r in after.collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: shared + " first", 2: kept + "è", 4: None, 5: "", 6: kept}
    assert all(r["kept"] == "x" and r["n_spans"] == "mine" for r in found.values()) and after.columns == docs.columns
    assert found[2]["n_chars"] == len(found[2]["text"]) and corpus_pipeline.drop_repeated_passages(spark, docs.limit(0), "").count() == 0
