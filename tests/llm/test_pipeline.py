"""The corpus pipeline over a small folder of tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path, odd):
    item = "A train leaves the station at nine and drives eighty miles until the late evening."
    leaked = spark.createDataFrame([(20, f"Before it. {item} After it.", "en", "a", None)], odd.select(odd.columns[:5]).schema)
    docs = odd.select(odd.columns[:5]).unionByName(leaked)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) in ([1, 7, 8, 9], [1, 2, 7, 8, 9])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    assert {r.doc_id for r in result.collect()} <= {r.doc_id for r in kept.collect()}
    assert result.where("shard NOT BETWEEN 0 AND 23").count() == 0


def test_empty_documents(spark, tmp_path, nothing):
    nothing.select(nothing.columns[:5]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_stay_when_no_document_has_a_language(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept, labelled = (corpus_pipeline.known_language(spark, docs, "").select("text").collect() for docs in (unlabelled, odd))
    assert sorted(kept) == sorted(labelled) != []
