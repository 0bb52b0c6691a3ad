"""The corpus pipeline on a small table, stage by stage."""

import corpus_pipeline
from paddock.llm import bpe


def test_pipeline_keeps_one_clean_document_of_each(spark, data_dir, workdir):
    # Made-up documents: good ones, a near copy, junk, no language, and a leaked benchmark item.
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet")
    good = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    item = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").orderBy("item_id").first()["text"]
    kept = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    known = {r["doc_id"] for r in kept.collect()}
    text = good.where(good["doc_id"] == min(known)).first()["text"]
    added = spark.createDataFrame([(9001, text + " more", "en", "made up", 0), (9002, "$$$ " * 200, "en", "made up", 0),
                                   (9003, "12 34 " * 100, None, None, 0), (9004, f"{text[::-1]} {item}", "en", "made up", 0),
                                   (9005, None, None, None, None)], good.schema)
    good.unionByName(added).write.parquet(f"{workdir}/documents.parquet")
    labels.write.parquet(f"{workdir}/labels.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{workdir}/benchmark.parquet")
    again = corpus_pipeline.run(spark, workdir)
    assert again.columns == ["doc_id", "lang", "source", "tokens"]
    assert {r["doc_id"] for r in again.collect()} == known
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "token ids" and bpe.RANKS_FILE
