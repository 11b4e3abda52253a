"""The corpus pipeline as a whole, over a small folder of tables."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, make_docs, tmp_path):
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(30)
    copied = text(200)
    rows = [(i, text(100), "en", "a" if i % 5 else "b") for i in range(60)]
    rows += [(100 + i, copied, "en", "a") for i in range(5)]
    rows += [(200, text(50) + " " + item + " " + text(50), "en", "a"), (300, None, "en", "a"), (301, "123 456", None, None)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {d for r in found for d in r.doc_ids} == {*range(60), 100}


def test_empty_documents_pass_every_stage(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
