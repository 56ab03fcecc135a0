"""The whole pipeline on a small corpus: what each stage decided shows in its output."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    kept = out.select("doc_id").distinct()
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert kept.join(labels.where("quality = 0"), "doc_id").count() <= 2
    copies = spark.read.parquet(f"{tables}/documents.parquet").join(kept, "doc_id").groupBy(F.md5("text")).count()
    assert copies.where("count > 1").count() == 0 and kept.count() > 700


def test_odd_rows_pass_every_stage(spark, tables, odd_docs):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).collect()


def test_a_repeated_passage_of_54_words_is_cut(spark, tables):
    # Made-up words: one passage in two documents that share nothing else.
    passage = " ".join(f"w{i:03d}" for i in range(54))
    ends = [[" ".join(f"{name}{i}{name}" for i in range(at, at + 200)) for at in (0, 200)] for name in ("left", "bough")]
    docs = spark.createDataFrame([(i, passage.join(e), 0) for i, e in enumerate(ends)], "doc_id long, text string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_text(spark, docs, tables).collect()}
    assert kept == {i: "".join(e) for i, e in enumerate(ends)}
