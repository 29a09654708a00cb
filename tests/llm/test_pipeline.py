"""The corpus pipeline from end to end on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch, corpus, odd_texts, prose):
    good = [prose(i, 80) for i in range(60)]
    noise = [" ".join(w + "###" for w in prose(i, 80).split(" ")) for i in range(60)]
    item = prose(500, 30)
    texts = [*good, *noise, good[0], f"{prose(501, 40)} {item}"]
    docs = corpus(texts).selectExpr("doc_id", "text", "'en' AS lang", "score AS source", "length(text) AS n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(60))

    odd = corpus(odd_texts).withColumnRenamed("score", "kept").union(corpus([None]).selectExpr(
        "CAST(NULL AS LONG)", "text", "score", "n_lines"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, scratch).columns == odd.columns
        stage(spark, odd, scratch).collect()
        assert stage(spark, odd.where("false"), scratch).count() == 0


def test_ids_that_are_shared_or_missing(spark, scratch, corpus, prose):
    """Unlike texts stay whatever their ids; copies and benchmark passages go whatever their ids."""
    item = prose(600, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [prose(i, 60) for i in range(5)]
    ids = [1, 1, 2, None, None]
    rows = list(zip(ids, texts)) + [(None, texts[0]), (7, texts[3]), (1, texts[1]), (None, f"{prose(601, 40)} {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    clean = corpus_pipeline.drop_contaminated(spark, kept, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted(
        zip([1, 1, 2, 7, 0], texts))
