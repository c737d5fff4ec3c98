"""The corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_copies_and_leaks(spark, scratch, words):
    texts = [" ".join(words(i, 120)) for i in range(40)]
    texts += [texts[0], texts[1] + " end", " ".join(words(90, 30)) + " " + " ".join(words(91, 40)), "123 456"]
    spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words(91, 40)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert kept == set(range(1, 41))
