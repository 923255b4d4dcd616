"""Stages of the corpus pipeline on rows made up for this test."""

import corpus_pipeline


def test_stages_keep_columns_whatever_their_names(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"{text} password=abcdef12", "own", "own", "own", 0), (1, f"{text} password=abcdef12", "own", "own", "own", 0),
                                  (None, text, "own", "own", "own", 0), (2, None, "own", "own", "own", 0), (3, "short", "own", "own", "own", 0)],
                                 "doc_id long, text string, ratio string, n_words string, secrets string, n_chars long")
    good = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    assert sorted(map(str, good.collect())) == sorted(map(str, docs.collect()[:3]))
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()
    assert len(masked) == 5 and {(r["ratio"], r["n_words"], r["secrets"]) for r in masked} == {("own",) * 3}
    assert all("abcdef12" not in (r["text"] or "") for r in masked)
    assert corpus_pipeline.keep_good_text(spark, docs.limit(0), str(tmp_path)).count() == 0
