"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline

LONG, OTHER = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark):
    made = [(None, LONG), (None, OTHER), (3, LONG), (3, LONG), (4, LONG), (5, OTHER), (6, None), (6, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, LONG), (None, OTHER), (3, LONG), (5, OTHER), (6, None)]))


def test_contaminated_rows_go_by_their_own_text(spark, tmp_path):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (1, OTHER), (None, LONG), (None, OTHER)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(1, OTHER), (None, OTHER)} and len(kept) == 2


def test_columns_named_like_those_of_a_stage_are_kept(spark, tmp_path):
    # Invented texts and an invented password.
    texts = ["good day to all", "vile rotten words", "password = hunter2hunter2"]
    schema = "doc_id long, text string, toxicity string, secrets string, _key string"
    docs = spark.createDataFrame([(i, texts[i % 3], "a", "b", "c") for i in range(60)], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 1)) for i in range(60)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {tuple(r)[1:] for r in kept.collect()} == {(texts[0], "a", "b", "c"), (texts[2], "a", "b", "c")}
    clean = corpus_pipeline.blank_secrets(spark, kept.selectExpr("*", "7L AS n_chars"), "")
    assert clean.columns == [*docs.columns, "n_chars"]
    rows = {tuple(r)[1:] for r in clean.collect()}
    assert (texts[0], "a", "b", "c", 7) in rows and len(rows) == 2 and not any("hunter2" in r[0] for r in rows)
    assert corpus_pipeline.blank_secrets(spark, kept, "").count() == 40
