"""The corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tripwise.llm import toxicity


def made_up_text(name: str, words: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def test_one_row_of_each_group_keeps_its_text(spark, tmp_path):
    # made up: stored twice, twice without an id, and two texts under one id, one of which has a copy elsewhere
    rows = [(1, "twice"), (1, "twice"), (None, "nameless"), (None, "nameless"), (2, "copied"), (3, "copied"), (3, "own"), (4, "single")]
    docs = spark.createDataFrame([(i, made_up_text(name)) for i, name in rows], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 5)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()
    expected = [(1, "twice"), (2, "copied"), (3, "own"), (4, "single"), (None, "nameless")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == [(i, made_up_text(name)) for i, name in expected]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] for r in packed), key=str) == [i for i, _ in expected]
    assert all(r["length"] > 60 for r in packed)


def test_filters_without_labels_keep_all(spark, tmp_path):
    docs = spark.createDataFrame([(i, made_up_text(f"t{i}x", i)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None, None) for i in range(50)], "doc_id long, quality int, toxic int")
    for name, some in (("none", labels.limit(0)), ("null", labels)):
        some.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, docs, f"{tmp_path}/{name}").count() == 50
        assert corpus_pipeline.keep_harmless(spark, docs, f"{tmp_path}/{name}").count() == 50
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.selectExpr("doc_id", "toxic label")))
    assert {(r["severity"], r["toxic"]) for r in scored.collect()} == {(0.0, False)}


def test_columns_with_the_names_that_stages_use(spark, tmp_path):
    names = ["passages", "_text", "_row_key", "severity", "toxic", "_quality", "quality_score", "row_number", "_n_removed", "words_removed"]
    docs = spark.createDataFrame([(i, made_up_text(f"t{i}x"), *names) for i in range(30)], ["doc_id", "text", *names])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path)).collect()
        assert kept and {tuple(row[name] for name in names) for row in kept} == {tuple(names)}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
