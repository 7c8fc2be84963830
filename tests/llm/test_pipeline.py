"""Stages of the corpus pipeline on small tables. All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lexitrend.llm.common import stored


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, lang):
    texts = ["the sea was calm", "das Meer war still", "", None, "12 + 3"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, stored(docs, "unlabelled"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def documents(spark, texts: list, lang: str | None = "en"):
    rows = [(i, t, lang, "site", len(t or "")) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), "made-up")


def ids(kept) -> list[int]:
    return sorted(r.doc_id for r in kept.collect())


def test_long_texts_in_no_known_language_go(spark):
    english = [f"the sea was calm and the wind{i} was still over there" for i in range(20)]
    german = [f"das Meer war still und der Wind{i} war ruhig und kalt" for i in range(20)]
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    french = [f"la mer était calme et le vent{i} soufflait encore là-bas" for i in range(20)]
    rows += [(50 + i, t, "fr") for i, t in enumerate(french)]
    rows += [(40, "数据处理引擎" * 10, None), (41, "数据", None), (42, None, "en"), (43, f"{english[0]}. {german[0]}", "en")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "languages")
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [*range(40), 41, 43, *range(50, 70)]


def test_only_documents_with_benchmark_items_go(spark, scratch):
    item = "which of the seven northern rivers freezes first when the long winter arrives early in the mountains"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    other = "a calm text about boats, nets and the people who mend them every morning by the old harbour wall"
    docs = documents(spark, [other, f"Before it. {item} And after it.", None, "", other.upper()])
    kept = corpus_pipeline.without_benchmark(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == [0, 2, 3, 4]


def test_one_document_of_each_group_stays(spark):
    text = "the boats came back before the storm and everybody helped to pull them far up the beach"
    docs = documents(spark, [text, "something else about trains, tunnels and timetables in the far north", text, None, ""])
    assert ids(corpus_pipeline.one_of_near_duplicates(spark, docs, "")) == [0, 1, 3]


def test_shards_keep_every_document(spark):
    docs = documents(spark, ["a", None, "b", "b"]).withColumnRenamed("source", "shard")
    dealt = corpus_pipeline.in_shards(spark, docs, "")
    assert dealt.columns == [*docs.columns, "shard_"] and ids(dealt) == [0, 1, 2, 3]


def test_stages_decide_alike_on_any_number_of_cores(spark, scratch):
    """Files are split by the number of cores; rows must not be mixed up when it changes."""
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "no text holds this item of the benchmark at all")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    texts = [f"number {i} is about {'x' * (i % 7)} boat{i} and harbour{i % 40} and wind{i * 7}" if i % 3 else None for i in range(900)]
    docs = documents(spark, texts)
    docs = stored(docs.repartition(6), "in-six-files")
    for _, stage in corpus_pipeline.STAGES:
        before = stage(spark, docs, scratch)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "37")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            # what was found before is joined with files that are split anew
            assert ids(before) == ids(stage(spark, docs, scratch))
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
            spark.conf.unset("spark.sql.files.openCostInBytes")
