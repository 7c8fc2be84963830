"""Languages are told apart on texts not learned from, and shards take rows by weight. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from lexitrend.llm import language, sharding

WORDS = {
    "en": "the sea was calm and they went out with their boats before the storm came back over the hills".split(),
    "de": "das Meer war still und sie fuhren mit ihren Booten hinaus bevor der Sturm über die Hügel zurück kam".split(),
    "fr": "la mer était calme et ils sont sortis avec leurs bateaux avant que la tempête ne revienne sur les collines".split(),
}


def test_unseen_texts_get_their_language(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choices(WORDS[lang], k=12)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 5 != 0"))
    found = language.identify(docs.where("doc_id % 5 = 0").withColumnRenamed("lang", "known"), model)
    right = found.where(F.col("known") == F.col("lang_pred")).count()
    assert found.count() == 36 and right >= 35
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 = 15",), ("das Meer und der Sturm",)], "text string")
    assert [r.lang_pred for r in language.identify(odd, model).collect()] == ["und", "und", "und", "de"]


def test_rows_are_dealt_out_by_weight(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    counts = Counter(r.shard for r in sharding.assign_shards(docs, [1.0, 3.0, 4.0]).select("shard").collect())
    assert sum(counts.values()) == 8000
    assert all(abs(counts[shard] - share) < 250 for shard, share in enumerate((1000, 3000, 4000)))


def test_written_shards_keep_a_column_of_that_name(spark, scratch):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"))
    sharding.write_shards(docs, [1.0, 1.0], f"{scratch}/shards")
    found = spark.read.parquet(f"{scratch}/shards")
    assert sorted(found.columns) == ["doc_id", "shard", "shard_"]
    assert found.where("shard = 'old'").count() == 50 and found.select("shard_").distinct().count() == 2
