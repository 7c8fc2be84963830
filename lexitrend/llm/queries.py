"""The operators with production parameters, each over its whole table.

Every function takes the session and a folder of Parquet tables and returns a
DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm import (
    ann_graph,
    context_tree,
    decontaminate,
    hard_negatives,
    language,
    line_spread,
    mixing,
    personal_data,
    sentence_spans,
    sharding,
    simhash,
    token_alignment,
    url_filter,
)
from lexitrend.llm.common import id_fold, stored, with_row_ids

SHARDS = 8
#: Every such vector asks for its neighbours.
QUERY_EVERY = 100
URL_RULES = (
    url_filter.Rule("com", "/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/en/", url_filter.BLOCK),
    url_filter.Rule("www.example.com", "/en/", url_filter.ALLOW),
    url_filter.Rule("net", "/es/", url_filter.BLOCK),
    url_filter.Rule("net", "/fr/", url_filter.BLOCK),
)
#: Shares of the tokens of the mix.
MIX_WEIGHTS = {"sound": 0.9, "low": 0.1, "toxic": 0.0}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    docs = with_row_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of eight, its place there, and its shard of nine."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), [1.0] * SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, one row for each document and item."""
    return decontaminate.find_leaks(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    fold = id_fold(F.col("doc_id"))
    model = language.train(docs.where(fold != 0).select("text", "lang"))
    rows = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "text")
    return language.identify(rows, model)


def passage_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return sentence_spans.drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return ann_graph.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, rule and whether its URL is allowed."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_spread.drop_boilerplate(_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, quality, toxic)`` -> ``(doc_id, domain)``: toxic, else sound or low by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "sound").when(F.col("quality") == 0, "low")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document for a mix of the size of the corpus and the weights above."""
    docs = with_row_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    rows, domains = mixing.domain_posteriors(docs, labelled_domains(_table(spark, tables_dir, "labels")))
    rows = stored(rows, "domain-posteriors")
    total = sum(mixing.supply(rows, domains).values())
    targets = {d: w * total for d, w in MIX_WEIGHTS.items()}
    rated = mixing.fit_rates(rows, domains, targets)
    chances = F.map_from_arrays(F.lit(domains) if domains else F.array().cast("array<string>"), "posterior")
    mixed = mixing.domain_totals(rated, domains, targets)
    total_of = lambda d, got, aim: F.struct(F.lit(d).alias("domain"), F.lit(got).alias("total"), F.lit(aim).alias("target"))
    totals = [total_of(d, *both) for d, both in mixed.items()]
    return rated.select("doc_id", "tokens", chances.alias("domains"), "rate", F.array(*totals).alias("domain_totals"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, learned from four fifths of them, beside that of word frequencies."""
    docs = with_row_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fold = id_fold(F.col("doc_id"))
    scored = context_tree.score_texts(docs, fold != 1)
    return scored.select(
        "doc_id",
        F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in each document.

    Their files lie in ``tokenizers_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = Path(tokenizers_dir or os.environ["TOKENIZER_DIR"])
    byte_level, pieces = (folder / "byte_bpe_50k.json").read_text("utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    docs = with_row_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return token_alignment.link_strength(token_alignment.align(docs, byte_level, pieces))


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with some labels wrong on purpose.

    Every seventh vector gets the next label, as labels of real data hold errors.
    """
    vectors = _table(spark, tables_dir, "embeddings")
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = stored(hard_negatives.usable(vectors.withColumn("label", wrong)), "whole-vectors")
    return hard_negatives.mine(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: plain finds counted by kind and hashed, and all finds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", personal_data.spans(F.col("text")).alias("found"))
    listed = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
    return docs.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
