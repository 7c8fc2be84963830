"""From raw documents to a training corpus in shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. :func:`run` writes the result of
each stage under ``spark.checkpoint.dir`` and reads it again for the next, so
that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm import decontaminate, language, mixing, sharding, simhash
from lexitrend.llm.common import stored, unused_name, with_row_ids, without_rows
from lexitrend.llm.queries import SHARDS

#: Shorter texts, such as a title, may fit several languages.
TELLING_LENGTH = 40
#: Languages fit alike if the best one's share of the likelihood is less than this many times an equal share.
ALIKE = 1.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    Those are null texts, texts without a letter, and texts of at least
    ``TELLING_LENGTH`` characters that fit all learned languages about alike. A
    text in two of them stays. Without any label no language is learned, and
    every text with a letter stays.
    """
    model = language.train(docs.select("text", "lang"))
    long_enough = F.length("text") >= TELLING_LENGTH
    found = language.identify(with_row_ids(docs.select("text", long_enough.alias("long_enough"))), model)
    undetermined = found.lang_pred == language.UNDETERMINED
    fits_none = found.ambiguous & found.long_enough & (found.score * len(model.languages) < ALIKE)
    # a text with letters is ambiguous if there is no language to choose
    return without_rows(docs, found.where((undetermined & ~found.ambiguous) | (~undetermined & fits_none)))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null and empty texts hold none and stay."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return without_rows(docs, decontaminate.find_leaks(with_row_ids(docs.select("doc_id", "text")), benchmark))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the domains as they are without the toxic documents, taking no document twice.

    Null and empty texts have no tokens and stay.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    labels = labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean").alias("domain"))
    rows, domains = mixing.domain_posteriors(with_row_ids(docs.select("doc_id", "text")), labels)
    rows = stored(rows, "domain-posteriors")
    targets = mixing.supply_without(rows, domains, "toxic")
    return mixing.take(docs, mixing.fit_rates(rows, domains, targets, most=1.0))


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ``shard`` of each document (a name with underscores added if it is taken)."""
    return docs.withColumn(unused_name(docs, "shard"), sharding.shard_of(docs["doc_id"], [1.0] * SHARDS))


STAGES = [
    ("known language", known_language),
    ("one of near-duplicates", one_of_near_duplicates),
    ("without benchmark", without_benchmark),
    ("mixed", mixed),
    ("in shards", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
