"""Weighted shards that keep their rows when the number of shards changes.

Rendezvous hashing: each pair of record key and shard gets a pseudo-random
score, and the record goes to the shard with the best one. A new shard wins
some records and no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.llm.common import stored, unused_name

#: Rows that are numbered in one group, on average.
ROWS_PER_GROUP = 50_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins each key; a shard's share of the keys follows its weight.

    Equal keys, null ones included, share a shard. A shard of weight 0 gets
    nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights are not negative, and one at least is positive")

    def score(shard: int, weight: float) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.log(even) / weight).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def numbered(rows: DataFrame, group: str, order: Sequence[str], rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each value of ``group``, without a gap.

    A group may hold any share of the rows, so it is cut into parts by a hash
    of the ``order`` columns. Rows are numbered within their part, and each
    part starts where the ones before it end. Rows that are equal in all
    ``order`` columns get neighbouring numbers.
    """
    parts = max(1, -(-rows.count() // rows_per_group))
    cut = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = cut.groupBy(group, "part").agg(F.count(F.lit(1)).alias("size_of_part"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "part", F.coalesce(F.sum("size_of_part").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return cut.withColumn("place", place).join(starts, [group, "part"]).withColumn(
        "slot", (F.col("start") + F.col("place")).cast("long")
    ).drop("part", "start", "place")


def assign_shards(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """``(doc_id, text)`` -> a row each with its shard, its place there and its shard among one more.

    ``size`` is the text's length in UTF-8 bytes plus one, and ``text_crc32``
    its checksum (null for a null text). Repeated rows each get a slot of their
    own; an empty table gives an empty table.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"),
    )
    return numbered(stored(rows, "shards"), "shard", ["doc_id", "text_crc32", "size"])


def write_shards(docs: DataFrame, weights: Sequence[float], path: str) -> None:
    """Write ``docs``, all columns kept, with one folder ``shard=N`` for each shard that gets rows.

    The name has underscores added if ``docs`` has such a column.
    """
    name = unused_name(docs, "shard")
    docs.withColumn(name, shard_of(F.col("doc_id"), weights)).write.partitionBy(name).parquet(path)
