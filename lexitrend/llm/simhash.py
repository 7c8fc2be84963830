"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Candidates come from a ring filter. The 64 bits form a ring of ``segments``
segments. If two fingerprints differ in at most ``d`` bits, then from at least
one segment on, every chain of ``l`` consecutive segments holds at most
``l * d / segments`` of the differences. Its first segments hold none, so equal
bits there are the join key, and the longer chains drop most of the remaining
candidates before the full bit distance is taken.

Equal fingerprints are one row from the start. Where more than
``bucket_limit`` different fingerprints share a key, pairs would grow with the
square of their number. Such fingerprints are linked through midpoints instead:
two of them differ in at most two bits exactly if some value is at most one bit
from both, and at most 65 fingerprints are that near to any value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend.llm.common import ROW_ID, in_files, join_common, stored, with_row_ids, without_rows
from lexitrend.llm.components import connected_components

SHINGLE_WORDS = 3
#: Linked fingerprints differ in at most so many bits; the midpoints below hold for two.
MAX_BITS = 2
SEGMENTS = 9
BUCKET_LIMIT = 32
SEED = 42
#: Hashes that are counted at once, so that a long text needs no more memory than a short one.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned integer.

    A-Z are lower-cased and words end at ASCII white space. Each run of
    ``shingle_words`` words is hashed, repeats included (a shorter text is one
    run), and a bit is set if more than half of the hashes have it. A null text
    or one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    counts, total = np.zeros(64, np.int64), len(words) - width + 1
    for done in range(0, total, BLOCK):
        block = np.fromiter(islice(hashes, BLOCK), "<u8", min(BLOCK, total - done))
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(row_id, doc_id, text)`` -> ``(row_id, doc_id, fingerprint)``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(prints.view(np.int64))],
                ["row_id", "doc_id", "fingerprint"],
            )

    return docs.select("row_id", F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"row_id {ROW_ID}, doc_id long, fingerprint long"
    )


def _turned(bits: Column, by: int) -> Column:
    """The bits as a ring, turned left."""
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def _chains(segments: int) -> list[tuple[int, int, int]]:
    """For each start: its bit, then the widths of the longest chains that may hold 0, 1, ... differences.

    Returned as ``(start, budget, width)``.
    """
    edge = [i * 64 // segments for i in range(segments + 1)]
    out = []
    for first in range(segments):
        for budget in range(MAX_BITS):
            length = max(n for n in range(1, segments + 1) if n * MAX_BITS // segments == budget)
            last = first + length
            width = (edge[last] if last <= segments else 64 + edge[last - segments]) - edge[first]
            out.append((edge[first], budget, width))
    return out


def links(prints: DataFrame, segments: int = SEGMENTS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Distinct fingerprints -> ``(a, b)`` pairs that differ in at most ``MAX_BITS`` bits.

    Every pair is found where the keys are shared by up to ``bucket_limit``
    fingerprints; beyond that the pairs connect the same fingerprints.
    """
    chains = _chains(segments)
    fp = F.col("fingerprint")
    keyed = prints.select(
        fp,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(start).alias("start"),
                        F.shiftrightunsigned(_turned(fp, start), 64 - width).alias("key"),
                        _turned(fp, start).alias("ring"),
                    )
                    for start, budget, width in chains
                    if budget == 0
                ]
            )
        ),
    )
    crowded = keyed.groupBy("start", "key").count().where(F.col("count") > bucket_limit).drop("count")
    crowded = stored(crowded, "crowded-keys")
    few = keyed.join(crowded, ["start", "key"], "left_anti")
    a, b = few.alias("a"), few.alias("b")
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    within = F.bit_count(differ) <= MAX_BITS
    for start, budget, width in chains:
        if budget:
            chain = F.bit_count(F.shiftrightunsigned(differ, 64 - width)) <= budget
            within &= (F.col("a.start") != start) | chain
    same = (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
    near = a.join(b, same & (F.col("a.fingerprint") < F.col("b.fingerprint")) & within).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )
    many = keyed.join(crowded, ["start", "key"], "left_semi").select("fingerprint").distinct()
    return near.unionByName(_links_by_midpoint(many))


def _links_by_midpoint(prints: DataFrame) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``MAX_BITS`` bits would."""
    fp = F.col("fingerprint")
    one_bit = [1 << i for i in range(63)] + [-(1 << 63)]
    nearby = F.array(fp, *[fp.bitwiseXOR(F.lit(bit).cast("long")) for bit in one_bit])
    met = prints.select(fp, F.explode(nearby).alias("midpoint")).groupBy("midpoint").agg(
        F.array_sort(F.collect_set("fingerprint")).alias("near")
    )
    return met.select(F.col("near")[0].alias("a"), F.explode("near").alias("b")).where("a <> b")


def _grouped(rows: DataFrame) -> DataFrame:
    """``(row_id, doc_id, fingerprint)`` rows -> ``(fingerprint, n, first, component, component_id)`` for each fingerprint.

    ``n`` counts its rows, and ``first`` tells the one with the smallest
    ``doc_id``, nulls last.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    prints = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("first"))
    prints = stored(prints, "distinct-fingerprints")
    groups = connected_components(links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    return stored(named.join(least, "component").select(*named.columns, "component_id"), "fingerprint-groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(row_id, doc_id, text)`` -> ``(row_id, doc_id, fingerprint, component, component_id)``, a row for each row.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``MAX_BITS`` differing bits reach, over any number of links, the row's own
    included. Rows with a null ``doc_id`` take part but never name a component;
    one is null if all its rows lack an id. Texts that are null, empty or blank
    have fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    named = join_common(rows, _grouped(rows).drop("first"), "fingerprint", "n")
    return named.select("row_id", "doc_id", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``, nulls last.

    Rows with the same id are told apart by their place in the table, so of
    repeated rows one stays. ``docs`` has any columns beside ``doc_id`` and
    ``text``.
    """
    docs = in_files(docs)
    rows = stored(fingerprints(with_row_ids(docs.select("doc_id", "text")), shingle_words), "fingerprints")
    first = _grouped(rows).groupBy("component").agg(F.min("first").alias("first"))
    # fewer rows go than stay, and the fewer meet the texts
    return without_rows(docs, rows.select("row_id").join(first.select("first.row_id"), "row_id", "left_anti"))
