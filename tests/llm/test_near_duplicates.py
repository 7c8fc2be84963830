"""SimHash groups against all pairs, and connected components against a union of sets."""

from __future__ import annotations

import random

import pytest
import xxhash

from lexitrend.llm import simhash
from lexitrend.llm.common import stored, with_row_ids
from lexitrend.llm.components import connected_components


def joined(links, nodes):
    """The smallest node that each node reaches."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


@pytest.mark.parametrize("shape", ["chain", "star", "random", "loops"])
def test_components_equal_a_union_of_sets(spark, shape):
    draw = random.Random(3)
    links = {
        "chain": [(i, i + 1) for i in range(40)],
        "star": [(99, i) for i in range(30)],
        "random": [(draw.randrange(60), draw.randrange(60)) for _ in range(45)],
        "loops": [(5, 5), (7, None)],
    }[shape]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == joined(real, {n for pair in real for n in pair})


@pytest.mark.parametrize("bucket_limit", [1, 4, 32])
def test_links_connect_what_all_pairs_connect(spark, bucket_limit):
    draw = random.Random(bucket_limit)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        base = draw.getrandbits(64)
        for _ in range(14):
            value = base
            for _ in range(draw.randrange(5)):
                value ^= 1 << draw.randrange(64)
            prints.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.links(rows, bucket_limit=bucket_limit).collect()]
    assert all((a ^ b).bit_count() <= simhash.MAX_BITS for a, b in links)
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= simhash.MAX_BITS]
    assert near and joined(links, prints) == joined(near, prints)


def test_fingerprint_follows_its_definition():
    text = "The cat\tsat on THE mat, the Cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == wanted
    assert simhash.fingerprint(b"One  two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = b" ".join(b"w%d" % (i % 37) for i in range(500))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 16)
    assert simhash.fingerprint(text) == whole


ODD_TEXTS = [
    (4, "a b c d e f g"),
    (2, "A b c  d e f g"),
    (None, "a b c d e f g"),
    (9, None),
    (8, ""),
    (7, "some other text that is alone here"),
    (7, "some other text that is alone here"),
]


def test_groups_take_nulls_and_repeats(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    found = simhash.near_duplicates(with_row_ids(stored(docs, "texts"))).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 2), (2, 2), (4, 2), (7, 7), (7, 7), (8, 8), (9, 8)]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(ODD_TEXTS)], "doc_id long, text string, row_id int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8]
    assert simhash.keep_one_of_each(docs.where("false")).count() == 0
