"""Operators on small tables, with nulls, empty texts and repeated rows, against plain Python. All texts are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitrend.llm import ann_graph, context_tree, line_spread, sharding, url_filter
from lexitrend.llm.common import stored, with_row_ids

TEXTS = [None, "", "  ", "One two TWO", "One two TWO", "three\nfour  two", "é " * 40, "unseen two"]


def test_word_scores_equal_their_formula(spark):
    docs = stored(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1), "texts")
    found = context_tree.score_texts(with_row_ids(docs), F.col("doc_id") != 7).collect()
    tokens = lambda t: [*(t or "").lower().split(), ""]
    counts = Counter(w for t in TEXTS[:7] for w in tokens(t))
    total = sum(counts.values())
    assert sorted(r.doc_id for r in found) == list(range(8))
    for r in found:
        own = tokens(TEXTS[r.doc_id])
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own)) and r.score < 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = [(i % 300 if i % 50 else None, "x" * (i % 7) if i % 9 else None) for i in range(400)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), [1.0] * 4).collect()
    assert len(found) == 400 and all(r.grown_shard in (r.shard, 4) for r in found)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_lines_of_many_sites_go(spark):
    rows = [(f"s{i}", f"Share this page\nown line {i}\n") for i in range(10)] + [("s1", "own line 1"), (None, None), ("s2", "")]
    docs = stored(spark.createDataFrame(rows, "source string, text string"), "pages")
    found = Counter((r.source, r.text, r.removed_lines) for r in line_spread.drop_boilerplate(docs).collect())
    assert found == Counter([(f"s{i}", f"own line {i}\n", 1) for i in range(10)] + [("s1", "own line 1", 0), (None, None, 0), ("s2", "", 0)])


def test_longest_rule_wins(spark):
    rule = url_filter.Rule
    rules = [rule("com", "/", "allow"), rule("a.com", "/x/", "block")]
    urls = ["http://A.com/x/1?q", "http://b.a.com/x/", "http://ba.com/x/", "http://a.com", "a.com/x/", None]
    docs = stored(spark.createDataFrame([(u,) for u in urls], "url string"), "urls")
    found = {r.url: (r.host, r.path, r.rule) for r in url_filter.judge(docs, rules).collect()}
    assert found == {
        urls[0]: ("a.com", "/x/1", "a.com/x/"), urls[1]: ("b.a.com", "/x/", "a.com/x/"), urls[2]: ("ba.com", "/x/", "com/"),
        urls[3]: ("a.com", "", None), urls[4]: ("", "", None), None: ("", "", None),
    }


@pytest.mark.parametrize("shard_points, block_queries", [(ann_graph.SHARD_POINTS, ann_graph.BLOCK_QUERIES), (60, 4)])
def test_most_nearest_vectors_are_found(spark, monkeypatch, shard_points, block_queries):
    monkeypatch.setattr(ann_graph, "SHARD_POINTS", shard_points)
    monkeypatch.setattr(ann_graph, "BLOCK_QUERIES", block_queries)
    points = np.random.default_rng(1).normal(size=(400, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann_graph.nearest_neighbours(table, table.where("vec_id % 40 = 0")).collect()
    real = {(q, int(i)) for q in range(0, 400, 40) for i in np.argsort(((points - points[q]) ** 2).sum(1))[1:11]}
    assert len(found) == 100 and len(real & {(r.query_id, r.vec_id) for r in found}) >= 90


def tree_score(corpus, text):
    """The log10 probability of ``text`` by context-tree weighting, from its definition."""
    depth = context_tree.DEPTH
    bytes_of = lambda t: context_tree.START + b"".join(w + b" " for w in (t or b"").lower().split()) + b"\n"
    seen = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    steps = lambda body: [
        (body[i - depth : i], f"{body[i]:08b}"[:bit], int(f"{body[i]:08b}"[bit])) for i in range(depth, len(body)) for bit in range(8)
    ]
    for context, before, bit in (s for t in corpus for s in steps(bytes_of(t))):
        for d in range(depth + 1):
            seen[context[depth - d :], before][bit] += 1
            if d < depth:
                longer[context[depth - d :], before].add(context[depth - d - 1 :])

    def own(context, before):
        a, b = seen.get((context, before), (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def weighted(context, before):
        if len(context) == depth:
            return own(context, before)
        split = sum(weighted(c, before) for c in sorted(longer.get((context, before), ())))
        return float(np.logaddexp(own(context, before), split)) - math.log(2)

    def chance(context, before, d=0):
        here = context[depth - d :]
        a, b = seen.get((here, before), (0, 0))
        if d == depth:
            return (b + 0.5) / (a + b + 1)
        weight = math.exp(own(here, before) - math.log(2) - weighted(here, before))
        return weight * (b + 0.5) / (a + b + 1) + (1 - weight) * chance(context, before, d + 1)

    ones = [(chance(context, before), bit) for context, before, bit in steps(bytes_of(text))]
    return sum(math.log10(one if bit else 1 - one) for one, bit in ones)


def test_a_byte_is_scored_after_its_longest_kept_context(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "PACKED_TEXTS", 2)
    monkeypatch.setattr(context_tree, "ASKING", 100)
    texts = [b"the cat sat on the mat", b"the hat", None, b"a" * 1000, b"\xc3\xa9t\xc3\xa9 the cat", b"that is new"]
    rows = [(i, t and t.decode()) for i, t in enumerate(texts)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "texts")
    found = {r.doc_id: r.score for r in context_tree.score_texts(with_row_ids(docs), F.col("doc_id") != 5).collect()}
    assert found == {i: pytest.approx(tree_score(texts[:5], t), rel=1e-4) for i, t in enumerate(texts)}


def test_rare_contexts_have_their_own_estimates(spark):
    # made-up text: one long repeat, and a rare sequence that only its own contexts can predict
    rows = [(i, "ab " * 20_000) for i in range(4)] + [(4, "qzxjvk"), (5, "qzxjvk"), (6, "qzxjvk"), (7, "qkvjxz")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "texts")
    found = {r.doc_id: r.score for r in context_tree.score_texts(with_row_ids(docs), F.col("doc_id") < 6).collect()}
    assert found[6] == found[5] > found[7] + 5


def test_no_text_to_learn_from(spark):
    docs = stored(spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string").coalesce(1), "texts")
    scored = lambda rows: context_tree.score_texts(with_row_ids(rows), F.lit(False)).collect()
    assert {r.doc_id: round(r.score / math.log10(256), 4) for r in scored(docs)} == {1: -4, 2: -1}
    assert scored(docs.where("doc_id > 2")) == []
