"""Bounded-error top-k jobs checked against brute-force exact totals.

A large error and few groups force pruning, so the bounds are exercised.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lexitrend.functions import tokens as tok
from lexitrend.operators import approx, extract, pairs, parse, weekly
from lexitrend.sources.tables import read_table


@pytest.mark.parametrize("error,groups", [(0.001, None), (0.05, 3)])
def test_cooccurring_bounds(spark, tiny, error, groups):
    lines = read_table(spark, tiny, "text_lines")
    toks = lines.select("book_id", "line_no", tok.tokens(F.col("line")).alias("tokens"))
    got = approx.approx_top_cooccurring(toks, ["book_id", "line_no"], 3, error, groups).collect()
    exact = {(r.word, r.neighbor): r.n for r in pairs.cooccurrence_counts(toks.select("tokens")).collect()}
    mass, counts = defaultdict(int), defaultdict(list)
    for (a, _), n in exact.items():
        mass[a] += n
        counts[a].append(n)
    third = {a: sorted(v, reverse=True)[min(2, len(v) - 1)] for a, v in counts.items()}
    ranks = defaultdict(list)
    for r in got:
        true = exact.get((r.word, r.neighbor), 0)
        assert true <= r.n <= true + error * mass[r.word]
        assert true >= third[r.word] - 2 * error * mass[r.word]
        ranks[r.word].append(r.rank)
    assert set(ranks) == set(counts)
    assert all(sorted(v) == list(range(1, min(3, len(counts[a])) + 1)) for a, v in ranks.items())


@pytest.mark.parametrize("cells", [approx.CELLS, 16, 1])
def test_weekly_places_are_exact_with_any_number_of_cells(spark, tiny, cells):
    events = parse.valid_events(spark.read.parquet(f"{tiny}/event_lines.parquet"))
    places = extract.violent_places(events)
    # a place with negative mentions must not hide others in its cell
    odd = places.limit(1).withColumn("key", F.lit("nowhere")).withColumn("weight", F.lit(-(10**9)))
    places = places.unionByName(odd).cache()
    got = approx.weekly_top_by_cells(places, 10, cells)
    want = weekly.window_top_k(weekly.window_totals(places), 10)
    assert sorted(got.collect()) == sorted(want.withColumn("total", F.col("total").cast("double")).collect())
    assert approx.weekly_top_by_cells(places.where("false"), 10, cells).count() == 0
    places.unpersist()


def test_cooccurring_counts_are_never_over(spark, tiny):
    toks = read_table(spark, tiny, "text_lines").select("book_id", "line_no", tok.tokens(F.col("line")).alias("tokens"))
    got = approx.approx_top_cooccurring(toks, ["book_id", "line_no"], 3, 0.05, 3)
    assert got.join(pairs.cooccurrence_counts(toks), ["word", "neighbor", "n"], "left_anti").isEmpty()
