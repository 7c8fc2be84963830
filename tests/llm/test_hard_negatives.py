"""Hard negatives equal a brute-force search, in one block and in many."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lexitrend.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, twin string"


def _brute_force(data: list[tuple], every: int) -> list[tuple]:
    rows = set()
    for vec_id, vector, label, _ in data:
        if None not in (vec_id, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            rows.add((vec_id, label, tuple(math.floor(256 * x) for x in vector)))
    want = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = [(-sum(map(int.__mul__, vector, v)), i, own) for i, own, v in rows if len(v) == len(vector)]
        near = sorted(scored)
        positives = [(i, -s) for s, i, own in near if own == label and i != anchor][:5]
        for positive, above in positives:
            window = [(i, -s) for s, i, own in near if own != label and 30 * above <= -100 * s <= 90 * above]
            want += [(anchor, positive, k, i, above, s) for k, (i, s) in enumerate(window[:10], 1)]
    return sorted(want)


def _rows() -> list[tuple]:
    draw = random.Random(5)
    data = [(i, [draw.gauss(0.3, 0.5) for _ in range(4)], draw.randrange(3), "x") for i in range(120)]
    # ties: many copies of a vector under two labels
    data += [(200 + i, [0.5, 0.25, 0.0, 1.0], i % 2, "x") for i in range(40)]
    data += [data[0], data[7], (10, [0.1, 0.2, 0.3, 0.4], 1, "other vector, same id"), (300, [1.0, 2.0], 0, "short")]
    data += [(310, None, 1, ""), (320, [1.0, None, 0.0, 0.0], 1, ""), (330, [math.nan, 1.0, 0.0, 0.0], 1, "")]
    data += [(340, [1.0, 1.0, 0.0, 0.0], None, ""), (None, [1.0, 1.0, 0.0, 0.0], 1, ""), (350, [], 1, ""), (360, [0.0] * 4, 1, "")]
    return data


@pytest.mark.parametrize("components", [hard_negatives.BLOCK_COMPONENTS, 90])
def test_negatives_equal_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    data = _rows()
    rows = hard_negatives.usable(spark.createDataFrame(data, SCHEMA))
    got = hard_negatives.mine(rows, rows.where(F.col("vec_id") % 10 == 0))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _brute_force(data, 10)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_and_no_anchors(spark):
    none = hard_negatives.usable(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.mine(none, none).count() == 0
    rows = hard_negatives.usable(spark.createDataFrame(_rows()[:5], SCHEMA))
    assert hard_negatives.mine(rows, rows.where("vec_id < 0")).count() == 0
