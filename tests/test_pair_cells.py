"""Pair counts of cells against a plain count of the same lines."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from lexitrend.operators import pairs


def _plain(lines):
    n = Counter()
    for line in lines:
        times = Counter(line or [])
        for a in times:
            for b in times:
                n[a, b] += times[b] - (a == b)
    return {pair: x for pair, x in n.items() if x}


@pytest.fixture()
def lines():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["é", "ü", "ß"]
    some = [[pick.choice(words) for _ in range(pick.choice([0, 1, 2, 9, 60]))] for _ in range(120)]
    return [*some, None, ["w1"] * 300 + ["w2"] * 70_000]


def _batches(lines, size=50):
    return [pa.record_batch({"tokens": pa.array(lines[i : i + size], pa.list_(pa.string()))}) for i in range(0, len(lines), size)]


@pytest.mark.parametrize("tasks", [1, 2, 3, 8, 100, 200])
def test_words_are_dealt_into_no_more_groups_than_the_tasks_need(tasks):
    groups = pairs.fewest_groups(tasks)
    assert groups * (groups + 1) // 2 >= tasks > (groups - 1) * groups // 2
