"""Counts of nearby pairs against a plain count of the same lines."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from lexitrend.operators import near_pairs


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_nearby_pairs_are_summed_where_they_are_made(monkeypatch, distance):
    pick = random.Random(7)
    lines = [[pick.choice("abcdeé") for _ in range(pick.choice([0, 1, 2, 3, 30]))] for _ in range(300)] + [None]
    plain = Counter((a, b) for line in lines for i, a in enumerate(line or []) for b in line[i + 1 : i + 1 + distance])
    batches = [pa.record_batch({"tokens": pa.array(lines[i : i + 40], pa.list_(pa.string()))}) for i in range(0, len(lines), 40)]
    rows = [r for b in near_pairs.count(iter(batches), distance) for r in b.to_pylist()]
    assert {(r["word"].decode(), r["other"].decode()): r["n"] for r in rows} == plain
    assert len(rows) == len(plain)
    monkeypatch.setattr(near_pairs, "HELD_TOKENS", 100)
    monkeypatch.setattr(near_pairs, "ROWS", 7)
    found = Counter()
    for b in near_pairs.count(iter(batches), distance):
        for r in b.to_pylist():
            found[r["word"].decode(), r["other"].decode()] += r["n"]
    assert found == plain
    assert not list(near_pairs.count(iter([pa.record_batch({"tokens": pa.array([None, []], pa.list_(pa.string()))})]), distance))
