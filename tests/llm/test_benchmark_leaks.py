"""Benchmark items are found however many documents hold them. All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from lexitrend.llm import decontaminate


@pytest.mark.parametrize("documents, leaking", [(3, 2), (3, 3), (60, 20), (60, 45)])
def test_an_item_that_many_documents_hold_is_found_in_each(spark, documents, leaking):
    draw = np.random.default_rng(0)
    some = lambda n: " ".join(f"term{i}" for i in draw.integers(0, 2000, n))
    items = [some(30) for _ in range(40)]
    docs = [(i, f"{some(50 + i)} {items[0]} {some(50)}" if i < leaking else some(120)) for i in range(documents)]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, 0) for i in range(leaking)]
