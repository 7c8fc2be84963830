"""Mixing domains: clean documents stay, unwanted ones go, and targets are met."""

from __future__ import annotations

import pytest

from lexitrend.llm import mixing
from lexitrend.llm.common import stored, with_row_ids


@pytest.fixture
def rated(spark):
    """Texts made up for the test: every tenth has an insult, and each has a word of its own and some shared ones."""
    texts = [(i, f"word{i} the sea{i % 7} was calm{i % 11} " + ("moron" if i % 10 == 0 else "today")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None), (401, ""), (None, "the sea")], "doc_id long, text string")
    docs = stored(docs, "test-documents")
    labels = spark.createDataFrame([(i, "toxic" if i % 10 == 0 else "clean") for i in range(300)], "doc_id long, domain string")
    rows, domains = mixing.domain_posteriors(with_row_ids(docs), labels)
    return docs, stored(rows, "test-posteriors"), domains


def test_only_unwanted_documents_go(rated):
    docs, rows, domains = rated
    targets = mixing.supply_without(rows, domains, "toxic")
    rates = {r.doc_id: r.rate for r in mixing.fit_rates(rows, domains, targets, most=1.0).collect()}
    assert len(rates) == 403
    for i in range(400):
        assert rates[i] < 0.05 if i % 10 == 0 else 0.95 < rates[i] <= 1


def test_tokens_match_targets(rated):
    _, rows, domains = rated
    wanted = {"clean": 1000.0, "toxic": 100.0}
    fitted = mixing.fit_rates(rows, domains, wanted).collect()
    total = sum(r.tokens for r in fitted)
    for i, domain in enumerate(domains):
        got = sum(r.rate * r.tokens * r.posterior[i] for r in fitted)
        assert abs(got - wanted[domain]) <= 2 * mixing.TOLERANCE * total


def test_without_labels_every_document_is_taken_once(spark, rated):
    docs = rated[0]
    rows, domains = mixing.domain_posteriors(with_row_ids(docs), spark.createDataFrame([], "doc_id long, domain string"))
    assert domains == []
    taken = mixing.take(docs, mixing.fit_rates(rows, domains, mixing.supply_without(rows, domains, "toxic")))
    assert taken.count() == docs.count()


def test_domains_may_have_any_name(spark, rated):
    docs = rated[0]
    names = spark.createDataFrame([(i, "word" if i % 10 == 0 else "a `b`.c") for i in range(300)], "doc_id long, domain string")
    rows, domains = mixing.domain_posteriors(with_row_ids(docs), names)
    assert domains == ["a `b`.c", "word"] and rows.count() == docs.count()
