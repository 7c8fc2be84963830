"""Passages that repeat are cut from all texts but the first. All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from lexitrend.llm import sentence_spans
from lexitrend.llm.common import stored


def cleaned(spark, texts: list[str | None]) -> list[str | None]:
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "passages")
    return [r.text for r in sentence_spans.drop_repeated_passages(docs).orderBy("doc_id").collect()]


@pytest.fixture
def passage() -> list[str]:
    return [f"term{i}" for i in np.random.default_rng(0).permutation(60)]


def test_a_repeated_passage_in_capitals_goes(spark, passage):
    passage = " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(passage))
    for shouted in (passage.upper(), passage.title()):
        texts = [shouted, f"before it. {shouted} After it.", "SHORT TEXT", "SHORT TEXT", None, ""]
        assert cleaned(spark, texts) == [shouted, "before it. After it.", "SHORT TEXT", "SHORT TEXT", None, ""]


def test_a_repeated_passage_without_sentences_goes_wherever_it_stands(spark, passage):
    texts = [" ".join([*(f"own{i}" for i in range(40)), *passage])]
    texts += [" ".join([*(f"other{n}x{i}" for i in range(n)), *passage, *(f"more{n}x{i}" for i in range(9))]) for n in range(20, 36)]
    first, *later = cleaned(spark, texts)
    assert first == texts[0]
    for n, text in enumerate(later, 20):
        left = text.split()
        assert sum(w.startswith("term") for w in left) < 2 * sentence_spans.WINDOW
        assert sum(not w.startswith("term") for w in left) == n + 9


def test_a_repeated_passage_of_two_long_sentences_goes(spark, passage):
    passage = " ".join(passage[:30]) + ". " + " ".join(passage[30:]) + "."
    first, later = cleaned(spark, [f"An own start. {passage} An own end.", f"Another text. {passage} It ends here."])
    assert first == f"An own start. {passage} An own end."
    assert sum(w.startswith("term") for w in later.split()) < 2 * sentence_spans.WINDOW
    assert later.startswith("Another text. ") and later.endswith("It ends here.")


def test_sentences_are_cut_whole_or_not_at_all(spark, passage):
    sentences = [" ".join(passage[i : i + 12]).capitalize() + "." for i in range(0, 60, 12)]
    texts = [
        " ".join(["Das Haus von Herrn Gross steht in Berlin.", *sentences, "Its own end."]),
        "An own start that runs into " + " ".join([*sentences, "Another end, said Mr Smith of New York."]),
        "First line\n" + "\n".join(s.rstrip(".") for s in sentences) + "\nlast line",
        # two shared sentences are too few
        " ".join(["Something else.", *sentences[:2], "And more."]),
    ]
    assert cleaned(spark, texts) == [
        texts[0],
        f"An own start that runs into {sentences[0]} Another end, said Mr Smith of New York.",
        texts[2],
        texts[3],
    ]


def test_a_passage_in_most_documents_goes(spark, passage):
    passage = " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(passage))
    texts = [f"Own text {i}. {passage}" for i in range(3000)]
    assert cleaned(spark, texts) == [texts[0], *(f"Own text {i}. " for i in range(1, 3000))]


def test_the_first_passage_of_a_word_said_over_and_over_stays(spark):
    assert cleaned(spark, ["ha " * 60, "ha " * 60]) == ["ha " * sentence_spans.MIN_WORDS, ""]
