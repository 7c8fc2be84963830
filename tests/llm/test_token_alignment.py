"""Aligned tokens equal those of whole texts, encoded and compared in plain Python. All texts are made up."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from lexitrend.llm import token_alignment as ta
from lexitrend.llm.common import stored, with_row_ids

TEXTS = [
    None, "", " ", "  two  spaces ", "one two TWO", "one two TWO", "It's 1984,\nhe said.\tYes? \n no", "naïve café — déjà vu",
    "数据处理 引擎", "🙂 <|endoftext|> </s> <unk>", "▁ stands for a space", "é and \xa0 and 　x", "a\x00b \x1c c", "antidisestablishmentarianism " * 9,
    "x" * 700 + " " + "long word again " * 20 + "ß" * 300,
]


@pytest.fixture(scope="module")
def models() -> tuple[str, bytes]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def _groups(text: str | None, a: tokenizers.Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[tuple]:
    """The groups of a text, encoded in one go."""
    if not text:
        return []
    alphabet, whole = ta.byte_alphabet(), f" {text}".encode()
    found, b_ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    a_bytes = [bytes(alphabet[c] for c in t) for t in found.tokens]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return []
    ends, groups = defaultdict(lambda: ([], [])), []
    for side, ids, parts in ((0, found.ids, a_bytes), (1, b_ids, b_bytes)):
        at = 0
        for i, part in zip(ids, parts):
            at += len(part)
            ends[at][side].append(i)
    group = ([], [])
    for at in sorted(ends):
        group = (group[0] + ends[at][0], group[1] + ends[at][1])
        if all(ends[at]):
            groups.append(group)
            group = ([], [])
    return groups


@pytest.mark.parametrize("size, fan_in", [(ta.RANGE_BYTES, ta.FAN_IN), (37, 3)])
def test_links_equal_those_of_whole_texts(spark, monkeypatch, models, size, fan_in):
    monkeypatch.setattr(ta, "RANGE_BYTES", size)
    monkeypatch.setattr(ta, "FAN_IN", fan_in)
    monkeypatch.setattr(ta, "BLOCK_PAIRS", 20)
    a, b = tokenizers.Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    docs = stored(spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string"), "texts")
    got = {r.doc_id: r for r in ta.link_strength(ta.align(with_row_ids(docs), *models)).collect()}
    grouped = [_groups(t, a, b) for t in TEXTS]
    links = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for groups in grouped]
    held = Counter(pair for own in links for pair in own)
    most = {x: max(n for (first, _), n in held.items() if first == x) for x, _ in held}
    assert sorted(got) == list(range(len(TEXTS)))
    assert sum(map(bool, grouped)) >= 10
    for i, (groups, own) in enumerate(zip(grouped, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want = {
            "n_a": sum(len(x) for x, _ in groups),
            "n_b": sum(len(y) for _, y in groups),
            "n_groups": len(groups),
            "n_links": own.total(),
            "n_best": sum(n for pair, n in own.items() if held[pair] == most[pair[0]]),
            "count_sum": sum(n * held[pair] for pair, n in own.items()),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if groups else "",
        }
        assert {name: got[i][name] for name in want} == want, TEXTS[i]


def test_no_texts(spark, models):
    docs = stored(spark.createDataFrame([], "doc_id long, text string"), "texts")
    assert ta.link_strength(ta.align(with_row_ids(docs), *models)).count() == 0


def test_fragments_join_in_any_order():
    draw = random.Random(1)
    for _ in range(500):
        size = draw.randint(1, 30)
        a_ends, b_ends = (sorted({*draw.sample(range(1, size + 1), draw.randint(1, size)), size}) for _ in range(2))
        tokens = tuple(map(np.array, (range(len(a_ends)), a_ends, range(100, 100 + len(b_ends)), b_ends)))
        borders = [0, *sorted(draw.sample(range(size + 1), min(4, size))), size]
        parts = [ta.fragment(tokens, low, high) for low, high in zip(borders, borders[1:])]
        whole = ta.joined(ta.START, ta.fragment(tokens, 0, size))
        left = functools.reduce(ta.joined, parts, ta.START)
        right = ta.joined(ta.START, functools.reduce(lambda x, y: ta.joined(y, x), reversed(parts)))
        for other in (left, right):
            assert (";".join(other.body), other.groups, other.tokens) == (";".join(whole.body), whole.groups, whole.tokens)
            assert not any(map(len, other.tail))
            assert sorted(i for x in other.links for i in x) == sorted(i for x in whole.links for i in x)
