"""Plain finds equal the patterns that define them; the parsers add what those miss.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from lexitrend.llm import personal_data
from lexitrend.llm.personal_data import anchors, find_spans, luhn, redact_text

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _by_patterns(text: str) -> list[tuple]:
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    cards = [m for m in CARD.finditer(text) if 16 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))]
    found += [("card", *m.span()) for m in cards]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def test_plain_finds_equal_the_patterns():
    parts = "@ + 1 4111111111111111 . - a b.com é 255 300 ( ) 0 1.2.3.4 x@y.z [at] :// 12 tel:".split()
    parts += [" ", "\n", "5500 0000 0000 0004", "+1 (509) 555-0173", "iban "]
    draw, automaton = random.Random(3), anchors()
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert [s[:3] for s in find_spans(text, automaton) if s[3]] == _by_patterns(text), text


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("Write to jörg.weiß@exämple.de today", "email", "jörg.weiß@exämple.de"),
        ("joe.doe (at) example (dot) com", "email", "joe.doe (at) example (dot) com"),
        ("call +1 (509) 555-0173 10.20.30.40 now", "phone", "+1 (509) 555-0173"),
        ("tel: 030 555 01 73", "phone", "030 555 01 73"),
        ("12345 4111 1111 1111 1111 then", "card", "4111 1111 1111 1111"),
        ("see https://[2001:db8::1]:80/x", "ip", "2001:db8::1"),
        ("IBAN: DE89 3704 0044 0532 0130 00.", "account", "DE89 3704 0044 0532 0130 00"),
    ],
)
def test_parsers_add_what_the_patterns_miss(text, kind, found):
    added = [(k, text[start:end]) for k, start, end, plain in find_spans(text, anchors()) if not plain]
    assert (kind, found) in added


def test_text_without_personal_data_has_no_finds():
    text = "In 1984, 12,345 people met at 10.30 on the 5th; version 1.2.3 cost 99.95. The hotel account was closed. 2 + 2 = 4"
    assert find_spans(text, anchors()) == []
    assert find_spans("IBAN: DE00 3704 0044 0532 0130 00", anchors()) == []


@pytest.mark.parametrize("part", ["1", "1 ", "1.2.", "+1", "+1 (", "a@", "a@a", "@", "(at)", "tel ", "://"])
def test_very_long_texts_take_time_in_proportion(part):
    started = time.monotonic()
    find_spans(part * (1_000_000 // len(part)), anchors())
    assert time.monotonic() - started < 20


def test_columns_keep_rows_and_nulls(spark):
    texts = [(1, None, 7), (1, "", 7), (2, "a@b.org", 7), (2, "a@b.org", 7), (None, "x", 7)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, spans int")
    got = docs.select("doc_id", "spans", personal_data.spans(docs.text).alias("found"), personal_data.redacted(docs.text).alias("clean"))
    rows = sorted(((r.doc_id or 0, r.clean, [tuple(s) for s in r.found]) for r in got.collect()), key=repr)
    email = (2, "<email>", [("email", 0, 7, True)])
    assert rows == sorted([(1, None, []), (1, "", []), email, email, (0, "x", [])], key=repr)
    assert got.where("false").collect() == []


def test_overlapping_finds_are_redacted_once():
    assert redact_text("from é.b@c.org, +1 (509) 555-0173", anchors()) == "from <email>, <phone>"
