"""Find personal data by expanding anchors.

One pass of an Aho-Corasick automaton finds what such data can't do without: an
at-sign, a plus sign, a digit, the ``://`` of an address, or a cue such as
``IBAN``. A small parser for each kind then expands the anchor to both sides and
checks what it finds. Text without an anchor costs no more than that pass.

Plain finds follow a fixed pattern for each kind, leftmost first and without
overlaps, and a find that fails its check is gone:

* ``email``: ``name@host.domain``;
* ``ip``: four numbers of at most 255 with dots between them;
* ``card``: 16 to 19 digits, single spaces or hyphens between them, that pass the Luhn check;
* ``phone``: a plus sign and 8 to 15 digits, with spaces, dots, hyphens and brackets.

The parsers add what those patterns miss: addresses with accented letters or
with ``(at)``, phone and card numbers that run into the number beside them,
IPv6 hosts of URLs, phone numbers after a cue, and accounts (``account``: IBANs
that pass their check, and numbers after a cue).
"""

from __future__ import annotations

import ipaddress
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "account")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

PHONE_CUES = ("tel", "phone", "telefon", "téléphone", "teléfono", "mobile", "fax")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ACCENTED = "À-ɏ"
_WIDE_HOST = re.compile(rf"[A-Za-z0-9{_ACCENTED}-]++(?:\.[A-Za-z0-9{_ACCENTED}-]++)++")
_SPELT_HOST = re.compile(r"[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++")
# ends the digits around an anchor that have at most one space, dot or hyphen between them
_NUMBER_END = re.compile(r"[^0-9 .-]|[ .-](?![0-9])")
_QUAD = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD_GROUPS = re.compile(r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?)(?![0-9])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_HOST = re.compile(r"[^\s/?#\[\]]{0,255}\[([0-9A-Fa-f:.]{2,45})\]")
_CUED = re.compile(r"(?: ?(?:no|nr|number|nummer))?[ .:#]{1,3}([0-9](?:[ -]?[0-9]){5,33})(?![0-9])", re.IGNORECASE)
_IBAN = re.compile(r"[ .:#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


def anchors() -> ahocorasick.Automaton:
    """An automaton that finds each anchor, with the parser to call and the anchor's length."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("number", 1))
    for sign, parser in (("@", "email"), ("(at)", "spelt"), ("[at]", "spelt"), ("+", "phone"), ("://", "url")):
        automaton.add_word(sign, (parser, len(sign)))
    for parser, cues in (("phone-cue", PHONE_CUES), ("account-cue", ACCOUNT_CUES)):
        for cue in cues:
            for form in (cue, cue.capitalize(), cue.upper()):
                automaton.add_word(form, (parser, len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _left(text: str, at: int, least: int, wide: bool = False) -> int:
    """Where the name that ends before ``at`` begins, not before ``least``."""
    while at > least and (text[at - 1] in _LOCAL or wide and "À" <= text[at - 1] <= "ɏ"):
        at -= 1
    return at


def _is_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _numbers(text: str, start: int, end: int) -> list[tuple[str, int, int, bool]]:
    """Dotted quads and card numbers among the digits of ``text[start:end]``."""
    found = []
    for quad in _QUAD.finditer(text, start, end):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in quad.groups()):
            found.append(("ip", *quad.span(), True))
    for part in text[start:end].split("."):
        if len(part) >= 16:
            digits = _digits(part)
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", start, start + len(part), True))
            else:
                # another number stands next to the card's
                groups = _CARD_GROUPS.finditer(text, start, start + len(part))
                found += [("card", *g.span(), False) for g in groups if luhn(_digits(g[0]))]
        start += len(part) + 1
    return found


def _phone(text: str, start: int, end: int) -> tuple[str, int, int, bool] | None:
    """The phone number in ``text[start:end]``, which may run on into other numbers."""
    count = len(_digits(text[start:end]))
    if 8 <= count <= 15:
        return "phone", start, end, True
    if count < 8:
        return None
    other = min((m.start() for p in (_QUAD, _CARD_GROUPS) if (m := p.search(text, start, end))), default=end)
    # numbers of country code 1 have eleven digits
    most, seen, last = 11 if text[start + 1] == "1" else 15, 0, start
    for i in range(start + 1, other):
        if "0" <= text[i] <= "9":
            if seen == most:
                break
            seen, last = seen + 1, i + 1
    cut_short = last < end and "0" <= text[last] <= "9"
    return ("phone", start, last, False) if seen >= 8 and not cut_short else None


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, plain)`` of all finds from :func:`anchors`, by kind and place; the end is exclusive."""
    plain: dict[tuple[str, int, int], bool] = {}
    email_end = number_end = phone_end = 0

    def add(kind: str, start: int, end: int, is_plain: bool) -> None:
        plain[kind, start, end] = is_plain or plain.get((kind, start, end), False)

    for last, (parser, length) in automaton.iter(text):
        start = last + 1 - length
        if parser == "number":
            if start >= number_end:
                stop = _NUMBER_END.search(text, start)
                number_end = stop.start() if stop else len(text)
                for find in _numbers(text, start, number_end) if number_end - start >= 7 else ():
                    add(*find)
        elif parser == "email":
            name = _left(text, start, email_end)
            if name < start and (host := _HOST.match(text, start + 1)):
                add("email", name, host.end(), True)
                # accented letters belong to the address too
                wide, wide_host = _left(text, name, email_end, True), _WIDE_HOST.match(text, start + 1)
                add("email", wide, max(host.end(), wide_host.end()), False)
                email_end = host.end()
            elif (name := _left(text, start, email_end, True)) < start and (host := _WIDE_HOST.match(text, start + 1)):
                add("email", name, host.end(), False)
        elif parser == "spelt":
            end = start - (start > 0 and text[start - 1] == " ")
            name = _left(text, end, email_end)
            if name < end and (host := _SPELT_HOST.match(text, last)):
                add("email", name, host.end(), False)
        elif parser == "phone":
            if start >= phone_end and (run := _PHONE.match(text, start)):
                phone_end = run.end()
                if find := _phone(text, start, phone_end):
                    add(*find)
        elif parser == "url":
            if host := _IPV6_HOST.match(text, last + 1):
                try:
                    ipaddress.IPv6Address(host[1])
                except ValueError:
                    continue
                add("ip", *host.span(1), False)
        elif start == 0 or not text[start - 1].isalnum():
            if parser == "account-cue" and (iban := _IBAN.match(text, last + 1)) and _is_iban(iban[1]):
                add("account", *iban.span(1), False)
            elif number := _CUED.match(text, last + 1):
                most = 34 if parser == "account-cue" else 15
                if len(_digits(number[1])) <= most:
                    add("account" if parser == "account-cue" else "phone", *number.span(1), False)
    order = sorted(plain, key=lambda span: (KINDS.index(span[0]), span[1], span[2]))
    return [(*span, plain[span]) for span in order]


def redact_text(text: str, automaton: ahocorasick.Automaton) -> str:
    """``text`` with each find replaced by its kind, such as ``<email>``; overlapping finds become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text, automaton), key=lambda span: (span[1], -span[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def spans(text: ColumnOrName) -> Column:
    """The personal data in a text column, whole texts at any length: ``array<struct<kind, start, end, plain>>``.

    Places count code points. A null or empty text has no finds.
    """

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        automaton = anchors()
        fields = ("kind", "start", "end", "plain")
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
        found = ([dict(zip(fields, s)) for s in find_spans(t.as_py() or "", automaton)] for t in texts)
        return pa.array(found, pa.list_(kind))

    return find(text)


def redacted(text: ColumnOrName) -> Column:
    """A text column with its personal data replaced by the kind of each find; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        automaton = anchors()
        return pa.array((None if (s := t.as_py()) is None else redact_text(s, automaton) for t in texts), pa.string())

    return redact(text)
