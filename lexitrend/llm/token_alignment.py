"""Align the tokens that two tokenizers make of the same text.

Where a token of both tokenizers ends, the text is cut; the tokens between two
cuts form a group, and each pair of tokens across the tokenizers in a group is a
link. How many documents hold a pair linked tells how well the two tokens match.

Long texts are dealt out as byte ranges, each to its own task. A range knows
only the tokens that end in it, so it yields a :class:`Fragment`: an open prefix,
the groups closed between its first and last cut, and an open suffix. Joining two
fragments closes the group that lies across their border. Joining is
associative, so the fragments of a document are joined level by level, many
groups at once.

Both tokenizers start a new token at a single space between two other
characters, so a range is encoded from the last such space before it to the
first one after it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.llm.common import stored

#: Bytes of a range.
RANGE_BYTES = 1 << 16
#: Fragments that one task joins at once.
FAN_IN = 16
#: Documents that are encoded before their rows go out.
TOGETHER = 256
#: Different pairs, summed over documents, and documents after which a new block begins.
BLOCK_PAIRS = 1 << 20
BLOCK_ROWS = 1 << 14

#: How byte-level tokenizers take a text apart before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
_PAIR = 1 << 32
_NONE = np.zeros(0, np.int64)

#: Token ids of the two tokenizers, and the bytes where the tokens end.
Tokens = tuple[np.ndarray, np.ndarray]
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def byte_alphabet() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Visible characters of Latin-1 stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Both tokenizers, without special tokens: their names in a text are text."""

    def __init__(self, byte_level: str, pieces: bytes):
        alphabet = byte_alphabet()
        model = json.loads(byte_level)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        spelt = lambda i, piece: bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        self.b_bytes = [spelt(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode(self, text: str) -> Encoded | None:
        """Ids and byte ends of the tokens of a space and ``text``; None if there are none or they spell something else."""
        wanted = f" {text}"
        a, b = self.a.encode_ordinary(wanted), self.b.encode(text)
        wanted = wanted.encode()
        if not text or self.a.decode_bytes(a) != wanted or b"".join(map(self.b_bytes.__getitem__, b)) != wanted:
            return None
        a, b = np.array(a), np.array(b)
        return a, self.a_sizes[a].cumsum(), b, self.b_sizes[b].cumsum()


def groups_text(a: np.ndarray, a_stops: np.ndarray, b: np.ndarray, b_stops: np.ndarray) -> str:
    """Groups as text such as ``1,2|7;3|8,9``; the ``stops`` tell how many tokens there are up to each group's end."""
    group = np.arange(len(a_stops))
    a_group, b_group = np.repeat(group, np.diff(a_stops, prepend=0)), np.repeat(group, np.diff(b_stops, prepend=0))
    a_at = np.arange(len(a)) + np.concatenate([[0], b_stops])[a_group]
    b_at = np.arange(len(b)) + a_stops[b_group]
    ids, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ",")
    ids[a_at], ids[b_at] = a, b
    after[a_at[a_stops - 1]], after[b_at[b_stops - 1]] = "|", ";"
    parts = [""] * (2 * len(ids))
    parts[::2], parts[1::2] = map(str, ids.tolist()), after.tolist()
    return "".join(parts[:-1])


def group_links(a: np.ndarray, a_stops: np.ndarray, b: np.ndarray, b_stops: np.ndarray) -> np.ndarray:
    """The packed pairs ``a << 32 | b`` of all links in the groups."""
    a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
    partners = np.repeat(b_sizes, a_sizes)
    first = np.repeat(b_stops - b_sizes, a_sizes)
    at = np.arange(partners.sum()) - np.repeat(partners.cumsum() - partners, partners)
    return np.repeat(a, partners) * _PAIR + b[np.repeat(first, partners) + at]


@dataclass
class Fragment:
    """Tokens of both tokenizers that end in a byte range.

    ``head`` closes a group that an earlier range may have begun; ``tail``
    begins one that a later range closes. Without a cut (``closed`` is false)
    all tokens are in ``head``. ``body`` holds the groups between, as text;
    ``links`` the packed pairs that are linked in them, repeats included.
    """

    head: Tokens = (_NONE, _NONE)
    tail: Tokens = (_NONE, _NONE)
    closed: bool = False
    body: list[str] = field(default_factory=list)
    groups: int = 0
    tokens: tuple[int, int] = (0, 0)
    links: list[np.ndarray] = field(default_factory=list)


#: What stands before a text: its first token begins a group.
START = Fragment(closed=True)


def fragment(encoded: Encoded, start: int, end: int) -> Fragment:
    """The fragment of the tokens that end after byte ``start``, and at ``end`` at the latest."""
    a, a_ends, b, b_ends = encoded
    own = slice(*np.searchsorted(a_ends, [start, end], "right"))
    a, a_ends = a[own], a_ends[own]
    own = slice(*np.searchsorted(b_ends, [start, end], "right"))
    b, b_ends = b[own], b_ends[own]
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(cuts):
        return Fragment(head=(a, b), tokens=(len(a), len(b)))
    a_stops, b_stops = np.searchsorted(a_ends, cuts, "right"), np.searchsorted(b_ends, cuts, "right")
    out = Fragment((a[: a_stops[0]], b[: b_stops[0]]), (a[a_stops[-1] :], b[b_stops[-1] :]), True, tokens=(len(a), len(b)))
    if len(cuts) > 1:
        inner = a[a_stops[0] : a_stops[-1]], a_stops[1:] - a_stops[0], b[b_stops[0] : b_stops[-1]], b_stops[1:] - b_stops[0]
        out.body, out.groups, out.links = [groups_text(*inner)], len(cuts) - 1, [group_links(*inner)]
    return out


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    across = lambda x, y: (np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]]))
    out = Fragment(left.head, right.tail, left.closed or right.closed, list(left.body), left.groups + right.groups)
    out.tokens = left.tokens[0] + right.tokens[0], left.tokens[1] + right.tokens[1]
    out.links = left.links + right.links
    if not left.closed:
        out.head = across(left.head, right.head)
    elif not right.closed:
        out.tail = across(left.tail, right.head)
    else:
        a, b = across(left.tail, right.head)
        if len(a):
            group = a, np.array([len(a)]), b, np.array([len(b)])
            out.body.append(groups_text(*group))
            out.groups += 1
            out.links.append(group_links(*group))
    out.body += right.body
    return out


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """A space and ``text`` as ranges of about ``size`` bytes: ``(words, start, end)``.

    ``words`` are those that the range touches, and ``start`` and ``end`` its
    place in a space and ``words``. A border in a word longer than a range moves
    to the end of the word.
    """
    words = _WORD_BREAK.split(text)
    ends = np.cumsum([1 + len(word.encode()) for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    borders = np.arange(size, ends[-1], size)
    around = np.searchsorted(ends, borders)
    borders = np.where((ends - starts)[around] > size, ends[around], borders)
    borders = np.unique(np.concatenate([[0], borders, ends[-1:]]))
    for low, high in zip(borders[:-1], borders[1:]):
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high)
        yield " ".join(words[first : last + 1]), int(low - starts[first]), int(high - starts[first])


_FRAGMENT = pa.schema(
    [(name, pa.list_(pa.int32())) for name in ("head_a", "head_b", "tail_a", "tail_b")]
    + [("closed", pa.bool_()), ("body", pa.string()), ("groups", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64())]
    + [("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)
_FRAGMENT_TYPES = (
    "head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, closed boolean, body string, "
    "groups long, n_a long, n_b long, pairs array<long>, times array<int>"
)


def _row(part: Fragment | None) -> dict:
    """A fragment as a row; all null for a text that tokens don't spell."""
    if part is None:
        return dict.fromkeys(_FRAGMENT.names)
    pairs, times = np.unique(np.concatenate([_NONE, *part.links]), return_counts=True)
    values = (*part.head, *part.tail, part.closed, ";".join(part.body), part.groups, *part.tokens, pairs, times)
    return dict(zip(_FRAGMENT.names, values))


def _from_row(row: dict) -> Fragment | None:
    if row["closed"] is None:
        return None
    side = lambda name: tuple(np.array(row[f"{name}_{of}"], np.int64) for of in "ab")
    return Fragment(
        side("head"),
        side("tail"),
        row["closed"],
        [row["body"]] if row["body"] else [],
        row["groups"],
        (row["n_a"], row["n_b"]),
        [np.repeat(np.array(row["pairs"], np.int64), row["times"])],
    )


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[f.name] for r in rows], f.type) for f in schema], schema=schema)


class _Finished:
    """Whole documents as rows, with the block of documents that each belongs to."""

    def __init__(self, key_type: pa.DataType):
        self.schema = pa.schema(
            [("block", key_type), ("row_id", key_type), ("doc_id", pa.int64())]
            + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups")]
            + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
        )
        self.block, self.pairs, self.rows = None, 0, 0

    def row(self, row_id: dict, doc_id: int | None, part: Fragment | None) -> dict:
        row = _row(joined(START, part) if part else Fragment())
        if self.block is None or self.pairs > BLOCK_PAIRS or self.rows >= BLOCK_ROWS:
            self.block, self.pairs, self.rows = row_id, 0, 0
        self.pairs, self.rows = self.pairs + len(row["pairs"]), self.rows + 1
        digest = hashlib.sha256(row["body"].encode()).hexdigest() if part else ""
        return row | {"block": self.block, "row_id": row_id, "doc_id": doc_id, "n_groups": row["groups"], "groups_sha256": digest}


def align(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``(row_id, doc_id, text)`` -> a row each with its tokens, groups and linked pairs.

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer, which gets a
    space before each text; ``pieces`` the model of a sentence-piece tokenizer,
    which adds one itself. A text has no tokens, and zeros everywhere, if it is
    null or empty, or if the tokens of either don't spell it byte for byte.
    ``pairs`` holds ``a << 32 | b`` for each different link of the text,
    ``times`` how often it has that link.
    """
    row_type = docs.schema["row_id"].dataType.simpleString()
    finished_types = (
        f"block {row_type}, row_id {row_type}, doc_id long, n_a long, n_b long, n_groups long, "
        "groups_sha256 string, pairs array<long>, times array<int>"
    )
    docs = docs.select("row_id", F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text") > RANGE_BYTES, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, finished = Encoder(byte_level, pieces), None
        for batch in batches:
            finished = finished or _Finished(batch.column("row_id").type)
            for some in (batch.slice(at, TOGETHER) for at in range(0, batch.num_rows, TOGETHER)):
                found = map(encoder.encode, (text.as_py() or "" for text in some.column("text")))
                parts = (fragment(e, 0, e[1][-1]) if e else None for e in found)
                keys = zip(some.column("row_id").to_pylist(), some.column("doc_id").to_pylist())
                yield _batch([finished.row(*key, part) for key, part in zip(keys, parts)], finished.schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts, starts, ends = zip(*byte_ranges(batch.column("text")[i].as_py(), RANGE_BYTES))
                own = batch.slice(i, 1).select(["row_id", "doc_id"]).to_pylist() * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["row_id"] for r in own], batch.column("row_id").type), pa.array([r["doc_id"] for r in own], pa.int64())]
                    + [pa.array(range(len(texts)), pa.int32()), pa.array(texts), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                    ["row_id", "doc_id", "number", "text", "start", "end"],
                )

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(byte_level, pieces)
        for batch in batches:
            keys = [batch.schema.field(name) for name in ("row_id", "doc_id", "number")]
            for row in batch.to_pylist():
                encoded = encoder.encode(row["text"])
                found = fragment(encoded, row["start"], row["end"]) if encoded else None
                yield _batch([row | _row(found)], pa.schema([*keys, *_FRAGMENT]))

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("number").to_pylist()
        parts = [_from_row(row) for row in rows]
        together = None if None in parts else functools.reduce(joined, parts)
        row = rows[0] | {"number": rows[0]["number"] // FAN_IN} | _row(together)
        return pa.Table.from_batches([_batch([row], pa.schema([table.schema.field(n) for n in part_names]))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finished = None
        for batch in batches:
            finished = finished or _Finished(batch.column("row_id").type)
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield _batch([finished.row(row["row_id"], row["doc_id"], _from_row(row))], finished.schema)

    short = docs.where(~is_long).mapInArrow(whole, finished_types)
    ranges = docs.where(is_long).mapInArrow(deal, f"row_id {row_type}, doc_id long, number int, text string, start int, end int")
    part_types = f"row_id {row_type}, doc_id long, number int, {_FRAGMENT_TYPES}"
    part_names = ["row_id", "doc_id", "number", *_FRAGMENT.names]
    parts = stored(ranges.repartition("row_id", "number").mapInArrow(part, part_types), "fragments")
    last = parts.agg(F.max("number")).first()[0] or 0
    while last:
        group = F.floor(F.col("number") / FAN_IN)
        parts = stored(parts.withColumn("group", group).groupBy("row_id", "group").applyInArrow(join, part_types), "fragments")
        last //= FAN_IN
    return stored(short.unionByName(parts.mapInArrow(finish, finished_types)), "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(block, pair, n, best)`` for each pair that a block of documents holds.

    ``n`` counts the documents that hold the pair in the whole corpus; ``best``
    tells whether no other pair of its first token is in more.
    """
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("held"))
    held = stored(held, "held-pairs")
    totals = held.groupBy("pair").agg(F.sum("held").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return held.select("block", "pair").join(totals.withColumn("best", F.col("n") == most), "pair")


def link_strength(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align` with how well their links match over all documents.

    ``n_links`` counts the links, ``n_best`` those with the pair that most
    documents hold of all pairs of its first token, and ``count_sum`` adds up
    the documents that hold the pair of each link.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, n, best = (known[name].to_numpy() for name in ("pair", "n", "best"))
        sums = []
        for own, times in zip(docs["pairs"], docs["times"]):
            at, times = np.searchsorted(pairs, own.values.to_numpy()), times.values.to_numpy().astype(np.int64)
            sums.append((times.sum(), times[best[at].astype(bool)].sum(), (times * n[at]).sum()))
        columns = [pa.array([int(s[i]) for s in sums], pa.int64()) for i in range(3)]
        arrays = [docs["doc_id"], *(docs[name] for name in names[:3]), *columns, docs["groups_sha256"]]
        return pa.table(dict(zip(["doc_id", *names, "groups_sha256"], arrays)))

    by_block = aligned.groupBy("block").cogroup(pair_counts(aligned).groupBy("block"))
    return by_block.applyInArrow(look_up, f"doc_id long, {', '.join(f'{n} long' for n in names)}, groups_sha256 string")
