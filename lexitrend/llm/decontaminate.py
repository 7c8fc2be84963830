"""Benchmark items inside documents, exact or paraphrased.

Latent semantic retrieval. The benchmark's items are weighted by TF-IDF, with
frequencies from the whole corpus or from the benchmark, whichever make a word
rarer, and a distributed randomised SVD gives the space that holds most of them. Every document is searched as
overlapping passages: a passage near an item in that space is a candidate. The
longest common subsequence of words and the words of the answer then decide.

The benchmark is worked off in blocks of ``ITEMS_AT_ONCE`` items, so what the
workers hold doesn't depend on its size. The documents stay where they are: all
that moves is the documents' counts of the benchmark's words and the finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_AT_ONCE = 5_000
RANK = 48
OVERSAMPLING = 16
#: Cosine between a passage and an item from which on their words are compared.
MIN_COSINE = 0.5
#: Share of an item's length in the latent space that the passage has along it, at least.
MIN_LENGTH = 0.6
#: Share of an item's words, and of its answer's, that the passage has in the same order.
MIN_SHARED = 0.8
#: Without an ``answer`` column, the last words of an item are its answer.
ANSWER_WORDS = 6
#: The least weight of a word. It isn't 0, or an item that most documents hold would be found in none.
MIN_WEIGHT = 0.1
STEP = 8
#: Words that are searched at once, so that a long text needs no more memory than a short one.
BLOCK = 1 << 16

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shared_words(item: list[str], passage: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    at: dict[str, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    rest = full
    for word in passage:
        if same := rest & at.get(word, 0):
            rest = (rest + same | rest - same) & full
    return len(item) - rest.bit_count()


@dataclass(frozen=True)
class Item:
    item_id: int
    words: list[str]
    answer: list[str]


@dataclass(frozen=True)
class Index:
    """``terms``: word -> row of ``latent``; ``groups``: passage length -> items, their unit vectors and lengths."""

    terms: dict[str, int]
    latent: np.ndarray
    groups: dict[int, tuple[list[Item], np.ndarray, np.ndarray]]


def _summed(items: DataFrame, partial: Callable[[list[tuple[np.ndarray, np.ndarray]]], np.ndarray]) -> np.ndarray:
    """Apply ``partial`` to the sparse rows of each partition, and add the matrices up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.array(t, np.int64), np.array(w)) for b in batches for t, w in zip(b["terms"].to_pylist(), b["weights"].to_pylist())]
        if rows:
            yield pa.RecordBatch.from_pydict({"matrix": [partial(rows).astype("<f8").tobytes()]})

    found = items.select("terms", "weights").mapInArrow(run, "matrix binary").toLocalIterator()
    return reduce(np.add, (np.frombuffer(r.matrix, "<f8") for r in found))


def latent_space(items: DataFrame, terms: int, rank: int = RANK) -> np.ndarray:
    """The first right singular vectors (terms x rank) of sparse rows ``(terms array<int>, weights array<double>)``.

    Two passes over the rows: the first sketches their row space with a random
    matrix, the second gives the singular vectors within that sketch. Only
    sums of small matrices come back.
    """
    wide = min(terms, rank + OVERSAMPLING)
    probe = lambda: np.random.default_rng(0).standard_normal((terms, wide))

    def sketch(rows):
        out, random = np.zeros((terms, wide)), probe()
        for t, w in rows:
            out[t] += np.outer(w, w @ random[t])
        return out

    basis = np.linalg.qr(_summed(items, sketch).reshape(terms, wide))[0]

    def gram(rows):
        small = np.stack([w @ basis[t] for t, w in rows])
        return small.T @ small

    _, turn = np.linalg.eigh(_summed(items, gram).reshape(wide, wide))
    return basis @ turn[:, ::-1][:, :rank]


def _document_counts(docs: DataFrame, terms: dict[str, int]) -> dict[int, int]:
    """In how many documents each term occurs; -1 has the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[-1] += batch.num_rows
            for text in batch.column("text"):
                seen.update(map(terms.get, terms.keys() & set(words_of(text.as_py()))))
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen.keys(), pa.int32()), "n": pa.array(seen.values(), pa.int64())})

    sums = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in sums.collect()}


def build_index(docs: DataFrame, items: list[Item]) -> Index:
    """Weights from the whole corpus, and the items' vectors in their latent space."""
    terms = {w: i for i, w in enumerate(sorted({w for x in items for w in x.words}))}
    found = _document_counts(docs, terms)
    total = found.get(-1, 0)
    counts = np.array([found.get(i, 0) for i in range(len(terms))])
    among = Counter(w for x in items for w in set(x.words))
    # a leak that many documents hold makes its words common there, but not in the benchmark
    rarity = np.maximum((1 + total) / (1 + counts), (1 + len(items)) / (1 + np.array([among[w] for w in terms])))
    weight = np.maximum(np.log(rarity), MIN_WEIGHT)

    rows = []
    for x in items:
        tf = Counter(terms[w] for w in x.words)
        rows.append((list(tf), [float(n * weight[t]) for t, n in tf.items()]))
    table = docs.sparkSession.createDataFrame(rows, "terms array<int>, weights array<double>")
    latent = latent_space(table, len(terms)) * weight[:, None]
    groups: dict[int, tuple[list[Item], list[np.ndarray]]] = {}
    for x in items:
        length = 2 * STEP * -(-len(x.words) // (2 * STEP))
        vector = latent[[terms[w] for w in x.words]].sum(0)
        own = groups.setdefault(length, ([], []))
        own[0].append(x)
        own[1].append(vector)
    packed = {}
    for length, (own, vectors) in groups.items():
        size = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        packed[length] = own, (np.array(vectors) / size[:, None]).astype(np.float32), size
    return Index(terms, latent.astype(np.float32), packed)


def leaks_in(text: str | None, index: Index) -> dict[int, tuple[float, float, int]]:
    """Item id -> shared share of its words, cosine, and word at which the passage starts."""
    best: dict[int, tuple[float, float, int]] = {}
    words = words_of(text)
    longest = max(index.groups)
    for start in range(0, len(words), BLOCK):
        part = words[start : start + BLOCK + 2 * longest]
        ids = np.fromiter(map(index.terms.get, part, repeat(-1)), np.int64, len(part))
        known = np.flatnonzero(ids >= 0)
        if not len(known):
            continue
        steps = -(-len(part) // STEP)
        sums = np.zeros((steps + 1, index.latent.shape[1]))
        cells, first = np.unique(known // STEP, return_index=True)
        sums[cells + 1] = np.add.reduceat(index.latent[ids[known]], first)
        sums = sums.cumsum(0)
        for length, (items, vectors, sizes) in index.groups.items():
            wide = min(length // STEP, steps)
            passages = (sums[wide:] - sums[:-wide]).astype(np.float32)
            along = passages @ vectors.T
            cosine = along / np.maximum(np.linalg.norm(passages, axis=1), 1e-6)[:, None]
            # a passage of a few common words may point the same way, but not as far
            near_enough = (cosine >= MIN_COSINE) & (along >= MIN_LENGTH * sizes)
            for at, i in zip(*np.nonzero(near_enough)):
                item, near = items[i], part[max(0, at * STEP - length // 2) : at * STEP + length + length // 2]
                # most candidates lack too many words for any order to help
                if 1 - len(set(item.words).difference(near)) / len(item.words) < MIN_SHARED - 1e-9:
                    continue
                share = shared_words(item.words, near) / len(item.words)
                if share >= MIN_SHARED and shared_words(item.answer, near) >= MIN_SHARED * len(item.answer):
                    found = (share, float(cosine[at, i]), start + int(at) * STEP)
                    best[item.item_id] = max(best.get(item.item_id, found), found, key=lambda x: (x[0], x[1], -x[2]))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, shared, cosine, at_word)``: the items that documents hold.

    ``docs`` has ``doc_id`` and ``text``; a ``row_id`` beside them is passed on.
    ``benchmark`` has ``item_id``, ``text`` and maybe ``answer``. Null, empty or
    wordless texts on either side match nothing; repeated documents are found
    each; repeated items with one id count as one find.
    """
    keys = [c for c in ("row_id", "doc_id") if c in docs.columns]
    schema = docs.select(*keys).schema
    for name, kind in (("item_id", "long"), ("shared", "double"), ("cosine", "double"), ("at_word", "long")):
        schema = schema.add(name, kind)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    wanted = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null")
    blocks = -(-wanted.count() // ITEMS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [Item(r.item_id, w, words_of(r.answer) or w[-ANSWER_WORDS:]) for r in rows if (w := words_of(r.text))]
        if items:
            found = found.unionByName(_search(docs.select(*keys, "text"), build_index(docs, items), keys, schema))
    return found


def _search(docs: DataFrame, index: Index, keys: list[str], schema) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, finds = [], []
            for i, text in enumerate(batch.column("text")):
                for item, find in leaks_in(text.as_py(), index).items():
                    rows.append(i)
                    finds.append((item, *find))
            if rows:
                columns = [pa.array(x) for x in zip(*finds)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(rows)) for k in keys), *columns], schema.names)

    return docs.mapInArrow(run, schema)
