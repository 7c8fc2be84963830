"""Removal of passages that repeat, found as runs of consecutive sentences.

Every run of ``RUN`` consecutive sentences, or more if they are short, is
hashed. Where a hash occurs more than once in the corpus, its first occurrence
stays, and every sentence that any other occurrence covers is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexitrend.llm.common import ROW_ID, in_files, join_common, stored, unused_name, with_row_ids

RUN = 3
#: Fewer words than this are too common to tell a copied passage, so a run goes on until it has them.
MIN_WORDS = 25
#: A sentence of more words, such as text without full stops, is cut, so that a passage of two long sentences, or of
#: parts of them, can form a run.
LONGEST = 24
#: Of so many words in a row, a long sentence is cut before at least one.
WINDOW = 8

WORD = re.compile(r"\S+")
#: What ends a sentence at the end of a word, closing quotes and brackets after it aside.
STOPS = (".", "!", "?", "…", "。", "！", "？", "؟", "।")
CLOSING = "\"'”’»)]"


def cuts(words: list[str]) -> np.ndarray:
    """For each word, whether its hash is the smallest of some ``WINDOW`` words in a row.

    Only the words nearby decide, so equal passages are cut alike wherever they
    stand, but for ``WINDOW - 1`` words at either end.
    """
    own = np.fromiter(map(xxhash.xxh32_intdigest, " ".join(words).lower().split(" ")), np.int64, len(words))
    windows = len(words) - WINDOW + 1
    smallest = reduce(np.minimum, (own[i : i + windows] for i in range(WINDOW)))
    found = np.zeros(len(words), bool)
    for i in range(WINDOW):
        found[i : i + windows] |= own[i : i + windows] == smallest
    return found


def sentences(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, and the numbers of those that start a sentence.

    Sentences end at full stops, question and exclamation marks and at line
    breaks. The pieces of a very long one count as sentences.
    """
    words, starts = [], []
    for line in text.splitlines():
        if own := line.split():
            starts.append(len(words))
            starts += [i for i, word in enumerate(own[:-1], len(words) + 1) if word.rstrip(CLOSING).endswith(STOPS)]
            words += own
    if not words:
        return words, np.zeros(0, np.int64)
    sizes = np.diff(starts, append=len(words))
    if sizes.max() <= LONGEST:
        return words, np.array(starts)
    first = np.repeat(sizes > LONGEST, sizes) & cuts(words)
    first[starts] = True
    return words, np.flatnonzero(first)


def run_ends(starts: np.ndarray, words: int) -> np.ndarray:
    """For each run, in order, the number of the sentence after it.

    Run ``i`` starts with sentence ``i``. Where the text ends too early there is
    no run.
    """
    enough = np.searchsorted(np.append(starts, words), starts + MIN_WORDS)
    ends = np.maximum(np.arange(len(starts)) + RUN, enough)
    return ends[ends <= len(starts)]


def hashed_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each run of sentences, in order, a hash and whether the text has an equal run that ends before it.

    Case and white space don't count. A text of fewer than ``RUN`` sentences or
    ``MIN_WORDS`` words has no run.
    """
    words, starts = sentences(text or "")
    ends = run_ends(starts, len(words))
    bounds = np.append(starts, len(words))
    words = " ".join(words).lower().split(" ")
    spans = zip(starts.tolist(), bounds[ends].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(words[a:b])) for a, b in spans), np.uint64, len(ends))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return hashes.view(np.int64), np.arange(len(ends)) >= ends[first[which]]


def without_sentences(text: str, runs: list[int]) -> str:
    """``text`` without the sentences that the runs of these numbers cover, and the white space after them."""
    spans = [m.span() for m in WORD.finditer(text)]
    _, starts = sentences(text)
    change = np.zeros(len(starts) + 1, int)
    np.add.at(change, runs, 1)
    np.subtract.at(change, run_ends(starts, len(spans))[runs], 1)
    at = [0, *(spans[i][0] for i in starts[1:]), len(text)]
    return "".join(text[a:b] for a, b, x in zip(at, at[1:], change.cumsum()) if not x)


def _hashed(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_runs(t.as_py()) for t in batch.column("text")]
            hashes = pa.array([x for x, _ in found], pa.list_(pa.int64()))
            again = pa.array([x for _, x in found], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), hashes, again], ["row_id", "doc_id", "hash", "again"]
            )

    return docs.select("row_id", F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"row_id {ROW_ID}, doc_id long, hash array<long>, again array<boolean>"
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(row_id, doc_id, text)`` -> ``(row_id, runs)``: the numbers of the runs that another place has first.

    First is the smallest ``doc_id`` (nulls last), then the row's number, then
    the place in the text. A run that overlaps the first one is none of these,
    or a word said over and over would lose its first passage too.
    """
    hashed = stored(_hashed(docs), "sentence-runs")
    runs = hashed.select("row_id", "doc_id", F.posexplode(F.arrays_zip("hash", "again")).alias("run", "x"))
    runs = runs.select("row_id", "doc_id", "run", "x.hash", "x.again")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = runs.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select("hash", "n", F.col("first.row_id").alias("first_row"))
    # a passage may be in a large part of the documents
    later = join_common(runs.select("row_id", "run", "hash", "again"), first, "hash", "n").where("row_id <> first_row or again")
    return later.groupBy("row_id").agg(F.collect_list("run").alias("runs"))


@F.pandas_udf(StringType())
def _cleaned(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([t if r is None else without_sentences(t, r) for t, r in zip(texts, runs)], dtype=object)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_id`` and ``text``, with repeated passages cut from ``text``.

    Every row and column stays, and ``repeated_runs`` (a name with underscores
    added if it is taken) tells how many of the text's runs were repeats. A
    full copy of an earlier text keeps an empty text; null, empty and short
    texts stay as they are.
    """
    docs = in_files(docs)
    row, count = unused_name(docs, "row_id"), unused_name(docs, "repeated_runs")
    found = repeated_runs(with_row_ids(docs.select("doc_id", "text")))
    found = stored(found.select(F.col("row_id").alias(row), F.col("runs").alias(count)), "repeated-runs")
    joined = with_row_ids(docs, row).join(found, row, "left")
    return joined.select(
        *[_cleaned("text", count).alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(count).isNull(), 0).otherwise(F.size(count)).alias(count),
    )
