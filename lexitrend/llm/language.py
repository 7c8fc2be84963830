"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each position of the
codewords, one binary classifier over hashed letter trigrams tells the
languages with +1 from those with -1. A text gets the language whose codeword
its predicted bits contradict least, where a contradiction counts by how sure
that classifier is for that language. Texts for which two languages come close
are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BINS = 1 << 14
#: Letters that are counted at once, so that a long text needs no more memory than a short one.
BLOCK = 1 << 20
SMOOTHING = 0.1
#: A result is ambiguous if the second-best language gets more than this share of the best one's likelihood.
AMBIGUOUS_RATIO = 0.5


def letter_table() -> bytes:
    """One bit for each code point: whether it is a letter."""
    return np.packbits(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)).tobytes()


def trigram_counts(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Counts of hashed letter trigrams, lower-cased, any run of other characters as one space; None without a letter."""
    total = None
    for start in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        is_letter = letters[codes]
        if not is_letter.any():
            continue
        spaced = np.concatenate(([32], np.where(is_letter, codes, 32), [32])).astype(np.uint32)
        spaced = spaced[np.concatenate(([True], (spaced[1:] != 32) | (spaced[:-1] != 32)))]
        # odd multipliers spread the code points over 32 bits, of which the highest choose the bin
        mixed = spaced[:-2] * np.uint32(2654435761) ^ spaced[1:-1] * np.uint32(2246822519) ^ spaced[2:] * np.uint32(3266489917)
        counts = np.bincount((mixed * np.uint32(668265263)) >> np.uint32(18), minlength=BINS)
        total = counts if total is None else total + counts
    return total


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to seven languages use every way to split them in two. More use random
    splits, with a fixed seed, ten for each doubling of the number.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(0, languages - 1))
        bits = (splits[None, :] >> np.arange(languages - 1)[:, None]) & 1
        return np.vstack([np.ones((1, len(splits)), int), 1 - 2 * bits])
    draw = np.random.default_rng(0)
    half = np.arange(languages) % 2 * 2 - 1
    return np.stack([draw.permutation(half) for _ in range(10 * int(np.ceil(np.log2(languages))))], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifiers: a column of ``weights`` (bins x bits) each; ``trust`` is languages x bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, counts: np.ndarray | None) -> tuple[str, float, bool]:
        """The language, its share of the likelihood, and whether another comes close."""
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, counts is not None
        # each letter stands in three trigrams
        margins = self.codes * (counts @ self.weights) / 3
        loss = (self.trust * np.logaddexp(0, -margins)).sum(1)
        likely = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        second = max(np.delete(likely, best), default=0.0)
        return self.languages[best], float(1 / likely.sum()), bool(second > AMBIGUOUS_RATIO)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``(text, lang)``; rows with a null in either, or without a letter, teach nothing.

    Each task counts the trigrams of its texts by language, and Spark adds the
    counts up. The model holds languages x ``BINS`` numbers at any size of the
    input.
    """
    table = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                if (counts := trigram_counts(text.as_py(), letters)) is not None:
                    key = lang.as_py()
                    sums[key] = sums.get(key, 0) + counts
        for lang, counts in sums.items():
            bins = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(bins), "bin": bins.astype(np.int32), "n": counts[bins]})

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    sums = known.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((len(languages), BINS), SMOOTHING)
    counts[np.searchsorted(languages, sums["lang"]), sums["bin"]] += sums["n"]
    share = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.ones((0, 0), int)
    side = lambda sign: ((codes.T == sign) @ share) / np.maximum(1, (codes.T == sign).sum(1, keepdims=True))
    weights = np.log(side(1) / side(-1)).T
    trust = np.maximum(0, codes * (share @ weights))
    return LanguageModel(languages, codes, weights, trust / np.maximum(trust.sum(1, keepdims=True), 1e-12))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, which has ``text``, with ``text`` replaced by ``lang_pred``, ``score`` and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language. Any other columns but those
    three are kept as they are, repeated rows too.
    """
    table = letter_table()
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "ambiguous")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)
        for batch in batches:
            found = [model.decode(trigram_counts(t.as_py(), letters)) for t in batch.column("text")]
            names, scores, close = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())],
                [*kept, "lang_pred", "score", "ambiguous"],
            )

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    schema = schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return docs.select(*[F.col(f"`{c}`") for c in kept], "text").mapInArrow(predict, schema)
