"""Language-model scores by context-tree weighting over bytes, beside a word-frequency baseline.

A text is scored as the bytes of its words, lower-cased and each followed by a
space, and an end. A byte is eight binary decisions. For each decision, every
context of up to ``DEPTH`` bytes has a Krichevsky-Trofimov estimate from the
corpus' counts, and context-tree weighting mixes the estimates of all depths by
how well each has predicted the corpus.

Every context of the corpus takes part, however rare. Texts are cut into blocks,
and each block asks once for every different byte and context that it holds. The
contexts are dealt into cells by their last ``DEALT`` bytes: a cell sums up what
all blocks have seen, and answers them with the chances. Only contexts of up to
``SHARED`` bytes span several cells. They are mixed in one place, as there are
never more of them than so many bytes can spell.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend.llm.common import ROW_ID, stored

DEPTH = 6
DEALT = 3
SHARED = DEALT - 1
#: Words that make up at least one in so many tokens are looked up in the workers, the others in a join.
COMMON_WORDS = 1 << 20
#: Bytes that are looked at at once.
BLOCK = 1 << 21
#: Texts that are packed together; the number of one fits into a byte.
PACKED_TEXTS = 1 << 8
#: Bytes of text that ask for their chances together.
ASKING = 1 << 24
#: Bytes of text for each cell, and the fewest cells.
CELL, CELLS = 1 << 26, 64
#: Keys that a task takes in before it adds up equal ones.
COUNTED = 1 << 20
#: Counts below this have their log gamma in a table.
SMALL = 1 << 12
#: Chances move as whole numbers of this part of a log10, about as exact as four-byte floats.
PRECISION = 1 << 20
START = b"\n" * DEPTH
#: The token that ends a text; no word is empty.
END = ""


def words_of(text: bytes | None) -> list[bytes]:
    """Words end at ASCII white space; A-Z are lower-cased."""
    return (text or b"").lower().split()


def blocks_of(texts: list[bytes | None], block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' bytes in blocks of parts: the number of each part's text, its size, and all parts' bytes.

    A part starts with the ``DEPTH`` bytes before it.
    """
    rows, parts, size = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(rows), np.array([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)

    for i, text in enumerate(texts):
        body = START + b"".join(w + b" " for w in words_of(text)) + b"\n"
        for at in range(0, len(body) - DEPTH, block):
            part = body[at : at + block + DEPTH]
            rows.append(i)
            parts.append(part)
            size += len(part)
            if size >= block:
                yield joined()
                rows, parts, size = [], [], 0
    if parts:
        yield joined()


def keys_of(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of the texts' bytes: the number of each byte's text, and the byte with the ``DEPTH`` before it.

    The byte itself is the lowest of the key, the one before it the highest:
    in the order of keys, contexts that end alike stand together.
    """
    for rows, sizes, data in blocks_of(texts):
        codes = data.astype(np.int64)
        key = codes.copy()
        for back in range(1, DEPTH + 1):
            key[back:] |= codes[:-back] << 8 * (DEPTH + 1 - back)
        own = np.ones(len(key), bool)
        own[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
        yield np.repeat(rows, sizes - DEPTH), key[own]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, from eight on; smaller arguments are raised first."""
    low = np.zeros_like(x)
    for i in range(8):
        low += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - low


_SMALL_GAMMAS = {above: _log_gamma(np.arange(SMALL) + above) for above in (0.5, 1.0)}


def _log_gamma_of(counts: np.ndarray, above: float) -> np.ndarray:
    found = _SMALL_GAMMAS[above][np.minimum(counts, SMALL - 1)]
    large = counts >= SMALL
    found[large] = _log_gamma(counts[large] + above)
    return found


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of all decisions seen."""
    return _log_gamma_of(zeros, 0.5) + _log_gamma_of(ones, 0.5) - _log_gamma_of(zeros + ones, 1.0) - math.log(math.pi)


def _added(ids: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up the columns where neighbours in ``ids`` are equal. Comes with the place that each row went to."""
    new = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    first = np.flatnonzero(new)
    return np.cumsum(new) - 1, ids[first], *[np.add.reduceat(c, first) for c in columns]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its counts added up."""
    every = np.concatenate([np.zeros(0, np.int64), *keys])
    order = np.argsort(every, kind="stable")
    return _added(every[order], np.concatenate([np.zeros(0, np.int64), *counts])[order])[1:]


def _decisions(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of a byte's eight decisions: the keys' order, where each took a 1, its place among the
    different decisions, and those with their counts of 0 and 1.

    A decision is the bits before it, with a 1 in front, and the context below them.
    """
    context, byte = keys >> 8, keys & 255
    for bit in range(8):
        before = 1 << bit | byte >> 8 - bit
        order = np.argsort(before.astype(np.uint8), kind="stable")
        one = (byte >> 7 - bit & 1)[order]
        n = counts[order]
        yield order, one == 1, *_added((before << 8 * DEPTH | context)[order], n * (1 - one), n * one)


def _weigh(depths: int, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[list, tuple]:
    """Weigh contexts, then those a byte shorter, and so on for ``depths`` steps.

    ``longer`` is the log probability by longer contexts. Gives for each step
    the rows' places, the estimates of a 1 and their weights against longer
    contexts, and then what the next step would start from.
    """
    steps = []
    for _ in range(depths):
        place, ids, zeros, ones, longer = _added(ids, zeros, ones, longer)
        own = _log_block(zeros, ones)
        both = np.logaddexp(own, longer) - math.log(2)
        steps.append((place, (ones + 0.5) / (zeros + ones + 1), np.exp(own - math.log(2) - both)))
        ids, longer = ids >> 8, both
    return steps, (ids, zeros, ones, longer)


def _mix(steps: list, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the estimates of ``steps``, shortest contexts first, to the chance of a 1; ``left`` is for longer ones."""
    for place, one, weight in reversed(steps):
        mixed, left = (mixed + left * weight * one)[place], (left * (1 - weight))[place]
    return mixed, left


def shared_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a cell adds to the contexts of ``SHARED`` bytes: decisions, counts of 0 and 1, and log probability."""
    found = []
    for _, _, _, ids, zeros, ones in _decisions(keys, counts):
        found.append(_added(*_weigh(DEPTH - SHARED, ids, zeros, ones, _log_block(zeros, ones))[1])[1:])
    return tuple(map(np.concatenate, zip(*found)))


def shared_mix(ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, ...]:
    """The decisions in ``ids``, in order, with the chance of a 1 by up to ``SHARED`` bytes and the weight left."""
    steps, (roots, *_) = _weigh(SHARED + 1, ids, zeros, ones, longer)
    return ids, *_mix(steps, np.zeros(len(roots)), np.ones(len(roots)))


def chances(keys: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, ...]) -> np.ndarray:
    """The log10 chance of each key's byte after its context, for all keys of a cell."""
    total = np.zeros(len(keys))
    for order, took_one, place, ids, zeros, ones in _decisions(keys, counts):
        steps, (above, *_) = _weigh(DEPTH - SHARED, ids, zeros, ones, _log_block(zeros, ones))
        at = np.searchsorted(shared[0], above)
        mixed, left = _mix(steps, shared[1][at], shared[2][at])
        one = (mixed + left * steps[0][1])[place]
        total[order] += np.log10(np.where(took_one, one, 1 - one))
    return total


def text_scores(texts: list[bytes | None], keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The log10 probability of each of up to ``PACKED_TEXTS`` texts, from the chances found for ``keys``, in order."""
    total = np.zeros(len(texts))
    for rows, seen in keys_of(texts):
        both = np.sort(seen.astype(np.uint64) << 8 | rows.astype(np.uint64))
        place, different = _added((both >> 8).astype(np.int64))
        total += np.bincount((both & 255).astype(np.int64), found[np.searchsorted(keys, different)][place], len(texts))
    return total


def _packed(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def _packed_keys(keys: np.ndarray, values: np.ndarray) -> bytes:
    """The lowest bytes of all keys, then their second ones and so on, as those of neighbours are alike; then the values'."""
    columns = [(numbers >> 8 * i & 255).astype(np.uint8) for numbers in (keys, values) for i in range(DEPTH + 1)]
    return _packed(pa.RecordBatch.from_arrays([*map(pa.array, columns)], [str(i) for i in range(len(columns))]))


def _unpacked_keys(data: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    columns = [c.to_numpy(zero_copy_only=False) for c in _unpacked(data).columns]
    whole = lambda parts: sum(c.astype(np.int64) << 8 * i for i, c in enumerate(parts))
    return whole(columns[: DEPTH + 1]), whole(columns[DEPTH + 1 :])


def in_blocks(docs: DataFrame, cells: int) -> DataFrame:
    """``(known, text, ...)`` -> ``(block, cell, data)``: a block's rows, without a cell, and its keys for each cell.

    Keys come with their number in the texts that are ``known``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def asked() -> pa.RecordBatch:
            every, n = _merged(keys, counts)
            keys.clear()
            counts.clear()
            cell = (every >> 8 * (DEPTH + 1 - DEALT)) * 2654435761 % (1 << 32) * cells >> 32
            order = np.argsort(cell, kind="stable")
            ends = np.searchsorted(cell[order], np.arange(cells + 1))
            some = np.flatnonzero(np.diff(ends))
            parts = [order[ends[c] : ends[c + 1]] for c in some]
            return pa.RecordBatch.from_pydict({
                "block": np.full(len(some), block), "cell": some.astype(np.int32), "data": [_packed_keys(every[p], n[p]) for p in parts]
            })

        for batch in batches:
            for at in range(0, batch.num_rows, PACKED_TEXTS):
                rows = batch.slice(at, PACKED_TEXTS)
                known = rows.column("known").to_numpy(zero_copy_only=False).astype(np.int64)
                for text, found in keys_of(rows.column("text").cast(pa.binary()).to_pylist()):
                    tagged, n = np.unique(found << 1 | known[text], return_counts=True)
                    keys.append(tagged >> 1)
                    counts.append(n * (tagged & 1))
                    size += len(found)
                    if sum(map(len, keys[1:])) >= COUNTED:
                        keys[:], counts[:] = zip(_merged(keys, counts))
                data = pa.array([_packed(rows)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([None], pa.int32()), data], ["block", "cell", "data"])
                if size >= ASKING:
                    yield asked()
                    block, size = block + 1, 0
        if keys:
            yield asked()

    return docs.mapInArrow(cut, "block long, cell int, data binary")


def byte_counts(asked: DataFrame) -> DataFrame:
    """``(cell, data)`` -> one row for each cell, with the counts of all blocks."""

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for data in rows.column("data"):
            for held, part in zip((keys, counts), _unpacked_keys(data)):
                held.append(part)
            if sum(map(len, keys[1:])) >= COUNTED:
                keys[:], counts[:] = zip(_merged(keys, counts))
        return pa.table({"cell": pa.array([key[0].as_py()], pa.int32()), "data": [_packed_keys(*_merged(keys, counts))]})

    return asked.groupBy("cell").applyInArrow(add, "cell int, data binary")


def byte_chances(asked: DataFrame) -> DataFrame:
    """``(block, cell, data)`` -> the same rows with the log10 chance of each key instead of its count."""
    counts = stored(byte_counts(asked), "byte-counts")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                yield pa.RecordBatch.from_arrays([*map(pa.array, shared_sums(*_unpacked_keys(data)))], ["id", "zeros", "ones", "longer"])

    parts = counts.select("data").mapInArrow(sums, "id long, zeros long, ones long, longer double")
    whole = parts.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas().sort_values("id")
    types = {"id": np.int64, "zeros": np.int64, "ones": np.int64, "longer": float}
    shared = shared_mix(*[whole[c].to_numpy(t) for c, t in types.items()])

    def answer(rows: pa.Table, cell: pa.Table) -> pa.Table:
        keys, n = _unpacked_keys(cell.column("data")[0])
        found = np.rint(chances(keys, n, shared) * -PRECISION).astype(np.int64)
        wanted = (_unpacked_keys(data)[0] for data in rows.column("data"))
        data = [_packed_keys(w, found[np.searchsorted(keys, w)]) for w in wanted]
        return pa.table({"block": rows.column("block"), "data": pa.array(data, pa.binary())})

    return asked.groupBy("cell").cogroup(counts.groupBy("cell")).applyInArrow(answer, "block long, data binary")


def word_counts(texts: DataFrame) -> DataFrame:
    """``(text)`` -> ``(word, n)`` over all texts, with ``END`` for their ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            words = pa.array(seen.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            seen[END.encode()] += batch.num_rows
            for text in batch.column("text").cast(pa.binary()):
                seen.update(words_of(text.as_py()))
                if len(seen) > BLOCK // 4:
                    yield flushed()
                    seen.clear()
        yield flushed()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``(row_id, doc_id, text)`` -> a row each with the scores of the tree and of word frequencies.

    Both learn from the rows where ``training`` is true. ``score`` is the
    tree's log10 probability of the text, and ``bits_per_byte`` the code length
    that it stands for. ``base_score`` adds up ``log10((c + 0.5) / (N + 0.5 (V
    + 1)))`` over the tokens: the words and one end. c is the token's count, N
    (``train_tokens``) that of all tokens and V that of different ones in the
    training texts; ``n_known`` tokens have a c above 0. A null text is empty:
    it has the end only. Repeated rows are each scored; training on no text
    at all gives every token the same chance.
    """
    counts = stored(word_counts(docs.where(training)).where("n > 0"), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = {w.encode(): math.log10(n + 0.5) for w, n in counts.where(F.col("n") * COMMON_WORDS >= total).toPandas().itertuples(False)}

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, chance = map(np.concatenate, zip(*map(_unpacked_keys, answers.column("data"))))
        order = np.argsort(keys)
        keys, chance = keys[order], chance[order] / -PRECISION
        return pa.Table.from_batches([scored(_unpacked(data), keys, chance) for data in texts.column("data")])

    def scored(batch: pa.RecordBatch, keys: np.ndarray, chance: np.ndarray) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        tokens, known, base, size, rare = [], [], [], [], []
        for text in texts:
            words = [*words_of(text), END.encode()]
            found = [x for x in map(common.get, words) if x is not None]
            tokens.append(len(words))
            known.append(len(found))
            base.append(math.fsum(found))
            size.append(sum(map(len, words)) + len(words))
            rare.append([] if len(found) == len(words) else [w for w in words if w not in common])
        row_ids = batch.column("row_id").cast(pa.struct({"file": pa.int64(), "row": pa.int64()}))
        columns = {"row_id": row_ids, "doc_id": batch.column("doc_id"), "n_tokens": tokens, "known": known}
        columns |= {"base": base, "score": text_scores(texts, keys, chance), "bytes": size}
        return pa.RecordBatch.from_pydict(columns | {"rare": pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = F.coalesce(training, F.lit(False)).alias("known")
    blocks = stored(in_blocks(docs.select("row_id", F.col("doc_id").cast("long"), "text", known), max(CELLS, size // CELL)), "text-blocks")
    answers = byte_chances(blocks.where("cell is not null"))
    schema = f"row_id {ROW_ID}, doc_id long, n_tokens long, known long, base double, score double, bytes long, rare array<string>"
    texts = blocks.where("cell is null").select("block", "data")
    rows = stored(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema), "text-scores")
    rare = rows.select("row_id", F.explode("rare").alias("word")).join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("row_id").agg(F.sum(F.log10(n + 0.5)).alias("rare_base"), F.count("n").alias("rare_known"))
    each = math.log10(total + 0.5 * (different + 1))
    return rows.drop("rare").join(rare, "row_id", "left").select(
        "row_id",
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("bytes")).alias("bits_per_byte"),
    )
