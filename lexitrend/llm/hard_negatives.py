"""Mine hard negatives: rows of another label that an anchor nearly takes for its own.

An anchor's positives are its nearest rows of the same label. Each positive
opens a window of scores somewhat below its own, and the nearest rows of other
labels in that window are its hard negatives.

All anchors are scored against all rows, in blocks of bounded size. A block
passes on only what can still count, so neither pairs nor an anchor's rows pile
up anywhere. The end is a secondary sort: what is left of an anchor goes to one
partition, sorted by ``(anchor, descending score, id)``, where an iterator opens
windows as positives pass by and gives out the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.llm.common import stored
from lexitrend.operators.ranking import top_k

#: Vectors are compared as whole numbers, this many steps to 1.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components of the vectors of a block, at most on average.
BLOCK_COMPONENTS = 1 << 20
#: Anchors of a block that are scored at once.
TOGETHER = 128

_ANCHOR = ["anchor_id", "twin"]
_CANDIDATE_SCHEMA = "anchor_id long, twin long, id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, label)`` -> ``(vec_id, label, vector array<long>, dim, twin)``, each different row once.

    Components become ``floor(SCALE * x)``. Rows with a null id or label, and
    vectors that are null, empty or hold a null or a value that isn't finite
    take no part. ``twin`` tells rows with the same id apart.
    """
    infinite = F.lit(float("inf"))
    real = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & real & (F.size("vector") > 0))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    rows = rows.withColumn("vector", whole).distinct()
    return rows.withColumn("dim", F.size("vector")).withColumn("twin", F.xxhash64("label", "vector"))


def _blocks(rows: DataFrame) -> int:
    """How many blocks the rows make."""
    return max(1, -(-(rows.agg(F.sum("dim")).first()[0] or 0) // BLOCK_COMPONENTS))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit a long."""
    largest = np.abs(anchors).max(initial=0).astype(float) * np.abs(rows).max(initial=0).astype(float)
    if largest * rows.shape[1] < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def _first(scores: np.ndarray, possible: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest possible scores are; of equal ones, the first."""
    at = np.flatnonzero(possible)
    if len(at) > count:
        least = np.partition(scores[at], len(at) - count)[len(at) - count]
        at = at[scores[at] >= least]
        at = at[np.argsort(-scores[at], kind="stable")[:count]]
    return at


def _vectors(table: pa.Table) -> np.ndarray:
    return np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)


def _each_block(anchors: DataFrame, rows: DataFrame, choose) -> DataFrame:
    """``(anchor_id, twin, id, score)`` of what ``choose`` takes for each anchor from each block of rows.

    ``choose(anchor, scores, ids, labels)`` gets one anchor's row and its scores
    for a block, smallest id first, and returns the places to keep.
    """
    anchor_blocks, row_blocks = _blocks(anchors), _blocks(rows)
    numbers = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    own = lambda many: F.pmod(F.xxhash64("vec_id", "twin"), F.lit(many)).cast("int")
    left = anchors.withColumn("a", own(anchor_blocks)).withColumn("r", numbers(row_blocks))
    right = rows.withColumn("r", own(row_blocks)).withColumn("a", numbers(anchor_blocks))

    def score(asked: pa.Table, given: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in (*_ANCHOR, "id", "score")}
        if asked.num_rows and given.num_rows:
            given = given.sort_by([("vec_id", "ascending"), ("twin", "ascending")])
            ids, labels, vectors = given["vec_id"].to_numpy(), given["label"].to_numpy(), _vectors(given)
            for at in range(0, asked.num_rows, TOGETHER):
                some = asked.slice(at, TOGETHER)
                for anchor, scores in zip(some.drop(["vector"]).to_pylist(), _scores(_vectors(some), vectors)):
                    kept = choose(anchor, scores, ids, labels)
                    out["anchor_id"] += [anchor["vec_id"]] * len(kept)
                    out["twin"] += [anchor["twin"]] * len(kept)
                    out["id"] += ids[kept].tolist()
                    out["score"] += scores[kept].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    key = ["dim", "a", "r"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(score, _CANDIDATE_SCHEMA)


def _windows(batches: Iterator[pa.RecordBatch], negatives: int) -> Iterator[pa.RecordBatch]:
    """Sorted candidates -> ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Only the open windows of the current anchor are in memory.
    """
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    current, windows = None, []
    for batch in batches:
        out = []
        for anchor, twin, candidate, score, negative in zip(*(column.to_pylist() for column in batch.columns)):
            if (anchor, twin) != current:
                current, windows = (anchor, twin), []
            if not negative:
                windows.append([candidate, score, 0])
                continue
            for window in windows:
                positive, above, given = window
                if given < negatives and LEAST_PERCENT * above <= 100 * score <= MOST_PERCENT * above:
                    window[2] += 1
                    out.append((anchor, positive, given + 1, candidate, above, score))
        columns = zip(*out) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    Both tables come from :func:`usable`. Scores are inner products, ties go to
    the smaller id, and rows with the anchor's id are never its positives. Only
    vectors of one length are compared. An anchor without positives, or a
    positive whose window is empty, has no rows. An id with several different
    vectors or labels is an anchor once for each.
    """

    def nearest_own(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _first(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)

    def nearest_other(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        other, kept = labels != anchor["label"], [np.zeros(0, int)]
        for above in set(anchor["above"]):
            least, most = -(-LEAST_PERCENT * above // 100), MOST_PERCENT * above // 100
            if least <= most:
                kept.append(_first(scores, other & (scores >= least) & (scores <= most), negatives))
        return np.unique(np.concatenate(kept))

    order = [F.col("score").desc(), F.col("id").asc()]
    found = top_k(_each_block(anchors, rows, nearest_own), _ANCHOR, order, positives)
    found = stored(found.select(*_ANCHOR, "id", "score"), "positives")
    above = found.groupBy(F.col("anchor_id").alias("vec_id"), "twin").agg(F.collect_list("score").alias("above"))
    with_windows = stored(anchors.join(above, ["vec_id", "twin"]), "anchors")
    others = _each_block(with_windows, rows, nearest_other)
    candidates = found.withColumn("negative", F.lit(False)).unionByName(others.withColumn("negative", F.lit(True)))
    in_order = candidates.repartition(*_ANCHOR).sortWithinPartitions(*_ANCHOR, F.col("score").desc(), "negative", "id")
    return in_order.mapInArrow(
        lambda batches: _windows(batches, negatives),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
