"""Approximate nearest neighbours with pruned directed graphs.

Equal vectors are one point, and a hash deals the points out to shards of about
``SHARD_POINTS``. In each shard a greedy search through the graph built so far
proposes neighbours for the next points. Pruning keeps a neighbour unless a
kept one is clearly nearer to it than the point is, so edges lead in all
directions. A query walks every shard's graph with a beam and the best finds of
all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.llm.common import stored

SHARD_POINTS = 4_096
#: Edges that leave a point, at most.
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
#: A neighbour goes if a kept one is this many times nearer to it than the point is.
RELAXED = 1.2
#: Points that are searched for at once.
TOGETHER = 256
#: Queries that a copy of a graph serves.
BLOCK_QUERIES = 1 << 15
#: Tasks for each shard, so that few shards meet in one task by chance.
TASKS_PER_SHARD = 4
#: Points of the beam from which a search goes on at once.
AHEAD = 4


def beam_search(
    points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``width`` nearest points found for each query, their squared distances, and the points passed.

    -1 stands for no point. ``graph`` has a row of neighbours for each point.
    """
    many = len(queries)
    reached = np.full((many, len(points)), -1, np.int32)
    beam = np.full((many, width), -1)
    distance = np.full((many, width), np.inf, np.float32)
    done = np.ones((many, width), bool)
    beam[:, 0], done[:, 0], reached[:, entry] = entry, False, 0
    distance[:, 0] = ((queries - points[entry]) ** 2).sum(1)
    passed = []
    while not done.all():
        nearest = np.argsort(done, axis=1, kind="stable")[:, :AHEAD]
        here = np.where(np.take_along_axis(done, nearest, 1), -1, np.take_along_axis(beam, nearest, 1))
        np.put_along_axis(done, nearest, True, 1)
        passed.append(here)
        found = np.where(here[:, :, None] >= 0, graph[here], -1).reshape(many, -1)
        row, column = np.nonzero(found >= 0)
        unseen = reached[row, found[row, column]] < 0
        row, column = row[unseen], column[unseen]
        # of a point that is found twice at once, the last mark stays
        reached[row, found[row, column]] = column
        once = reached[row, found[row, column]] == column
        row, column = row[once], column[once]
        far = np.full(found.shape, np.inf, np.float32)
        far[row, column] = ((points[found[row, column]] - queries[row]) ** 2).sum(1)
        every = np.hstack([distance, far])
        order = np.argsort(every, axis=1, kind="stable")[:, :width]
        distance = np.take_along_axis(every, order, 1)
        beam = np.take_along_axis(np.hstack([beam, found]), order, 1)
        done = np.take_along_axis(np.hstack([done, np.zeros(found.shape, bool)]), order, 1) | np.isinf(distance)
        beam[np.isinf(distance)] = -1
    return beam, distance, np.hstack(passed)


def pruned(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each point in ``own``, up to ``DEGREE`` near and diverse ones of its row of candidates; -1 fills up."""
    candidates = np.sort(candidates, axis=1)
    bad = (candidates < 0) | (candidates == own[:, None])
    bad[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    distance = ((points[candidates] - points[own][:, None]) ** 2).sum(2)
    distance[bad] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")[:, : 3 * DEGREE]
    candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
    near = points[candidates]
    square = (near**2).sum(2)
    between = square[:, :, None] + square[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    left, rows = np.isfinite(distance), np.arange(len(own))
    kept = np.full((len(own), DEGREE), -1)
    for i in range(DEGREE):
        first = left.argmax(1)
        some = left[rows, first]
        if not some.any():
            break
        kept[:, i] = np.where(some, candidates[rows, first], -1)
        left &= RELAXED**2 * between[rows, first] > distance
        left[rows, first] = False
    return kept


def _add_back_edges(points: np.ndarray, graph: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of the ``new`` points lead back to them."""
    source, target = np.repeat(new, DEGREE), graph[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    distance = ((points[source] - points[target]) ** 2).sum(1)
    order = np.lexsort((distance, target))
    source, target = source[order], target[order]
    ends, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    incoming = np.full((len(ends), DEGREE), -1)
    near = place < DEGREE
    incoming[np.repeat(np.arange(len(ends)), count)[near], place[near]] = source[near]
    for at in range(0, len(ends), TOGETHER):
        part = slice(at, at + TOGETHER)
        graph[ends[part]] = pruned(points, ends[part], np.hstack([graph[ends[part]], incoming[part]]))


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """The neighbours of each point, and the point to start from: the one nearest to the middle.

    All points are added twice; the second time each finds the whole graph.
    """
    graph = np.full((len(points), DEGREE), -1)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(0).permutation(len(points))
    for round_ in range(2):
        at, size = 0, TOGETHER if round_ else 8
        while at < len(order):
            new = order[at : at + size]
            found, _, passed = beam_search(points, graph, entry, points[new], BUILD_BEAM)
            beside = np.broadcast_to(new[:DEGREE], (len(new), min(DEGREE, len(new))))
            graph[new] = pruned(points, new, np.hstack([found, passed, graph[new], beside]))
            _add_back_edges(points, graph, new)
            at, size = at + size, min(TOGETHER, 2 * size)
    return graph, entry


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` -> ``(vec_id, vector array<double>, dim)``, each different row once.

    Rows with a null id, and vectors that are null, empty, zero or hold a null
    or a value that isn't finite are left out.
    """
    infinite = F.lit(float("inf"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.distinct().withColumn("dim", F.size("vector"))


def build_index(rows: DataFrame, neighbours: int) -> DataFrame:
    """Usable rows -> one row for each shard: its points, their ids and their graph.

    A point keeps its ``neighbours + 1`` smallest ids, as no query can need
    more of them.
    """
    smallest = F.row_number().over(Window.partitionBy("dim", "vector").orderBy("vec_id"))
    points = rows.withColumn("place", smallest).where(F.col("place") <= neighbours + 1)
    points = stored(points.groupBy("dim", "vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "points")
    shards = max(1, -(-points.count() // SHARD_POINTS))

    def build(table: pa.Table) -> pa.Table:
        exact = np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        graph, entry = build_graph(exact.astype(np.float32))
        return pa.table(
            {
                "dim": table["dim"][:1],
                "shard": table["shard"][:1],
                "entry": pa.array([entry], pa.int32()),
                "points": pa.array([exact.tobytes()]),
                "graph": pa.array([graph.astype(np.int32).tobytes()]),
                "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    dealt = dealt.repartition(TASKS_PER_SHARD * shards, "dim", "shard")
    schema = "dim int, shard int, entry int, points binary, graph binary, ids array<array<bigint>>"
    return stored(dealt.groupBy("dim", "shard").applyInArrow(build, schema), "graphs")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The nearest rows found of ``vectors`` for each row of ``queries``: ``(query_id, rank, vec_id, score)``.

    Both have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance
    in double precision, ties go to the smaller id, and a row is never its own
    neighbour: rows with the query's id are left out. See :func:`usable` for
    the vectors that take no part; repeated rows count once. Only vectors of
    one length are compared. An id that has several vectors asks once for each.
    """
    index = build_index(usable(vectors), neighbours)
    asked = stored(usable(queries), "queries")
    shards = [r.shard for r in index.select("shard").distinct().collect()]
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    # each graph goes to every block of queries, and each query to every shard
    tasks = TASKS_PER_SHARD * max(1, len(shards)) * blocks
    key = ["dim", "shard", "block"]
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks, *key)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.lit(shards).cast("array<int>"))).repartition(tasks, *key)

    def search(graph_rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if graph_rows.num_rows and queries.num_rows:
            row = {name: graph_rows[name][0].as_py() for name in graph_rows.column_names}
            points = np.frombuffer(row["points"]).reshape(-1, row["dim"])
            graph = np.frombuffer(row["graph"], np.int32).reshape(len(points), -1)
            near_points = points.astype(np.float32)
            for at in range(0, queries.num_rows, TOGETHER):
                some = queries.slice(at, TOGETHER).select(["vec_id", "vector"]).to_pylist()
                wanted = np.array([query["vector"] for query in some])
                found = beam_search(near_points, graph, row["entry"], wanted.astype(np.float32), SEARCH_BEAM)[0]
                for query, vector, near in zip(some, wanted, found):
                    near = near[near >= 0]
                    exact = np.sqrt(((points[near] - vector) ** 2).sum(1)).tolist()
                    rows = [(d, i) for d, p in zip(exact, near.tolist()) for i in row["ids"][p] if i != query["vec_id"]]
                    out += [(query["vec_id"], query["vector"], i, d) for d, i in sorted(rows)[:neighbours]]
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    schema = pa.schema([("query_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("vec_id", pa.int64()), ("score", pa.float64())])
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search, "query_id long, vector array<double>, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
