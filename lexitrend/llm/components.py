"""Connected components of an undirected graph, as repeated joins.

Each pass applies two star operations to the edges: every node hands its
larger neighbours to the smallest node it knows, then its smaller ones. Both
keep the components as they are and shrink long chains fast, so the number of
passes grows with the logarithm of the longest chain. No node's neighbours are
ever gathered in one place: only their minimum is, and that is pre-aggregated
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum."""
    digest = F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    end = lambda node, near: F.struct(F.col(node).alias("node"), F.col(near).alias("near"))
    ends = F.inline(F.array(end("node", "low"), end("low", "node")))
    least = edges.select(ends).groupBy("node").agg(F.min("near").alias("least"))
    least = least.select(F.col("node").alias("low"), F.least("node", "least").alias("least"))
    return edges.join(least, "low").select("node", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links -> ``(node, component)`` with the smallest node of each component.

    Nodes are comparable values of one type. Links of a node to itself and
    links with a null end are ignored; nodes without any other link do not
    appear. An empty table gives an empty table.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "stars")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)
