"""Top-k in bounded memory: same-line neighbours of words, and the places of weeks.

* :func:`approx_top_cooccurring` may be over by a share of a word's counts. A
  cell of two word groups sums its pairs completely, so no count is over, and
  only each word's best neighbours leave the cell.
* :func:`weekly_top_by_cells` keeps a fixed number of cells for each week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.functions import weeks
from lexitrend.operators import pairs, weekly
from lexitrend.operators.neighbors import top_neighbors
from lexitrend.operators.ranking import top_k

COOCCURRENCE_ERROR = 0.001
# Cells into which the keys of a week are hashed.
CELLS = 1 << 14


def approx_top_cooccurring(
    lines: DataFrame,
    key_cols: list[str],
    k: int = 3,
    error: float = COOCCURRENCE_ERROR,
    groups: int | None = None,
    tokens_col: str = "tokens",
) -> DataFrame:
    """``(word, rank, neighbor, n)``: each word's k top neighbours, ``n`` over by at most ``error * N(word)``.

    ``lines`` holds the token lists and the columns ``key_cols`` that name a
    line. The words are dealt into ``groups``; the default grows with the pairs
    of the lines. The counts are exact, which keeps any ``error``.
    """
    if error < 0:
        raise ValueError("error must not be negative")
    counts = pairs.cooccurrence_counts(lines.select(*key_cols, tokens_col), tokens_col, best=k, groups=groups)
    return top_neighbors(counts, k, "neighbor")


def weekly_top_by_cells(keyed: DataFrame, k: int = 10, cells: int = CELLS) -> DataFrame:
    """``(window_start, window_end, rank, key, est_total)``: each week's k largest keys, in fixed memory per week.

    ``keyed`` has ``event_time``, ``key`` and ``weight``; it is read three times,
    so it should be a stored table.

    Keys are hashed into ``cells`` cells for each week, whose totals are all
    that a first pass keeps. They leave out negative weights, so a key's total is
    never above its cell's. The keys in the k largest cells are then totalled, and
    the k-th largest of them is a floor that the week's k-th largest key reaches.
    So only keys in cells that reach the floor can be among the k largest: a few,
    which a last pass totals.
    """
    week = weeks.week(F.col("event_time"))
    cell = F.pmod(F.xxhash64("key"), F.lit(cells)).cast("int")
    rows = keyed.select(week["start"].alias("window_start"), week["end"].alias("window_end"), cell.alias("cell"), "key", "weight")
    sums = rows.groupBy("window_start", "cell").agg(F.sum(F.greatest("weight", F.lit(0))).alias("in_cell"))

    def totals(chosen: DataFrame) -> DataFrame:
        own = rows.join(F.broadcast(chosen.select("window_start", "cell")), ["window_start", "cell"], "left_semi")
        return own.groupBy(*weekly.WEEK_COLUMNS, "key").agg(F.sum("weight").alias("total"))

    largest = top_k(sums, ["window_start"], [F.col("in_cell").desc(), F.col("cell").asc()], k)
    first = top_k(totals(largest), ["window_start"], [F.col("total").desc()], k)
    floors = first.groupBy("window_start").agg(F.min(F.when(F.col("rank") == k, F.col("total"))).alias("floor"))
    reached = sums.join(floors, "window_start").where(F.col("in_cell") >= F.coalesce("floor", F.lit(0)))
    best = weekly.window_top_k(totals(reached), k)
    return best.select(*weekly.WEEK_COLUMNS, "rank", "key", F.col("total").cast("double").alias("est_total"))
