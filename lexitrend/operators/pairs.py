"""Word-pair counts over token lists.

Each input row is one context (a line); pairs never cross rows.

* :func:`skipgram_counts` counts ordered pairs ``(a, b)`` where ``b`` stands 1
  to ``max_distance`` positions after ``a``; every occurrence counts.
  :func:`bigram_counts` is the distance-1 case.
* :func:`cooccurrence_counts` pairs every distinct word ``a`` of a line with
  every other token position of that line: over the lines holding ``a``,
  ``n(a, b) = sum(tf(b) - [a = b])``. A word pairs with itself only where it
  repeats, and the counts are not symmetric.

Adjacent and nearby pairs are summed for many lines at once where they are made
(:mod:`~lexitrend.operators.near_pairs`), then by a grouped aggregate with a
map-side partial sum, so a common pair moves once per map task. Same-line pairs are too many for that: a
line has the square of its words. They are summed where they are made, see
:mod:`~lexitrend.operators.pair_cells`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend.operators import near_pairs, pair_cells

# Pairs are made in blocks of so many words by so many.
BLOCK_WORDS = 1024
# Pairs of positions that a task counts, on average, at most.
TASK_PAIRS = 1 << 25
# Log-likelihood ratio that chance exceeds once in a thousand times.
MIN_RATIO = 10.83


def _offset_pairs(tokens: Column, offset: int) -> Column:
    """Array of ``(word, other)`` for tokens ``offset`` positions apart."""
    n = F.size(tokens)
    length = F.greatest(n - offset, F.lit(0))
    return F.arrays_zip(
        F.slice(tokens, 1, length).alias("word"),
        F.slice(tokens, offset + 1, length).alias("other"),
    )


def skipgram_counts(
    rows: DataFrame, max_distance: int = 2, other_name: str = "follower", tokens_col: str = "tokens", tasks: int | None = None
) -> DataFrame:
    """Counts of ordered pairs whose second word is 1..max_distance positions later.

    ``tasks`` sets how many tasks add them up; the default is Spark's own.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be at least 1")
    counts = rows.select(tokens_col).mapInArrow(lambda batches: near_pairs.count(batches, max_distance), near_pairs.COUNTED)
    named = counts.select(F.col("word").cast("string"), F.col("other").cast("string").alias(other_name), "n")
    known = named.where(F.col(other_name).isNotNull())
    dealt = known.repartition(tasks, "word", other_name) if tasks else known
    return dealt.groupBy("word", other_name).agg(F.sum("n").alias("n"))


def skipgram_distances(rows: DataFrame, max_distance: int = 2, tokens_col: str = "tokens") -> DataFrame:
    """``(word, neighbor, n, adjacent)``: pairs within ``max_distance``, and how many of them stand side by side."""

    def at(distance: int) -> Column:
        beside = F.lit(distance == 1)
        return F.transform(_offset_pairs(F.col(tokens_col), distance), lambda p: F.struct(p["word"], p["other"], beside))

    all_pairs = F.concat(*[at(d) for d in range(1, max_distance + 1)])
    each = rows.select(F.inline_outer(all_pairs).alias("word", "neighbor", "beside")).where(F.col("neighbor").isNotNull())
    return each.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n"), F.count_if("beside").alias("adjacent"))


def bigram_counts(rows: DataFrame, other_name: str = "next_word", tokens_col: str = "tokens") -> DataFrame:
    """Counts of adjacent ordered pairs."""
    return skipgram_counts(rows, 1, other_name, tokens_col)


def fewest_groups(cells: int) -> int:
    """Into how many groups words are dealt for so many cells at least; each group more is a copy of the corpus."""
    return math.ceil((math.sqrt(8 * cells + 1) - 1) / 2)


def _block_pairs(rows: DataFrame, tokens_col: str, groups: int | None = None, best: int | None = None) -> DataFrame:
    """The lines' words for each cell of :mod:`~lexitrend.operators.pair_cells`, a cell's in one task.

    There is about one cell for each task, and more tasks the more pairs the lines have.
    """
    tokens = rows.select(tokens_col)
    size = F.size(tokens_col).cast("double")
    pairs = tokens.agg(F.sum(size * size / 2)).first()[0] or 0
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / TASK_PAIRS))
    groups = groups or fewest_groups(tasks)
    packed = tokens.mapInArrow(lambda batches: pair_cells.pack(batches, groups, best), pair_cells.PACKED)
    return packed.repartitionById(tasks, F.col("cell") % tasks)


def cooccurrence_counts(
    rows: DataFrame, tokens_col: str = "tokens", best: int | None = None, groups: int | None = None
) -> DataFrame:
    """Same-line co-occurrence counts ``(word, neighbor, n)`` with ``n > 0``.

    With ``best``, a word's smaller counts may be missing, but never one of its
    ``best`` largest, where ties go to the smaller neighbour. ``groups`` sets
    into how many groups the words are dealt.
    """
    block = BLOCK_WORDS**2
    counts = _block_pairs(rows, tokens_col, groups, best).mapInArrow(
        lambda batches: pair_cells.count(batches, block, best), pair_cells.COUNTED
    )
    return counts.select(F.col("word").cast("string"), F.col("neighbor").cast("string"), "n")


def cooccurrence_lists(rows: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """The counts of :func:`cooccurrence_counts` as ``(word, neighbors, n)``, two lists; a word may have several rows."""
    block = BLOCK_WORDS**2
    lists = _block_pairs(rows, tokens_col).mapInArrow(
        lambda batches: pair_cells.listed(pair_cells.count(batches, block)), pair_cells.LISTED
    )
    return lists.select(F.col("word").cast("string"), F.col("neighbors").cast("array<string>"), "n")


def log_likelihood_ratio(n: Column, row: Column, column: Column, total: Column) -> Column:
    """How far a pair's count ``n`` is from chance, given the totals of its row, its column and the table."""
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    n, row, column, total = (c.cast("double") for c in (n, row, column, total))
    return 2 * (
        part(n, row * column / total)
        + part(row - n, row * (total - column) / total)
        + part(column - n, (total - row) * column / total)
        + part(total - row - column + n, (total - row) * (total - column) / total)
    )


def collocations(bigrams: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``(word, next_word, n)`` counts -> the pairs that are more common than chance, with their ratio ``g2``."""
    firsts = bigrams.groupBy("word").agg(F.sum("n").alias("r"))
    seconds = bigrams.groupBy("next_word").agg(F.sum("n").alias("c"))
    total = F.lit(bigrams.agg(F.sum("n")).first()[0] or 0)
    scored = bigrams.join(firsts, "word").join(seconds, "next_word")
    more = F.col("n").cast("decimal(38,0)") * total > F.col("r").cast("decimal(38,0)") * F.col("c")
    ratio = log_likelihood_ratio(F.col("n"), F.col("r"), F.col("c"), total)
    return scored.where(more).select("word", "next_word", "n", ratio.alias("g2")).where(F.col("g2") > min_ratio)
