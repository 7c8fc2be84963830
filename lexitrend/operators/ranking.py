"""Per-group top-k with deterministic ties.

``row_number`` over a window with a ``<= k`` filter is planned by Spark as a
``WindowGroupLimit``: each map task keeps only its k best rows per group
before the shuffle, so a group with millions of candidates moves k rows per
task, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, with their rank as an int column."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
