"""Writers for neighbour lists, week reports and tables.

Every writer replaces what is at its output path: a rerun gives the same
output, never an appended copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.operators import weekly

FORMATS = ("text", "json", "parquet")


def write_neighbor_lists(lists: DataFrame, path: str, fmt: str = "text", compression: str | None = None) -> None:
    """One record per word, in word order.

    ``text`` writes ``word<TAB>[{"neighbor":..,"n":..},..]`` lines; ``json``
    writes one JSON object per word; ``parquet`` keeps the nested columns.
    The global order comes from a range-partitioned sort, so part files are
    in word order too and no single task sorts everything. Text can be
    compressed, for example with ``gzip``.
    """
    if fmt == "text":
        # sorted as text, which takes less room between tasks than nested columns
        line = F.concat(F.col("word"), F.lit("\t"), F.to_json(F.col("neighbors")))
        lines = lists.select("word", line.alias("value")).orderBy("word")
        lines.select("value").write.mode("overwrite").text(path, compression=compression)
    elif fmt == "json":
        lists.orderBy("word").write.mode("overwrite").json(path)
    elif fmt == "parquet":
        lists.orderBy("word").write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")


def write_ranked_lists(ranked: DataFrame, path: str) -> None:
    """Ranked rows ``(word, rank, neighbor, n)`` as one text record per word."""
    lists = ranked.groupBy("word").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "neighbor", "n"))),
            lambda e: F.struct(e["neighbor"].alias("neighbor"), e["n"].alias("n")),
        ).alias("neighbors")
    )
    write_neighbor_lists(lists, path, "text")


def write_window_report(ranked: DataFrame, path: str) -> None:
    """One text file with a line per week: label and ranked ``(key, total)`` list.

    A report holds one short line per week, so it is gathered into a single
    task to produce a single file, ordered by week.
    """
    lines = weekly.report_line(weekly.window_report(ranked))
    lines.repartition(1).sortWithinPartitions("window_start").select("value").write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back.

    Returning the written table cuts the lineage: later steps read the
    stored rows instead of recomputing them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
