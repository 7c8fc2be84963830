"""Removal of boilerplate: lines that stand on many different sites.

One HyperLogLog sketch of sites for each line hash is built where the lines
are, and the sketches merge in the aggregation, so a line that is everywhere
moves once for each task. Lines whose estimate is near the limit get an exact
count of their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend.llm.common import in_files, stored, unused_name, with_row_ids

MIN_SITES = 10
#: Sketches have 2**LOG_SLOTS slots; their standard error is about 1.04 / sqrt(slots), here 6.5 %.
LOG_SLOTS = 8
#: Estimates within this share of the limit are counted exactly: four standard errors.
NEAR = 0.26


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column) -> Column:
    """Equal for lines that differ in outer white space only; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, site)`` -> the ``line`` values that at least ``min_sites`` different sites have.

    Rows with a null line are left out, and a null site is none.
    """
    known = lines.where("line is not null")
    spread = known.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_SLOTS)).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "widespread-lines")
    sure = F.col("sites") > min_sites * (1 + NEAR)
    near = known.join(spread.where(~sure), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return spread.where(sure).select("line").unionByName(near.where(F.col("sites") >= min_sites).select("line"))


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with ``text`` and a site column, without its cross-site lines.

    Every row and column stays. ``removed_lines`` (a name with underscores
    added if it is taken) counts what was cut. Null, empty and blank texts stay
    as they are, and blank lines are never boilerplate.
    """
    docs = in_files(docs)
    row, count = unused_name(docs, "row_id"), unused_name(docs, "removed_lines")
    lines = with_row_ids(docs.select("text", F.col(site).cast("string").alias("site"))).select(
        "row_id", "site", F.explode(_lines(F.col("text"))).alias("line")
    )
    lines = stored(lines.select("row_id", "site", _hash(F.col("line")).alias("line")).where("line is not null"), "line-hashes")
    bad = stored(boilerplate_lines(lines, min_sites), "boilerplate-lines")
    found = lines.join(bad, "line").groupBy("row_id").agg(F.collect_set("line").alias("bad"))
    found = stored(found.select(F.col("row_id").alias(row), F.col("bad").alias(count)), "rows-with-boilerplate")
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains(F.col(count), _hash(x)), F.lit(False)))
    # rows with boilerplate grow with the corpus, so they are merged in at every size
    joined = with_row_ids(docs, row).join(found.hint("merge"), row, "left").withColumn(row, F.when(F.col(count).isNotNull(), kept))
    untouched = F.col(row).isNull()
    return joined.select(
        *[
            F.when(untouched, F.col("text")).otherwise(F.array_join(row, "\n")).alias(c) if c == "text" else F.col(f"`{c}`")
            for c in docs.columns
        ],
        F.when(untouched, 0).otherwise(F.size(_lines(F.col("text"))) - F.size(row)).alias(count),
    )
