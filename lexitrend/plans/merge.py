"""Keep a stored table of weekly violent-place totals current, file by file.

Each run merges only the event files listed in the drops table that no earlier
run merged, whatever their grouping into runs, so after all files are merged the
stored table equals a full recompute. A run reads only the lines of new files
and rewrites only the weeks they touch (see :mod:`lexitrend.sources.week_store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitrend import session
from lexitrend.operators import extract, parse, weekly
from lexitrend.sources import sinks, week_store

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The committed totals of a store; empty before its first run."""
    return week_store.read(spark, store, TOTALS_SCHEMA)


def touched_weeks(totals: DataFrame) -> list[str]:
    """The weeks that ``totals`` has rows of: a few for each run, however many rows there are."""
    return [row.week for row in totals.select(week_store.week_name().alias("week")).distinct().collect()]


def merge_new_drops(spark: SparkSession, lines: DataFrame, drops: DataFrame, store: str) -> DataFrame:
    """Run once: merge every listed file not merged before, commit, return the stored totals.

    ``lines`` is best partitioned by ``file_name``: only the folders of new
    files are read then.
    """
    session.pin_utc(spark)
    done = week_store.merged_files(spark, store)
    new_files = drops.select("file_name").distinct().join(done, "file_name", "left_anti")
    names = [row.file_name for row in new_files.collect()]
    if not names:
        return stored_totals(spark, store)

    new_lines = lines.where(F.col("file_name").isin(names))
    delta = weekly.window_totals(extract.violent_places(parse.valid_events(new_lines)))
    delta = sinks.write_table(delta, session.run_dir(spark, "new-place-totals"))
    weeks = touched_weeks(delta)
    both = week_store.read(spark, store, TOTALS_SCHEMA, weeks).unionByName(delta)
    merged = both.groupBy("window_start", "window_end", "key").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    week_store.replace_weeks(spark, store, weeks, merged, spark.createDataFrame([(n,) for n in names], week_store.FILES_SCHEMA))
    return stored_totals(spark, store)
