"""Event sources: landed event files as one bag of raw lines.

Event files land in a folder as Parquet files with the fixed raw-line schema
``(file_name, line_no, value)``. Batch jobs read the whole folder; streaming
jobs read it as a stream of new files (see :mod:`lexitrend.streaming`). Folders
of raw tab-separated text files give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.sources.tables import EVENT_LINE_SCHEMA


def read_event_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Every raw line of every file under ``paths``, repeats kept.

    The schema is fixed, so an empty folder gives an empty table rather than
    a schema error; a missing path raises.
    """
    if not paths:
        raise ValueError("give at least one landing path")
    return spark.read.schema(EVENT_LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)


def read_event_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Every line of the plain text files under ``paths``, as raw lines.

    A line feed, a carriage return or both end a line. Text lines have no
    number: ``line_no`` is null. An empty folder gives no rows; a missing one raises.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    return text_lines(lines)


def text_lines(lines: DataFrame) -> DataFrame:
    """Lines of a text source, batch or stream, in the raw-line columns."""
    number = F.lit(None).cast(EVENT_LINE_SCHEMA["line_no"].dataType)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), number.alias("line_no"), "value")


def union_event_files(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Raw lines of the files listed in ``drops``, with each file's arrival time.

    Lines of unlisted files are left out; a listed file with no lines adds
    nothing. ``drops`` has one row per file, so this is a plain equi-join
    that Spark may broadcast when the file list is small.
    """
    return lines.join(drops.select("file_name", "arrived_at"), "file_name", "inner").select(
        "file_name", "arrived_at", "line_no", "value"
    )
