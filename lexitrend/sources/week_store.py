"""A stored table in parts, one for each week, of which a change replaces only those it touches.

Layout under the store's folder:

* ``attempts/<id>/rows/week=<start>``: the rows of the weeks that one run changed;
* ``attempts/<id>/files``: the event files that the run merged, if it merges files;
* ``commits/version=<n>``: a row for each week with the attempt that holds it now,
  and one without a week that names the run's own attempt.

A run writes its attempt first and its commit last. Readers take the highest
version, so a run that fails half-way leaves the table as it was, and a reader
never sees a part of a change. One writer at a time changes a store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitrend.functions import weeks

COMMIT_SCHEMA = "week string, attempt string"
FILES_SCHEMA = "file_name string"


def week_name() -> Column:
    """The UTC day on which a row's week starts, as its part is named."""
    return weeks.utc_date(F.col("window_start")).cast("string")


def _commits(spark: SparkSession, store: str) -> DataFrame:
    """All commits, ``(week, attempt, version)``."""
    schema = f"{COMMIT_SCHEMA}, version long"
    try:
        return spark.read.schema(schema).json(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def version(spark: SparkSession, store: str) -> int:
    """The number of the last commit; 0 before the first."""
    return _commits(spark, store).agg(F.max("version")).first()[0] or 0


def _parts(spark: SparkSession, store: str, last: int) -> dict[str, str]:
    """The attempt that holds each week as of a version."""
    if not last:
        return {}
    commit = spark.read.schema(COMMIT_SCHEMA).json(f"{store}/commits/version={last}")
    return {row.week: row.attempt for row in commit.where("week is not null").collect()}


def read(spark: SparkSession, store: str, schema: T.StructType, names: list[str] | None = None) -> DataFrame:
    """The rows of the given weeks, or of all; a week that isn't stored has none."""
    parts = _parts(spark, store, version(spark, store))
    paths = [f"{store}/attempts/{parts[w]}/rows/week={w}" for w in (parts if names is None else names) if w in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """``(file_name, version)``: the event files merged so far, with the version that merged each."""
    own = [row.attempt for row in _commits(spark, store).where("week is null").collect()]
    if not own:
        return spark.createDataFrame([], f"{FILES_SCHEMA}, version long")
    return spark.read.schema(f"{FILES_SCHEMA}, version long").parquet(*[f"{store}/attempts/{a}/files" for a in own])


def replace_weeks(
    spark: SparkSession, store: str, names: list[str], rows: DataFrame, files: DataFrame | None = None
) -> None:
    """Commit ``rows``, which have ``window_start``, as all rows of the weeks in ``names``; others stay as they are."""
    last = version(spark, store)
    parts = _parts(spark, store, last)
    attempt = uuid.uuid4().hex[:12]
    folder = f"{store}/attempts/{attempt}"
    # a file or few for each week, more where a week has many rows
    by_week = rows.withColumn("week", week_name()).hint("rebalance", "week")
    by_week.write.partitionBy("week").parquet(f"{folder}/rows")
    if files is not None:
        files.select("file_name", F.lit(last + 1).cast("long").alias("version")).write.parquet(f"{folder}/files")
    written = spark.read.schema("week string").parquet(f"{folder}/rows").distinct().collect()
    parts = {w: a for w, a in parts.items() if w not in names} | {row.week: attempt for row in written}
    commit = spark.createDataFrame([(None, attempt), *parts.items()], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("errorifexists").json(f"{store}/commits/version={last + 1}")
