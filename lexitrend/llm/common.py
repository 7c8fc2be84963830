"""Helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps read files that every executor can
    reach, so the loss of an executor costs no recomputation of earlier steps,
    and Spark knows the size of what it joins.
    """
    path = session.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Keys that can be common, see :func:`join_common`.
COMMON_KEYS = 1_000
#: Where a row is stored: its file, as a hash, and its place there.
ROW_ID = "struct<file:bigint,row:bigint>"


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Tell the rows apart by file and place in it, so that null or repeated keys cannot mix rows up.

    Each read of a table gives a row the same id, on any number of cores.
    ``df`` has to be a table in Parquet files, see :func:`in_files`, without a
    shuffle, join or explode in between.
    """
    file, row = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return df.withColumn(name, F.struct(file.alias("file"), row.alias("row")))


def in_files(df: DataFrame) -> DataFrame:
    """``df`` itself if it is read from files, else a stored copy."""
    try:
        with_row_ids(df)
    except AnalysisException:
        return stored(df, "rows")
    return df


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, a table in files, whose id (:func:`with_row_ids`) is not in ``dropped.row_id``."""
    name = unused_name(docs, "row_id")
    bad = stored(dropped.select(F.col("row_id").alias(name)), "dropped-rows")
    return with_row_ids(docs, name).join(bad, name, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def join_common(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, one row for each key, where a key may be in a large part of ``rows``.

    ``count`` names the column of ``table`` that tells how many rows have the
    key. At most ``COMMON_KEYS`` keys are common enough to be sent to the rows;
    the others meet in a shuffle.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_common = F.col(count) > total / COMMON_KEYS
    common = F.broadcast(table.where(is_common))
    rest = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(table.where(~is_common), key)
    return rows.join(common, key).unionByName(rest)


def id_fold(key: Column, folds: int = 5) -> Column:
    """A stable fold of each row: the CRC-32 of the key as text, modulo ``folds``; null for a null key."""
    return F.crc32(key.cast("string")) % folds
