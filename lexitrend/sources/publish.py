"""Outputs at a fixed path that each run replaces as a whole.

A run writes its output beside the fixed path and moves it there last, so a run
that fails half-way leaves the earlier output as it was. What stood there before
moves to ``<path>.earlier/``; nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from lexitrend import session


def path_of(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder where ``job`` keeps its latest output for the tables in ``tables_dir``.

    It is ``<spark.checkpoint.dir>/lexitrend/<job>/<name of the tables folder>-<hash of its path>``.
    """
    folder = tables_dir.rstrip("/")
    digest = hashlib.sha256(folder.encode()).hexdigest()[:8]
    return session.job_dir(spark, f"{job}/{folder.rsplit('/', 1)[-1]}-{digest}")


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` write a new output folder, then put it at ``path``.

    Readers find the earlier output until then; only between two renames is
    there none. Of two runs that end at once, the later fails.
    """
    name = uuid.uuid4().hex[:12]
    new = f"{path}.new-{name}"
    write(new)
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    to_path = jvm.org.apache.hadoop.fs.Path
    target, earlier = to_path(path), to_path(f"{path}.earlier")
    files = target.getFileSystem(conf)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    # no option: a rename never replaces what is there
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    if files.exists(target):
        files.mkdirs(earlier)
        context.rename(target, to_path(earlier, name), options)
    context.rename(to_path(new), target, options)
