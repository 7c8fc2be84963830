"""Session settings and shared folders used by the jobs.

Jobs that write tables, reports or streaming state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a local master with no
such setting (tests, a laptop) a fresh folder is made under the system
temporary directory and registered as the checkpoint folder; on a cluster the
setting is required, since a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> None:
    """Interpret and print timestamps in UTC, whatever the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                "jobs write their tables and streaming state there"
            )
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexitrend-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for a table that one job keeps up to date from run to run."""
    return f"{shared_root(spark)}/lexitrend/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return f"{shared_root(spark)}/lexitrend-runs/{name}-{uuid.uuid4().hex[:12]}"
