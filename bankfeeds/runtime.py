"""Session-level helpers: table loading and the shared working folder.

Jobs that must write (CSV exports, quarantine tables, snapshot tables, lineage
checkpoints) put their output under the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is only filled in here for local sessions where it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the SparkContext).  When neither is set and the session runs in local
    mode, a fresh folder under the system temp directory is registered as the
    checkpoint folder; session settings are never changed.  On a cluster an
    unset value is an error, because executor-local folders are not visible
    to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="bankfeeds-")
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return os.path.join(shared_root(spark), *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Takes less room than a checkpoint, and the planner knows its size: a small
    table is sent to the rows it is joined with, which then stay where they are.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
