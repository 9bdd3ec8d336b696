"""Shared scratch locations for jobs that write intermediate or final tables.

Jobs write to the folder the cluster names in ``spark.checkpoint.dir``, which
on a cluster is shared storage every executor can reach.  A session without
that setting (a plain local session) gets a fresh local folder, which is then
also registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and work tables.

    It is ``spark.checkpoint.dir`` when the session sets it, else the
    checkpoint folder already given to the SparkContext.  Only when neither
    exists is a new local folder made and registered; this needs a local
    session, as the executors of a cluster would each write to their own disk.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="facetry-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    shared_root(spark)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unused folder path under the shared root.

    The folder itself is created by the first writer; each call gives a
    different path, so runs never collide or overwrite each other.
    """
    return f"{shared_root(spark)}/facetry/{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, name: str) -> str:
    """Join a relative file name onto a folder path or URI."""
    if "://" in name or name.startswith("/"):
        return name
    return f"{base.rstrip('/')}/{name}"
