"""Shared scratch space for checkpoints, stream state and intermediate tables.

Jobs never invent a machine-local folder on a cluster: they use the folder the
session names as its checkpoint directory (``SparkContext.setCheckpointDir``
or ``spark.checkpoint.dir``), which must be visible to every executor.  Only
when nothing is configured and Spark runs in local mode is a private temporary
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from eventprep.errors import WorkspaceError


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventprep-"))
        return sc.getCheckpointDir()
    raise WorkspaceError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/eventprep/{label}-{uuid.uuid4().hex[:12]}"
