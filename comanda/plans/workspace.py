"""Where jobs keep what they write: a fresh folder under the shared checkpoint dir.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, S3, a shared mount); jobs that store tables, staged files, streaming
checkpoints or cut lineage put them under it. Only when the session has none
(a local run or a test) is a local temporary folder set as the checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint dir; set a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir returns a per-application subfolder; use its parent.
        return os.path.dirname(current.rstrip("/"))
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    if not configured:
        configured = tempfile.mkdtemp(prefix="comanda-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of one job."""
    return os.path.join(checkpoint_root(spark), "comanda", f"{purpose}-{uuid.uuid4().hex[:12]}")
