"""Session helpers: the shared folder for checkpoints and job outputs.

Iterative jobs cut their lineage with reliable ``checkpoint()`` and jobs that
produce tables write them below the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name a shared file system (HDFS, S3, ...).
Only a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared checkpoint folder, setting one up only in local mode."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CONF_KEY, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir appends a per-context subfolder; use its parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on a shared file system"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared root."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
