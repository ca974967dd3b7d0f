"""Session-level helpers: the shared checkpoint folder and per-run scratch folders.

Lineage is cut and intermediate tables are written only under the folder the cluster
names in ``spark.checkpoint.dir``. A folder is chosen here only when none is set, and only
for a local session, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return root or current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="playmart-ckpt-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def new_scratch_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/playmart-{label}-{uuid.uuid4().hex[:12]}"
