"""Session-level settings: the shared work folder jobs write into.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``; it
must be on a file system every executor sees.  Only a local-mode session
without that setting gets a fresh folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_CONF, None)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0] if current.rstrip("/").count("/") > 1 else current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="snaplake-")
        sc.setCheckpointDir(root)
        spark.conf.set(_CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)  # DataFrame.checkpoint() writes under the same shared folder
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/snaplake/{job}-{uuid.uuid4().hex[:12]}"
