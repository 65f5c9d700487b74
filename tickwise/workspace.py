"""Where jobs write their tables, checkpoints and quarantines.

Jobs write under the shared folder the session names as its checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
every executor of a cluster sees the same files. Only a local-mode session
without such a folder gets a fresh one made here. Each run writes into a new
folder of its own; nothing already on disk is ever removed.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tickwise-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path that no earlier run used, under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"
