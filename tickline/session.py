"""Where jobs keep intermediate tables and query output.

Jobs never build their own session and never change its SQL settings; the
caller supplies it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    ``spark.checkpoint.dir`` should name shared storage.  Without it, a folder
    in the session's warehouse is used, which all executors can reach too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and query output.

    It lives under the checkpoint folder so that every executor can read what
    another wrote, and so that written tables survive the loss of an executor.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tickline"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under ``work_root``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
