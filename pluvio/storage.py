"""Where jobs write tables, checkpoints and stored models.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh private folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; local sessions without one get a fresh folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="pluvio-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pluvio/{job}/{uuid.uuid4().hex}"
