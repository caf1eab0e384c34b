"""Where jobs keep their intermediate and output folders.

Jobs that need a scratch or output folder of their own put it under the shared
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach (and which ``DataFrame.checkpoint`` also uses).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of ``label``."""
    return f"{shared_root(spark)}/tillpark/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root if the context has no directory yet."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(spark))
