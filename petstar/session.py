"""Session helpers: where jobs keep intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh private
    folder, since a machine-local folder is useless to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")
        conf = tempfile.mkdtemp(prefix="petstar-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one staged table."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python-side file code can use the path."""
    return path[len("file:"):] if path.startswith("file:") else path
