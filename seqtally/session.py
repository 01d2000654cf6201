"""Session helpers: a tuned local session for development and shared folders.

Jobs never invent machine-local scratch space on a cluster. Anything they must
persist (checkpoints, streaming state, written intermediate tables) goes below
the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop, a unit test) is a temporary folder chosen and
registered as the checkpoint folder of the session.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs: few shuffle partitions, adaptive execution on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("seqtally")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context). If neither is set, a local session gets a temporary folder;
    on a cluster, whose executors do not share the driver's disk, that is an
    error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="seqtally-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return posixpath.join(shared_root(spark), "seqtally", purpose, uuid.uuid4().hex)


def stable_folder(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder below the shared root that is the same for the same key.

    Used where a later run must find what an earlier run wrote, such as a
    reusable extract.
    """
    digest = uuid.uuid5(uuid.NAMESPACE_URL, key).hex
    return posixpath.join(shared_root(spark), "seqtally", purpose, digest)
