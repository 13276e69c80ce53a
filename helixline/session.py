"""Session settings and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution that coalesces small
# shuffle partitions toward the advisory size and splits skewed join partitions, and scan
# splits sized so a task's share of a large table fits comfortably in executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    # Stream state lives on disk, not in executor heaps.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "helixline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a local
    session without the setting gets a fresh temporary folder, which is then registered
    as the session's checkpoint folder.
    """
    try:
        context = spark.sparkContext
    except Exception:
        # A Spark Connect session has no local context; only the setting can name the folder.
        context = None
    root = (context.getCheckpointDir() if context else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="helixline-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def input_tag(*paths: str) -> str:
    """A short stable name for a set of inputs, so tables derived from different inputs never mix."""
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return digest.hexdigest()[:12]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared checkpoint folder for tables the jobs write."""
    return "/".join([checkpoint_root(spark), "helixline", *parts])
