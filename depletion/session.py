"""Session helpers: a configured builder and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "depletion", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC and adaptive execution."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and streaming progress under it, so
    it must be visible to every executor (HDFS, object store, shared disk).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for outputs derived from ``parts``.

    The same inputs map to the same folder, so a rerun overwrites its own
    outputs instead of adding new ones.
    """
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/depletion/{key}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/depletion/{label}-{uuid.uuid4().hex[:12]}"


def input_version(spark: SparkSession, path: str) -> str:
    """A text that changes when the files of a table change in name, size or time."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    return "|".join(sorted(f"{r[0]} {r[1]} {r[2]}" for r in files.collect()))
