"""Session helpers: a sensibly configured SparkSession and per-run working folders.

Jobs that must cut lineage or stage results write them under the shared folder named
by ``spark.checkpoint.dir``. On a cluster that setting points at shared storage and is
required; in local mode, when it is unset, a private folder is created once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_session(master: str | None = None, app_name: str = "starmart",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with AQE on, UTC time and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged data, taken from ``spark.checkpoint.dir``.

    When a local session has no such setting, a private folder is created and set as the
    session's checkpoint directory, so later calls and ``DataFrame.checkpoint`` agree. On a
    cluster every executor would write to its own disk, so there it raises ``ValueError``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _own_roots.get(_app(spark))
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(root)
        _own_roots[_app(spark)] = root
    return root.rstrip("/")


# Folders this process created because the session named none, per application.
_own_roots: dict[str, str] = {}


def _is_local(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def _app(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
