"""Spark session settings the library relies on, and where jobs keep their output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry.
SESSION_CONF: dict[str, str] = {
    # Reading times are wall-clock; keep zoned audit columns in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load overwrites only the partitions of its own run.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "aqflow", **conf: str) -> SparkSession:
    """A session with ``SESSION_CONF`` applied (plus any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of ``SESSION_CONF`` to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job output and lineage cuts go there, never to a machine-local folder.  Only
    a local-mode session without the setting gets a fresh temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="aqflow-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/aqflow/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
