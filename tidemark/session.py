"""Session-level helpers: where jobs keep their outputs and lineage checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tidemark.workspace"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a local session with nothing configured, a fresh temporary folder is used; on a cluster a
    missing setting is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for Bronze, Gold, target state, ledgers and evidence written by jobs.

    Taken from spark.tidemark.workspace, else a folder beside the checkpoints.
    """
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if ws:
        return ws.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tidemark-workspace"


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells names apart by case. Results whose column names differ only in
    case can be stored from there, and ``spark`` itself stays as it is."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        # File system settings have no registered names.
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            own.conf.set(name, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder unique to this run, under the workspace."""
    return f"{workspace_dir(spark)}/{kind}/run-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of a file: URI or plain path, else None (remote storage)."""
    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return p
    if "://" in path:
        return None
    return os.path.abspath(path)
