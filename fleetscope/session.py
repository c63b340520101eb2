"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SNAPSHOT_KEY = ["server_id", "collected_at"]
CATALOG_KEY = ["server_id", "database_name"]


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every timestamp in the exports is UTC, and day and
    hour buckets must not move with the cluster's local zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set in a local session is a fresh local folder created and set;
    on a cluster that is an error, as executors could not read a machine-local
    folder after another executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="fleetscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Table folders this session created.  Only files under them may ever be
# rewritten or removed; tables handed in by a caller are only appended to.
_CREATED: set[str] = set()


def mark_created(path: str) -> None:
    """Record that this session created the table folder ``path``."""
    _CREATED.add(os.path.normpath(path))


def created_in_this_run(path: str) -> bool:
    """True when ``path`` is, or lies inside, a folder this session created."""
    p = os.path.normpath(path)
    return any(p == c or p.startswith(c + os.sep) for c in _CREATED)


def job_table_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A location for a table written by a job, under the shared checkpoint folder.

    With ``fresh`` the location is unique to this call, so runs never collide, and
    it counts as created by this session.
    """
    root = checkpoint_root(spark)
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    path = os.path.join(root, "fleetscope-tables", suffix)
    if fresh:
        mark_created(path)
    return path
