"""Session conventions shared by every job.

All epoch values are UTC milliseconds, so jobs pin the session time zone to
UTC: casts between timestamps and wall-clock text then never depend on the
machine that runs them.  Written state (ledgers, outboxes, compacted tables,
checkpoints) lives under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions; a ``repartition`` that names it keeps them all.

    For rows that are small when shuffled but make much work or many rows after it.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Spark's ``setCheckpointDir`` appends a random folder to what it is given;
    the setting itself is the shared root, so that is read first.  A session
    that runs in one process may leave it unset and gets a temporary folder; on
    a cluster that folder would not be shared, so there it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="wickline-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write state need a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_dir(spark: SparkSession, kind: str, source: str) -> str:
    """Folder for written state of one kind, derived from one input location.

    Different input folders get different state folders, so two data sets
    processed in one session never share a ledger or a lake.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "wickline", kind, tag)
