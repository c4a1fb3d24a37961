"""Session-level settings the jobs read: the shared checkpoint folder and the lake root."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.tidewater.lakeRoot"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: the folder has to be reachable from
    every executor. Only a local-mode session without the setting gets a fresh
    private folder, so tests and notebooks work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tidewater/{name}"


def lake_root(spark: SparkSession, source_dir: str, purpose: str | None = None) -> str:
    """Where a lake built from ``source_dir`` lives.

    ``spark.tidewater.lakeRoot`` wins when set; otherwise the lake goes under the shared
    checkpoint folder, one lake per source folder, so rebuilding from the same
    inputs replaces the same tables. Jobs that change tables in place (merging a
    release, reloading a month) pass a ``purpose`` and get a lake of their own, so
    they never alter the tables other jobs read.
    """
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        base = configured.rstrip("/")
    else:
        tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
        base = scratch_dir(spark, f"lake-{tag}")
    return f"{base}-{purpose}" if purpose else base


def shuffle_partitions(spark: SparkSession) -> int:
    """``spark.sql.shuffle.partitions`` as a number; the default parallelism when it is
    not a plain number (some platforms set it to 'auto')."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


@contextmanager
def set_for_now(spark: SparkSession, name: str, value: int | str, lock: threading.Lock):
    """Give a Spark setting another value; the previous one is restored afterwards."""
    with lock:
        before = spark.conf.get(name, None)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)
