"""Session-level helpers: the shared checkpoint folder and task spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


PAGES_PER_TASK = 4_000


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without the RDD API (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster it raises when the session names none: lineage cuts and job
    outputs must go to storage every executor can reach. A local session without
    the setting gets a new folder of its own.
    """
    sc = _context(spark)
    if sc is None:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        return found
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no other executors, so a folder of its own will do.
        found = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return sc.getCheckpointDir() or found


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/vitrine-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read again.

    This cuts its lineage, and unlike after ``checkpoint()`` Spark knows how large it is.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Deal the pages of a Python-heavy stage over tasks of at most about ``PAGES_PER_TASK``, one per core at least.

    Scans are split by stored bytes. Page bodies compress so well that one such split may hold
    hundreds of thousands of pages, which would all be parsed in one task. Moving a body takes a small
    part of the time that its parse does.

    key: a column with few repeats, by which rows are dealt. rows: their number, counted if not given.
    Streams pass through unchanged, as their pages are dealt out when their replays are removed.
    """
    sc = _context(df.sparkSession)
    if sc is None or df.isStreaming:
        return df
    rows = df.count() if rows is None else rows
    return df.repartition(max(sc.defaultParallelism, -(-rows // PAGES_PER_TASK)), key)
