"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "panelcast") -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a shared file system path set by the operator, and a session
    without one is an error. Only a local session without one gets a fresh folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
        conf = tempfile.mkdtemp(prefix="panelcast-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one job run, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/panelcast/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that one step of a job needs, removed when the block ends."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a checkpoint, count or collect are removed as soon as it ends.

    Otherwise they stay until the driver collects garbage, which can take longer than a job of many
    steps. A DataFrame that shuffles must not be run twice within the block; build it anew, or checkpoint it.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for libraries that need a plain path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
