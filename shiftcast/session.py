"""Session helpers: a local session for tests and command-line runs, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution and UTC, for tests and single-machine runs.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``; a private folder is used when none is given.
    """
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="shiftcast-")
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .appName("shiftcast")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so that a lost executor
    never loses them. A local session that names none gets a private folder; on a cluster that
    folder would be another one on every machine, so a missing setting is an error there.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="shiftcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Store ``frame`` in the shared checkpoint folder and continue from the stored copy.

    Used for small derived tables that several branches of one job read (the hourly series),
    so the feed behind them is read once and a lost executor never replays the whole lineage.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def store_table(frame: DataFrame) -> DataFrame:
    """Store ``frame`` as Parquet in the shared work folder and continue from the stored copy.

    Used for large derived tables that several branches of one job read (the hourly series), so the feed
    behind them is read once and a lost executor never replays the whole lineage. Each branch reads
    only the columns and rows it needs.
    """
    path = work_path(frame.sparkSession, "tables", uuid.uuid4().hex)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder of this library."""
    return os.path.join(checkpoint_root(spark), "shiftcast", *parts)


def output_path(spark: SparkSession, source: str, name: str) -> str:
    """Where a job publishes ``name`` for the tables in ``source`` when its caller names no folder.

    The path is the same in every session with the same ``spark.checkpoint.dir``, so streams resume
    and reruns replace what they published; each ``source`` has a folder of its own.
    """
    session_folder = checkpoint_root(spark)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or os.path.dirname(session_folder)
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(root, "shiftcast-published", key, name)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Operators that run Python inside tasks call this once per session. The package is zipped on
    the driver and handed to ``addPyFile``, which serves it to every executor, as ``--py-files``
    would at submit time; the zip is not data and is never read from a shared folder.
    """
    if spark.conf.get("spark.shiftcast.shipped", "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="shiftcast-pyfiles-"), "shiftcast"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.shiftcast.shipped", "true")
