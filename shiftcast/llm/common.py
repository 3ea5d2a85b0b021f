"""Helpers of the corpus operators: stored intermediates and connected components."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftcast.session import work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet into the shared work folder and continue from the written copy.

    This cuts the lineage, survives lost executors, and gives the planner the table's true size,
    so that it broadcasts the table only where it is below the session's broadcast threshold.
    """
    path = work_path(frame.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links ``(a, b)``: one row ``(node, root)`` per linked node.

    ``root`` is the smallest node reachable. Every pass takes the smallest root among a node's
    neighbours and then follows roots to their own root, so the number of passes grows with the
    logarithm of the longest path; only the number of changed rows comes to the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = stored(roots.select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("upper"))
        moved = (
            roots.join(up, "root").join(near, "node")
            .select("node", F.least("upper", "near").alias("root"), F.col("root").alias("was"))
        )
        moved = stored(moved, "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return roots
