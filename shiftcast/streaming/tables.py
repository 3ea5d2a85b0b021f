"""Tables that streams keep current without ever touching a stored copy.

A table is a folder with ``data`` and ``versions``. A micro-batch touches a few parts of it, such as
dates. The rows already published for those parts are read and merged with the batch, and the result
goes into new files. Then one file in ``versions`` names the new place of each part. That file appears
in a single rename, so readers see either all of a batch or nothing of it, and a crash at any point
leaves the last published rows as they were; the stream then repeats the batch. Files of replaced parts
stay until whoever runs the table removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

VERSIONS = "version long, part string, folder string"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(os.path.join(path, "versions"))
    except AnalysisException:  # nothing is published yet
        return spark.createDataFrame([], VERSIONS)


def _part(keys: Sequence[str]):
    return F.concat_ws("-", *[F.col(key).cast("string") for key in keys])


def published(spark: SparkSession, path: str, schema: StructType | str, parts: DataFrame | None = None) -> DataFrame:
    """The table as last published, or only its ``parts`` (one column ``part``).

    Only the parts' places come to the driver: one row a date or run slot.
    """
    latest = _versions(spark, path).groupBy("part").agg(F.max_by("folder", "version").alias("folder"))
    if parts is not None:
        latest = latest.join(parts, "part", "left_semi")
    places = [os.path.join(path, "data", row["folder"], f"part={row['part']}") for row in latest.collect()]
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)


def write_version(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Write ``rows`` into new files, not yet published; returns the places of their parts."""
    folder = uuid.uuid4().hex
    data = os.path.join(path, "data", folder)
    rows.withColumn("part", _part(keys)).hint("rebalance", "part").write.partitionBy("part").parquet(data)
    # A batch without rows has no parts.
    found = rows.sparkSession.read.schema(StructType(rows.schema.fields).add("part", "string")).parquet(data)
    return found.select("part").distinct().withColumn("folder", F.lit(folder))


def publish(places: DataFrame, path: str) -> None:
    """Make the parts at ``places`` the current ones, all at once."""
    spark = places.sparkSession
    version = (_versions(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    row = places.select(F.lit(version).cast("long").alias("version"), "part", "folder")
    row.coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))


def upsert(
    batch: DataFrame, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame], keys: Sequence[str] = ("date",)
) -> None:
    """Publish ``merge(stored rows, batch rows)`` for the parts the batch touches, by default dates.

    Repeating a batch gives the same table, as long as ``merge`` does.
    """
    touched = batch.select(*keys).distinct().select(_part(keys).alias("part"))
    stored = published(batch.sparkSession, path, batch.schema, touched)
    publish(write_version(merge(stored, batch).select(*batch.columns), path, keys), path)


def readings_source(spark: SparkSession, root: str, schema, max_files: int | None = None) -> DataFrame:
    """Reading files landing in ``root`` as ``readings*.parquet``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(root, "readings*.parquet"))
