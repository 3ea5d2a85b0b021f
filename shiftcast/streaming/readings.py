"""Streams over arriving counter readings.

* ``stream_clean_readings``: upserts each micro-batch into the clean table by ``(site, ts)``,
  the largest ``reading_id`` winning. Late and re-sent rows are merged whenever they arrive;
  nothing is dropped by a watermark.
* ``stream_increments``: the stored readings of each site and day are the stream's state; a batch
  is merged into the days it touches and their increments are counted anew, however late it is.
* ``stream_block_volumes``: the last reading of each 3-hour block is an associative summary, so
  micro-batches merge into a block table. A block's volume is emitted once it is closed: when a
  reading from after its end has come from any site. Late rows correct what was emitted.

Checkpoints live under the shared folder named by ``spark.checkpoint.dir``; a stopped stream
restarts from its checkpoint without losing or doubling rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shiftcast.functions import at_hour, ntz_lit
from shiftcast.operators.increments import day_increments
from shiftcast.operators.trends import block_volumes
from shiftcast.session import output_path
from shiftcast.sources.readings import RAW_READINGS_SCHEMA, clean_days, clean_readings, usable
from shiftcast.streaming.tables import published, readings_source, upsert

CLEAN_SCHEMA = StructType(
    [
        StructField("site", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
        StructField("workable", DoubleType()),
        StructField("reading_id", LongType()),
    ]
)


def _run(query_writer, checkpoint: str, available_now: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Clean readings ----------------------------------------------------------------------------


def _clean_batch(batch: DataFrame) -> DataFrame:
    return (
        clean_readings(batch)
        .withColumn("date", F.to_date("ts"))
        .withColumn("hour", F.hour("ts"))
        .select(*CLEAN_SCHEMA.fieldNames())
    )


def _latest_wins(stored: DataFrame, batch: DataFrame) -> DataFrame:
    both = stored.unionByName(batch)
    return both.groupBy("site", "ts").agg(
        F.max_by(F.struct(*[c for c in CLEAN_SCHEMA.fieldNames() if c not in ("site", "ts")]), "reading_id").alias("r")
    ).select("site", "ts", "r.*")


def stream_clean_readings(
    spark: SparkSession, root: str, out: str | None = None, available_now: bool = True, max_files: int | None = None
) -> DataFrame:
    """Keep the clean readings table current as reading files arrive; returns the table."""
    out = out or output_path(spark, root, "stream_clean")
    table = f"{out}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(_clean_batch(batch), table, _latest_wins)

    source = readings_source(spark, root, RAW_READINGS_SCHEMA, max_files)
    _run(source.writeStream.foreachBatch(merge), f"{out}/checkpoint", available_now)
    return published(spark, table, CLEAN_SCHEMA)


# Increments --------------------------------------------------------------------------------

INCREMENT_SCHEMA = StructType(
    [
        StructField("site", StringType()),
        StructField("date", DateType()),
        StructField("ts", TimestampNTZType()),
        StructField("workable", DoubleType()),
        StructField("increment", DoubleType()),
    ]
)

STORED_INCREMENTS = INCREMENT_SCHEMA.fieldNames() + ["reading_id"]


def _merge_increments(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's readings into their stored days and count those days' increments anew.

    One shuffle by site and date serves the cleaning and the increments.
    """
    both = stored.unionByName(batch).select("site", "ts", "workable", "reading_id")
    return day_increments(clean_days(both))


def _replace_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    keys = batch.select("site", "date").distinct()
    return stored.join(keys, ["site", "date"], "left_anti").unionByName(batch)


def stream_increments(
    spark: SparkSession, root: str, out: str | None = None, available_now: bool = True, max_files: int | None = None
) -> DataFrame:
    """Counter increments per reading, kept per site and day; a late row is merged however late."""
    out = out or output_path(spark, root, "stream_increments")
    table = f"{out}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(usable()).withColumn("date", F.to_date("ts")).withColumn("increment", F.lit(0.0))
        upsert(rows.select(*STORED_INCREMENTS), table, _merge_increments)

    source = readings_source(spark, root, RAW_READINGS_SCHEMA, max_files)
    _run(source.writeStream.foreachBatch(merge), f"{out}/checkpoint", available_now)
    return published(spark, table, INCREMENT_SCHEMA)


# Block volumes -----------------------------------------------------------------------------

LAST_SCHEMA = StructType(
    [
        StructField("site", StringType()),
        StructField("date", DateType()),
        StructField("block", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("reading_id", LongType()),
        StructField("workable", DoubleType()),
    ]
)

VOLUME_SCHEMA = StructType(
    [
        StructField("site", StringType()),
        StructField("date", DateType()),
        StructField("block", LongType()),
        StructField("volume", DoubleType()),
    ]
)


def _block_lasts(rows: DataFrame) -> DataFrame:
    """Last usable reading of each 3-hour block, later time first, larger ``reading_id`` on ties.

    Associative: the summary of a union is the summary of the summaries.
    """
    order = F.struct("ts", "reading_id")
    return rows.groupBy("site", "date", "block").agg(
        F.max_by(F.struct("ts", "reading_id", "workable"), order).alias("r")
    ).select("site", "date", "block", "r.*")


def _merge_lasts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return _block_lasts(stored.unionByName(batch))


def _closed_volumes(lasts: DataFrame, latest: datetime | None) -> DataFrame:
    """Volumes of the blocks that ended by ``latest``, or of all blocks."""
    volumes = block_volumes(lasts.select("site", "ts", "workable")).select(
        "site", "date", F.col("block").cast("long").alias("block"), "volume"
    )
    end = at_hour(F.col("date"), F.lit(0)) + F.make_dt_interval(hours=(3 * (F.col("block") + 1)).cast("int"))
    return volumes if latest is None else volumes.where(end <= ntz_lit(latest))


def stream_block_volumes(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
    complete: bool = True,
) -> DataFrame:
    """Volume of each closed 3-hour block of every site and day with readings.

    The newest reading of all sites tells the time. With ``complete`` a run over the available files
    ends by closing the blocks that are still open, as nothing more will come for them; should it come
    all the same, it corrects them.
    """
    out = out or output_path(spark, root, "stream_blocks")
    lasts_path, volumes_path = f"{out}/lasts", f"{out}/volumes"

    def emit(dates: DataFrame, latest: datetime | None) -> None:
        lasts = published(spark, lasts_path, LAST_SCHEMA, dates.select(F.col("date").cast("string").alias("part")))
        upsert(_closed_volumes(lasts, latest), volumes_path, _replace_days)

    def newest() -> datetime | None:
        return published(spark, lasts_path, LAST_SCHEMA).agg(F.max("ts")).first()[0]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(usable()).select(
            "site",
            F.to_date("ts").alias("date"),
            F.floor(F.hour("ts") / 3).cast("long").alias("block"),
            "ts",
            "reading_id",
            "workable",
        )
        before = newest()
        new_lasts = _block_lasts(rows).select(*LAST_SCHEMA.fieldNames())
        upsert(new_lasts, lasts_path, _merge_lasts)
        latest = newest()
        dates = new_lasts.select("date")
        if before:
            # Time has moved on, so blocks of silent sites may have closed too.
            passed = F.explode(F.sequence(F.lit(before.date()), F.lit(latest.date())))
            dates = dates.unionByName(spark.range(1).select(passed.alias("date")))
        if latest:
            emit(dates.distinct(), latest)

    source = readings_source(spark, root, RAW_READINGS_SCHEMA, max_files)
    _run(source.writeStream.foreachBatch(merge), f"{out}/checkpoint", available_now)
    if available_now and complete and (latest := newest()):
        emit(spark.range(1).select(F.lit(latest.date()).alias("date")), None)
    return published(spark, volumes_path, VOLUME_SCHEMA).withColumn("block", F.col("block").cast("int"))
