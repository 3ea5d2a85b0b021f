"""Republishing snapshots as readings arrive.

Each micro-batch of readings and ledger rows names the sites it touches; their snapshots for the run slot are
rebuilt from the current tables and merged into the slot, so other sites' documents in the same
slot stay as they are. Rows that arrive late simply count at the next refresh.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftcast.plans.common import RUN_AS_OF
from shiftcast.plans.run_jobs import publish_snapshots
from shiftcast.session import materialize, output_path
from shiftcast.streaming.readings import _run
from shiftcast.streaming.tables import published, upsert

SLOT = ("run_date", "run_hour")
DOCUMENTS = "doc_id long, site string, run_date date, run_hour int, stored_at timestamp_ntz, body string"


def _replace_sites(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return stored.join(fresh.select("site", *SLOT), ["site", *SLOT], "left_anti").unionByName(fresh)


def merge_slot(fresh: DataFrame, path: str) -> None:
    """Replace the fresh sites' documents in their slots and keep every other site's."""
    upsert(fresh, path, _replace_sites, SLOT)


def _arrivals(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Sites named by the files of ``table`` landing in ``root``, as a stream."""
    return spark.readStream.schema("site string").parquet(os.path.join(root, f"{table}*.parquet"))


def stream_refresh(
    spark: SparkSession,
    root: str,
    as_of: datetime | Callable[[], datetime] = RUN_AS_OF,
    out: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """On each arrival of readings or ledger rows, republish the snapshot of every site they touch.

    A live stream passes a clock such as ``datetime.now`` as ``as_of``: each batch then publishes in
    the slot of its own time. A fixed time replays one slot.
    """
    out = out or output_path(spark, root, "site_refresh")
    store = f"{out}/snapshots"
    staging = f"{out}/staging"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = materialize(batch.where("site IS NOT NULL").distinct())
        at = as_of() if callable(as_of) else as_of
        merge_slot(publish_snapshots(spark, root, at, f"{staging}/{batch_id}", touched), store)

    source = _arrivals(spark, root, "readings").unionByName(_arrivals(spark, root, "ledger_cells"))
    _run(source.writeStream.foreachBatch(refresh), f"{out}/checkpoint", available_now)
    return published(spark, store, DOCUMENTS)
