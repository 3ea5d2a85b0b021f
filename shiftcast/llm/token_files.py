"""Token ids of a corpus in compact files: Simple-8b words with block offsets, in document order.

A file table is a folder of Parquet files. Each row is a run of neighbouring documents:
``shard`` and ``run`` give its place, ``before`` the ids of the same shard in front of it,
``doc_ids`` and ``lengths`` its documents, ``words`` and ``offsets`` the coded ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftcast.llm.common import read_table, stored
from shiftcast.llm.simple8b import decode, encode
from shiftcast.llm.tokens import tokenizer_file, word_ids
from shiftcast.session import ship_package, work_path

#: A run of documents is closed once it holds this many ids; a longer document has its own run.
RUN_IDS = 1 << 18
RUNS = "shard int, run int, before long, n_ids long, doc_ids array<long>, lengths array<long>, words binary, offsets binary"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each document, and write the file table.

    Documents are in ascending ``doc_id`` order, null ids first, rows with equal ids by a hash of
    their text. A null or empty text is one ``end_id``. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shard = word_ids(tokenizer), TaskContext.get().partitionId()
        run, before, held, doc_ids, texts = 0, 0, 0, [], []

        def closed() -> pa.RecordBatch:
            words, offsets = encode(np.frombuffer(b"".join(texts), "<u4"))
            row = [shard, run, before, held, doc_ids, [len(t) // 4 for t in texts], words.tobytes(), offsets.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                texts.append(vocabulary.text_ids(text.as_py()) + end)
                doc_ids.append(doc_id)
                held += len(texts[-1]) // 4
                if held >= RUN_IDS:
                    yield closed()
                    run, before, held, doc_ids, texts = run + 1, before + held, 0, [], []
        if texts:
            yield closed()

    names = ["shard", "run", "before", "n_ids", "doc_ids", "lengths", "words", "offsets"]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary(), pa.binary()]
    ordered = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    )
    ordered.select("doc_id", "text").mapInArrow(encoded, RUNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded from the files: ``doc_id, start, ids`` (little-endian uint32).

    ``start`` counts the ids of all documents before it. Only one total per shard is summed up
    across the files; within a shard the offsets are stored.
    """
    ship_package(spark)
    runs = spark.read.schema(RUNS).parquet(path)
    shards = runs.groupBy("shard").agg(F.sum("n_ids").alias("n_shard"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n_shard").over(earlier), F.lit(0)).alias("shard_start"))
    shards = stored(shards, "shard-starts")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, offsets = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["offsets"], np.int64)
                ids = decode(words, offsets, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    placed = runs.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("before"))
    return placed.select("doc_ids", "lengths", "n_ids", "words", "offsets", "start").mapInArrow(
        decoded, "doc_id long, start long, ids binary"
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files, read them back, and return each document's place,
    length and checksum."""
    path = work_path(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
