"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Vectors are quantised to whole numbers. A block of the index holds its vectors' components as
postings in segments of descending impact. A search adds up one segment after the other, for all
queries of a block together. It stops once the postings left over provably can't lift any but a few
vectors into a query's best k; those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftcast.llm.common import read_table, stored
from shiftcast.llm.vectors import matrix, usable_vectors, vector_width
from shiftcast.session import ship_package

BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 512
#: Queries that a task holds beside a block, about.
SHARE_QUERIES = 16_384
#: Impacts of one segment differ by less than this.
SEGMENT = 16
#: Exact scoring begins when this many vectors per query may still be among its best.
FEW = 4


def quantised(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Components as floor(scale * x)."""
    parts = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    return usable_vectors(embeddings).withColumn("embedding", parts)


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    count = max(1, -(-vectors.count() // size))
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")), count


def impact_index(vectors: DataFrame, width: int) -> tuple[DataFrame, int]:
    """One row per block: ids, and postings ``(place, impact)`` in segments of descending impact."""

    def indexed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = matrix(rows["embedding"], width).ravel()
        places = np.flatnonzero(values)
        levels = np.minimum(np.abs(values[places]) // SEGMENT, 1 << 30).astype(int)
        order = np.argsort(-levels, kind="stable")
        ends = np.flatnonzero(np.diff(levels[order], append=-1)) + 1
        return pd.DataFrame({
            "block": rows["block"].iloc[:1].to_numpy(), "ids": [rows["vec_id"].to_numpy("i8").tobytes()],
            "places": [places[order].astype("i4").tobytes()], "impacts": [values[places][order].tobytes()],
            "ends": [ends.astype("i8").tobytes()],
        })

    blocks, count = _blocks(vectors, BLOCK_VECTORS)
    fields = "block int, ids binary, places binary, impacts binary, ends binary"
    return stored(blocks.groupBy("block").applyInPandas(indexed, fields), "impact-index"), count


def search_block(queries: np.ndarray, query_ids: np.ndarray, block: dict, k: int) -> Iterator[tuple[int, int, int]]:
    """``(query, vector, score)`` of the best ``k`` vectors of one block for each query."""
    ids, places = np.frombuffer(block["ids"], "i8"), np.frombuffer(block["places"], "i4")
    impacts, ends = np.frombuffer(block["impacts"], "f8"), np.frombuffer(block["ends"], "i8")
    size, width = len(ids), queries.shape[1]
    scores = np.where(query_ids[:, None] == ids, -np.inf, 0.0)
    lengths = np.sqrt((queries**2).sum(axis=1))
    left = np.bincount(places // width, impacts**2, size)
    whole, start = np.zeros(size * width), 0
    whole[places] = impacts
    whole = whole.reshape(size, width)
    possible = np.isfinite(scores)
    for end in ends:
        segment = np.zeros(size * width)
        segment[places[start:end]] = impacts[start:end]
        scores += queries @ segment.reshape(size, width).T
        left = np.maximum(0, left - np.bincount(places[start:end] // width, impacts[start:end] ** 2, size))
        start = end
        # What is left of a vector can move its score by no more than the product of both lengths.
        reach = lengths[:, None] * np.sqrt(left) + 1e-6
        if size > k:
            sure = np.partition(scores - reach, size - k, axis=1)[:, size - k]
            possible = np.isfinite(scores) & (scores + reach >= sure[:, None])
        if possible.sum() <= FEW * k * len(queries):
            break
    for i in range(len(queries)):
        some = np.flatnonzero(possible[i])
        exact = whole[some] @ queries[i]
        for j in np.lexsort((ids[some], -exact))[:k]:
            yield int(query_ids[i]), int(ids[some[j]]), int(exact[j])


def search_top(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products among ``vectors``.

    Both hold quantised ``embedding`` by ``vec_id``. A query isn't compared with vectors of its own
    id. Ties go to the smaller id; fewer vectors than ``k`` give fewer rows.
    """
    ship_package(vectors.sparkSession)
    width = vector_width(vectors)
    index, count = impact_index(vectors, width)
    asked, shares = _blocks(queries, SHARE_QUERIES)
    # Every share of the queries meets every block of the index in a group of its own. Groups are dealt by a
    # shuffle of both sides, so neither is ever gathered in one place, and a group's size is bounded.
    asked = asked.withColumnRenamed("block", "share").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    blocks = index.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def searched(share: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if share.num_rows and block.num_rows:
            row = block.to_pylist()[0]
            for start in range(0, share.num_rows, BLOCK_QUERIES):
                some = share.slice(start, BLOCK_QUERIES)
                found += search_block(matrix(some["embedding"].to_pylist(), width), some["vec_id"].to_numpy(), row, k)
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = asked.groupBy("share", "block").cogroup(blocks.groupBy("share", "block"))
    found = found.applyInArrow(searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return search_top(vectors, vectors.where("vec_id % 50 = 0"))
