"""Near-duplicate vectors by search in a flat, robustly pruned neighbour graph.

Vectors are dealt to overlapping shards around sampled centres. Each shard links every vector to
its nearest ones, leaving out those that an already linked one is closer to. The shards' adjacency
lists are united per vector. In each shard a search then walks greedily from the medoid towards
every vector and expands over all nodes in range. Pruning keeps a path of ever closer nodes to each
near duplicate, so expanding over twice the angle finds all of a shard. What the shards may miss
together is audited against an exhaustive comparison of a sample; if it is too much, they overlap more,
and if that does not help, the search fails instead of returning part of the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftcast.llm.common import components, read_table, stored
from shiftcast.llm.vectors import matrix, usable_vectors, vector_width
from shiftcast.session import ship_package

#: Vectors in a shard, overlaps included, about; a shard of more than twice ``PART`` is compared
#: part by part, two parts at a time.
SHARD, PART = 1_000, 1_000
#: Centres per level; more shards than that take further levels, so the centres stay few. A level
#: multiplies the shards that each vector is in, so there is only one up to millions of vectors.
CENTRES = 8_192
#: Vectors measured against all centres at a time.
MEASURED = 1_024
#: Edges per vector beyond those that lead to near duplicates.
EDGES = 12
#: Vectors of a shard that search at a time, which bounds a task's memory.
ASKED = 32
#: Vectors compared exhaustively in the audit, of those with links and of those without.
AUDITED = 256
#: Shards per vector and level, tried one after the other.
OVERLAPS = (3, 6, 12, 24)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_shards(vectors: np.ndarray, levels: list[np.ndarray], overlap: int) -> np.ndarray:
    """The shards of each vector, ascending: on every level the ``overlap`` nearest centres to what
    each centre chosen before leaves over, so that close vectors meet under any centre they share."""
    if len(vectors) > MEASURED:
        starts = range(0, len(vectors), MEASURED)
        return np.concatenate([assign_shards(vectors[i : i + MEASURED], levels, overlap) for i in starts])
    shards, rest = np.zeros((len(vectors), 1), np.int64), vectors[:, None, :]
    for centres in levels:
        few = min(overlap, len(centres))
        nearest = np.argpartition(-(rest @ centres.T), few - 1, axis=2)[:, :, :few]
        shards = (shards[:, :, None] * CENTRES + nearest).reshape(len(vectors), -1)
        rest = (rest[:, :, None, :] - centres[nearest]).reshape(*shards.shape, -1)
    return np.sort(shards, axis=1)


def prune(nearness: np.ndarray, near: float) -> np.ndarray:
    """Adjacency matrix: each vector's nearest ones, without those that a linked one is closer to.

    Every vector within ``near`` is linked or has a linked one closer to it.
    """
    size = len(nearness)
    open_, edges = ~np.eye(size, dtype=bool), np.zeros((size, size), bool)
    rows = np.arange(size)
    for step in range(size):
        if step >= EDGES:
            rows = rows[(open_[rows] & (nearness[rows] >= near)).any(axis=1)]
        else:
            rows = rows[open_[rows].any(axis=1)]
        if not len(rows):
            break
        best = np.where(open_[rows], nearness[rows], -np.inf).argmax(axis=1)
        edges[rows, best] = True
        open_[rows] &= nearness[best] <= nearness[rows]
        open_[rows, best] = False
    return edges


def range_search(units: np.ndarray, edges: np.ndarray, near: float) -> np.ndarray:
    """Boolean matrix of the pairs with a cosine of at least ``near`` that the search reaches."""
    size = len(units)
    degree = max(1, int(edges.sum(axis=1).max(initial=0)))
    beside = np.argsort(~edges, axis=1, kind="stable")[:, :degree]
    beside = np.where(np.take_along_axis(edges, beside, axis=1), beside, np.arange(size)[:, None])

    medoid = int((units @ units.mean(axis=0)).argmax())
    at, best = np.full(size, medoid), units @ units[medoid]
    moving = np.arange(size)
    while len(moving):
        options = beside[at[moving]]
        nearness = np.einsum("nd,nkd->nk", units[moving], units[options])
        pick = nearness.argmax(axis=1)
        value = nearness[np.arange(len(moving)), pick]
        better = value > best[moving] + 1e-12
        moving = moving[better]
        at[moving], best[moving] = options[better, pick[better]], value[better]

    # Expansion from where the walk ended and from the vector's own node, for some vectors at a
    # time: in a large group of copies each of them reaches all others.
    wide = 2 * near**2 - 1 - 1e-9  # cosine of twice the angle
    linked = np.zeros((size, size), bool)
    for first in range(0, size, ASKED):
        own = np.arange(first, min(first + ASKED, size))
        seen = np.zeros((len(own), size), bool)
        asked, nodes = np.tile(own, 2), np.concatenate([own, at[own]])
        while len(asked):
            keys = np.unique((asked - first) * size + nodes)
            keys = keys[~seen.ravel()[keys]]
            asked, nodes = first + keys // size, keys % size
            seen[asked - first, nodes] = True
            cosine = np.einsum("nd,nd->n", units[asked], units[nodes])
            linked[asked, nodes] = cosine >= near
            inside = cosine >= wide
            nodes, asked = beside[nodes[inside]].ravel(), np.repeat(asked[inside], degree)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def _smallest_linked(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node reachable within the shard."""
    roots = nodes.copy()
    while True:
        near = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
        if (near == roots).all():
            return roots
        roots = near


def _graph_links(vectors: DataFrame, width: int, near: float, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Per vector its number of links to others, copies counted, and links that join the groups."""
    # A vector is in ``overlap`` shards for every level, so more levels need more shards of the same size.
    size, depth = vectors.count(), 1
    while overlap**depth * size // SHARD > CENTRES**depth:
        depth += 1
    shards = max(1, overlap**depth * size // SHARD)
    each = max(1, math.ceil(shards ** (1 / depth)))
    sample = vectors.orderBy(F.xxhash64("node"), "node").select("embedding").limit(each * depth).collect()
    centres = _unit(matrix([r.embedding for r in sample], width)) if sample else np.zeros((1, width))
    levels = [centres[i::depth] for i in range(depth)]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = assign_shards(_unit(matrix(batch["embedding"].to_pylist(), width)), levels, overlap)
                arrays = [*batch.columns, pa.array(list(own), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "shards"])

    fields = "node long, copies long, embedding array<double>, shards array<long>"
    members = stored(vectors.mapInArrow(dealt, fields), "shard-members")
    members = members.withColumn("shard", F.explode("shards"))
    parts = members.groupBy("shard").agg(F.when(F.count("*") <= 2 * PART, 1).otherwise(F.ceil(F.count("*") / PART)).cast("int").alias("parts"))
    members = members.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = members.withColumn("other", other).select(
        "node", "copies", "embedding", "shards", "shard", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )
    members = stored(members, "shard-members")
    unit = ["shard", "low", "high"]

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        units, nodes = _unit(matrix(rows["embedding"], width)), rows["node"].to_numpy()
        edges = prune(units @ units.T, near)
        return pd.DataFrame({"node": nodes, "beside": [nodes[row] for row in edges]})

    lists = members.groupBy(*unit).applyInPandas(built, "node long, beside array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("beside"))).alias("beside"))

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        units, nodes, part = _unit(matrix(rows["embedding"], width)), rows["node"].to_numpy(), rows["part"].to_numpy()
        edges = np.zeros((len(nodes), len(nodes)), bool)
        for i, beside in enumerate(rows["beside"]):
            place = np.minimum(np.searchsorted(nodes, beside), len(nodes) - 1)
            edges[i, place[nodes[place] == beside]] = True
        linked = range_search(units, edges, near)
        # A pair counts in the first shard that both are in, and there in the unit of their parts.
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        if low != high:
            linked &= part[:, None] != part
        shards = np.array(rows["shards"].tolist())
        counted = linked.copy()
        one, two = np.nonzero(linked)
        for i in range(0, len(one), 65536):
            a, b = one[i : i + 65536], two[i : i + 65536]
            shared = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
            first = np.where(shared, shards[a], np.iinfo(np.int64).max).min(axis=1)
            counted[a, b] = first == rows["shard"].iloc[0]
        copies = rows["copies"].to_numpy()
        return pd.DataFrame({"node": nodes, "n_links": counted @ copies, "root": _smallest_linked(linked, nodes)})

    found = members.join(united, "node").groupBy(*unit).applyInPandas(searched, "node long, n_links long, root long")
    found = stored(found, "shard-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return counts, found.where("root <> node").select(F.col("node").alias("a"), F.col("root").alias("b"))


def audit_recall(vectors: DataFrame, counts: DataFrame, width: int, near: float) -> float:
    """Estimated mean, over all vectors that have links, of the share of its links that ``counts`` has.

    Every vector weighs the same, so large groups do not hide what small ones lost. Vectors with and
    without found links are sampled apart, and each sample stands for all vectors of its kind.
    """
    known = stored(vectors.join(counts, "node"), "audited")
    kinds = [known.where("n_links > 0"), known.where("n_links = 0")]
    sizes = [kind.count() for kind in kinds]
    samples = [kind.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(AUDITED).collect() for kind in kinds]
    sample = [row for rows in samples for row in rows]
    if not sample:
        return 1.0
    asked = _unit(matrix([r.embedding for r in sample], width))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked), np.int64)
        for batch in batches:
            if batch.num_rows:
                units = _unit(matrix(batch["embedding"].to_pylist(), width))
                total += (asked @ units.T >= near) @ batch["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked))), pa.array(total)], names=["place", "links"])

    totals = vectors.mapInArrow(compared, "place long, links long").groupBy("place").agg(F.sum("links").alias("links"))
    there = {r.place: r.links - sample[r.place].copies for r in totals.collect()}
    found = linked = 0.0
    for size, places in zip(sizes, (range(len(samples[0])), range(len(samples[0]), len(sample)))):
        shares = [min(1.0, sample[i].n_links / there[i]) for i in places if there[i]]
        found += sum(shares) * size / max(1, len(places))
        linked += len(shares) * size / max(1, len(places))
    return found / linked if linked else 1.0


def link_vectors(embeddings: DataFrame, near: float = 0.95, recall: float = 0.995) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Vectors are linked where their cosine is at least ``near``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable by links, ``kept`` marks that
    vector. Fails where less than ``recall`` of the links can be found. Vectors that are null, zero, or hold nulls or numbers that aren't finite have no links.
    """
    ship_package(embeddings.sparkSession)
    usable = usable_vectors(embeddings).where("exists(embedding, x -> x <> 0)")
    largest = F.array_max(F.transform("embedding", F.abs))
    usable = usable.withColumn("embedding", F.transform("embedding", lambda x: x / largest))
    key = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("vector_key")
    keyed = stored(usable.select("vec_id", "embedding", key), "vectors")
    vectors = keyed.groupBy("vector_key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    vectors = stored(vectors, "distinct-vectors")
    plain, width = vectors.select("node", "copies", "embedding"), vector_width(vectors)
    for overlap in OVERLAPS:
        counts, links = _graph_links(plain, width, near, overlap)
        reached = audit_recall(plain, counts, width, near)
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"only {reached:.2%} of the links were found with {overlap} shards per vector, {recall:.2%} are asked for")

    found = vectors.select("vector_key", "node", "copies").join(counts, "node").join(components(links), "node", "left")
    found = stored(
        found.select("vector_key", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")),
        "vector-groups",
    )
    grouped = keyed.select("vec_id", "vector_key").join(found, "vector_key").drop("vector_key")
    alone = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(keyed.select("vec_id"), "vec_id", "left_anti")
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embedding vectors with a cosine of at least 0.95."""
    return link_vectors(read_table(spark, folder, "embeddings"))
