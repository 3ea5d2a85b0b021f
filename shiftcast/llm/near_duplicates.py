"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every tree orders all distinct texts by another part of their signature. Similar texts share a
long prefix there, so a text's neighbours in each order are its candidates. How long the prefix
must be adapts to the region: where many texts agree deeply, only the deepest neighbours count.
Orders are range-partitioned sorts, so a group of copies of any size spreads over many tasks.
Candidates are confirmed on full word-shingle sets and confirmed links joined into groups.

Separate edits of one original are less like each other than like the original, which they can push
out of reach. So every crowded run of equal prefixes also has a hub, the text that most others agree
with, and all texts of the run are compared with it. Texts near a hub but outside its group get new
orders and new hubs as long as these still join more than one in a hundred of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from shiftcast.llm.common import components, read_table, stored
from shiftcast.session import ship_package

TREES = 20
#: Hash values that each tree has of its own, and values in its sort label; the label runs on into
#: the next trees' values.
OWN, LABEL = 3, 8
#: A candidate shares at least this many leading values: at a similarity of 0.8 one tree misses a
#: neighbour with probability 0.49, all of them with less than one in a million.
LEAST_DEPTH = 3
#: Where texts four places apart still share this many values, a partner may be out of reach.
DENSE_DEPTH = 5
#: A text is compared with a hub that it shares this many runs with: one at a similarity of 0.8 has
#: fewer with a probability of one in 80,000, while unlike texts seldom meet twice.
SHARED_RUNS = 2
#: Neighbours on either side that a text is compared with in each order. Where labels hold whole
#: signatures, these have to agree on enough values: of 60 values, texts at a similarity of 0.8 agree on
#: fewer than 36 with a probability of one in 7,000.
REACH, LEAST_AGREEMENT = 3, 0.6
#: Further orders are made as long as they bring a link for this share of the texts that are still apart.
WORTHWHILE = 0.01
#: Texts that are compared with one copy of a hub's text.
PARTNERS = 256
ORDER = "label binary, node long, size long, root long"
_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, TREES * OWN, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; fewer words make one run.

    A to Z are lowered; words end at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * _MIX[0]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a non-empty set, two bytes each, in byte order that sorts."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(least, (part[None, :] * _SEEDS[:, None]).min(axis=1), out=least)
    return ((least * _MIX[1]) >> np.uint64(48)).astype(">u2").tobytes()


def _signed(width: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "signature"])

    return signed


def _labelled(turn: int):
    """Every text once for every tree, with a label: the tree's number and the values its order goes by.

    In the first turn a label has the tree's own values and runs on into the next trees' values; later
    turns shuffle all values anew and keep them all.
    """
    values = len(_SEEDS)
    if turn:
        places = np.stack([np.random.default_rng((turn, tree)).permutation(values) for tree in range(TREES)])
    else:
        places = (np.arange(TREES)[:, None] * OWN + np.arange(LABEL)) % values

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u2").reshape(-1, values)
            trees = np.broadcast_to(np.arange(TREES, dtype=">u2")[:, None], (len(signatures), TREES, 1))
            labels = np.concatenate([trees, signatures[:, places]], axis=2).astype(">u2")
            ends = np.arange(len(signatures) * TREES + 1, dtype=np.int32) * np.int32(2 * labels.shape[2])
            labels = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(labels.tobytes())])
            rest = [pa.array(np.repeat(batch[name].to_numpy(), TREES)) for name in ("node", "size", "root")]
            yield pa.RecordBatch.from_arrays([labels, *rest], names=["label", "node", "size", "root"])

    return labelled


def _near_in_order(percent: int):
    """What sorted ``(label, node, size, root)`` rows, whose labels begin with the tree, say about links.

    Rows ``(a, b)`` are neighbours of different groups at most ``REACH`` places apart. Rows ``(run, node)``
    are texts in dense places, by the prefix that they share there.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back, labels = REACH + 1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = np.frombuffer(b"".join(batch["label"].to_pylist()), ">u2").reshape(batch.num_rows, -1)
            known = np.stack([batch[name].to_numpy() for name in ("node", "size", "root")])
            if labels is None:
                labels, rows, told = fresh, known, np.zeros(len(fresh), bool)
            else:
                labels = np.concatenate([labels[-back:], fresh])
                rows = np.concatenate([rows[:, -back:], known], axis=1)
                told = np.append(told[-back:], np.zeros(len(fresh), bool))
            pairs = [np.zeros((2, 0), np.int64)]
            nearest = np.pad(_depth(labels, 1), 1)[: len(labels) + 1]
            # The deepest agreement with a direct neighbour tells how dense the region is.
            nearest = np.maximum(nearest[:-1], nearest[1:])
            for offset in range(1, min(REACH, len(labels) - 1) + 1):
                one, two = rows[:, :-offset], rows[:, offset:]
                alike = (100 * np.minimum(one[1], two[1]) >= percent * np.maximum(one[1], two[1])) & (one[2] != two[2])
                agree = _depth(labels, offset) >= np.maximum(LEAST_DEPTH, nearest[:-offset] - LABEL // 2)
                if labels.shape[1] > len(_SEEDS):
                    agree &= (labels[:-offset] == labels[offset:]).sum(axis=1) > LEAST_AGREEMENT * len(_SEEDS)
                chosen = np.flatnonzero(alike & agree)
                pairs.append(np.stack([one[0, chosen], two[0, chosen]]))
            a, b = np.concatenate(pairs, axis=1)
            crowds = np.flatnonzero(_depth(labels, REACH + 1) >= DENSE_DEPTH)
            dense = np.unique(crowds[:, None] + np.arange(REACH + 2))
            dense = dense[~told[dense]]
            told[dense] = True
            prefixes = [row.tobytes() for row in labels[dense, : 1 + LEAST_DEPTH]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.concat_arrays([pa.array(c), pa.nulls(len(dense), pa.int64())]) for c in (np.minimum(a, b), np.maximum(a, b))),
                 pa.concat_arrays([pa.nulls(len(a), pa.binary()), pa.array(prefixes, pa.binary())]),
                 *(pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(c[dense])]) for c in rows)],
                names=["a", "b", "run", "node", "size", "root"],
            )

    return near


def _depth(labels: np.ndarray, offset: int) -> np.ndarray:
    """Leading values shared by rows ``offset`` apart, -1 where the trees differ."""
    if len(labels) <= offset:
        return np.zeros(0, int)
    return np.cumprod(labels[:-offset] == labels[offset:], axis=1).sum(axis=1) - 1


def _compared(width: int, percent: int):
    """Links among sorted rows: a hub's text, then its partners' texts, which are read one by one."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, hubs = None, []
        for batch in batches:
            linked = set()
            for hub, part, node, text in zip(*(batch[name].to_pylist() for name in ("hub", "part", "node", "text"))):
                shingles = shingle_set(text, width)
                if node is None:
                    hubs = [*hubs, shingles] if place == (hub, part) else [shingles]
                    place = hub, part
                elif any(_similar(shingles, other, percent) for other in hubs):
                    linked.add((min(hub, node), max(hub, node)))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in linked], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return compared


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _hub_pairs(runs: DataFrame, percent: int) -> DataFrame:
    """``a, b``: texts and the hubs of the crowded runs that they share, where their groups differ.

    A hub is of the run's largest group, and in it the text whose own runs are the largest taken
    together: an original shares its values with most of its copies in every tree, a copy only where
    it was not edited.
    """
    sizes = runs.groupBy("run").agg(F.count("*").alias("length"), F.min("root").alias("low"), F.max("root").alias("high"))
    sizes = stored(sizes.where((F.col("length") > REACH + 1) & (F.col("low") < F.col("high"))).select("run", "length"), "run-sizes")
    crowded = stored(runs.join(sizes, "run"), "crowded-runs")
    weights = crowded.groupBy("node", "root").agg(F.sum("length").alias("weight"))
    groups = weights.groupBy("root").agg(F.count("*").alias("members"))
    weights = stored(weights.join(groups, "root").select("node", "members", "weight"), "hub-weights")
    best = F.max(F.struct("members", "weight", "node", "root", "size"))
    hubs = stored(crowded.join(weights, "node").groupBy("run").agg(best.alias("hub")), "hubs")
    hubs = hubs.select("run", *[F.col(f"hub.{name}").alias(f"hub_{name}") for name in ("node", "root", "size")])
    shared = crowded.join(hubs, (crowded["run"] == hubs["run"]) & (F.col("root") != F.col("hub_root")))
    alike = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
    shared = shared.where(alike).groupBy("node", "hub_node").agg(F.count("*").alias("trees")).where(F.col("trees") >= SHARED_RUNS)
    return shared.select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b"), F.col("hub_node").alias("hub"))


class _Links:
    """The links found so far among texts ``(node, size, signature)``, and the groups they form."""

    def __init__(self, nodes: DataFrame, width: int, percent: int):
        self.nodes, self.width, self.percent = nodes, width, percent
        self.links = self.compared = self.roots = self.texts = None

    def grouped(self) -> DataFrame:
        """All texts with the group they are in, named by its smallest node."""
        if self.roots is None:
            return self.nodes.withColumn("root", F.col("node"))
        return self.nodes.join(self.roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def near(self, region: DataFrame, turn: int) -> DataFrame:
        """Pairs and dense runs of ``region`` in the orders of a turn."""
        orders = stored(region.select("node", "size", "root", "signature").mapInArrow(_labelled(turn), ORDER), "orders")
        ranged = orders.repartitionByRange("label", "node").sortWithinPartitions("label", "node")
        return stored(ranged.mapInArrow(_near_in_order(self.percent), "a long, b long, run binary, node long, size long, root long"), "near")

    def hub_pairs(self, near: DataFrame, electable: DataFrame | None = None) -> DataFrame:
        runs = near.where("run is not null").select("run", "node", "size", "root")
        if electable is not None:
            runs = runs.join(electable, "node", "left_semi")
        return stored(_hub_pairs(runs, self.percent), "hub-pairs")

    def compare(self, pairs: DataFrame) -> int:
        """Join the groups of those ``(a, b, hub)`` whose full sets are similar; returns how many are.

        A hub's text is sent once for every ``PARTNERS`` of its partners, so a hub of any number of
        texts fills many tasks. Texts and pairs both grow with the corpus, so they always meet in a
        merge join, whose costs stay in proportion.
        """
        pairs = pairs.groupBy("a", "b").agg(F.max("hub").alias("hub"))
        if self.compared is not None:
            pairs = pairs.join(self.compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidates")
        parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / PARTNERS).cast("long").alias("parts"))
        large = stored(parts.where("parts > 1"), "large-hubs")
        part = F.coalesce(F.expr("pmod(xxhash64(a, b), parts)"), F.lit(0).cast("long"))
        other = F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a"))
        partners = pairs.join(large, "hub", "left").select("hub", part.alias("part"), other.alias("node"))
        asked = partners.unionByName(partners.select("hub", "part").distinct().withColumn("node", F.lit(None).cast("long")))
        asked = stored(asked.withColumn("doc_id", F.coalesce("node", "hub")), "asked")
        sides = self.texts.join(asked.hint("merge"), "doc_id").select("hub", "part", "node", "text")
        sides = sides.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("node").asc_nulls_first())
        fresh = stored(sides.mapInArrow(_compared(self.width, self.percent), "a long, b long"), "confirmed")
        found, pairs = fresh.count(), pairs.select("a", "b")
        self.compared = pairs if self.compared is None else self.compared.unionByName(pairs)
        self.links = fresh if self.links is None else self.links.unionByName(fresh)
        if found or self.roots is None:
            self.roots = components(self.links)
        return found

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs whose texts are still in different groups."""
        for side in ("a", "b"):
            roots = self.roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
            pairs = pairs.join(roots, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
        return pairs.where("root_a <> root_b")


def group_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked where their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent``. ``component_id`` is the smallest id reachable by links, and ``kept``
    marks the document with that id. Documents without words are linked with nothing. Rows that
    share an id are one document to the links; rows without an id are kept and have no component.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_signed(width), "doc_id long, n_shingles long, set_key binary, signature binary"), "signed")
    nodes = signed.where("doc_id is not null and set_key is not null").groupBy("set_key")
    nodes = nodes.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")

    links = _Links(nodes, width, percent)
    near = links.near(links.grouped(), 0)
    involved = near.select(F.explode(F.array("a", "b", "node")).alias("doc_id")).where("doc_id is not null").distinct()
    links.texts = stored(texts.join(involved.hint("merge"), "doc_id", "left_semi"), "texts")

    # Hubs and each text's likeliest partner join most groups; what is still apart is compared after them.
    hubs = links.hub_pairs(near)
    pairs = stored(near.where("a is not null").groupBy("a", "b").agg(F.count("*").alias("trees")), "neighbours")
    sides = pairs.select("a", "b", "trees", F.explode(F.array("a", "b")).alias("node"))
    likeliest = sides.groupBy("node").agg(F.max_by(F.struct("a", "b"), "trees").alias("best")).select("best.a", "best.b", F.col("best.a").alias("hub"))
    links.compare(likeliest.unionByName(hubs))
    links.compare(links.apart(pairs).select("a", "b", F.col("a").alias("hub")))
    apart = stored(links.apart(hubs), "apart")

    # Texts near a hub but outside its group may have their partner elsewhere in the dense region.
    if not apart.isEmpty():
        concerned = stored(apart.select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct(), "dense-groups")
        region = stored(links.grouped().join(concerned, "root", "left_semi").select("node"), "dense-region")
        open_ = stored(apart.select(F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("node")).distinct(), "open")
        for turn in count(1):
            near = links.near(links.grouped().join(region, "node", "left_semi"), turn)
            hubs = links.hub_pairs(near, open_)
            found = links.compare(near.where("a is not null").select("a", "b", F.col("a").alias("hub")).unionByName(hubs))
            if found <= WORTHWHILE * open_.count():
                break
            open_ = stored(open_.join(hubs.select(F.col("hub").alias("node")).distinct(), "node", "left_anti"), "open")

    # Copies of one set share its smallest id, from which the links lead on.
    sets = stored(links.grouped().select("set_key", F.col("root").alias("component_id")), "sets")
    grouped = signed.drop("signature").join(sets, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group; of rows that share the kept id, one stays too.
    Rows without an id all stay."""
    groups = group_near_duplicates(documents, width, percent)
    kept = groups.where("kept and doc_id is not null").select("doc_id").distinct()
    one_each = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(documents.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least 80% alike."""
    return group_near_duplicates(read_table(spark, folder, "documents"), width=2)
