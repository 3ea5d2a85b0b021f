"""Best-fit-decreasing packing of tokenised documents into training sequences of fixed capacity.

Pieces are dealt at random to groups of bounded size, and each group is packed by itself: the
longest piece first, each into the open sequence with the least room that still holds it. A
segment tree over remaining capacities finds that sequence in logarithmic time. A group leaves
about one sequence part-filled, a small share of the thousands it fills. The token ids are shuffled
once, into their groups, and stored nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table
from shiftcast.llm.tokens import tokenizer_file, word_ids
from shiftcast.session import ship_package

#: Number of pieces packed together, at most on average.
GROUP_PIECES = 8_192
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Open bins by remaining capacity, over a segment tree that counts the bins below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, bin_id: int) -> None:
        self.bins[room].append(bin_id)
        self._add(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the bin with the least room of at least ``length``: (room, bin)."""
        node = length + self.leaves
        if not self.count[node]:
            # Up to the first subtree to the right that has bins, then down its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of every length, packed in decreasing order; ties keep their order."""
    opened, used = OpenBins(capacity), 0
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.tightest(lengths[i])
        room, bins[i] = found or (capacity, used)
        used += found is None
        offsets[i] = capacity - room
        if room > lengths[i]:
            opened.put(room - lengths[i], bins[i])
    return bins, offsets


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every whole text's ids and ``end_id``, cut only where
    a document is longer than ``capacity``. A null or empty text is one ``end_id``."""
    ship_package(documents.sparkSession)
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = vocabulary.text_ids(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids"]
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Laying the ``ids`` of a ``sequence_id`` side by side by ``offset`` gives the sequence, without
    gaps and never longer than ``capacity``. Repeated rows are packed as often as they occur; an
    empty table gives no pieces.
    """
    # A token takes about a byte at least, so a text has hardly more pieces than this.
    most = F.sum(F.lit(1) + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / capacity))
    groups = max(1, round((documents.agg(most).first()[0] or 0) / GROUP_PIECES))
    pieces = token_pieces(documents, tokenizer, end_id, capacity)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, used = [], 0
        for batch in batches:
            held.append(batch)
            # Only a group with many copies of one document gets this large; it is packed in parts.
            if sum(part.num_rows for part in held) >= 4 * GROUP_PIECES:
                places, used = _places(held, capacity, used)
                yield from _placed(held, places, groups)
                held = []
        if held:
            yield from _placed(held, _places(held, capacity, used)[0], groups)

    schema = f"{PIECES}, sequence_id long, offset long"
    return dealt.groupBy("pack_group").applyInArrow(packed, schema)


def _places(held: list[pa.RecordBatch], capacity: int, used: int) -> tuple[np.ndarray, int]:
    """Bin, numbered from ``used``, and offset of every piece held, and the next free number."""
    keys = [np.concatenate([part[name].to_numpy(zero_copy_only=False) for part in held]) for name in ("piece", "doc_id", "length")]
    order = np.lexsort(keys[:2])  # whatever order the pieces came in
    places = np.empty((2, len(order)), "i8")
    places[:, order] = best_fit(keys[2][order].tolist(), capacity)
    places[0] += used
    return places, int(places[0].max(initial=used - 1)) + 1


def _placed(held: list[pa.RecordBatch], places: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """The pieces held, as they came, each with its place."""
    at = 0
    for part in held:
        bins, offsets = places[:, at : at + part.num_rows]
        at += part.num_rows
        sequences = bins * groups + part["pack_group"].to_numpy(zero_copy_only=False)
        names = part.schema.names[:-1]
        yield pa.RecordBatch.from_arrays(
            [part[name] for name in names] + [pa.array(sequences), pa.array(offsets)], names=[*names, "sequence_id", "offset"]
        )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; each piece's place, length and checksum."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
