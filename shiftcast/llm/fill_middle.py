"""Fill-in-the-middle training texts: a middle part of each text moves to its end.

A text may be cut only between units: runs of the letters A to Z, and single other characters. The
places where units end are kept as a compressed set, in one container for every 65,536 characters.
Cumulative cardinalities lead to the container that holds the k-th boundary, and a select within the
container gives its place, so both cuts of a text of any length are found without a list of its units.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table
from shiftcast.session import ship_package

#: Characters that one container covers, and the most boundaries that a plain array holds.
SPAN, ARRAY_LIMIT = 1 << 16, 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayContainer:
    """Places in order, for a container with few of them."""

    def __init__(self, marks: np.ndarray):
        self.places = np.flatnonzero(marks).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class RunContainer:
    """First places of runs of neighbouring boundaries, and the boundaries up to each run's end."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.upto = starts.astype(np.uint16), np.cumsum(ends - starts)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.upto, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.upto[run - 1]) if run else 0)


class BitmapContainer:
    """One bit a character, with the boundaries up to each word of 64."""

    def __init__(self, marks: np.ndarray):
        self.words = np.packbits(np.pad(marks, (0, -len(marks) % 64)), bitorder="little").view("<u8")
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.upto, rank, "right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - (int(self.upto[word - 1]) if word else 0)])


def container(marks: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest form for the boundaries that ``marks`` flags."""
    size = int(np.count_nonzero(marks))
    changes = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    if 2 * len(changes) < min(2 * size, SPAN // 8):
        return RunContainer(changes[::2], changes[1::2])
    return ArrayContainer(marks) if size <= ARRAY_LIMIT else BitmapContainer(marks)


class BoundarySet:
    """The ends of a text's units, in code points from its start."""

    def __init__(self, text: str):
        self.containers, self.upto, size = [], [], 0
        for start in range(0, len(text), SPAN):
            # One character more, to see whether the last unit goes on.
            codes = np.frombuffer(text[start : start + SPAN + 1].encode("utf-32-le", "surrogatepass"), "<u4")
            letters = (codes | 32) - np.uint32(97) < 26
            inside = letters[:-1] & letters[1:]
            marks = ~(inside if len(codes) > SPAN else np.append(inside, False))
            size += int(np.count_nonzero(marks))
            self.containers.append(container(marks))
            self.upto.append(size)

    def __len__(self) -> int:
        return self.upto[-1] if self.upto else 0

    def end_of(self, units: int) -> int:
        """Where the first ``units`` units end."""
        if not units:
            return 0
        at = bisect_right(self.upto, units - 1)
        return at * SPAN + self.containers[at].select(units - 1 - (self.upto[at - 1] if at else 0)) + 1


def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Units of each text, and both cuts, after ``one`` and ``two`` modulo units + 1 units."""
    sizes, firsts, seconds = [], [], []
    for value, a, b in zip(text, one.to_pylist(), two.to_pylist()):
        ends = BoundarySet(value.as_py() or "")
        low, high = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
        sizes.append(len(ends))
        firsts.append(ends.end_of(low))
        seconds.append(ends.end_of(high))
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (sizes, firsts, seconds)], names=["n", "first", "second"])


def rearrange_middles(
    documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    Both cuts fall after a number of units that ``seed`` and ``doc_id`` draw, so reruns agree; equal
    draws give an empty middle. ``form`` says how ``output`` is laid out: ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first, for ``suffix_first_percent`` of them) or ``plain``, the text
    itself, without cuts: for ``plain_percent`` of the texts, for empty ones, and for those that
    already hold a marker. A null text is an empty one; an empty table gives an empty result; repeated
    rows give repeated rows; rows without an id share one draw. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    cuts = F.arrow_udf(_cuts, "n long, first long, second long")
    cut = documents.select("doc_id", text.alias("text"), cuts(text, *draws[:2]).alias("cut"), *[d.alias(f"draw{i}") for i, d in enumerate(draws)])
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.substr("text", F.lit(1), first)
    middle = F.substr("text", first + 1, second - first)
    suffix = F.substr("text", second + 1)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut_up = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut_up, first).alias("prefix_chars"),
        F.when(cut_up, second - first).alias("middle_chars"), output.alias("output"),
    )


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, put together again from a rearranged one and its form."""
    parts = {"psm": (PREFIX, SUFFIX, "$1$3$2"), "spm": (SUFFIX, PREFIX, "$2$3$1")}
    text = F.col(output)
    for name, (one, two, order) in parts.items():
        pattern = f"(?s)\\A{one}(.*?){two}(.*?){MIDDLE}(.*)"
        text = F.when(F.col(form) == name, F.regexp_replace(output, pattern, order)).otherwise(text)
    return text


def rearranged_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's rearranged text, and of the text put together again from it."""
    done = rearrange_middles(read_table(spark, folder, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
