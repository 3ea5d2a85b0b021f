"""Remove boilerplate lines: lines that appear on many distinct sites.

A HyperLogLog sketch of sites per line merges by partial aggregation, however often a line
occurs. Lines whose estimate is near the threshold are counted exactly. Copies of one article also
stand on many sites; they are recognised by comparing texts, and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table, stored

#: Sketches of 2^10 registers have a standard error of about 3%; the band is three of them.
SKETCH_BITS = 10
BAND = 0.1


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes that appear on at least ``min_sites`` distinct ``site`` hashes."""
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - BAND)),
        "line-spread",
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + BAND)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    clear = spread.where(F.col("sites") > min_sites * (1 + BAND))
    return clear.select("line").unionByName(exact.where(F.col("sites") >= min_sites).select("line"))


def copied_texts(documents: DataFrame, lines: DataFrame, spread: DataFrame, copy_share: float) -> DataFrame:
    """``(text_key, original)`` of texts that are edited copies of another text.

    Every spread line belongs to the smallest ``text_key`` that has it. A text of which such lines
    make up ``copy_share`` or more is compared with the other text that owns most of it. It is a
    copy where at least half of the word pairs in its other lines stand in that text too: edits
    change a few words of a line, whereas a page around shared lines has words of its own.
    """
    held = stored(lines.join(spread, "line").select("text_key", "line", "n_chars", "text_chars").distinct(), "held-lines")
    owners = held.groupBy("line").agg(F.min("text_key").alias("original"))
    other = F.when(F.col("text_key") != F.col("original"), F.struct("shared", "original"))
    likely = (
        held.join(owners, "line").groupBy("text_key", "original", "text_chars").agg(F.sum("n_chars").alias("shared"))
        .groupBy("text_key", "text_chars").agg(F.sum("shared").alias("spread"), F.max(other)["original"].alias("original"))
        .where((F.col("spread") >= F.col("text_chars") * copy_share) & F.col("original").isNotNull())
        .select("text_key", "original")
    )
    likely = stored(likely, "likely-copies")
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text")
    copies = texts.join(likely, "text_key").dropDuplicates(["text_key"])
    originals = texts.join(likely.select(F.col("original").alias("text_key")).distinct(), "text_key", "left_semi")
    originals = originals.dropDuplicates(["text_key"]).select(
        F.col("text_key").alias("original"), _line_hashes("text").alias("all_lines"), _word_pairs("text").alias("all_pairs")
    )
    own_lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("all_lines", F.xxhash64(F.trim(line))))
    pairs = _word_pairs(F.array_join(own_lines, "\n"))
    edited = copies.join(originals, "original").select(
        "text_key", "original", F.size(pairs).alias("own"), F.size(F.array_except(pairs, "all_pairs")).alias("new")
    )
    return edited.where("2 * new <= own").select("text_key", "original")


def _line_hashes(text: str) -> Column:
    return F.array_distinct(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line))))


def _word_pairs(text: Column | str) -> Column:
    """Hashes of all neighbouring words of a text."""
    words = F.array_remove(F.split(text, r"\s+"), "")
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.filter(F.arrays_zip(words.alias("one"), following.alias("two")), lambda x: x["two"].isNotNull())
    return F.array_distinct(F.transform(pairs, lambda x: F.xxhash64(x["one"], x["two"])))


def remove_spread_lines(
    documents: DataFrame, min_sites: int = 4, min_words: int = 3, copy_share: float = 0.5
) -> DataFrame:
    """``documents`` without the lines found on ``min_sites`` or more distinct values of ``source``.

    Adds ``n_lines`` and ``n_removed`` and keeps all other columns and rows; ``n_chars``, where
    there is one, follows the new text. Lines compare without surrounding spaces. Lines of fewer
    than ``min_words`` words are kept: they repeat by chance. All copies of one text, edited ones
    too, count as one site, so an article that many sites carry stays whole for the removal of near
    copies (``copied_texts`` says what a copy is). A found line goes from every page that has
    anything else; a text of nothing else is a passage in its own right and stays. A null source is
    a site of its own; a null or empty text stays as it is, and an empty table gives an empty one.
    """
    split = F.split("text", "\n")
    # The hash of a line, or null for one too short to count.
    hashes = F.transform(
        split, lambda line: F.when(F.regexp_count(line, F.lit(r"\S+")) >= min_words, F.xxhash64(F.trim(line)))
    )
    sized = F.arrays_zip(hashes.alias("line"), F.transform(split, F.length).alias("n_chars"))
    lines = stored(
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_key"), F.xxhash64("source").alias("site"),
            F.length("text").alias("text_chars"), F.inline(F.array_distinct(sized)),
        ).where("line is not null"),
        "lines",
    )
    spread = stored(spread_lines(lines, min_sites), "spread-lines")
    copies = stored(copied_texts(documents, lines, spread, copy_share), "copied-texts")
    groups = (
        lines.join(spread, "line", "left_semi").join(copies, "text_key", "left")
        .select("line", F.coalesce("original", "text_key").alias("site"))
    )
    spread = stored(spread_lines(groups, min_sites), "boilerplate-lines")
    found = stored(
        lines.join(spread, "line").groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("spread")), "found-lines"
    )
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_key"))
    kept = F.filter(F.arrays_zip(split.alias("line"), hashes.alias("hash")), lambda x: ~F.coalesce(F.array_contains(F.col("spread"), x["hash"]), F.lit(False)))
    # The other columns travel in one, so that their names can't clash.
    carried = documents.select("doc_id", "text", F.struct(*documents.columns).alias("row"))
    joined = carried.join(found, same, "left").withColumn(
        "kept_lines", F.when(F.col("spread").isNotNull(), F.transform(kept, lambda x: x["line"]))
    )
    rest = F.array_join("kept_lines", "\n")
    cut = F.col("kept_lines").isNotNull() & (F.trim(F.replace(rest, F.lit("\n"))) != "")
    text = F.when(cut, rest).otherwise(F.col("text"))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    columns = {
        **{c: F.col("row").getField(c) for c in documents.columns},
        "text": text,
        **({"n_chars": F.when(cut, F.length(rest)).otherwise(F.col("row.n_chars")).cast("long")} if "n_chars" in documents.columns else {}),
        "n_lines": n_lines.cast("long"),
        "n_removed": F.when(cut, n_lines - F.size("kept_lines")).otherwise(0).cast("long"),
    }
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their cross-site boilerplate lines."""
    return remove_spread_lines(read_table(spark, folder, "documents"))
