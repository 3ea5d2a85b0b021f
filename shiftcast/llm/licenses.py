"""Find license notices by diagonal voting on word pairs.

Every rolling word pair of a text is joined to the places where it stands in a template. Pairs of
one true match share the difference of text and template position, their diagonal. Votes are
summed by diagonal; neighbouring diagonals merge, so that a notice with a word put in or left out
still counts as one span; a span is verified by the share of the template that it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftcast.llm.common import read_table, stored
from shiftcast.llm.license_texts import DECIDING, NOTICES, PHRASES

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most this far apart belong to one span.
DRIFT = 3


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, list[str]]) -> DataFrame:
    """One row per word pair of each template. Their number is that of the words in the templates."""
    templates = [(text, label, True) for text, label in phrases.items()]
    templates += [(text, label, False) for label, texts in notices.items() for text in texts]
    rows = []
    for number, (text, label, exact) in enumerate(templates):
        words = text.split()
        for i, (one, two) in enumerate(zip(words, words[1:])):
            rows.append((number, label, exact, len(words) - 1, i, one, two, DECIDING.get(text, f"{one} {two}") == f"{one} {two}"))
    fields = "template int, label string, exact boolean, n_pairs int, place int, first string, second string, decides boolean"
    return spark.createDataFrame(rows, fields).withColumn("pair", F.xxhash64("first", "second"))


def license_spans(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES, min_cover: float = 0.6
) -> DataFrame:
    """Verified spans ``(doc_id, text_key, label, exact, start, end, cover)`` in word positions.

    Phrases must stand word for word; of a notice, ``min_cover`` of its word pairs must be there,
    the deciding one among them.
    ``text_key`` is the hash of the text, which tells rows with one ``doc_id`` apart.
    """
    words = F.array_remove(F.split(F.lower("text"), SEPARATORS), "")
    pairs = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"))
        .select("doc_id", "text_key", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at"))
        .where(F.size("words") > 1)
    )
    one, two = F.get("words", F.col("at") - 1), F.get("words", F.col("at"))
    templates = template_pairs(documents.sparkSession, phrases, notices)
    votes = (
        pairs.select("doc_id", "text_key", "at", one.alias("one"), two.alias("two"), F.xxhash64(one, two).alias("pair"))
        .join(F.broadcast(templates), "pair")
        .where((F.col("one") == F.col("first")) & (F.col("two") == F.col("second")))
        .withColumn("at", F.col("at") - 1).withColumn("diagonal", F.col("at") - F.col("place"))
    )
    match = ["doc_id", "text_key", "template", "label", "exact", "n_pairs"]
    lanes = votes.groupBy(*match, "diagonal").agg(
        F.countDistinct("place").alias("votes"), F.min("at").alias("start"), F.max("at").alias("end"),
        F.max("decides").alias("decides"),
    )
    lanes = stored(lanes.where(~F.col("exact") | (F.col("votes") == F.col("n_pairs"))), "license-lanes")

    # A phrase's span is one diagonal; a notice's may drift over several, one after the other. Two
    # diagonals with more votes than the notice has word pairs are two notices in a row.
    order = Window.partitionBy(*match[:3]).orderBy("diagonal")
    apart = (
        F.col("exact")
        | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(order) > DRIFT)
        | (F.col("votes") + F.lag("votes", 1, 0).over(order) > F.col("n_pairs"))
    )
    spans = (
        lanes.withColumn("span", F.sum(apart.cast("int")).over(order))
        .groupBy(*match, "span")
        .agg(
            F.sum("votes").alias("votes"), F.min("start").alias("start"), (F.max("end") + 2).alias("end"),
            F.max("decides").alias("decides"),
        )
    )
    cover = F.least(F.lit(1.0), F.col("votes") / F.col("n_pairs"))
    close = F.col("end") - F.col("start") <= (F.col("n_pairs") + 1) * 2
    return (
        spans.withColumn("cover", cover).where((F.col("cover") >= min_cover) & close & F.col("decides"))
        .select("doc_id", "text_key", "label", "exact", "start", "end", "cover")
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: its words, phrase places, labels, and the best cover as ``score``.

    A null or empty text has no words and no labels. Repeated rows each get their row, and an empty
    table gives an empty one.
    """
    spans = license_spans(documents)
    start = F.when(F.col("exact"), F.col("start"))
    found = spans.groupBy("doc_id", "text_key").agg(
        F.count(start).alias("n_base"), F.min(start).cast("long").alias("first_word"), F.max(start).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("cover").alias("score"),
    )
    found = stored(found, "license-found").withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    words = F.regexp_count(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(words, F.lit(0)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every whole text."""
    return scan_licenses(read_table(spark, folder, "documents"))
