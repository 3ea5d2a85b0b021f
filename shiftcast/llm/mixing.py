"""Mix sources to target weights: capped water-filling and seeded whole repetitions of documents.

Each source should fill its weight's share of the words, but no document is repeated more than
``max_epochs`` times. Sources that would need more stop there, and what they leave is shared by
weight among the others. A source whose target is 2.4 times its size is taken twice whole; of its
documents in a seeded random order the first are taken once more, up to the missing 0.4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shiftcast.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's seeded order is cut into ``SLICES`` equal slices, and the one at the edge again.
SLICES = 256


def document_words(text: str = "text") -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` with ``weight`` 1, 2, ... ``cycle``, repeating in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``, one row per source.

    Clamping a source and sharing its excess by weight, again and again, ends at one water level:
    a source gets level * weight, or ``max_epochs`` times its size if that is less. Sources fill up
    in the order of size to weight, so running sums in that order give the level at once.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        sources.withColumn("fills_at", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(total) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(total))
    )
    target = F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def mix_documents(
    documents: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """All ``documents`` with ``size``, ``source_size``, ``target`` and ``repeats`` (0 to ``max_epochs``).

    ``weights`` holds ``(source, weight)``; without it the weights 1, 2, 3 repeat over the sources.
    A null source is a source of its own and a null text has size 0. Equal rows share their place
    in the seeded order. The same rows and seed always give the same mix.
    """
    size, place = F.col("mix_size"), F.xxhash64(F.lit(seed), "doc_id", "text")
    # The other columns travel in one, so that their names can't clash.
    keyed = documents.select(
        "source", document_words().alias("mix_size"), place.alias("mix_place"), F.struct(*documents.columns).alias("row")
    )
    sizes = stored(keyed.select("source", F.col("mix_size"), F.col("mix_place")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum(size).alias("source_size"))
    if weights is None:
        sources = cycling_weights(sources)
    else:
        sources = sources.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")))
    plan = water_fill(sources, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = stored(plan.drop("weight"), "mix-plan")

    coarse, fine = F.shiftrightunsigned("mix_place", 56), F.shiftrightunsigned("mix_place", 48) % SLICES
    edge = _edge(sizes.withColumn("slice", coarse), plan, "coarse")
    edge = stored(edge, "mix-edge")
    inside = _on_source(sizes.withColumn("slice", fine), edge.select("source", "coarse")).where(coarse == F.col("coarse"))
    edge = stored(_edge(inside.select("source", "mix_size", "slice"), edge, "fine"), "mix-edge")
    first = F.col("coarse") * SLICES + F.col("fine")
    # One more document, the one whose size comes nearest to what is still missing.
    rest = _on_source(sizes, edge.select("source", "gap", first.alias("first")))
    rest = rest.where((F.shiftrightunsigned("mix_place", 48) >= F.col("first")) & (F.abs(size - F.col("gap")) < F.col("gap")))
    last = rest.groupBy("source").agg(F.min(F.struct(F.abs(size - F.col("gap")), "mix_place"))["mix_place"].alias("last"))
    edge = edge.select("source", first.alias("first"))
    plan = _on_source(_on_source(plan, edge, "left"), last, "left").drop("gap")
    plan = stored(plan, "mix-plan")

    mixed = _on_source(keyed, plan)
    more = (F.shiftrightunsigned("mix_place", 48) < F.col("first")) | (F.col("mix_place") == F.col("last"))
    repeats = F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")
    return mixed.select(
        *[F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("size", "source_size", "target", "repeats")],
        size.alias("size"), "source_size", "target", repeats.alias("repeats"),
    )


def _on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null; ``right`` has one row per source."""
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("right_source")), how).drop("right_source")


def _edge(sizes: DataFrame, plan: DataFrame, name: str) -> DataFrame:
    """``plan`` with the slice in which the source's gap ends, and the gap left within it."""
    slices = sizes.groupBy("source", "slice").agg(F.sum("mix_size").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("slice"))
    slices = _on_source(slices.withColumn("upto", upto), plan.where("gap > 0"))
    slices = slices.where((F.col("upto") > F.col("gap")) & (F.col("upto") - F.col("n") <= F.col("gap")))
    kept = [c for c in plan.columns if c != "gap"]
    return slices.select(*kept, F.col("slice").alias(name), (F.col("gap") - F.col("upto") + F.col("n")).alias("gap"))


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as its ``repeats`` say."""
    kept = [F.col(c) for c in mixed.columns if c not in ("size", "source_size", "target", "repeats")]
    return mixed.select(F.struct(*kept).alias("row"), F.explode(F.array_repeat(F.lit(1), F.col("repeats")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
