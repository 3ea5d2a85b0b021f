"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` reads ``documents`` and ``labels`` below ``folder`` and returns the packed
pieces. Every stage works on all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table, stored
from shiftcast.llm.mixing import mix_documents, repeated_documents
from shiftcast.llm.near_duplicates import drop_near_duplicates
from shiftcast.llm.packing import pack_documents
from shiftcast.llm.quality import fit_quality, grade_documents
from shiftcast.llm.site_lines import remove_spread_lines
from shiftcast.llm.tokens import tokenizer_file


def _carried(documents: DataFrame) -> DataFrame:
    """What a stage works on, beside the whole row, whose other columns may have any names."""
    return documents.select("doc_id", "text", "source", F.struct(*documents.columns).alias("document"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects: toxic and low-quality documents."""
    model = fit_quality(documents, read_table(spark, folder, "labels"))
    return grade_documents(_carried(documents), model).where("kept").select("document.*")


def cut_boilerplate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take lines out that many sources share."""
    return remove_spread_lines(documents).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(documents).select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source fills its share."""
    return repeated_documents(mix_documents(_carried(documents))).select("document.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2,048 ids, one row per piece."""
    return pack_documents(documents, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages, each writing its result for the next one to read."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
