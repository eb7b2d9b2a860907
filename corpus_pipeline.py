"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns where every piece of text goes. ``run`` stores the result of each
stage in the shared work folder, so a lost executor or a failed stage repeats no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from carehouse.llm.mixing import mixture, word_count
from carehouse.llm.near_duplicates import drop_near_duplicates
from carehouse.llm.packing import pack_documents
from carehouse.session import stage
from carehouse.sources.stored import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null, or without a letter); label those without a label."""
    model = train_language_model(docs.select("text", "lang"))
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    if model.languages:
        found = found.where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("doc.lang", "lang_pred")
    return found.select([lang.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target: some documents not at all, some twice."""
    row = docs.select(
        F.struct("*").alias("doc"), "doc_id", F.array("source").alias("sources"), word_count("text").alias("size")
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixture(row).select("doc", copies.alias("copy")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words; copies never share a sequence."""
    cluster = F.xxhash64("text").alias("cluster")
    return pack_documents(docs.select("doc_id", "source", word_count("text").alias("size"), cluster))


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop near duplicates", keep_one_of_each_group),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
