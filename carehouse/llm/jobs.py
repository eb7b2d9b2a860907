"""Ready-to-run jobs over a folder of stored corpus tables.

Each takes a Spark session and the folder that holds ``documents``, ``embeddings`` and the
other corpus tables as ``<folder>/<table>.parquet``, applies one operator to the whole
table with its default parameters, and returns one row per document, vector or pair.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small
from carehouse.llm.centroids import cluster_totals, cluster_vectors
from carehouse.llm.fill_in_middle import fill_in_middle, restored_text
from carehouse.llm.language_id import identify_languages, train_language_model
from carehouse.llm.license_scan import scan_licenses
from carehouse.llm.mixing import mixture, word_count
from carehouse.llm.near_duplicates import MOST_BROADCAST, linked_texts, near_duplicate_groups, text_key
from carehouse.llm.packing import pack_documents
from carehouse.llm.quality_votes import score_quality, train_quality_model
from carehouse.llm.token_files import read_token_documents, write_token_files
from carehouse.llm.vector_links import vector_links
from carehouse.llm.vector_search import nearest_vectors
from carehouse.session import stage, work_dir
from carehouse.sources.stored import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids in Arrow files, read back: position, length and checksum."""
    docs = read_table(spark, folder, "documents")
    out = work_dir(spark, "token-ids")
    return read_token_documents(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), out))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    docs = read_table(spark, folder, "documents")
    sizes = stage(docs.select("doc_id", F.array("source").alias("sources"), word_count("text").alias("size")), "sizes")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixture(sizes).select("doc_id", "size", "source_size", "target", taken, "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 words; copies and near copies never share one."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), text_key().alias("key"))
    # Sent to all tasks when counted small, so that the copies of one text needn't meet in a task.
    groups = broadcast_if_small(linked_texts(docs), MOST_BROADCAST)
    cluster = F.coalesce("group", "key").alias("cluster")
    return pack_documents(sized.join(groups, "key", "left").select("doc_id", "source", "size", cluster))


def held_out(parts: int = 3, part: int = 1) -> Column:
    """Documents kept away from the fit: one in ``parts``, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies and the group they form."""
    return vector_links(read_table(spark, folder, "embeddings"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to each one whose id is divisible by 50."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return scan_licenses(read_table(spark, folder, "documents"))


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text it restores."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "row.doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept_away = held_out(5, 0)
    model = train_quality_model(docs, read_table(spark, folder, "labels").where(~kept_away))
    scored = score_quality(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", kept_away.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster and distance, and its cluster's inertia and centroid digest."""
    clustered, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    totals = cluster_totals(clustered, centroids)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    totals = totals.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return clustered.select("row.vec_id", "cluster", "distance").join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
