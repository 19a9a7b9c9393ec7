"""Prepares a corpus for training: drop toxic and poor texts, then near copies, then pack.

``run(spark, folder)`` applies ``STAGES`` in order to the folder's documents. Each stage works
on all that the stage before kept, and its result is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volsmith.llm import duplicates, packing, quality, toxicity
from volsmith.llm.tables import stored
from volsmith.llm.tokens import read_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity below 0.5, learned from the folder's labels."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score("text", model) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a quality of at least 0.5."""
    return docs.where(quality.score("text", quality.learn(docs)) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest ``doc_id``.

    Documents without words are kept. Rows that repeat a ``doc_id`` and its text go. Other
    texts under the same ``doc_id`` are documents of their own, and so are texts without a
    ``doc_id``, which come after all others.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    numbered = docs.withColumn("_row", F.col("doc_id"))
    if ids < rows:
        single = docs.withColumn("_digest", F.sha2(F.col("text").cast("binary"), 256)).dropDuplicates(["doc_id", "_digest"])
        ordered = single.orderBy(F.col("doc_id").asc_nulls_last(), "_digest")
        numbered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = duplicates.group_near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(kept, "_row").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, read_vocabulary(None, "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
