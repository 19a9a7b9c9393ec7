"""Corpus jobs over the tables in a folder: ``job(spark, root) -> DataFrame``.

Each applies one operator of this package to a whole table and returns digests of what it
made, so that results of large corpora can be compared without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volsmith.llm import bpe, duplicates, fingerprints, infill, languages, nearest, negatives, packing, pages, quality, tables, toxicity, wavelet
from volsmith.llm.tokens import read_vocabulary
from volsmith.session import work_dir

VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each token piece of each document lies in sequences of 2,048 tokens."""
    cut = packing.cut_documents(_read(spark, root, "documents"), read_vocabulary(None, VOCABULARY))
    pieces = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(tables.stored(pieces, "token-pieces"), ["doc_id", "piece", "ids_crc32"])


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents and of texts spliced from neighbours, with their likeness."""
    found = fingerprints.compare_with_following(_read(spark, root, "documents"))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("spliced").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", F.col("spliced_fingerprint").alias("edited_fingerprint"), F.col("near_spliced").alias("near_edited"), "near_next",
    )


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a store of wavelet matrices and read their ids back from it."""
    path = work_dir(spark, "token-store")
    wavelet.write_tokens(_read(spark, root, "documents"), read_vocabulary(None, VOCABULARY), path)
    ids = wavelet.read_documents(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best other vectors for every twentieth vector, by inner product of 64ths."""
    vectors = _read(spark, root, "embeddings").select("vec_id", nearest.scaled("embedding", 64).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    filters = languages.learn(docs.where("NOT held_out"))
    return languages.identify(docs.select("doc_id", "held_out", "text"), filters).select("doc_id", "held_out", "language.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, and whether a corpus should keep it."""
    docs = _read(spark, root, "documents")
    scored = docs.select("doc_id", quality.score("text", quality.learn(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, root, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    model = toxicity.learn(docs, _read(spark, root, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", "held_out", toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-pair ranks for many languages, and decode it again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    decoded = bpe.decode_documents(bpe.encode_documents(_read(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(_read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike by 80 percent."""
    return duplicates.group_near_duplicates(_read(spark, root, "documents"), words=4, percent=80)


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, by inner product of 256ths.

    Every seventh vector gets the next label first, so that some labels are wrong as in
    collected data.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _read(spark, root, "embeddings").select("vec_id", label.alias("label"), nearest.scaled("embedding", 256).alias("vector"))
    return negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of every document, and the texts restored from them."""
    restored = infill.restore(infill.transform(_read(spark, root, "documents")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
