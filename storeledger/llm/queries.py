"""Corpus queries: each applies one text operator to its whole table, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import bpe, language_model, mixing, quality, token_alignment, toxicity, vector_search, web_archive
from storeledger.llm.near_duplicates import near_duplicates
from storeledger.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies (85 % of the five-word shingles in common), and whether it is kept."""
    groups = near_duplicates(read_table(spark, folder, "documents"), shingle=5, threshold=85)
    return groups.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def _remainder(divisor: int) -> Column:
    """A fixed way to split documents into folds: the crc32 of the id, written as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a language model of four fifths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (_remainder(5) == 1).alias("held_out"))
    model = language_model.train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language_model.score(model, F.col("text")).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; labels of a quarter of the documents are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_remainder(4) != 2)
    scorer = toxicity.train(docs, labels)
    return (docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), toxicity.toxicity(scorer, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality; labels of a fifth of the documents are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_remainder(5) != 0)
    network = quality.train(docs, labels)
    return (docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), quality.quality(network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all others, by the inner product of whole numbers (64 times each
    component, rounded down)."""
    vectors = read_table(spark, folder, "embeddings").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20, others_only=True)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the web archive that all pages are written to."""
    pages = read_table(spark, folder, "pages")
    archive = web_archive.write_archive(pages)
    return web_archive.read_captures(pages, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    mixed = mixing.mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in the corpus."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]
    return token_alignment.align_documents(read_table(spark, folder, "documents"), *paths)
