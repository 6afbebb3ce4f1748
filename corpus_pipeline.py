"""Prepares a text corpus for training: clean, filter, remove near copies, mix the sources and encode.

``run(spark, folder)`` applies all stages to the ``documents`` table of ``folder``.  Every stage is written as Parquet and read
again by the next, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import bpe, mixing, quality, toxicity
from storeledger.llm.near_duplicates import near_duplicates
from storeledger.llm.queries import RANK_FILE
from storeledger.session import new_run_folder
from storeledger.sources.tables import read_table

REJECTED_TOXICITY = 0.3  # documents that are at least this likely to be toxic go
LEAST_QUALITY = 0.3  # documents that are less likely to be of good quality go
NEAR_COPY = 80  # percent of their five-word shingles that two texts must share to be near copies


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic wording, disguised or plain."""
    scorer = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(scorer, F.col("text")) < REJECTED_TOXICITY)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality(network, F.col("text")) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    # Bands of 6 miss a pair at this limit with a probability of about 5e-7; the default of 36 bands of 8 would miss 1 in 700.
    groups = near_duplicates(docs, shingle=5, threshold=NEAR_COPY, bands=48, rows=6)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")
    rows = kept.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("hash"))
    return rows.dropDuplicates(["doc_id", "hash"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts in ``ids``."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
