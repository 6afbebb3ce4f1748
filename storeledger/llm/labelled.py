"""Fits classifiers on bounded samples of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, fit: Callable[[pa.Array, np.ndarray], Model],
                  most_bytes: int = 60_000_000) -> Model:
    """What ``fit`` makes of the texts and 0/1 labels of up to ``rows`` labelled documents, drawn by a hash of their ids.

    The ids are drawn first, and the sampled texts are read and fitted by one task: the driver only ever holds ids and the
    finished model.  Documents that don't fit into ``most_bytes`` with those drawn before them are passed over, wherever they
    lie in the table.  Null labels and texts are no examples; a repeated or contradictory label counts by its mean.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.round(F.avg(label)).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    full = docs.select("doc_id", "text").where("text is not null")
    sizes = (full.select("doc_id", F.octet_length("text").alias("bytes")).join(F.broadcast(drawn), "doc_id")
             .groupBy("doc_id", "label").agg(F.sum("bytes").alias("bytes")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen, held = [], 0
    for row in sizes.collect():
        if held + row.bytes <= most_bytes:
            held += row.bytes
            chosen.append((row.doc_id, row.label))
    wanted = docs.sparkSession.createDataFrame(chosen, sizes.select("doc_id", "label").schema)

    def fitted(batches):
        sample = pa.Table.from_batches(list(batches), pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int64())]))
        sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit(sample["text"].cast(pa.large_string()).combine_chunks(), sample["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    sample = full.join(F.broadcast(wanted), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("label").cast("long"))
    found = sample.repartition(1).mapInArrow(fitted, "model binary").first() if chosen else None
    return pickle.loads(found.model) if found else fit(pa.array([], pa.large_string()), np.zeros(0, np.int64))
