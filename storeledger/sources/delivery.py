"""Delivering documents to head office and keeping every response.

A transport is a plain Python callable ``transport(keys, documents) -> responses`` (lists of text) that runs on
the executors, one call per Arrow batch of a partition.  Responses are written to the run folder as soon as
they are received and read back from there, so a later step never re-sends a document by recomputing the
delivery.  Delivery is at least once: a retried task may send its batch again, as the stores' own jobs do
(they send, then flag).

An ``Outbox`` delivers into a folder instead, for head office to fetch: Spark writes the documents there itself, so the folder
can be in any store that Spark reaches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

Transport = Callable[[list[str], list[str]], list[str]]


class Outbox(NamedTuple):
    """A folder that documents are delivered to, each run or batch in a new subfolder of JSON lines (key and document)."""

    folder: str


def deliver_documents(docs: DataFrame, key: str, transport: Transport | Outbox, responses_path: str) -> DataFrame:
    """Send ``docs`` (columns ``key`` and ``document``) through ``transport`` and return (key, response) as
    written to ``responses_path``."""
    spark = docs.sparkSession
    if isinstance(transport, Outbox):
        folder = os.path.join(transport.folder, uuid.uuid4().hex)
        docs.select(key, "document").write.json(folder)
        stored = spark.read.schema(f"`{key}` string").json(folder)
        response = F.to_json(F.struct(F.lit("success").alias("result"), key)).alias("response")
        stored.select(key, response).write.mode("errorifexists").parquet(responses_path)
        return spark.read.parquet(responses_path)
    schema = StructType([StructField(key, StringType()), StructField("response", StringType())])

    def send(batches):
        for pdf in batches:
            keys = pdf[key].astype(str).tolist()
            responses = transport(keys, pdf["document"].tolist())
            yield pd.DataFrame({key: keys, "response": list(responses)})

    sent = docs.select(key, "document").mapInPandas(send, schema)
    sent.write.mode("errorifexists").parquet(responses_path)
    return spark.read.parquet(responses_path)
