"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files matching ``pattern`` that arrive in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_path(target: str, batch_id: int) -> str:
    return os.path.join(target, f"batch_id={batch_id}")


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(target, batch_id))


def with_batch_id(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", IntegerType())])


def read_batches(spark: SparkSession, target: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all, or those numbered below ``before``) with their ``batch_id``;
    empty when nothing was written yet."""
    full = with_batch_id(schema)
    try:
        df = spark.read.schema(full).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df if before is None else df.filter(F.col("batch_id") < before)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything that has arrived, one micro-batch at a time, then stop.  A later call with the same
    checkpoint resumes and processes only what arrived since."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
