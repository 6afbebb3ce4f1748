"""Mixing sources to target weights by Efraimidis-Spirakis sampling, in DataFrame functions only.

Every source gets a share of all words by its weight, but at most ``MOST_EPOCHS`` times its own size; what a source can't
take goes to the others by weight.  A target is met with whole documents: first as many complete epochs of the source as
fit, then a weighted sample for the rest.  The sample takes documents in the order of ``-ln(u) / quality`` (u is a hash of
the document, so reruns agree) while their words fit into what is left, and
then the one document that fills the remaining gap best, if any brings the sum closer to the target.

No source is ever ordered as a whole.  Sizes are summed by source and slice of the keys' range, and those by block of slices.  The
block in which the sum is reached gives the slice, and only that slice's documents are ordered.  All that documents need to know
of it is the last key that is taken.

Defined cases: a null text has no words and is taken as often as the others that its key lets in.  A null source is a source.
Repeated rows have equal keys and are taken or left together.  A source without words has the target 0 and gives nothing.
Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import new_run_folder

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
KEY_SLICES = 65_536
BLOCK = 256  # slices whose sizes are summed together


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """From 0.2 to 1: lower the more of a text is made of signs that prose hardly uses."""
    signs = F.length(text) - F.length(F.translate(text, "#$%&*|<>{}[]=~^\\!", ""))
    return F.coalesce(F.greatest(F.lit(0.2), 1 - 4 * signs / F.greatest(F.length(text), F.lit(1))), F.lit(0.2))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` (double) to one row per source (source, source_size).  Weights repeat over the sources by code point,
    null last."""
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
                .withColumn("most", MOST_EPOCHS * F.col("source_size").cast("double")))
    # In the order of most / weight, the sources that reach their limit come first.  ``level`` is what a weight of 1 gets if
    # exactly the sources before this one have reached it.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = weighted.withColumn("level", left / share)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return (leveled.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "target"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add each document's size and its place in its source's order."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11).cast("double") + 0.5) / 2.0**53
    return docs.withColumns({"_size": word_count(F.col("text")), "_key": -F.log(u) / text_quality(F.col("text"))})


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source and any others): ``doc`` (the row), ``size``, ``source_size``, ``target``, and
    ``copies``, how often the mix takes the document."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    _keyed(docs.select("doc_id", "text", "source")).select("source", "_size", "_key").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    # Larger keys have larger slices, and about equally many documents fall into each.
    keys = keys.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * KEY_SLICES))

    slices = keys.groupBy("source", "_slice").agg(F.sum("_size").alias("_size"))
    slices.write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    plan = targets(slices.groupBy("source").agg(F.sum("_size").alias("source_size")), weights)
    plan = plan.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    def running(rows: DataFrame, order: str) -> DataFrame:
        return rows.withColumn("_before", F.sum("_size").over(Window.partitionBy("source").orderBy(order)) - F.col("_size"))

    def reached(rows: DataFrame, place: str) -> DataFrame:
        """Where the running sum passes ``_rest``, and how much of it is left there."""
        return rows.where("_before <= _rest and _rest < _before + _size").select(
            "source", place, (F.col("_rest") - F.col("_before")).alias("_rest"))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    slices = slices.withColumn("_block", F.floor(F.col("_slice") / BLOCK))
    blocks = running(slices.groupBy("source", "_block").agg(F.sum("_size").alias("_size")), "_block")
    block = reached(blocks.join(plan.select(F.col("source").alias("_source"), "_rest"), F.col("source").eqNullSafe(F.col("_source"))), "_block")
    block = block.select(F.col("source").alias("_source"), F.col("_block").alias("_reached"), "_rest")
    within = slices.join(block, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_reached")))
    edge = reached(running(within, "_slice"), "_slice")
    inside = keys.join(edge, same(keys, edge) & (keys["_slice"] == edge["_slice"])).select(keys["source"], "_key", "_size", "_rest")
    inside = running(inside.groupBy("source", "_key", "_rest").agg(F.sum("_size").alias("_size")), "_key")
    last = (inside.where("_before + _size <= _rest").groupBy("source")
            .agg(F.max("_key").alias("_last"), F.max(F.col("_before") + F.col("_size")).alias("_taken")))
    cut = edge.join(last, same(edge, last), "left").select(
        edge["source"].alias("_source"), F.coalesce("_last", -F.log(1 - F.col("_slice") / KEY_SLICES)).alias("_last"),
        (F.col("_rest") - F.coalesce("_taken", F.lit(0))).alias("_gap"))
    cut.write.parquet(f"{folder}/cuts")
    cut = spark.read.parquet(f"{folder}/cuts")
    off = F.abs(F.col("_size") - F.col("_gap"))
    filler = (keys.join(cut, F.col("source").eqNullSafe(F.col("_source"))).where((F.col("_key") > F.col("_last")) & (off < F.col("_gap")))
              .groupBy(F.col("_source").alias("_filled")).agg(F.min(F.struct(off.alias("off"), "_key"))["_key"].alias("_filler")))
    cut = (cut.join(filler, F.col("_source").eqNullSafe(F.col("_filled")), "left")
           .select("_source", "_last", F.coalesce("_filler", F.lit(-1.0)).alias("_filler")))
    plan = plan.join(cut, plan["source"].eqNullSafe(cut["_source"]), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_epochs", F.coalesce("_last", F.lit(-1.0)).alias("_last"),
        F.coalesce("_filler", F.lit(-1.0)).alias("_filler"))
    plan.write.parquet(f"{folder}/complete_plan")
    plan = spark.read.parquet(f"{folder}/complete_plan")

    sampled = (F.col("_key") <= F.col("_last")) | (F.col("_key") == F.col("_filler"))
    mixed = _keyed(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source"))
    return (mixed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc", F.col("_size").alias("size"), "source_size", "target",
                    (F.col("_epochs") + sampled.cast("int")).cast("int").alias("copies")))
