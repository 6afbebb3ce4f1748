"""Items whose descriptions have mostly the same words.

Comparing every temporary item with every catalog item would grow with the square of the catalog.  Two descriptions that share
at least a given part of their words must share one of their rarest words, so only items that meet in such a word are compared.
Items with equal words are compared once, as one set of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def description_words(description: Column) -> Column:
    """The distinct words of a description in lower case, sorted; null if it has none."""
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(description), r"\s+"), "")))
    return F.when(F.size(words) > 0, words)


def similar_word_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """All pairs of word sets (column ``words`` of both sides) that share at least ``least`` of their words: left, right, similarity."""
    sides = [side.select("words").where("words is not null").distinct() for side in (left, right)]
    frequency = sides[0].unionByName(sides[1]).select(F.explode("words").alias("word")).groupBy("word").count()

    def rarest(side: DataFrame, name: str) -> DataFrame:
        ranked = side.select("words", F.explode("words").alias("word")).join(frequency, "word").groupBy("words").agg(
            F.array_sort(F.collect_list(F.struct("count", "word"))).alias("ranked"))
        size = F.size("words")
        telling = F.slice("ranked", F.lit(1), size - F.ceil(size * least - 1e-9).cast("int") + 1)
        return ranked.select(F.col("words").alias(name), F.explode(F.transform(telling, lambda t: t["word"])).alias("word"))

    met = rarest(sides[0], "left").join(rarest(sides[1], "right"), "word")
    near = F.least(F.size("left"), F.size("right")) >= F.greatest(F.size("left"), F.size("right")) * least - 1e-9
    shared = F.size(F.array_intersect("left", "right"))
    similarity = shared / (F.size("left") + F.size("right") - shared)
    return met.where(near).select("left", "right").distinct().withColumn("similarity", similarity).where(F.col("similarity") >= least)


def suggest_items(temporary: DataFrame, canonical: DataFrame, least: float = 0.75) -> DataFrame:
    """For each temporary item the canonical one with the most similar description: item_id, suggested_id, similarity.

    Both sides have item_id, description and selling_price.  Ties go to the closest price, then to the smallest id; both are null if
    no item shares ``least`` of the words.
    """
    temporary, canonical = (side.select("item_id", "selling_price", description_words(F.col("description")).alias("words")) for side in (temporary, canonical))
    pairs = similar_word_sets(temporary, canonical, least)
    best = pairs.withColumn("most", F.max("similarity").over(Window.partitionBy("left"))).where("similarity = most")
    # Temporary and canonical items of each set in the order of their prices: the closest is the next one on either side.
    offered = (best.join(canonical.withColumnRenamed("words", "right"), "right")
               .groupBy(F.col("left").alias("words"), "selling_price").agg(F.min("item_id").alias("id"), F.first("similarity").alias("similarity")))
    offered = offered.select("words", "selling_price", F.struct("selling_price", "id", "similarity").alias("offer"), F.lit(None).cast("string").alias("item_id"))
    line = temporary.where("words is not null").select(
        "words", "selling_price", F.lit(None).cast(offered.schema["offer"].dataType).alias("offer"), "item_id").unionByName(offered)
    order = Window.partitionBy("words").orderBy("selling_price", F.col("item_id").isNotNull())

    def candidate(offer: Column) -> Column:
        return F.when(offer.isNotNull(), F.struct(F.abs(offer["selling_price"] - F.col("selling_price")).alias("away"), offer["id"].alias("id"),
                                                  offer["similarity"].alias("similarity")))

    below = F.last("offer", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("offer", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = line.withColumns({"below": below, "above": above}).where("item_id is not null").select(
        "item_id", F.least(candidate(F.col("below")), candidate(F.col("above"))).alias("best"))
    return temporary.select("item_id").join(found, "item_id", "left").select(
        "item_id", F.col("best.id").alias("suggested_id"), F.col("best.similarity").alias("similarity"))
