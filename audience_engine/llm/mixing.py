"""Mixing sources to target weights by their number of words.

Each source gets a share of all words by its weight, but never more than a few
times its own size; what it can't use goes to the others. A source then takes
documents in random order until its budget is used, to the word, and starts again
from the first document if the budget is larger than the source. Documents get
hash-random keys, are sorted by key within ranges of keys, and running sums over
the ranges give each document its place in its source; a source that holds most
rows is spread over thousands of ranges.

Null text has no words, takes part with size 0 and is never taken. A null source
is a source of its own. Rows that are repeated are mixed like different rows. An
empty table gives an empty mix. Other columns have no influence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.common import cut_lineage, words

# Ranges of hash keys per source: the top 12 bits of a signed 64-bit key.
RANGE_SHIFT = 52


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most_times: int) -> DataFrame:
    """Words to take per source, from rows of (source, size).

    Sources in code-point order, null last, get the weights in turn. The level at
    which budgets stand still is found with running sums over the sources, sorted by
    the weight-relative size at which they are full: sources below the level stop at
    ``most_times`` their size, the others get the level times their weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    all_rows = Window.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    return (per_source
            .withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight)
            .withColumn("cap", (F.col("source_size") * most_times).cast("double"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("full_before", F.sum("cap").over(by_room) - F.col("cap"))
            .withColumn("weight_left", F.sum("weight").over(all_rows)
                        - F.sum("weight").over(by_room) + F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(all_rows) - F.col("full_before")) / F.col("weight_left"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"),
                                              F.struct("room", "place", "level"))).over(all_rows)["level"])
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def take_words(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most_times: int = 3,
               also: Sequence[str] = ()) -> DataFrame:
    """How many words the mix takes of each row of (doc_id, source, size).

    Adds source_size, target and taken; taken counts repeated passes. Columns named in
    ``also`` tell rows with one id apart and are returned too.
    """
    rows = cut_lineage(sizes.select("doc_id", "source", "size", *also,
                                    F.xxhash64(F.lit("mix"), "doc_id").alias("key"))
                       .withColumn("range", F.shiftright("key", RANGE_SHIFT)))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    starts = ranges.select(
        F.col("source").alias("of"), F.col("range").alias("at"),
        (F.sum("in_range").over(Window.partitionBy("source").orderBy("range")) - F.col("in_range")).alias("start"))
    targets = source_targets(rows, weights, most_times).withColumnRenamed("source", "name")
    in_order = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *also) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (rows.withColumn("up_to", F.sum("size").over(in_order))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .join(targets, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("passes", passes)
            .withColumn("before", F.col("start") + F.col("up_to") - F.col("size"))
            .withColumn("last_pass", budget - F.col("passes") * F.col("source_size") - F.col("before"))
            .select("doc_id", "size", "source_size", "target", "source", *also,
                    (F.col("size") * F.col("passes")
                     + F.greatest(F.lit(0), F.least("size", "last_pass"))).cast("long").alias("taken")))


def leading_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text, joined by single spaces."""
    return F.array_join(F.slice(words(text), F.lit(1), n.cast("int")), " ")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_times: int = 3) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document appears once for each full pass that takes it. Where a source's
    budget ends inside a document, that last copy holds only the words that fit.
    A row is known by its id, source and text; equal rows share evenly what is taken
    of them.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_hash"))
    taken = (take_words(sizes, weights, most_times, also=["_hash"])
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_hash", F.col("size").alias("_size"))
             .agg(F.floor(F.sum("taken") / F.count("*")).alias("_taken")).filter("_taken > 0"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    text = F.when(left < F.col("_size"), leading_words(F.col("text"), left)).otherwise(F.col("text"))
    same = (docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"])
            & (F.xxhash64(docs["text"]) == taken["_hash"]))
    return docs.join(taken, same).withColumn("_copy", F.explode(copies)).withColumn("text", text).select(docs.columns)
