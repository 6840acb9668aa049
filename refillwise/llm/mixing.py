"""Mixes documents of several sources to target weights by weighted fair queueing.

The budget is shared among the sources by weight. No document is taken more
than ``max_repeats`` times, so a source can fill at most that many times its
own size; what it cannot fill is shared among the others by weight until all
shares fit.

The documents of a source queue in a seeded random order, once for each time
they may be taken. A document's virtual finish time is the number of words of
its source up to its own end, divided by the target of the source. Sorted by
that time over all sources, every stretch of the mix holds the sources in the
right proportions; the mix ends where its words reach the budget.

Running totals are taken within slices of the order and shifted by the totals
of the slices before. The number of slices grows with the square root of the
number of documents, and so does the largest slice, also where one source
holds most documents. All work is done by DataFrame functions.

Defined results: a null or empty text has no words and is never taken. A null
source is a source of its own. Sources without a positive weight get nothing.
Repeated rows count one by one. Other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillwise.llm.common import stored

SOURCE = ["unnamed", "name"]


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> list[Column]:
    """Two columns that name a source and are never null."""
    return [source.isNull().alias("unnamed"), F.coalesce(source, F.lit("")).alias("name")]


def slices(rows: int) -> int:
    """Bits of an order that cut ``rows`` rows into about as many slices as rows in each."""
    return max(1, math.ceil(math.log2(max(rows, 2)) / 2))


def source_sizes(docs: DataFrame) -> DataFrame:
    """Words and documents of each source of a sized table."""
    return docs.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"),
                                     F.count(F.lit(1)).alias("documents"))


def sized_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", seed: int = 42) -> DataFrame:
    """Id, source, size in words and random place of every document, written once."""
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    return stored(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.col(doc_id).alias("doc_id"), *source_key(F.col(source)),
                              word_count(F.col(text)).alias("size"), place.alias("place")), "sized")


def fair_targets(sources: DataFrame, budget: float | None = None, max_repeats: int = 3) -> DataFrame:
    """``sources`` with the ``target`` that each one's ``weight`` earns of the budget.

    The budget is the size of all sources unless it is given. Each step
    shares what the full sources leave; a source that is full stays so.
    """
    most, weight = F.col("source_size") * max_repeats, F.greatest("weight", F.lit(0)).cast("double")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = most <= F.lit(level) * weight
        filled, waiting = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, weight))).first()
        share = (budget - (filled or 0)) / waiting if waiting else level
        if share <= level:
            break
        level = share
    return sources.withColumn("target", F.coalesce(
        F.least(most.cast("double"), F.lit(level) * weight), F.lit(0.0)))


def queue(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Sized documents with their source's size and target and the words queued before them."""
    bits = slices(docs.count())
    cut = docs.withColumn("slice", F.shiftright("place", 64 - bits))
    before = Window.partitionBy(*SOURCE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (cut.groupBy(*SOURCE, "slice").agg(F.sum("size").alias("words"))
              .select(*SOURCE, "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
              .join(sources.select(*SOURCE, "source_size", "target"), SOURCE))
    within = (Window.partitionBy(*SOURCE, "slice").orderBy("place", "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return stored(cut.join(totals, [*SOURCE, "slice"]).withColumn("ahead", ahead)
                  .drop("slice", "earlier"), "queue")


def mix(queued: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The mix in its order: a row for every time that a document is taken.

    ``finish`` is the virtual finish time and ``turn`` counts how often the
    document was taken before. By time 1 every source has had its target, so
    nothing that would start later takes part.
    """
    begin = F.col("turn") * F.col("source_size") + F.col("ahead")
    turns = (queued.where("size > 0 and target > 0")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .where(begin < F.col("target"))
             .withColumn("finish", (begin + F.col("size")) / F.col("target")))
    budget = queued.select(*SOURCE, "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    parts = 1 << slices(queued.count())
    turns = turns.withColumn("part", F.least(F.floor(F.col("finish") * parts), F.lit(parts)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (turns.groupBy("part").agg(F.sum("size").alias("words"))
              .select("part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("part").orderBy("finish", "place", "doc_id", "row")
    reached = F.col("earlier") + F.sum("size").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (turns.join(totals, "part").withColumn("reached", reached)
            .where(F.col("reached") <= F.lit(budget) + 0.5)
            .select("row", "doc_id", *SOURCE, "size", "turn", "finish", "reached")
            .orderBy("finish", "reached"))


def words_taken(queued: DataFrame, mixed: DataFrame) -> DataFrame:
    """Queued documents with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = mixed.groupBy("row").agg(F.sum("size").alias("taken"))
    return queued.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
