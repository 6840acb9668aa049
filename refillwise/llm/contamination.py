"""Finds benchmark passages inside training documents.

A passage is a window of ``window`` consecutive words of a benchmark item; an
item with fewer words is one window. Words are runs of letters, digits and
non-ASCII characters with A-Z lower-cased. A document word is hit when it lies
inside any occurrence of a window.

An occurrence must hold every word of its window, so its rarest word is a
sufficient prefix to join on. The words of all windows are counted over the
whole corpus; each window then joins the documents on its rarest word only.
The offset of that word bounds where the window can start, the second rarest
word must stand at its own place, and the few candidates left are compared
word for word with a slice of the document as long as the window.

The windows are broadcast in blocks of at most ``block_bytes``, whatever the
size of the benchmark, and documents never leave their task before matching.

Defined results: a null text has no words and no hits. Items without words
never match. Repeated document rows each get their result; repeated items
count by their distinct ids. Columns named like the added ones are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import ascii_lower, content_key, split_words, stored

BLOCK_BYTES = 64 << 20


def benchmark_windows(benchmark: DataFrame, window: int = 13, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Distinct windows: ``words`` (array) and ``items``, the ids holding them."""
    # The one-element explode makes Spark split each text once, not per window.
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"),
        F.explode(F.array(split_words(ascii_lower(F.col(text))))).alias("all"))
    length = F.least(F.lit(window), F.size("all"))
    starts = F.sequence(F.lit(1), F.size("all") - length + 1)
    return (items.where(F.size("all") > 0)
            .select("item", F.explode(F.transform(
                starts, lambda i: F.slice("all", i, length))).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def _document_words(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    row_a, row_b = content_key(F.col(doc_id), F.col(text))
    words = docs.select(row_a.alias("row_a"), row_b.alias("row_b"),
                        split_words(F.col(text)).alias("text_words"))
    return words.select("*", F.posexplode("text_words").alias("position", "word")) \
        .withColumn("word", ascii_lower(F.col("word")))


def _word_counts(words: DataFrame, windows: DataFrame) -> DataFrame:
    """How often each word of the windows occurs in the documents."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    return words.select("word").join(F.broadcast(vocabulary), "word") \
        .groupBy("word").agg(F.count("*").alias("count"))


def _prefixes(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window with its rarest and second rarest word and their offsets."""
    by_word = (windows.select("words", "items", F.posexplode("words").alias("offset", "word"))
               .join(counts, "word")
               .groupBy("words")
               .agg(F.first("items").alias("items"),
                    F.sort_array(F.collect_list(F.struct("count", "offset", "word"))).alias("rare")))
    # A window with a word that no document holds cannot occur.
    possible = by_word.where(F.size("rare") == F.size("words"))
    first, second = F.col("rare")[0], F.element_at("rare", F.least(F.lit(2), F.size("rare")))
    return possible.select(
        first["word"].alias("word"), first["offset"].alias("offset"),
        second["word"].alias("next_word"), second["offset"].alias("next_offset"),
        F.size("words").alias("length"), F.concat_ws(" ", "words").alias("passage"), "items")


def _occurrences(words: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    # Spark may evaluate the slice before the bounds below have dropped the row.
    found = F.slice("text_words", F.greatest(start + 1, F.lit(1)), F.col("length"))
    return (words.join(F.broadcast(prefixes), "word")
            .where((start >= 0) & (start + F.col("length") <= F.size("text_words")))
            .where(ascii_lower(F.get("text_words", start + F.col("next_offset")))
                   == F.col("next_word"))
            .where(ascii_lower(F.concat_ws(" ", found)) == F.col("passage"))
            .select("row_a", "row_b", start.alias("start"),
                    (start + F.col("length")).alias("stop"), "items"))


def _covered(spans: Column) -> Column:
    """Number of positions that lie in at least one of the sorted spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["total"] + F.greatest(F.lit(0), span["stop"]
                                        - F.greatest(span["start"], done["reach"]))).alias("total"),
            F.greatest(done["reach"], span["stop"]).alias("reach")))["total"]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       min_share: float = 0.05, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what they share with the benchmark.

    Adds ``n_words``, ``n_hit``, ``items`` (sorted ids of the items found) and
    ``contaminated``: some word is hit, and at least ``min_share`` of all.
    """
    windows = stored(benchmark_windows(benchmark, window, item_id, item_text), "windows")
    size = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "words")))).first()[0] or 0
    blocks = 1 + size // block_bytes
    words = _document_words(docs, doc_id, text)
    hits = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        counts = stored(_word_counts(words, part), "word-counts")
        hits.append(_occurrences(words, _prefixes(part, counts)))
    found = (reduce(DataFrame.unionAll, hits).groupBy("row_a", "row_b")
             .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
                  F.collect_set("items").alias("items"))
             .select("row_a", "row_b", _covered(F.col("spans")).alias("hit"),
                     F.array_sort(F.array_distinct(F.flatten("items"))).alias("found")))

    added = ("n_words", "n_hit", "items", "contaminated")
    columns = [c for c in docs.columns if c.lower() not in added]
    row_a, row_b = content_key(F.col(doc_id), F.col(text))
    n_words, n_hit = F.col("n_words"), F.coalesce("hit", F.lit(0).cast("long"))
    whole = docs.select(*(F.col(c).alias(f"doc {c}") for c in columns),
                        F.size(split_words(F.col(text))).cast("long").alias("n_words"),
                        row_a.alias("row_a"), row_b.alias("row_b"))
    return whole.join(found, ["row_a", "row_b"], "left").select(
        *(F.col(f"`doc {c}`").alias(c) for c in columns), n_words, n_hit.alias("n_hit"),
        F.coalesce("found", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= n_words * min_share)).alias("contaminated"))
