"""Mines the strongest collocations of each language by best-first branch and bound.

A phrase of 2 to 4 words is a candidate if it occurs often enough within
pieces of text between punctuation marks. Cutting it after its first k words
into parts that occur ``l`` and ``r`` times scores ``a / (l + r)``; the worst
cut counts. A candidate is dropped if a longer one around it occurs nearly as
often.

Phrases grow by one word at a time. Whatever begins with ``p`` occurs at most
as often as ``p``, so no phrase that begins with ``p`` scores above
``f(p) / (f(first word) + f(p))``; the same holds for endings. These bounds
decide what is worth counting: only phrases whose beginning and ending can
both still reach the current threshold of their language, and those one word
longer than a phrase that reached it, since they may drop it. The threshold
starts high, where about as many pairs of words reach it as are wanted twice
over. If enough phrases survive above it, nothing below can matter and the
language is settled, ties included. Otherwise the frontier is extended by a
lower threshold; at zero everything has been counted.

Counting reads whole texts in tasks that work on numbered words in numpy. They
skip phrases with the help of bit tables of fixed size. A bit table may let a
few phrases through that need no counting, but never holds one back, and all
counts and scores are exact.

Defined results: a null text is empty and a null language is ``und``. Repeated
rows count one by one. Words never span pieces or documents. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from refillwise.llm.common import stored

SCALE = 2_000_000
LONGEST = 4
FILTER_BITS = 26
SLICE_BYTES = 1_500_000
BATCH_ROWS = 1000
PHRASE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("code", pa.int64()), ("f", pa.int64())])
PHRASE_TYPE = "lang string, phrase string, code long, f long"

BREAK, BLANK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BLANK[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a few texts as numbers, with the piece each one lies in."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        empty, line_end = (pa.scalar(s, pa.large_string()) for s in ("", "\n"))
        texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), empty, line_end)
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
        data = LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]]
        broken = BREAK[data]
        inside = ~(broken | BLANK[data])
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        start, stop = edge[::2], edge[1::2]
        self.piece = np.cumsum(broken, dtype=np.int32)[start]
        offsets = np.concatenate([[0], np.cumsum(stop - start)]).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
            None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.names = words.dictionary
        self.word = words.indices.to_numpy().astype(np.int64)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().astype(np.int64)[
            np.searchsorted(ends[1:] - ends[0], start, side="right")]
        hashed = pd.util.hash_array(np.array(self.names.to_pylist(), dtype=object), categorize=False)
        self.hashed = hashed[self.word]
        self.lang_hash = pd.util.hash_array(np.array(self.langs.to_pylist(), dtype=object),
                                            categorize=False)[self.lang]

    def places(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words begin."""
        n = max(len(self.word) - length + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1:])

    def codes(self, at: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of the language and words of the phrases that begin at ``at``."""
        code = self.lang_hash[at]
        for i in range(length):
            code = (code ^ self.hashed[at + i]) * MIX
            code ^= code >> np.uint64(29)
        return code

    def count(self, at: np.ndarray, length: int) -> pa.RecordBatch:
        """Each different phrase that begins at ``at``, with its number of occurrences."""
        key = self.lang[at]
        for i in range(length):
            key, _ = pd.factorize(key * len(self.names) + self.word[at + i])
        order = np.zeros(key.max(initial=-1) + 1, dtype=np.int64)
        order[key] = at
        parts = [self.names.take(pa.array(self.word[order + i])) for i in range(length)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) \
            if length > 1 else parts[0]
        return pa.RecordBatch.from_arrays([
            self.langs.take(pa.array(self.lang[order])).cast(pa.string()),
            phrase.cast(pa.large_string()).cast(pa.string()),
            pa.array(self.codes(order, length).astype(np.int64)),
            pa.array(np.bincount(key, minlength=len(order)))], schema=PHRASE)


def bit_table(phrases: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A table of ``2 ** bits`` bits in which the bits of all ``phrases`` are set."""
    place = F.col("code").bitwiseAND((1 << bits) - 1)
    rows = (phrases.select(F.shiftright(place, 6).cast("int").alias("slot"),
                           F.call_function("shiftleft", F.lit(1).cast("long"),
                                           place.bitwiseAND(63).cast("int")).alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bit")).toArrow())
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[rows.column("slot").to_numpy()] = rows.column("bit").to_numpy().view(np.uint64)
    return table


def held(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(64 * len(table) - 1)
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def worth_counting(words: Words, length: int, tables: dict[str, np.ndarray]) -> np.ndarray:
    """Places of the phrases that may be candidates of interest."""
    at = words.places(length)
    if length == 1:
        return at
    first, last = words.codes(at, length - 1), words.codes(at + 1, length - 1)
    if length == 2:
        return at[held(tables["frequent"], first) & held(tables["frequent"], last)]
    begins, ends = held(tables["begins"], first), held(tables["ends"], last)
    if length == 3:
        # Parts of longer phrases count as well, so one promising end is enough.
        both = held(tables["frequent"], first) & held(tables["frequent"], last)
        return at[both & (begins | ends)]
    return at[begins & ends | held(tables["reached"], first) | held(tables["reached"], last)]


def count_phrases(docs: DataFrame, length: int, tables: dict[str, np.ndarray]) -> DataFrame:
    """Occurrences of the phrases of ``length`` words that ``tables`` let through."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0, append=-1))
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start < stop:
                    part = batch.slice(start, stop - start)
                    words = Words(part.column("text"), part.column("lang"))
                    yield words.count(worth_counting(words, length, shared.value), length)

    return (docs.mapInArrow(count, PHRASE_TYPE).groupBy("lang", "phrase")
            .agg(F.first("code").alias("code"), F.sum("f").alias("f")))


def ratio(a: str, total: Column) -> Column:
    """``floor(2000000 * a / total)``, exact also where the product passes 64 bits."""
    product = (F.col(a).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)"))
    return F.call_function("div", product, total.cast("decimal(20,0)"))


def scored(phrases: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """``phrases`` with the parts ``l`` and ``r`` and the score of the worst cut.

    Phrases with a part that is not among ``parts`` are left out.
    """
    words, k = F.split("phrase", " "), F.col("k")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(length - 1))))
            .withColumns({"first": F.array_join(F.slice(words, F.lit(1), k), " "),
                          "rest": F.array_join(F.slice(words, k + 1, F.lit(length) - k), " ")}))
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    found = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    found = found.withColumn("cut", F.struct(ratio("f", F.col("l") + F.col("r")).alias("score"), "k", "l", "r"))
    worst = (found.groupBy("lang", "phrase", "code", "f")
             .agg(F.min("cut").alias("cut"), F.count(F.lit(1)).alias("cuts")))
    return worst.where(F.col("cuts") == length - 1).select("lang", "phrase", "code", "f", "cut.score",
                                                           "cut.l", "cut.r")


def with_bounds(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The best scores that phrases beginning or ending with each phrase can reach."""
    def side(name: str, word: Column) -> DataFrame:
        return words.select("lang", F.col("phrase").alias(name), F.col("f").alias(f"f_{name}"))
    split = F.split("phrase", " ")
    return (phrases.withColumns({"head": F.get(split, F.lit(0)), "tail": F.element_at(split, -1)})
            .join(side("head", split), ["lang", "head"]).join(side("tail", split), ["lang", "tail"])
            .select(*phrases.columns, ratio("f", F.col("f_head") + F.col("f")).alias("begin_bound"),
                    ratio("f", F.col("f_tail") + F.col("f")).alias("end_bound")))


def thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language, a score that about ``wanted`` pairs of words reach; 0 if there are fewer."""
    steps = pairs.groupBy("lang", (F.col("score") / 1000).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("pairs"))
    above = Window.partitionBy("lang").orderBy(F.desc("step"))
    reached = steps.withColumn("reached", F.sum("pairs").over(above))
    return reached.groupBy("lang").agg(F.coalesce(F.max(
        F.when(F.col("reached") >= wanted, F.col("step") * 1000)), F.lit(0)).alias("threshold"))


def collocations(docs: DataFrame, limit: int = 2000, least: int = 30, cover: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``limit`` best phrases of each language that no longer phrase covers.

    A candidate occurs ``least`` times or more; a longer candidate covers it
    with ``cover`` percent of its occurrences. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    often = F.col("f") >= least
    every_word = stored(count_phrases(docs, 1, {}), "words", BATCH_ROWS)
    totals = every_word.groupBy("lang").agg(F.sum("f").alias("n"))
    words = every_word.where(often)
    pairs = count_phrases(docs, 2, {"frequent": bit_table(words)}).where(often)
    pairs = stored(with_bounds(scored(stored(pairs, "pairs", BATCH_ROWS), words, 2), words), "scored-pairs")
    frequent, wanted, settled, left = bit_table(pairs), 2 * limit, [], docs
    while True:
        found = survivors(left, words, pairs, thresholds(pairs, wanted), frequent, least, cover)
        found = stored(found, "survivors")
        state = (thresholds(pairs, wanted).join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")),
                                                "lang", "left")
                 .where((F.col("threshold") > 0) & (F.coalesce("found", F.lit(0)) < limit)))
        open_langs = [r["lang"] for r in state.select("lang").collect()]
        settled.append(found.where(~F.col("lang").isin(open_langs)) if open_langs else found)
        if not open_langs:
            break
        wanted *= 8
        left = left.where(F.col("lang").isin(open_langs))
        pairs = pairs.where(F.col("lang").isin(open_langs))
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = result.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def survivors(docs: DataFrame, words: DataFrame, pairs: DataFrame, lowest: DataFrame,
              frequent: np.ndarray, least: int, cover: int) -> DataFrame:
    """All phrases that reach the threshold of their language and that no longer one covers."""
    often, reached = F.col("f") >= least, F.col("score") >= F.col("threshold")
    begins, ends = (F.col(c) >= F.col("threshold") for c in ("begin_bound", "end_bound"))
    pairs = pairs.join(F.broadcast(lowest), "lang")
    triples = stored(count_phrases(docs, 3, {
        "frequent": frequent, "begins": bit_table(pairs.where(begins)),
        "ends": bit_table(pairs.where(ends))}).where(often), "triples", BATCH_ROWS)
    bounds = with_bounds(triples, words).join(F.broadcast(lowest), "lang")
    top_triples = stored(scored(triples, words.unionByName(pairs.select(words.columns)), 3)
                         .join(F.broadcast(lowest), "lang").where(reached), "top-triples")
    quads = stored(count_phrases(docs, 4, {
        "begins": bit_table(bounds.where(begins)), "ends": bit_table(bounds.where(ends)),
        "reached": bit_table(top_triples)}).where(often), "quads", BATCH_ROWS)
    parts = words.unionByName(pairs.select(words.columns)).unionByName(triples)
    top_quads = scored(quads, parts, 4).join(F.broadcast(lowest), "lang").where(reached)
    columns = ["lang", "phrase", "f", "l", "r", "score"]
    top = (pairs.where(reached).select(columns).unionByName(top_triples.select(columns))
           .unionByName(top_quads.select(columns)))
    # A phrase covered by one two words longer is also covered by one between them.
    split = F.split("phrase", " ")
    inner = F.explode(F.array(F.array_join(F.slice(split, F.lit(1), F.size(split) - 1), " "),
                              F.array_join(F.slice(split, F.lit(2), F.size(split) - 1), " ")))
    around = (triples.unionByName(quads).select("lang", inner.alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= cover * F.col("f")
    return (top.join(around, ["lang", "phrase"], "left").where(~covered)
            .select("lang", "phrase", F.col("f").alias("a"), "l", "r", "score"))
