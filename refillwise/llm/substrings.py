"""Removes long word sequences that a corpus already holds elsewhere.

Texts are compared by their windows of ``window`` consecutive words. A word is
removed if it lies in a window whose words also start earlier: in a document
with a smaller id, or further up in its own.

The repeated text is found as a compacted De Bruijn graph:

1. Each window has one anchor, the word group of the smallest hash inside it,
   so equal windows have equal anchors. Consecutive windows with one anchor
   form an edge; its neighbours in the text are the edges before and after.
2. Edges whose anchor occurs once are dropped. If all edges of an anchor hold
   the same windows and have the same neighbour on one side, the graph does not
   branch there. Edges joined in this way become one path, which every text
   that enters it holds whole, so paths are compared as single rows.
3. Edges at branching places, the ends of repeated spans, are read again and
   compared window by window.

The source of every repeat is its earliest coordinate (document, word), and
two independent hashes have to agree on it. Frequent edges, paths and windows
are combined before each shuffle.

Defined results: a null text has no words. Rows without an id keep their words
and are no source. Repeated rows have the same coordinates, so none of them is
earlier; each is cleaned alike. Existing columns named like the added ones are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import stored
from refillwise.llm.hashing import STEPS, group_hashes, mix, word_bounds, word_hashes

GROUP = 6
BATCH_ROWS = 100_000
PLACE = np.uint64((1 << 32) - 1)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word groups, and the place of each window's anchor."""
    size = min(GROUP, window)
    groups = group_hashes(words, size, STEPS[0])
    if len(words) < window:
        return groups, np.empty(0, dtype=np.int64)
    # The place in the low half makes the first of equal groups the smallest.
    least = (groups & ~PLACE) | np.arange(len(groups), dtype=np.uint64)
    width, span = window - size + 1, 1
    while span < width:
        ahead = min(span, width - span)
        least, span = np.minimum(least[:-ahead], least[ahead:]), span + ahead
    return groups, (least & PLACE).astype(np.int64)


def joined(texts: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Larger record batches from the columns that each text gives.

    A text gives its ``doc`` and ``version`` and arrays for the other ``names``.
    """
    held, rows = [], 0
    for text in texts:
        held.append(text)
        rows += len(text[-1])
        if rows >= BATCH_ROWS:
            yield _batch(held, names)
            held, rows = [], 0
    if rows:
        yield _batch(held, names)


def _batch(held: list[tuple], names: list[str]) -> pa.RecordBatch:
    doc, version, *columns = zip(*held)
    sizes = [len(c) for c in columns[0]]
    ids = [np.repeat(np.array(x, dtype=np.int64), sizes) for x in (doc, version)]
    return pa.RecordBatch.from_arrays([*map(pa.array, ids), *(pa.array(np.concatenate(c)) for c in columns)],
                                      names=["doc", "version", *names])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(batch.column("doc").to_pylist(), batch.column("version").to_pylist(),
                       *batch.columns[2:])


def edges(text: str, window: int) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor: anchor, links to both neighbours, start and size.

    A link hashes all windows of the run together with the neighbour's anchor,
    or with 0 at the end of the text.
    """
    words = word_hashes(text)
    groups, at = anchors(words[0], window)
    starts = np.flatnonzero(np.diff(at, prepend=-1) > 0)
    anchor = groups[at[starts]]
    held = np.add.reduceat(group_hashes(words[1], window, STEPS[1]), starts) if len(starts) else anchor
    around = mix(np.pad(anchor, 1))
    before, after = mix(held ^ around[:-2]), mix(held ^ around[2:])
    return (*(x.view(np.int64) for x in (anchor, before, after)), starts.astype(np.int32),
            np.diff(starts, append=len(at)).astype(np.int32))


def _edge_rows(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc, version, text in _rows(batches):
            yield doc, version, *edges(text.as_py(), window)

    return lambda batches: joined(found(batches), ["anchor", "before", "after", "start", "size"])


def _path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the repeated edges of each text to paths without branches."""
    def found() -> Iterator[tuple]:
        for doc, version, repeated in _rows(batches):
            columns = [np.asarray(repeated.values.field(i)) for i in range(5)]
            order = np.argsort(columns[0])
            start, size, anchor, one_before, one_after = (c[order] for c in columns)
            goes_on = (start[:-1] + size[:-1] == start[1:]) & one_after[:-1] & one_before[1:]
            heads = np.flatnonzero(np.concatenate([[True], ~goes_on]))
            yield (doc, version, anchor[heads],
                   np.add.reduceat(mix(anchor.view(np.uint64)), heads).view(np.int64), start[heads],
                   np.add.reduceat(size, heads, dtype=np.int32), ~(one_before | one_after)[heads])

    return joined(found(), ["first", "second", "start", "size", "branches"])


def _window_rows(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc, version, text, pieces in _rows(batches):
            start, size = (np.asarray(pieces.values.field(i)) for i in (0, 1))
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            keys = [group_hashes(w, window, step)[at].view(np.int64)
                    for w, step in zip(word_hashes(text.as_py()), STEPS)]
            yield doc, version, *keys, at.astype(np.int32)

    return lambda batches: joined(found(batches), ["first", "second", "start"])


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Runs of window starts that repeat earlier text.

    ``docs`` has ``doc`` (long), ``version`` (a hash of the text) and ``text``.
    Returns ``doc``, ``version``, ``start`` (word number) and ``size`` (windows).
    """
    texts = docs.where(F.col("doc").isNotNull() & F.col("text").isNotNull()) \
        .select("doc", "version", "text")
    found = stored(texts.mapInArrow(_edge_rows(window), "doc long, version long, anchor long, before long, "
                                                        "after long, start int, size int"), "edges")
    repeated = stored(found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("before") == F.max("before")).alias("one_before"),
        (F.min("after") == F.max("after")).alias("one_after")).where("n > 1").drop("n"), "repeated-edges")
    live = found.drop("before", "after").join(repeated, "anchor").groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "size", "anchor", "one_before", "one_after")).alias("edges"))
    paths = stored(live.mapInArrow(_path_rows, "doc long, version long, first long, second long, "
                                               "start int, size int, branches boolean"), "paths")

    key, place = ["first", "second"], F.struct("doc", "start")
    whole = paths.where("not branches")
    sources = (whole.groupBy(*key).agg(F.min(place).alias("source"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    copies = whole.join(sources, key).where(F.col("source") < place).select("doc", "version", "start", "size")

    others = paths.where("branches").groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "size")).alias("pieces"))
    windows = stored(texts.join(others, ["doc", "version"]).select("doc", "version", "text", "pieces")
                     .mapInArrow(_window_rows(window),
                                 "doc long, version long, first long, second long, start int"),
                     "windows")
    earliest = stored(windows.groupBy(*key).agg(F.min(place).alias("source"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "window-sources")
    single = (windows.join(earliest, key).where(F.col("source") < place)
              .select("doc", "version", "start", F.lit(1).alias("size")))
    return copies.unionAll(single)


CLEANED = "struct<text:string,n_words:long,n_removed:long>"


def _remover(window: int):
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, span in zip(texts, spans):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            starts, ends = word_bounds(np.frombuffer(raw, dtype=np.uint8))
            depth = np.zeros(len(starts) + 1, dtype=np.int64)
            if span.is_valid:
                first, size = (np.asarray(span.values.field(i)) for i in (0, 1))
                np.add.at(depth, first, 1)
                np.add.at(depth, first + size + window - 1, -1)
            kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
            words = [raw[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())]
            out.append({"text": b" ".join(words).decode("utf-8", "surrogatepass"),
                        "n_words": len(starts), "n_removed": len(starts) - len(kept)})
        return pa.array(out, type=pa.struct([("text", pa.string()), ("n_words", pa.int64()),
                                             ("n_removed", pa.int64())]))

    remove.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    return F.arrow_udf(remove, CLEANED)


def drop_repeated_spans(docs: DataFrame, window: int = 20, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` with the kept words joined by blanks, plus ``n_words`` and ``n_removed``."""
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc"),
                        F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    spans = stored(repeated_spans(keyed, window).groupBy("doc", "version")
                   .agg(F.collect_list(F.struct("start", "size")).alias("spans")), "spans")
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    whole = docs.select(F.struct(*columns).alias("row"), F.col(doc_id).cast("long").alias("doc"),
                        F.xxhash64(F.col(text)).alias("version"))
    cleaned = whole.join(spans, ["doc", "version"], "left").select(
        "row", _remover(window)(F.col("row").getField(text), F.col("spans")).alias("new"))
    return cleaned.select(*(F.col("new.text").alias(c) if c == text
                            else F.col("row").getField(c).alias(c) for c in columns),
                          "new.n_words", "new.n_removed")
