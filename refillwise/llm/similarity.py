"""Finds texts whose sets of word groups overlap, without comparing all pairs.

A text is the set of its groups of five consecutive words (lower-cased; a
shorter text is one group). Two different texts are linked when the Jaccard
similarity of their sets is at least ``threshold``. Texts with equal sets, which
differ in case, punctuation or blanks only, are searched as one and counted as
many.

The search is a chosen-path join (Christiani, Pagh and Sivertsen, "Scalable
and robust set similarity join"):

1. Each set becomes a sketch of minhash tokens, which two sets share in
   proportion to their similarity.
2. All sets of a bucket draw the same few token positions. Sets with equal
   tokens there move on together, into a bucket of their own. Small buckets are
   compared by brute force, larger ones split again.
3. Runs with other draws repeat this until a pair at the threshold is found
   with probability ``recall``. A large bucket that hardly shrinks when it
   splits holds near copies of one text, most of them linked to each other; it
   is compared in random parts, which link up over the runs.
4. The sketches only propose neighbourhoods. Links between two neighbourhoods
   are found without chance: linked sets share most groups, so they also share
   some of their first ones in any fixed order (Chaudhuri, Ganti and Kaushik, "A
   primitive operator for similarity joins in data cleaning"). Few sets share
   that many with another neighbourhood; these are compared wherever they share
   one of their rarest groups, and neighbourhoods with a link become one.
5. Inside each neighbourhood the full sets are compared exactly, in blocks of
   bounded size. A task reports how many links a text has there and one link that
   connects it, never all pairs.

So every link is found; ``recall`` only sets how many the sketches leave to the
fourth step.

Defined results: a text without words (or null) is linked to none. Rows
without an id belong to a class like others but do not name it. Repeated rows
are copies. Existing columns named like the added ones are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import stored
from refillwise.llm.components import connected_components
from refillwise.llm.hashing import MARKS, STEPS, group_hashes, mix, word_hashes

TOKENS = 64
SMALL = 64
DEPTH = 16
BLOCK = 256
TURNS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * STEPS[0]) | np.uint64(1)


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the groups of ``size`` words of a text."""
    words = word_hashes(text, MARKS, lower=True, steps=STEPS[:1])[0]
    return np.unique(group_hashes(words, min(size, max(1, len(words))), STEPS[1]))


def minhashes(groups: np.ndarray) -> np.ndarray:
    """The upper half of the least product of each turn with any group."""
    parts = range(0, len(groups), 1024)
    least = [(groups[a:a + 1024, None] * TURNS).min(axis=0) for a in parts]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32)


def search_effort(threshold: float, recall: float, depth: int = 3) -> tuple[int, int]:
    """Tokens that two sketches must share to be proposed, and runs to make.

    Together they miss a pair at the threshold with a chance of at most
    ``1 - recall``. Half of that may go to pairs whose sketches share too few
    tokens, which no further run would find. The other pairs share a bucket at
    ``depth`` the more rarely, the fewer tokens they have in common.
    """
    if not recall < 1:
        raise ValueError("recall must be below 1")
    shared = range(TOKENS + 1)
    chance = [math.comb(TOKENS, n) * threshold ** n * (1 - threshold) ** (TOKENS - n) for n in shared]
    least = next(n for n in shared if sum(chance[:n + 1]) > (1 - recall) / 2)
    apart = []
    for n in shared:
        found = 1.0
        for _ in range(depth):
            found = 1 - math.exp(-found * n / (threshold * TOKENS))
        apart.append(1 - found)
    runs = 1
    while sum(chance[:least]) + sum(chance[n] * apart[n] ** runs for n in shared[least:]) > 1 - recall:
        runs += 1
    return least, runs


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()),
                                    pa.array(np.concatenate([*sets, np.empty(0, np.int64)])))


def least_common(size: int, threshold: float) -> int:
    """Groups that a set of ``size`` groups shares at least with any set linked to it."""
    return math.ceil(threshold * size * (1 - 1e-12))


def least_early(size: int, threshold: float) -> int:
    """Groups that two linked sets of at least ``size`` groups share among their first ones."""
    return 1 + (least_common(size, threshold) - 1) // 8


def first_groups(groups: np.ndarray, threshold: float) -> np.ndarray:
    """The first groups of a set, of which any linked set has some among its own first."""
    n = len(groups)
    return groups[:n - least_common(n, threshold) + least_early(n, threshold)] if n else groups


def _sketch_rows(size: int, threshold: float):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches, firsts, needed = [], [], [], []
            for text in batch.column("text"):
                groups = shingles(text.as_py() or "", size)
                nodes.append(xxhash.xxh3_64_intdigest(groups.tobytes()) - (1 << 63)
                             if len(groups) else None)
                sketches.append(minhashes(groups).tobytes() if len(groups) else b"")
                firsts.append(first_groups(groups, threshold).view(np.int64))
                needed.append(least_early(least_common(len(groups), threshold), threshold))
            yield pa.RecordBatch.from_arrays(
                [batch.column("version"), pa.array(nodes, type=pa.int64()),
                 pa.array(sketches, type=pa.binary()), _lists(firsts), pa.array(needed, type=pa.int32())],
                names=["version", "node", "sketch", "firsts", "needed"])

    return sketch


def _split_rows(threshold: float, seeds: list[int]):
    """Move each set on to the buckets of the tokens that its bucket draws."""
    chance = np.uint64(int(2 ** 64 / (threshold * TOKENS)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()),
                                     dtype=np.uint32).reshape(-1, TOKENS)
            nodes = batch.column("node").to_numpy()
            paths = batch.column("path").to_numpy().view(np.uint64)
            sizes = batch.column("n").to_numpy()
            for seed in seeds:
                at = mix(paths + np.uint64(seed))
                row, token = np.nonzero(mix(at[:, None] ^ TURNS) < chance)
                after = mix(mix(at[row] ^ TURNS[token]) + sketches[row, token])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(after.view(np.int64)), pa.array(nodes[row]), pa.array(sizes[row])],
                    names=["path", "node", "above"])

    return split


def by_key(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a sorted stream of batches, one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if a and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its component."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _propose_rows(least: int):
    """Compare the sketches of each small bucket; link each set to its local root."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for bucket in by_key(batches, ["path"]):
            if bucket.num_rows < 2:
                continue
            sketches = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()),
                                     dtype=np.uint32).reshape(-1, TOKENS)
            nodes = bucket.column("node").to_numpy()
            alike = np.stack([(sketches == s).sum(axis=1) for s in sketches]) >= least
            root = roots(alike)
            linked = root != np.arange(len(root))
            a.append(nodes[linked])
            b.append(nodes[root[linked]])
            if len(a) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)],
                                                 names=["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)],
                                             names=["a", "b"])

    return propose


def _groups(rows: DataFrame, keys: list[str], task: Callable, schema: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, schema)


def neighbourhoods(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Sets (``node``, ``sketch``) that may be linked: ``node`` and ``root``."""
    least, runs = search_effort(threshold, recall)
    seeds = [int(x) for x in mix(np.arange(runs, dtype=np.uint64) + STEPS[1])]
    start = F.lit(0).cast("long")
    alive = sets.select("node", "sketch", start.alias("path"), start.alias("n"))
    proposed = None
    for depth in range(DEPTH):
        moved = stored(alive.mapInArrow(_split_rows(threshold, seeds if depth == 0 else [depth]),
                                        "path long, node long, above long"), "buckets")
        dense = F.lit(depth == DEPTH - 1) | (F.count("*") >= threshold * F.max("above")) & (
            F.max("above") > 0)
        sizes = stored(moved.groupBy("path").agg(
            F.count("*").alias("n"), ((F.count("*") <= SMALL) | dense).alias("ready"))
            .where("n > 1"), "sizes")
        sized = moved.select("path", "node").join(sizes, "path")
        parts = F.ceil(F.col("n") / SMALL)
        ready = sized.where("ready").select(
            F.when(parts > 1, F.xxhash64("path", F.pmod(F.xxhash64("node", "path"), parts)))
            .otherwise(F.col("path")).alias("path"), "node")
        links = stored(_groups(ready.join(sets, "node"), ["path"], _propose_rows(least),
                               "a long, b long").distinct(), "proposed")
        proposed = links if proposed is None else proposed.unionAll(links)
        if sizes.where("not ready").isEmpty():
            break
        alive = sized.where("not ready").select("path", "node", "n").join(sets, "node")
    return connected_components(proposed)


def _compare_rows(threshold: float):
    """Exact links between the sets of one block, or between those of two blocks.

    ``links`` counts the texts that have a linked set.
    """
    def links(tokens: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(t) for t in tokens], dtype=float)
        flat, owner = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), sizes.astype(int))
        _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        common = count[column] > 1
        column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
        shared = np.zeros((len(tokens), len(tokens)))
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            a, b = np.searchsorted(column, (low, low + 8192))
            part = np.zeros((len(tokens), 8192), dtype=np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            shared += part @ part.T
        out = shared >= threshold * (sizes[:, None] + sizes - shared) * (1 - 1e-12)
        np.fill_diagonal(out, False)
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, ["root", "low", "high"]):
            nodes, blocks = (group.column(c).to_numpy() for c in ("node", "block"))
            texts = group.column("texts").to_numpy()
            linked = links([np.asarray(x.values) for x in group.column("tokens")])
            if group.column("low")[0] != group.column("high")[0]:
                linked &= blocks[:, None] != blocks
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[roots(linked)]),
                 pa.array(linked @ texts)], names=["node", "near", "links"])

    return compare


def _tokens(size: int) -> Callable[[Column | str], Column]:
    def tokens(texts: pa.Array) -> pa.Array:
        return _lists([shingles(t.as_py() or "", size).view(np.int64) for t in texts])

    tokens.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(tokens, "array<long>")


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each ``root``: ``node``, a set ``near`` it and its ``links`` there.

    ``members`` has ``root``, ``node``, ``texts``, ``block``, ``blocks`` and ``tokens``.
    """
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = members.select("root", "node", "texts", "block", "tokens", other.alias("other")).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "texts", "block", "tokens")
    return _groups(pairs, ["root", "low", "high"], _compare_rows(threshold),
                   "node long, near long, links long")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (``root``, ``node``) with the ``block`` of each and the ``blocks`` of its root."""
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return members.join(stored(blocks, "blocks"), "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))


def _in_several(rows: DataFrame) -> DataFrame:
    """Tokens that sets of more than one neighbourhood have, and in how many sets."""
    return rows.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.count("*").alias("n")).where("low < high").select("token", "n")


def links_between(texts: DataFrame, sets: DataFrame, near: DataFrame, threshold: float,
                  size: int) -> DataFrame:
    """Linked sets (``node``, ``near``) that connect the neighbourhoods with a link between them."""
    placed = sets.join(near, "node", "left").withColumn("root", F.coalesce("root", "node"))
    early = placed.select("node", "root", F.explode("firsts").alias("token"))
    hits = (early.join(stored(_in_several(early), "early-groups"), "token")
            .groupBy("node").agg(F.count("*").alias("hits")))
    close = stored(placed.join(hits, "node").where("hits >= needed").select("node", "root", "version"), "close")
    whole = stored(texts.join(close, "version").dropDuplicates(["node"])
                   .select("node", "root", _tokens(size)("text").alias("tokens")), "close-sets")

    words = whole.select("node", "root", F.explode("tokens").alias("token"))
    common = (words.join(stored(_in_several(words), "common-groups"), "token").groupBy("node", "root")
              .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("common")))
    least = F.ceil(F.size("tokens") * F.lit(threshold * (1 - 1e-12))).cast("int")
    spare = F.size("common") - least
    rare = stored(common.join(whole.select("node", "tokens"), "node").where(spare >= 0).select(
        "node", "root", F.explode(F.slice("common", F.lit(1), spare + 1)).alias("word"))
        .select("node", "root", "word.token"), "rare-groups")
    meeting = rare.join(_in_several(rare).select("token"), "token").select(F.col("token").alias("root"), "node")
    members = in_blocks(stored(meeting, "meeting")).join(whole.select("node", "tokens"), "node")
    return exact_links(members.withColumn("texts", F.lit(1).cast("long")), threshold) \
        .where("node != near").select("node", "near").distinct()


def similarity_classes(docs: DataFrame, threshold: float = 0.8, size: int = 5,
                       recall: float = 0.995, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` with ``class_id``, ``n_links`` and ``is_first``.

    ``class_id`` is the smallest id among all texts linked directly or through
    others; ``n_links`` counts the different texts that this one is linked to.
    ``is_first`` marks the document that gives its class the id.
    """
    texts = docs.select(F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    coded = stored(texts.mapInArrow(_sketch_rows(size, threshold), "version long, node long, sketch binary, "
                                    "firsts array<long>, needed int")
                   .where("node is not null").dropDuplicates(["version", "node"]), "sketches")
    sets = stored(coded.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("sketch", "firsts", "needed")),
        F.min("version").alias("version"), F.count("*").alias("texts")), "sets")
    near = stored(neighbourhoods(sets.select("node", "sketch"), threshold, recall), "near")
    between = stored(links_between(texts, sets.select("node", "version", "firsts", "needed"), near,
                                   threshold, size), "links-between")
    if not between.isEmpty():
        near = stored(connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b"))
                                           .unionAll(between)), "near")

    member = in_blocks(near).join(sets.select("node", "version", "texts"), "node")
    one_text = texts.join(member, "version").dropDuplicates(["node"]) \
        .select("root", "node", "texts", "block", "blocks", _tokens(size)("text").alias("tokens"))
    links = stored(exact_links(one_text, threshold), "links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    same_set = sets.where("texts > 1").select("node", (F.col("texts") - 1).alias("links"))
    counts = (links.select("node", "links").unionAll(same_set)
              .groupBy("node").agg(F.sum("links").alias("n_links")))
    found = coded.select("version", "node").join(
        counts.join(classes, "node", "left"), "node", "left").select(
        "version", F.coalesce("root", "node").alias("root"), "n_links")

    added = ("class_id", "n_links", "is_first")
    columns = [c for c in docs.columns if c.lower() not in added]
    keyed = docs.select(F.xxhash64(text).alias("version"), F.col(doc_id).alias("doc"))
    known = stored(found, "classes")
    firsts = stored(keyed.groupBy("version").agg(F.min("doc").alias("doc")).join(known, "version")
                    .groupBy("root").agg(F.min(F.when(F.col("doc").isNotNull(),
                                                      F.struct("doc", "version"))).alias("first")),
                    "class-names")
    result = known.join(firsts, "root").select("version", "n_links", "first")
    own_id = F.col("row").getField(doc_id)
    is_first = (own_id == F.col("first.doc")) & (F.col("version") == F.col("first.version"))
    return (docs.select(F.struct(*columns).alias("row"), F.xxhash64(text).alias("version"))
            .join(result, "version", "left")
            .select(*(F.col("row").getField(c).alias(c) for c in columns),
                    F.coalesce("first.doc", own_id).alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.when(F.col("first").isNull(), F.lit(True))
                    .otherwise(F.coalesce(is_first, F.lit(False))).alias("is_first")))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5,
                     recall: float = 0.995, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One document of each class; repeated rows stay once, texts without words stay."""
    found = similarity_classes(docs, threshold, size, recall, doc_id, text)
    return found.where("is_first").select(*docs.columns).dropDuplicates([doc_id, text])
