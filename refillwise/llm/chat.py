"""Formats conversations for training and packs them as prefix trees.

A turn is written as ``### role``, a line break, its text and ``</turn>``.
These marks are escaped inside roles and texts, so the turns can be read back
exactly. Strings of the vocabulary's control tokens, such as the end of a text,
are encoded as ordinary text, so no turn can produce such a token.

Conversations that begin with the same turns share them. Conversations are
sorted by their turns over the whole cluster; each task merges neighbours into
trees and writes packs of at most ``max_tokens`` tokens. A pack lists its
nodes (one per distinct turn path) depth-first, each one's tokens once. The
position of a token counts from the start of its own conversation. A token may
attend to earlier tokens of its node and to the node's ancestors, which are
given as intervals of the pack. A tree that fills a pack goes on in the next
one, which repeats the turns above; so even a start that a large share of
all conversations has in common is spread over many tasks.

Defined results: a null text or role is empty; rows of one conversation are
ordered by turn, then role and text, and repeated rows stay. Rows without a
conversation id form one conversation. A conversation longer than a pack gets
a longer pack. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm import bpe

MAX_TOKENS = 32_768
# Equal conversations add no tokens, so a pack is also full with this many of them.
MAX_CONVERSATIONS = 4096
# Packs to a file: Spark decodes up to 4096 rows of a file at once, whatever their length.
FILE_PACKS = 64
# Formatted text that a task holds before it hands it on.
READ_CHARS = 4_000_000
MARKS = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t", "\n": "\\n"}
UNMARK = {code: mark for mark, code in MARKS.items()}
TURN = re.compile(r"### ([^\n]*)\n(.*?)</turn>\n", re.DOTALL)
SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
PACK = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
    ("loss", pa.list_(pa.bool_())),
    ("nodes", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()),
                                  ("attends", pa.list_(SPAN))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))])
PACK_TYPE = ("tokens array<int>, positions array<int>, loss array<boolean>, "
             "nodes array<struct<start:int,stop:int,attends:array<struct<start:int,stop:int>>>>, "
             "conversations array<struct<conv_id:long,node:int>>")
READ = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("loss_text", pa.string())])
READ_TYPE = ("conv_id long, formatted string, turns array<struct<role:string,text:string>>, "
             "loss_text string")


def escape(text: str, line: bool = False) -> str:
    """Replace the template's marks (and line breaks, for a role) by codes."""
    return re.sub(r"\\|###|</turn>" + ("|\n" if line else ""), lambda m: MARKS[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\htn]", lambda m: UNMARK[m[0]], text)


def turn_pieces(role: str, text: str) -> tuple[str, str, str]:
    """A formatted turn: head, text and end mark."""
    return f"### {escape(role, line=True)}\n", escape(text), "</turn>\n"


class Pack:
    """The prefix tree of one pack while it is filled."""

    def __init__(self):
        self.tokens: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        # The turns of the last conversation: (role, text), node and depth at its end.
        self.path: list[tuple[tuple[str, str], int, int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns equal those of the last conversation."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]],
            coded: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Append a conversation; ``coded`` has the tokens of its new turns."""
        del self.path[len(turns) - len(coded):]
        for turn, (tokens, loss) in zip(turns[len(self.path):], coded):
            _, parent, depth = self.path[-1] if self.path else (None, -1, 0)
            attends = []
            if parent >= 0:
                above = self.nodes[parent]
                attends = [*above["attends"], {"start": above["start"], "stop": above["stop"]}]
                if len(attends) > 1 and attends[-2]["stop"] == attends[-1]["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "stop": attends[-1]["stop"]}]
            self.nodes.append({"start": self.size, "stop": self.size + len(tokens),
                               "attends": attends})
            self.tokens.append(tokens)
            self.loss.append(loss)
            self.positions.append(np.arange(depth, depth + len(tokens), dtype=np.int32))
            self.size += len(tokens)
            self.path.append((turn, len(self.nodes) - 1, depth + len(tokens)))
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        lists = [pa.array([np.concatenate(x)], type=PACK.field(i).type)
                 for i, x in enumerate((self.tokens, self.positions, self.loss))]
        return pa.RecordBatch.from_arrays(
            [*lists, pa.array([self.nodes], type=PACK.field(3).type),
             pa.array([self.conversations], type=PACK.field(4).type)], schema=PACK)


def pack_conversations(rows: DataFrame, vocabulary: str | None = None,
                       max_tokens: int = MAX_TOKENS, loss_role: str = "assistant",
                       conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """Packs of token ids, positions, loss mask, tree nodes and conversations."""
    vocabulary = bpe.vocabulary_path(vocabulary)
    empty = F.lit("")
    whole = (rows.groupBy(F.col(conv_id).cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"),
                 F.coalesce(text, empty).alias("text")))).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, current = bpe.load(vocabulary), Pack()

        def code(turns: list[tuple[str, str]]) -> list[tuple[np.ndarray, np.ndarray]]:
            pieces = [p for who, said in turns for p in turn_pieces(who, said)]
            coded = [np.frombuffer(b, dtype=np.int32)
                     for b in pairs.encode_batch(pieces, special=False)]
            out = []
            for i, (who, _) in enumerate(turns):
                parts = coded[3 * i:3 * i + 3]
                out.append((np.concatenate(parts), np.repeat(
                    [False, who == loss_role, False], [len(p) for p in parts])))
            return out

        for batch in batches:
            for key, turns in zip(batch.column("conv_id"), batch.column("turns")):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                new = code(turns[current.shared(turns):])
                if current.size and (current.size + sum(len(t) for t, _ in new) > max_tokens
                                     or len(current.conversations) == MAX_CONVERSATIONS):
                    yield current.batch()
                    current = Pack()
                    new = code(turns)
                current.add(key.as_py(), turns, new)
        if current.size:
            yield current.batch()

    return ordered.select("conv_id", "turns").mapInArrow(pack, PACK_TYPE)


def read_packs(packs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations of the packs: formatted text, turns and text under the loss mask."""
    vocabulary = bpe.vocabulary_path(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = bpe.load(vocabulary)
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, loss = (np.array(batch.column(c)[row].values) for c in ("tokens", "loss"))
                nodes = batch.column("nodes")[row].as_py()
                out, chars = [], 0
                for conversation in batch.column("conversations")[row].as_py():
                    node = nodes[conversation["node"]]
                    at = np.concatenate([np.arange(s["start"], s["stop"])
                                         for s in [*node["attends"], node]])
                    formatted = pairs.decode(tokens[at])
                    out.append({
                        "conv_id": conversation["conv_id"], "formatted": formatted,
                        "turns": [{"role": unescape(a), "text": unescape(b)}
                                  for a, b in TURN.findall(formatted)],
                        "loss_text": unescape(pairs.decode(tokens[at][loss[at]]))})
                    chars += len(formatted)
                    if len(out) == 256 or chars >= READ_CHARS:
                        yield pa.RecordBatch.from_pylist(out, schema=READ)
                        out, chars = [], 0
                yield pa.RecordBatch.from_pylist(out, schema=READ)

    return packs.select("tokens", "loss", "nodes", "conversations").mapInArrow(read, READ_TYPE)
