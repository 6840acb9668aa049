"""Byte-level BPE encoding and decoding of text columns.

Encoding speculates and verifies. Each word is first cut greedily into the
longest vocabulary entries. A cut is the true encoding exactly when no merge
could have happened across any boundary between two neighbouring tokens, so
all boundaries of all new words of a batch are tested together in numpy. Only
words that fail the test are merged step by step.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model. Its
path must be readable on every executor.

Defined results: a null text encodes like an empty one, to no tokens; null
token lists decode to an empty text; unknown token ids decode to nothing.
Repeated rows and other columns pass through unchanged.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character classes differ between Unicode versions only from here on; texts
# that reach into this range are split by the tokenizers library itself.
RECENT = re.compile("[\u0530-\U0010ffff]")


def word_pattern() -> re.Pattern:
    """The word pattern of byte-level BPE vocabularies, for texts below U+0530."""
    kinds = [unicodedata.category(chr(c))[0] for c in range(0x530)]
    letter, number = ("".join(re.escape(chr(c)) for c in range(0x530) if kinds[c] == kind)
                      for kind in "LN")
    space = "\t-\r \x85\xa0"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+")


WORD = word_pattern()

CHUNK_CHARS = 1_000_000
# Memory for remembered words, and what one takes beside its characters.
CACHE_BYTES = 96_000_000
WORD_BYTES = 180
LONG_WORD = 200
NEVER = 1 << 45
TOKEN = (1 << 20) - 1


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """One vocabulary, with a bounded cache of the words seen by this process."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as handle:
            spec = json.load(handle)
        self.path = path
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        self.pieces = [b""] * size
        for text, token in vocab.items():
            if text not in special:
                self.pieces[token] = bytes(alphabet[c] for c in text)
        self.special = {text: np.int32(token).tobytes() for text, token in special.items()}
        self.special_ids = sorted(special.values())
        for text, token in special.items():
            self.pieces[token] = text.encode()
        self.special_cut = re.compile(
            "(" + "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) + ")"
        ) if special else None

        self.size = size
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left = np.zeros(size, dtype=np.int64)
        self.right = np.zeros(size, dtype=np.int64)
        # A merge is its rank and, in the low bits, the token it makes.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges[left, right] = rank * (TOKEN + 1) + whole
            self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
        keys = np.array([a * size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], size * size)
        self.pair_ranks = np.append(
            np.array([*self.merges.values()], dtype=np.int64)[order] // (TOKEN + 1), NEVER)
        self.byte_token = [0] * 256
        for token, piece in enumerate(self.pieces):
            if len(piece) == 1:
                self.byte_token[piece[0]] = token
        self._index_reachable()
        self.cache: dict[str, bytes] = {}
        self.cache_bytes = 0

    def _index_reachable(self) -> None:
        """Vocabulary for the greedy cut: entries that encode to themselves."""
        merged = np.flatnonzero(self.rank >= 0)
        sound = np.ones(self.size, dtype=bool)
        sound[merged] = self.compatible(self.left[merged], self.right[merged], joined=True)
        for token in merged[np.argsort(self.rank[merged])]:
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        known = [t for t in range(self.size)
                 if sound[t] and (self.rank[t] >= 0 or len(self.pieces[t]) == 1)]
        self.ids = {self.pieces[t]: t for t in known}
        lengths: dict[bytes, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                lengths.setdefault(piece[:3], set()).add(len(piece))
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}

    def compatible(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """For each pair of neighbouring tokens: would BPE keep them apart?

        Merges next to the boundary are undone from the last to the first. At
        every step the two tokens touching the boundary must have no merge
        that comes before the one undone last; of equal merges the left one
        comes first. ``joined`` skips the first step, for the two parts of a
        vocabulary entry, which do merge in the end.
        """
        good = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), 2 * NEVER, dtype=np.int64)
        while len(at):
            if not joined:
                keys = a * self.size + b
                slot = np.searchsorted(self.pair_keys, keys)
                merge = np.where(self.pair_keys[slot] == keys, self.pair_ranks[slot], NEVER)
                broken = 2 * merge < limit
                good[at[broken]] = False
            else:
                broken = np.zeros(len(at), dtype=bool)
            joined = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~broken & ((rank_a >= 0) | (rank_b >= 0))
            at, a, b, rank_a, rank_b = at[go], a[go], b[go], rank_a[go], rank_b[go]
            undo_left = rank_a > rank_b
            limit = np.where(undo_left, 2 * rank_a, 2 * rank_b + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    def greedy(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cut each word into the longest vocabulary entries from left to right.

        Returns the tokens of all words and where each word's tokens end.
        """
        ids, lengths, out, ends = self.ids, self.lengths, [], []
        for word in words:
            if word in ids:
                out.append(ids[word])
            else:
                i, n = 0, len(word)
                while i < n:
                    for length in lengths.get(word[i:i + 3], ()):
                        if i + length <= n and (piece := word[i:i + length]) in ids:
                            break
                    else:
                        piece = word[i:i + 2]
                        if piece not in ids:
                            piece = word[i:i + 1]
                    out.append(ids[piece])
                    i += len(piece)
            ends.append(len(out))
        return np.array(out, dtype=np.int64), np.array(ends, dtype=np.int64)

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: apply the earliest merge, leftmost first, until none is left."""
        tokens = [self.byte_token[b] for b in word]
        if len(tokens) > LONG_WORD:
            return self.merge_long(tokens)
        merges = self.merges
        found = [merges.get(pair, NEVER) for pair in zip(tokens, tokens[1:])]
        while found and (first := min(found)) != NEVER:
            i = found.index(first)
            whole = first & TOKEN
            tokens[i:i + 2] = [whole]
            del found[i]
            if i < len(found):
                found[i] = merges.get((whole, tokens[i + 1]), NEVER)
            if i:
                found[i - 1] = merges.get((tokens[i - 1], whole), NEVER)
        return tokens

    def merge_long(self, tokens: list[int | None]) -> list[int]:
        """The same for long words, with a heap in place of scans."""
        n, merges = len(tokens), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:]))
                if (m := merges.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            first, i, a, b = heapq.heappop(heap)
            j, whole = after[i], first & TOKEN
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j] = whole, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (m := merges.get((whole, tokens[k]))) is not None:
                    heapq.heappush(heap, (m, i, whole, tokens[k]))
            h = before[i]
            if h >= 0 and (m := merges.get((tokens[h], whole))) is not None:
                heapq.heappush(heap, (m, h, tokens[h], whole))
        return [t for t in tokens if t is not None]

    def learn(self, words: set[str]) -> None:
        """Put the encodings of ``words`` into the cache."""
        cache = self.cache
        new = [w for w in words if w not in cache]
        if not new:
            return
        size = 3 * sum(map(len, new)) + WORD_BYTES * len(new)
        if self.cache_bytes + size > CACHE_BYTES and cache:
            self.cache, self.cache_bytes, new = {}, 0, list(words)
            size = 3 * sum(map(len, new)) + WORD_BYTES * len(new)
        self.cache_bytes += size
        raw = [w.encode("utf-8", "surrogatepass") for w in new]
        tokens, ends = self.greedy(raw)
        word_of = np.repeat(np.arange(len(raw)), np.diff(ends, prepend=0))
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, back = np.unique(tokens[inside] * self.size + tokens[inside + 1],
                                return_inverse=True)
        apart = self.compatible(pairs // self.size, pairs % self.size)[back]
        packed = tokens.astype(np.int32).tobytes()
        stops = (4 * ends).tolist()
        self.cache.update(zip(new, map(packed.__getitem__, map(slice, [0, *stops], stops))))
        for i in np.unique(word_of[inside[~apart]]).tolist():
            self.cache[new[i]] = array("i", self.merge(raw[i])).tobytes()

    def words(self, text: str) -> list[str]:
        if RECENT.search(text) is None:
            return WORD.findall(text)
        from tokenizers import pre_tokenizers
        cut = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return [text[a:b] for _, (a, b) in cut.pre_tokenize_str(text)]

    def encode_batch(self, texts: list[str], special: bool = True) -> list[bytes]:
        """Token ids of each text, as packed 32-bit integers.

        Strings of special tokens become those tokens, or ordinary text
        without ``special``.
        """
        parts, seen = [], set()
        for text in texts:
            pieces = self.special_cut.split(text) if special and self.special_cut else [text]
            cut = [p if i % 2 else self.words(p) for i, p in enumerate(pieces)]
            parts.append(cut)
            for words in cut[::2]:
                seen.update(words)
        self.learn(seen)
        known, control = self.cache.__getitem__, self.special
        return [b"".join(control[p] if i % 2 else b"".join(map(known, p))
                         for i, p in enumerate(cut)) for cut in parts]

    def decode(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < self.size)]
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    return BytePairs(path)


def vocabulary_path(path: str | None) -> str:
    """``path``, or ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chunks(texts: pa.Array):
    """Lists of texts of a bounded total length; nulls become empty texts."""
    out, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        out.append(text)
        chars += len(text)
        if chars >= CHUNK_CHARS:
            yield out
            out, chars = [], 0
    if out:
        yield out


def token_lists(pairs: BytePairs, texts: pa.Array) -> pa.ListArray:
    packed = [p for chunk in chunks(texts) for p in pairs.encode_batch(chunk)]
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
    return pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()),
                                    pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def decoded_texts(pairs: BytePairs, tokens: pa.Array) -> pa.Array:
    return pa.array([pairs.decode(np.asarray(ids.values.drop_null(), dtype=np.int64))
                     if ids.is_valid else "" for ids in tokens], type=pa.string())


def encode(text: Column | str, vocabulary: str | None = None) -> Column:
    """The token ids (array of int) of a text column."""
    path = vocabulary_path(vocabulary)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return token_lists(load(path), texts)

    encode_texts.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Spark repeats deterministic functions for each use of their result.
    return F.arrow_udf(encode_texts, "array<int>").asNondeterministic()(text)


def decode(tokens: Column | str, vocabulary: str | None = None) -> Column:
    """The text that a column of token id arrays stands for."""
    path = vocabulary_path(vocabulary)

    def decode_tokens(tokens: pa.Array) -> pa.Array:
        return decoded_texts(load(path), tokens)

    decode_tokens.__annotations__ = {"tokens": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode_tokens, "string")(tokens)


def round_trip(text: Column | str, vocabulary: str | None = None) -> Column:
    """``tokens`` of a text column and the ``text`` they decode to, as a struct.

    Both steps share one worker and one vocabulary, where ``encode`` and
    ``decode`` in one query would each take their own.
    """
    path = vocabulary_path(vocabulary)

    def encode_decode(texts: pa.Array) -> pa.Array:
        tokens = token_lists(load(path), texts)
        return pa.StructArray.from_arrays([tokens, decoded_texts(load(path), tokens)],
                                          names=["tokens", "text"])

    encode_decode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode_decode, "tokens array<int>, text string").asNondeterministic()(text)


def with_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text",
                tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of its text column, replacing any column of that name."""
    return docs.withColumn(tokens, encode(F.col(text), vocabulary))
