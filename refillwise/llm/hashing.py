"""Vectorised hashes of the words and word groups of one text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
SPREAD = np.uint64(0xD6E8FEB86659FD93)
NEAR = 64

# Which bytes part two words: blanks only, or all ASCII but letters and digits.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[32, *range(9, 14)]] = True
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    return h ^ (h >> np.uint64(32))


def word_bounds(raw: np.ndarray, between: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in UTF-8 bytes."""
    inside = np.concatenate([[False], ~between[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@lru_cache(maxsize=8)
def byte_values(step: int) -> np.ndarray:
    """The mixed values of all bytes at the first places of a word."""
    return mix(np.arange(NEAR << 8, dtype=np.uint64) + np.uint64(step))


def word_hashes(text: str, between: np.ndarray = BLANKS, lower: bool = False,
                steps: tuple = STEPS) -> list[np.ndarray]:
    """Independent hashes of each word of a text, one array per step."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_bounds(raw, between)
    if not len(starts):
        return [np.empty(0, dtype=np.uint64) for _ in steps]
    # A word's hash sums its bytes, each mixed with its place in the word.
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    code = (place << 8) | (LOWER[raw] if lower else raw)[~between[raw]]
    far = np.flatnonzero(place >= NEAR) if sizes.max() > NEAR else None
    out = []
    for step in steps:
        values = byte_values(int(step)).take(code, mode="clip")
        if far is not None:
            values[far] = mix(code[far].astype(np.uint64) + step)
        out.append(mix(np.add.reduceat(values, firsts)))
    return out


def group_hashes(words: np.ndarray, size: int, step: np.uint64) -> np.ndarray:
    """One hash for every ``size`` consecutive words, put together from powers of two."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    block, span, factor, done = words, 1, int(step), 0
    while n and done < size:
        if size & span:
            out = out * np.uint64(factor) + block[done:done + n]
            done += span
        if done < size:
            block = block[:-span] * np.uint64(factor) + block[span:]
            span, factor = 2 * span, factor * factor % (1 << 64)
    return mix(out)
