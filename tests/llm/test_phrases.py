"""Collocations against counting every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from refillwise.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string"


def brute_force(rows, limit, least=30, cover=80):
    counts = defaultdict(Counter)
    total = Counter()
    for _, lang, text, _ in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        longest = defaultdict(int)
        for p in candidates:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longest[p[i:i + n]] = max(longest[p[i:i + n]], f[p])
        kept = []
        for p in candidates:
            a = f[p]
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            if 100 * longest[p] < cover * a:
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts(seed, documents=300):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(25)] + ["Übung", "DON'T", "ÉTÉ", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = [" ".join(rng.choices(words, k=rng.randint(2, 9))) for _ in range(12)]
    rows = [(0, None, None, "x"), (1, "en", "", None), (2, "en", " \t\n,;", "x"), (3, None, "one two " * 40, "x"),
            (4, "und", "One\ttwo", "x"), (5, "zz", "alone", "x")]
    for i in range(documents):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else
                 " ".join(rng.choices(words, weights, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 12))]
        rows.append((10 + i, rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([". ", ", ", "\n", " "])
                                                                          for p in parts), "x"))
    return rows + rows[-3:]


@pytest.mark.parametrize("seed,limit,least", [(1, 2000, 30), (2, 5, 8), (3, 40, 12)])
def test_collocations_equal_brute_force(spark, seed, limit, least):
    rows = texts(seed)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), limit, least)
    want = brute_force(rows, limit, least)
    assert len(want) > 3 and sorted(map(tuple, found.collect())) == want


def test_small_bit_tables_change_nothing(spark, monkeypatch):
    rows = texts(4, 120)
    monkeypatch.setattr(phrases.bit_table, "__defaults__", (7,))
    monkeypatch.setattr(phrases, "SLICE_BYTES", 2000)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 20, 10)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20, 10)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_001
    pair = spark.createDataFrame([("en", "a b", 1, big)], "lang string, phrase string, code long, f long")
    parts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big + 1)], pair.schema)
    row = phrases.scored(pair, parts, 2).first()
    assert row["score"] == 2_000_000 * big // (2 * big + 1) == 999_999


def test_an_empty_table_has_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
