"""Source mixes on documents made up for the tests."""

import random
import re

import pytest

from refillwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def mixture(spark, rows, weights, partitions=3):
    docs = mixing.sized_documents(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
    weighed = spark.createDataFrame([(s is None, s or "", w) for s, w in weights.items()],
                                    "unnamed boolean, name string, weight double")
    sources = mixing.source_sizes(docs).join(weighed, mixing.SOURCE, "left").fillna(0.0, ["weight"])
    return mixing.queue(docs, mixing.fair_targets(sources))


def documents(seed=5):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "b", "c", None]), "x")
            for i in range(2000)]
    return rows + [(2000, None, "a", None), (2001, " one  two\x0bthree\n", "d", None), rows[0], rows[0]]


def test_sources_come_near_their_targets(spark):
    rows, weights = documents(), {"a": 1.0, "b": 5.0, "c": 2.0, None: 3.0, "d": 9.0}
    queued = mixture(spark, rows, weights)
    taken = mixing.words_taken(queued, mixing.mix(queued)).collect()
    assert len(taken) == len(rows)
    for r in taken:
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
    words = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, x, _ in rows if x == s) for s in weights}
    targets, budget = {}, sum(words.values())
    while rest := {s: w for s, w in weights.items() if s not in targets}:
        share = (budget - sum(targets.values())) / sum(rest.values())
        full = [s for s, w in rest.items() if 3 * words[s] <= share * w]
        targets |= {s: 3 * words[s] for s in full} or {s: share * w for s, w in rest.items()}
    for source, target in targets.items():
        mine = [r for r in taken if (None if r["unnamed"] else r["name"]) == source]
        assert {r["source_size"] for r in mine} == {words[source]}
        assert all(r["target"] == pytest.approx(target) for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target) <= 61
    assert sum(r["taken"] for r in taken) <= budget


def test_order_and_amounts_do_not_depend_on_partitions(spark):
    rows, weights = documents(6), {"a": 1.0, "b": 1.0, "c": 1.0}
    runs = [mixing.mix(mixture(spark, rows, weights, n)).select("doc_id", "turn", "reached").collect() for n in (1, 7)]
    assert runs[0] == runs[1] and runs[0]
    assert [r["reached"] for r in runs[0]] == sorted(r["reached"] for r in runs[0])


def test_every_stretch_of_the_mix_keeps_the_proportions(spark):
    rows = [(i, "w " * 10, "a" if i % 3 else "b", None) for i in range(3000)]
    mixed = mixing.mix(mixture(spark, rows, {"a": 1.0, "b": 1.0})).select("name").collect()
    for start in range(0, len(mixed) - 100, 100):
        assert 45 <= sum(r["name"] == "a" for r in mixed[start:start + 100]) <= 55


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", "a", None)]])
def test_texts_without_words_take_nothing(spark, rows):
    queued = mixture(spark, rows, {"a": 1.0, None: 2.0})
    assert [(r["taken"], r["target"]) for r in mixing.words_taken(queued, mixing.mix(queued)).collect()] \
        == [(0, 0.0)] * len(rows)
