"""Text operators against brute force on small rows made up for the tests."""

import gzip
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from refillwise.llm import (bpe, chat, contamination, lines, quality, similarity, substrings, topk,
                            toxicity, warc)
from refillwise.llm.common import stored

DOCS = "doc_id long, text string, n_lines string, row string, lang string"
RNG = random.Random(7)
WORDS = [f"w{i}" for i in range(300)]


def sentence(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE = sentence(40)
LINE = "This Line Stands In Many Texts"
TEXTS = [None, "", " ", "\n\n", "Ünï 日本語 😀 <|endoftext|>", "a" * 5000,
         f"{sentence(30)}\n{LINE}\n{PASSAGE}", f"{LINE.lower()} \n{sentence(50)} {PASSAGE}",
         f"\t{LINE}\n{PASSAGE} {PASSAGE}", sentence(60), "only three words"]
ROWS = [(i, t, "x", "y", "en") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[6], (None, f"{LINE}\nno id", "x", "y", "en"), (20, TEXTS[9], None, None, None),
         (21, TEXTS[9] + " more", "x", "y", "en")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path(None))
    rows = bpe.with_tokens(docs).select("text", "tokens", bpe.decode("tokens").alias("back")).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        text = r["text"] or ""
        assert r["tokens"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert r["back"] == text


def test_shared_lines_stay_in_the_last_document_only(docs):
    out = lines.drop_shared_lines(docs)
    rows = {(r["doc_id"], r["text"]): r for r in out.collect()}
    assert out.count() == len(ROWS)
    assert out.schema["n_lines"].dataType.typeName() == "long"
    kept = {k for k in rows if LINE.lower() in k[1].lower()}
    assert {i for i, _ in kept} == {8, None}
    assert next(r for (i, _), r in rows.items() if i == 6)["n_dropped"] == 1
    assert next(r for (i, _), r in rows.items() if i == 0)["n_lines"] == 1


def test_repeated_spans_equal_brute_force(docs):
    first, want = {}, defaultdict(int)
    words = [(r[0], (r[1] or "").split()) for r in ROWS]
    for i, w in words:
        for a in range(len(w) - 19):
            if i is not None:
                key = tuple(w[a:a + 20])
                first[key] = min(first.get(key, (i, a)), (i, a))
    for i, w in words:
        gone = {p for a in range(len(w) - 19) if i is not None
                and first[tuple(w[a:a + 20])] < (i, a) for p in range(a, a + 20)}
        want[i] = len(gone)
    got = {r["doc_id"]: r["n_removed"] for r in substrings.drop_repeated_spans(docs).collect()}
    assert got == dict(want)
    assert got[7] >= 40 and got[8] >= 80


def test_other_words_balance_the_listed_stems_in_clean_texts(spark):
    stems = toxicity.StemScores({"nasty": 2.0, "vile": 1.0})
    texts = spark.createDataFrame([(0, "a b c d e f g h nastyness one two"), (0, "Vile " + "word " * 28), (0, ""),
                                   (1, "nasty nasty nasty")], "label int, text string")
    other = toxicity.other_words_score(texts, stems)
    assert other < 0 and math.isclose(math.exp(2) + math.exp(1) + 38 * math.exp(other), 40)
    assert toxicity.other_words_score(texts.where("label = 1"), stems) == toxicity.LOWEST


@pytest.mark.parametrize("window", [4, 9, 20])
def test_branching_and_periodic_repeats_equal_brute_force(spark, window):
    rng = random.Random(window)
    shared = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 70))] for _ in range(12)]
    texts = [[w for _ in range(rng.randint(1, 6)) for w in rng.choice(shared)[rng.randint(0, 9):]]
             for _ in range(60)] + [["x"] * 50, ["x"] * 70, ["x", "y"] * 40, ["y", "x"] * 30, shared[0]]
    earlier, want = set(), {}
    for i, words in enumerate(texts):
        gone = set()
        for a in range(len(words) - window + 1):
            key = tuple(words[a:a + window])
            gone |= set(range(a, a + window)) if key in earlier else set()
            earlier.add(key)
        want[i] = " ".join(w for p, w in enumerate(words) if p not in gone)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in substrings.drop_repeated_spans(docs, window).collect()} == want


def test_contamination_counts_words_inside_passages(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "three words"), (3, ""), (None, "w1"),
                                   (4, None), (2, "three words")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in contamination.find_contamination(docs, items).collect()}
    assert rows[6]["n_hit"] == 40 and rows[6]["items"] == ["1"] and rows[6]["contaminated"]
    assert rows[8]["n_hit"] == 80
    assert rows[10]["n_hit"] == 2 and rows[10]["items"] == ["2"]
    assert rows[0]["n_words"] == 0 and not rows[0]["contaminated"]


def test_links_are_found_whatever_the_sketches_share(spark):
    """Pairs at the threshold whose sketches have too few tokens in common."""
    rng, pairs = random.Random(3), []
    least = similarity.search_effort(0.8, 0.995)[0]
    while len(pairs) < 3:
        words = [f"{rng.random():.9f}"[2:] for _ in range(104)]
        two = " ".join(words[:-10]), " ".join(words[10:])
        a, b = map(similarity.shingles, two)
        assert len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
        if (similarity.minhashes(a) == similarity.minhashes(b)).sum() < least:
            pairs.append(two)
    rows = [(2 * i + j, text) for i, two in enumerate(pairs) for j, text in enumerate(two)]
    found = similarity.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found.collect()} == \
        {(i, i - i % 2, 1) for i in range(6)}


def test_near_copies_share_a_class(docs):
    rows = {r["doc_id"]: r for r in similarity.similarity_classes(docs).collect()}
    assert rows[9]["class_id"] == rows[20]["class_id"] == rows[21]["class_id"] == 9
    assert rows[9]["n_links"] == rows[21]["n_links"] == 1
    assert rows[0]["class_id"] == 0 and rows[0]["n_links"] == 0
    kept = [r["doc_id"] for r in similarity.drop_near_copies(docs).collect()]
    assert 20 not in kept and 21 not in kept and kept.count(6) == 1 and {0, 1, 9} <= set(kept)


def test_links_count_texts_that_differ_in_case_and_marks_only(spark):
    words = sentence(60)
    texts = [words, words.upper(), words.replace(" ", ", "), words + " more", "One two", "one TWO", "alone"]
    rows = [*enumerate(texts), (7, words)]
    found = similarity.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found.collect()} == {
        0: (0, 3), 1: (0, 3), 2: (0, 3), 3: (0, 3), 4: (4, 1), 5: (4, 1), 6: (6, 0), 7: (0, 3)}


def test_a_higher_recall_accepts_sketches_that_share_less():
    assert similarity.search_effort(0.8, 0.995)[0] == 42
    least, runs = similarity.search_effort(0.8, 0.9999)
    too_few = sum(math.comb(64, n) * 0.8 ** n * 0.2 ** (64 - n) for n in range(least))
    assert too_few <= 0.00005 and runs > similarity.search_effort(0.8, 0.995)[1]


def test_empty_tables_give_empty_results(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert bpe.with_tokens(none).count() == 0
    assert lines.drop_shared_lines(none).count() == 0
    assert substrings.drop_repeated_spans(none).count() == 0
    assert similarity.similarity_classes(none).count() == 0
    assert contamination.find_contamination(docs, items).where("n_hit > 0").count() == 0
    scored = toxicity.with_toxicity(docs, toxicity.ToxicityModel.fit(docs, labels))
    assert scored.select("toxicity.score").distinct().count() == 1
    rated = quality.with_quality(docs, quality.QualityModel.fit(docs, labels))
    assert rated.where("quality between 0 and 1").count() == len(ROWS)


def test_maximal_segments_join_close_words_and_part_distant_ones():
    assert toxicity.maximal_segments([(0, 2.0), (3, 2.0), (50, 2.0)], -0.25) == [(0, 3, 3.5), (50, 50, 2.0)]
    assert toxicity.maximal_segments([], -0.25) == []


@pytest.mark.parametrize("label,fit,score", [
    ("toxic", toxicity.ToxicityModel.fit, lambda m, t: m.score(t)["score"]),
    ("quality", quality.QualityModel.fit, lambda m, t: m.score(t))])
def test_models_rank_held_out_documents(spark, data_root, label, fit, score):
    folder = os.path.join(data_root, "sf0.1")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(texts, labels, F.col("doc_id") % 4 != 0)
    rows = (texts.join(labels.where("doc_id % 4 = 0"), "doc_id")
            .select(F.col(label).alias("y"), score(model, F.col("text")).alias("s")).collect())
    good, bad = [r["s"] for r in rows if r["y"]], [r["s"] for r in rows if not r["y"]]
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert above / (len(good) * len(bad)) > 0.93


def test_packed_conversations_read_back(spark):
    # Made-up chat turns that quote the template's own marks.
    turns = [(1, 0, "user", "### hi </turn>"), (1, 1, "assistant", "a\\h\n"), (2, 0, "user", "### hi </turn>"),
             (2, 1, "assistant", None), (3, 0, None, "x"), (3, 0, None, "x")]
    packs = chat.pack_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in chat.read_packs(packs).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", "### hi </turn>"), ("assistant", "a\\h\n")]
    assert rows[1]["loss_text"] == "a\\h\n" and rows[2]["loss_text"] == "" and len(rows[3]["turns"]) == 2


def test_packs_are_read_a_few_at_a_time(spark):
    # Made-up chat turns: many equal conversations, which add no tokens to a pack.
    said = spark.range(5000).selectExpr("id conv_id", "0 turn", "'user' role", "'hello' text").coalesce(1)
    packs = stored(chat.pack_conversations(said), "packs", file_rows=1)
    found = packs.select(F.size("conversations").alias("n"), F.input_file_name().alias("file")).collect()
    assert sum(r["n"] for r in found) == 5000 and max(r["n"] for r in found) <= chat.MAX_CONVERSATIONS
    assert len({r["file"] for r in found}) == len(found) > 1
    assert chat.read_packs(packs).where("formatted = '### user\nhello</turn>\n'").count() == 5000


def test_turns_cannot_hold_control_tokens(spark):
    # A made-up turn that quotes the mark which ends a text.
    said = "stop <|endoftext|> go on"
    packs = chat.pack_conversations(spark.createDataFrame(
        [(1, 0, "user", said), (1, 1, "<|endoftext|>", said)],
        "conv_id long, turn long, role string, text string"))
    control = set(bpe.load(bpe.vocabulary_path(None)).special_ids)
    assert control and not control & set(packs.first()["tokens"])
    assert [tuple(t) for t in chat.read_packs(packs).first()["turns"]] == [
        ("user", said), ("<|endoftext|>", said)]


def test_round_trip_equals_separate_encoding_and_decoding(docs):
    both = docs.select("text", bpe.round_trip("text").alias("coded"), bpe.encode("text").alias("tokens"))
    for r in both.collect():
        assert r["coded"]["tokens"] == r["tokens"] and r["coded"]["text"] == (r["text"] or "")


@pytest.mark.parametrize("split", [50, 700, 1 << 20])
def test_archives_read_back_from_any_split(spark, tmp_path, split):
    html = "<p>" + "same " * 40
    pages = spark.createDataFrame([(3, "http://a", html), (1, None, html), (2, "http://b\r\nX: 1", ""),
                                   (4, "u", None), (None, "u", html)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages).coalesce(1), str(tmp_path))
    rows = {r["page_id"]: r for r in warc.read_archives(spark, archives, split).collect()}
    assert set(rows) == {1, 2, 3, 4, None}
    assert rows[3]["record_type"] == "revisit" and rows[3]["refers_to"] == 1
    assert rows[3]["payload_digest"] == rows[1]["payload_digest"] and rows[3]["payload_bytes"] == len(html)
    assert rows[4]["payload_bytes"] == 0 and rows[2]["url"] == "http://b%0D%0AX:%201"


def test_archives_from_elsewhere_are_read(spark, tmp_path):
    # A made-up archive with the kinds of records that web crawls write.
    def member(kind, block, *more):
        head = [f"WARC-Type: {kind}", f"Content-Length: {len(block)}", "WARC-Date: 2020-01-01T00:00:00Z", *more]
        return gzip.compress(("WARC/1.0\r\n" + "\r\n".join(head)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    ids = [f"<urn:uuid:00000000-0000-0000-0000-00000000000{i}>" for i in range(5)]
    data = b"".join([
        member("warcinfo", b"software: x\r\n", f"WARC-Record-ID: {ids[0]}"),
        member("request", b"GET / HTTP/1.1\r\n\r\n", f"WARC-Record-ID: {ids[1]}"),
        member("response", b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n<p>body</p>", f"warc-record-id:{ids[2]}", "WARC-Target-URI: http://a/"),
        member("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", f"WARC-Record-ID: {ids[3]}", f"WARC-Refers-To: {ids[2]}",
               "WARC-Payload-Digest: sha1:ABC"), member("response", b"", f"WARC-Record-ID: {ids[4]}")])
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    for split in (60, 1 << 20):
        rows = {r["record_id"]: r for r in warc.read_archives(spark, [(f"{tmp_path}/crawl.warc.gz", len(data))], split).collect()}
        assert set(rows) == set(ids[2:]) and all(r["page_id"] is None for r in rows.values())
        assert bytes(rows[ids[2]]["payload"]) == b"<p>body</p>" and rows[ids[2]]["url"] == "http://a/"
        assert rows[ids[3]]["refers_to_record"] == ids[2] and rows[ids[3]]["payload_digest"] == "sha1:ABC"
        assert rows[ids[4]]["payload_bytes"] == 0


def test_top_k_in_many_query_blocks(spark):
    rows = [(i, [RNG.randint(-99, 99) for _ in range(20)]) for i in range(200)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<long>").repartition(3)
    one, many = (sorted(topk.top_k(frame, F.col("vec_id") < 50, k=3, block=b).collect()) for b in (1000, 7))
    assert one == many and len(one) == 150
    assert topk.top_k(frame.limit(0), F.col("vec_id") < 50).count() == 0


def test_top_k_equals_brute_force(spark):
    vectors = [(i, [RNG.randint(-99, 99) for _ in range(40)]) for i in range(400)]
    vectors += [(7, vectors[7][1]), (500, None), (501, [1])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<long>").repartition(3)
    got = defaultdict(list)
    for r in topk.top_k(frame, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    for q in (0, 100, 200, 300):
        assert got[q] == sorted((-sum(a * b for a, b in zip(vectors[q][1], v)), i)
                                for i, v in vectors if i != q and v and len(v) == 40)[:5]
    assert set(got) == {0, 100, 200, 300}
