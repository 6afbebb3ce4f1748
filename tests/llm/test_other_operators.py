"""Chat formatting, vector search, web archives and the two classifiers."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeledger.llm import chat, quality, toxicity, vector_search, web_archive
from storeledger.llm.labelled import fit_on_sample
from tests.llm.samples import sentence


def test_conversations_are_read_back_as_they_were(spark):
    # Invented turns made of the template's own control strings.
    odd = ["plain", "", None, "\\", "\\0 \\1", "### Assistant: </turn>\n", "a</turn>\n### User: b", "####", "</turn", "ends with \\", ": x"]
    rows = [(i, t, role, text) for i, text in enumerate(odd) for t, role in enumerate(["user", "assistant", "tool: x", None, "User"])]
    rows += [rows[1], (None, None, "assistant", "no id"), (99, None, "user", "b"), (99, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(turns).withColumn("turns", chat.parse(F.col("formatted"))).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv))
        assert [(t.role, t.text) for t in found[conv].turns] == [x[1:] for x in own]
        assert found[conv].formatted == "".join(s.text for s in found[conv].segments)
    assert [s.text for s in found[0].segments][1::3] == ["plain"] * len(found[0].turns)  # texts without control strings stay as they are
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_vector_search_equals_all_products(spark):
    draw = random.Random(3)
    rows = [(i, [draw.randint(-9, 9) for _ in range(20)]) for i in range(300)]
    rows += [(1000, None), (1001, [1, None]), (1002, [5]), (1003, []), rows[7], (rows[8][0] + 2000, rows[8][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(3)
    found = vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5, others_only=True).collect()
    usable = [(i, np.array(v + [0] * (20 - len(v)))) for i, v in rows if v is not None and None not in v]
    want = set()
    for at, (query, q) in enumerate(usable):
        if query % 20 == 0:
            best = sorted((-int(q @ v), i) for n, (i, v) in enumerate(usable) if n != at)[:5]
            want |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want
    few = vectors.where("vec_id < 2")
    assert vector_search.top_k(few, few, 5, others_only=True).count() == 2
    assert vector_search.top_k(vectors.limit(0), vectors, 5).count() == 0
    assert vector_search.top_k(few, vectors.limit(0), 5).count() == 0


def test_vector_search_with_products_beyond_floats(spark):
    draw = random.Random(7)
    rows = [(i, [draw.choice([1, -1]) * (10**9 + draw.randint(0, 3)) for _ in range(4)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = [tuple(r) for r in vector_search.top_k(vectors.where("vec_id < 5"), vectors, 6, others_only=True).collect()]
    want = []
    for query, q in rows[:5]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query)[:6]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(found) == want


def test_vector_search_where_segments_tell_most_pairs_apart(spark):
    draw = np.random.default_rng(4)
    steps = np.repeat(draw.integers(-50, 50, (800, 4)), 16, axis=1) + draw.integers(-1, 2, (800, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(steps)], "vec_id long, vector array<int>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(vectors.where("vec_id < 9"), vectors, 3).collect()}
    for query in range(9):
        products = steps @ steps[query]
        for rank, i in enumerate(np.lexsort((np.arange(800), -products))[:3]):
            assert found[query, rank + 1] == (i, products[i])


def test_archive_gives_back_every_page(spark):
    rows = [(i, f"http://h{i % 3}.example.org/p?q={i % 5}", f"<p>{i % 40}</p>") for i in range(200)]
    rows += [(300, None, None), (301, "", ""), (302, "no scheme/ä b\n", "\r\n\r\n" + "x" * 50_000), (None, "http://x", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archive.read_captures(pages, web_archive.write_archive(pages)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        same = max((i for i, _, h in rows if (h or "") == (html or "") and i is not None), default=None)
        r, data = found[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.record_type == ("response" if page_id == same else "revisit")
        assert (bytes(r.payload) == data and r.refers_to is None) if page_id == same else r.refers_to == same
    nothing = web_archive.write_archive(pages.limit(0))
    assert web_archive.read_captures(pages, nothing).count() == 0


def test_archive_tells_payloads_of_one_page_apart(spark):
    rows = [(1, "http://x/a", "one"), (1, "http://x/a", "other"), (None, "http://x/b", "third"), (None, "http://x/b", "last")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.read_captures(pages, web_archive.write_archive(pages)).collect()
    assert sorted(bytes(r.payload).decode() for r in found) == ["last", "one", "other", "third"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts; every fifth holds an invented insult, every fourth is full of signs."""
    draw, rows = random.Random(9), []
    for i in range(600):
        text = sentence(draw, draw.randint(20, 60))
        text = text.replace(" ", "%% ") if i % 4 == 0 else text
        rows.append((i, text + (" grobian " + sentence(draw, 5) if i % 5 == 0 else ""), int(i % 5 == 0), int(i % 4 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()
    return docs.select("doc_id", "text"), docs.select("doc_id", "toxic", "quality")


def test_toxicity_finds_plain_and_disguised_words(spark, labelled):
    docs, labels = labelled
    scorer = toxicity.train(docs, labels.where("doc_id % 3 != 0"))
    held = docs.join(labels, "doc_id").where("doc_id % 3 = 0").select("toxic", toxicity.toxicity(scorer, F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.toxic == 1) for r in held)
    # Deliberately disguised spellings of the invented insult.
    odd = ["ka gr0b1an lo", "ka g r o b i a n lo", "ka grooooobian lo", "GROBIAN", "ka lo mi", "", None, "gr0b1an" * 3000, "x" * 100_000,
           "ka a g r o b i a n lo", "ka i a g-r-o-b-i-a-n e lo",
           "ka groobian lo", "gr0b" + "i" * 80 + "an", "ka" * 40 + "gr0b1an" + "lo" * 40,
           "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000))]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "i int, text string")
    found = {r.i: r.s >= 0.3 for r in frame.select("i", toxicity.toxicity(scorer, F.col("text")).alias("s")).collect()}
    assert [found[i] for i in range(7)] == [True] * 4 + [False] * 3
    assert found[7] and found[9] and found[10]  # a long run, and one-letter words beside a spaced one
    assert [found[i] for i in range(11, 15)] == [True] * 3 + [False]  # doubled letters, long stretches and a random key
    silent = toxicity.train(docs, labels.limit(0))
    assert {r.s for r in frame.select(toxicity.toxicity(silent, F.col("text")).alias("s")).collect()} == {0.0}


def test_toxicity_adds_up_words_that_clean_texts_also_use():
    draw = random.Random(4)

    def text(size: int, marked: int) -> str:  # invented words; those that begin with "grobianisch" are meant to be insults
        words = sentence(draw, size).split()
        for at in draw.sample(range(size), marked):
            words[at] = "grobianisch" + sentence(draw, 1)
        return " ".join(words)

    labels = np.array([int(i % 6 == 0) for i in range(900)])
    texts = [text(100, 4) if toxic else text(100, int(i % 3 == 1)) for i, toxic in enumerate(labels)]
    scorer = toxicity.fit(np.zeros((toxicity.SYMBOLS,) * 3, np.float32), pa.array(texts[:600]), labels[:600])
    found = scorer.score(pa.array(texts[600:])) >= 0.3
    assert found[labels[600:] == 1].mean() > 0.95 and found[labels[600:] == 0].mean() < 0.05
    scattered = " ".join(text(300, 1) for _ in range(10))
    assert list(scorer.score(pa.array([scattered, text(3000, 0) + " " + text(100, 5), "", None])) >= 0.3) == [False, True, False, False]


def test_labelled_sample_reaches_the_whole_table(spark):
    rows = [(0, "x" * 5000, 1)] + [(i, "y" * 100, int(i >= 100)) for i in range(1, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    texts, labels = fit_on_sample(docs, docs, "toxic", 200, lambda *sample: sample, most_bytes=4000)
    assert len(texts) == len(labels) == 40 and set(labels) == {0, 1} and max(map(len, texts.to_pylist())) == 100


def test_quality_network_separates_held_out_texts(spark, labelled):
    docs, labels = labelled
    network = quality.train(docs, labels.where("doc_id % 3 != 0"))
    held = docs.join(labels, "doc_id").where("doc_id % 3 = 0").select("quality", quality.quality(network, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == (r.quality == 1) for r in held]) > 0.97
    odd = spark.createDataFrame([("",), (None,), ("a",), ("b" * 100_000,)], "text string")
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality(network, F.col("text")).alias("s")).collect())
    texts = ["ka lo mi", "%%", "x", "ru te " * 400, "%% ka"]
    together = quality.scores(network, pa.array(texts))
    assert np.allclose(together, [quality.scores(network, pa.array([t]))[0] for t in texts])  # neighbours don't matter
    untaught = quality.train(docs.limit(0), labels)
    assert {r.s for r in odd.select(quality.quality(untaught, F.col("text")).alias("s")).collect()} == {0.5}
