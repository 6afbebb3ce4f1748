"""Mixing, language model and quality network against plain versions that go through rows, words and bytes one by one."""

from __future__ import annotations

import collections
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import language_model, mixing, quality
from tests.llm.samples import documents
from tests.llm.test_text_operators import words


def test_mix_takes_the_documents_that_a_plain_sort_takes(spark):
    docs = documents(spark).withColumn("a.b", F.lit(1)).withColumn("copies", F.lit("own"))
    keyed = mixing._keyed(docs.select("doc_id", "text", "source")).collect()
    plan = {r.source: r for r in mixing.mix(docs).select("doc.source", "source_size", "target").distinct().collect()}
    want = collections.Counter()
    for source, given in plan.items():
        rows = sorted((r for r in keyed if r.source == source), key=lambda r: r._key)
        epochs = int(given.target // given.source_size) if given.source_size else 0
        rest, last, groups = given.target - epochs * given.source_size, -1.0, collections.Counter()
        for r in rows:
            groups[r._key] += r._size
        for key, size in groups.items():  # as many as fit, in the order of their keys
            if size > rest:
                break
            rest, last = rest - size, key
        behind = [(abs(r._size - rest), r._key) for r in rows if r._key > last and abs(r._size - rest) < rest]
        filler = min(behind)[1] if behind else None
        # A source without words gives nothing.
        want.update((r.doc_id, epochs + (given.source_size > 0 and (r._key <= last or r._key == filler))) for r in rows)
    assert collections.Counter((r.doc.doc_id, r.copies) for r in mixing.mix(docs).collect()) == want


def test_scores_equal_those_from_plain_counts(spark):
    docs = documents(spark)
    training = docs.where("doc_id % 5 != 1")
    model = language_model.train(training)
    pairs = collections.Counter()
    for r in training.collect():
        text = ["\n", *words(r.text), "\n"]
        pairs.update(zip(text, text[1:]))
    predecessors, follow = collections.Counter(b for _, b in pairs), collections.defaultdict(list)
    for (a, _), n in pairs.items():
        follow[a].append(n)

    def discounts(counts):
        n1, n2, n3, n4 = (sum(n == i for n in counts) for i in (1, 2, 3, 4))
        if not (n1 and n2 and n3 and n4):
            return [0, 0.5, 0.75, 0.9]
        y = n1 / (n1 + 2 * n2)
        raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return [0, *(min(max(d, 0.05), most) for d, most in zip(raw, (0.95, 1.9, 2.9)))]

    high, low = discounts(pairs.values()), discounts(predecessors.values())
    taken = sum(low[min(n, 3)] for n in predecessors.values())

    def chance(a, b):
        n = predecessors[b]
        alone = (n - low[min(n, 3)] + taken / (len(predecessors) + 1)) / len(pairs)
        if a not in follow:
            return alone
        left = sum(high[min(n, 3)] for n in follow[a])
        return (pairs[a, b] - high[min(pairs[a, b], 3)] + left * alone) / sum(follow[a])

    for r in docs.select("text", language_model.score(model, F.col("text")).alias("s")).collect():
        text = ["\n", *words(r.text), "\n"]
        assert r.s.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(text, text[1:])), rel=1e-4)


def test_network_equals_a_plain_convolution():
    draw = np.random.default_rng(3)
    net = quality.Network(draw.normal(size=(quality.WIDTH, 256, quality.FILTERS)).astype(np.float32), draw.normal(size=quality.FILTERS).astype(np.float32),
                          draw.normal(0, 0.1, 2 * quality.FILTERS + 1))
    long = "".join(map(chr, draw.integers(32, 900, 3 * quality.CHUNK)))
    texts = ["", None, "a", "abcd", long, "x" * quality.CHUNK, "é" * (quality.CHUNK // 2 + 1), long[::-1] * 50]
    want = []
    for text in texts:
        data = (text or "").encode()
        padded = data + bytes(quality.WIDTH)
        response = [net.bias + sum(net.filters[j, padded[i + j]] for j in range(quality.WIDTH)) for i in range(len(data))]
        best = [np.maximum(np.max(response[i:i + quality.CHUNK], axis=0), 0) for i in range(0, len(data), quality.CHUNK)]
        best = best or [np.zeros(quality.FILTERS)]
        features = np.concatenate([np.mean(best, axis=0), np.max(best, axis=0), [1]])
        want.append(1 / (1 + math.exp(-features @ net.output)))
    assert quality.scores(net, pa.array(texts)) == pytest.approx(np.array(want), rel=1e-4)


def test_near_copies_go_whatever_the_columns_are_called(spark):
    docs = documents(spark).withColumn("a.b", F.lit(1))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 1000, 1001, 1002, None} <= set(ids) and not {2001, 2029} & set(ids)
