"""Encoding, near copies, mixing, language model and fingerprints, against plain Python over the same rows."""

from __future__ import annotations

import collections
import itertools
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import bpe, fingerprints, language_model, mixing, shared_arrays
from storeledger.llm.near_duplicates import near_duplicates
from storeledger.llm.queries import RANK_FILE
from tests.llm.samples import documents, empty

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def test_encoding_equals_the_reference_encoder(spark, docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode(docs, ranks).withColumn("bytes", bpe.decode(F.col("ids"), ranks)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    assert bpe.encode(empty(spark), ranks).count() == 0


def test_merging_takes_the_first_of_equal_pairs_without_searching_for_it(spark):
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4, b"abab": 5, b"bb": 6, b"xy": 7, b"\xc3\xa9": 8, b"aabba": 9}

    def merged(word):
        pieces = [bytes([byte]) for byte in word.encode()]
        while word.encode() not in ranks:
            rank, i = min(((ranks.get(a + b, bpe.NO_MERGE), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:]))), default=(bpe.NO_MERGE, 0))
            if rank == bpe.NO_MERGE:
                return [ranks.get(piece, bpe.NO_MERGE) for piece in pieces]
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        return [ranks[word.encode()]]

    made = ["".join(letters) for n in range(1, 8) for letters in itertools.product("ab", repeat=n)] + ["xy", "axyb", "x", "é", "aéxyc"]
    ids = bpe.encode_word(F.col("word"), ranks)
    for row in spark.createDataFrame([(word,) for word in made], "word string").select("word", ids.alias("ids")).collect():
        assert row.ids == merged(row.word), row.word
    # Spark ends a search for a position by an exception, which took a third of the time of merging.
    assert "array_position" not in str(ids)


def test_the_plan_of_encoding_does_not_show_the_vocabulary(spark, monkeypatch):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"qu": 256, b"quokka": 257}
    plans, write = [], bpe._write_word_ids

    def watch(words, *to):
        plans.append(words._jdf.queryExecution().toString())
        write(words, *to)

    monkeypatch.setattr(bpe, "_write_word_ids", watch)
    rows = bpe.encode(spark.createDataFrame([("quokka qu",)], "text string"), ranks).collect()
    assert rows[0].ids == [257, 32, 256]
    assert len(plans) == 1 and "quokka" not in plans[0]


def test_putting_ids_in_order_takes_little_more_memory_than_the_ids(scratch_dir):
    keys = np.arange(0, 2**64 - 2**50, 2**50, dtype=np.uint64)  # 16,383 words with one id each
    for shard, part in enumerate(np.split(keys, [np.searchsorted(keys, np.uint64(2**63))])):
        shared_arrays.save(scratch_dir, shard, {"key": part, "starts": np.arange(len(part)), "sizes": np.ones(len(part), np.int32),
                                                "ids": (part >> np.uint64(50)).astype(np.int32)})
    place = np.random.default_rng(1).integers(0, len(keys), 2_000_000)
    words = pa.ListArray.from_arrays(pa.array(np.arange(0, 2_000_001, 400, dtype=np.int32)), pa.array(keys[place].view(np.int64)))
    tracemalloc.start()
    try:
        ids = bpe.ids_in_order(scratch_dir, 1, words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (ids.flatten().to_numpy() == place).all() and ids.value_lengths().to_pylist() == [400] * 5000
    assert peak < 5 * ids.nbytes


def test_near_copies_equal_a_comparison_of_all_pairs(spark, docs):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    ids = collections.defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        ids[g] += [doc_id] if doc_id is not None else []
    want = collections.Counter((d, len(s), min(ids[g], default=None)) for g, (d, _), s in zip(group, rows, sets))
    found = near_duplicates(docs)
    assert collections.Counter(map(tuple, found.collect())) == want
    assert near_duplicates(empty(spark)).count() == 0


def test_the_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    text = [f"w{i}" for i in range(100)]
    near, far = (text[:-n] + [f"x{i}" for i in range(n)] for n in (9, 20))  # 83 % and 66 % of the shingles in common
    rows = [(i, " ".join(words)) for i, words in enumerate([text, near, far])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_many_different_near_copies_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr("storeledger.llm.near_duplicates.CELL", 8)
    base = " ".join(f"w{i}" for i in range(200))
    copies = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit(base + " x"), F.col("id").cast("string")).alias("text"))
    assert {r.component_id for r in near_duplicates(copies).collect()} == {0}


def test_mix_meets_its_targets_with_whole_documents(spark, docs):
    rows = mixing.mix(docs).select("doc.*", F.col("copies"), F.col("target"), F.col("source_size")).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    taken, target, sizes = collections.Counter(), {}, collections.Counter()
    for r in rows:
        taken[r.source] += r.copies * len(words(r.text))
        sizes[r.source] += len(words(r.text))
        target[r.source] = r.target
    total = sum(sizes.values())
    assert sum(target.values()) == pytest.approx(total)
    capped = {s for s in sizes if target[s] == 3 * sizes[s]}
    levels = {round(target[s] / w, 6) for s, w in zip(sorted(filter(None, sizes)), (5, 2, 1, 5)) if s not in capped}
    assert len(levels) == 1  # what isn't at its limit shares by weight
    for s in sizes:  # a source whose words are nearly all in one document can only take or leave that one
        largest = max(len(words(r.text)) for r in rows if r.source == s)
        assert abs(taken[s] - target[s]) <= max(0.1 * target[s] + 10, largest / 2 if largest > sizes[s] / 2 else 0)
    again = {(r.doc.doc_id, r.copies) for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mix(empty(spark)).count() == 0


def test_language_model_is_a_distribution_and_beats_single_words(spark, docs):
    model = language_model.train(docs.where("doc_id % 5 != 1 or doc_id is null"))
    counts = collections.Counter(w for r in docs.where("doc_id % 5 != 1 or doc_id is null").collect() for w in [*words(r.text), "\n"])
    assert (model.tokens, model.known) == (sum(counts.values()), len(counts))
    # After any first word, all known words, the end and one unknown word share a probability of 1.
    known = [w for w in counts if w != "\n"] + ["never-seen"]
    keys = language_model._tokens(pa.array([" ".join(known)]))[0]
    for first in ("ka", "never-seen"):
        before = np.full(len(keys), keys[known.index(first)])
        assert language_model.chances(model, before, keys).sum() == pytest.approx(1)
    rows = docs.select("doc_id", language_model.score(model, F.col("text")).alias("s")).where("doc_id % 5 = 1 and s.n_tokens > 1").collect()
    assert sum(r.s.score for r in rows) > sum(r.s.base_score for r in rows)
    nothing = language_model.train(empty(spark))
    assert {r.s.score for r in docs.select(language_model.score(nothing, F.col("text")).alias("s")).collect()} == {0.0}


def test_fingerprints_tell_edits_from_other_texts(spark, docs):
    rows = docs.where("length(text) > 100").select("text", fingerprints.fingerprint(F.col("text")).alias("a"), fingerprints.fingerprint(
        F.concat(F.expr("left(text, length(text) - 10)"), F.lit("0123456789"))).alias("b"))
    near = rows.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("x"), fingerprints.likeness(F.col("a"), F.col("a")).alias("same")).collect()
    assert all(r.same == 1 and 0.5 < r.x < 1 for r in near)
    odd = docs.select(fingerprints.fingerprint(F.col("text")).alias("f"), "text").collect()
    assert len({r.text or "" for r in odd}) >= len({bytes(r.f) for r in odd}) and len({len(r.f) for r in odd}) == 1
    assert empty(spark).select(fingerprints.fingerprint(F.col("text"))).count() == 0
