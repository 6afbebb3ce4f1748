"""Aligning two tokenizers, against plain Python over the tokenizers' own libraries."""

from __future__ import annotations

import collections
import hashlib
import os
from functools import cache

import sentencepiece
from tokenizers import Tokenizer

from storeledger.llm import token_alignment as ta
from tests.llm.samples import documents, empty

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def libraries():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain_groups(text):
    """The groups of a text as pairs of id lists, found token by token."""
    first, second = libraries()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    size_a, size_b = ta.byte_level_encoder(FILES[0]).sizes, ta.piece_encoder(FILES[1]).sizes
    groups, group, i, j, at_a, at_b = [], ([], []), 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            group[0].append(a[i])
            i, at_a = i + 1, at_a + int(size_a[a[i]])
        else:
            group[1].append(b[j])
            j, at_b = j + 1, at_b + int(size_b[b[j]])
        if at_a == at_b:
            groups, group = [*groups, group], ([], [])
    return groups


def measures(groups, counts):
    links = [(a, b) for left, right in groups for a in left for b in right]
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    shown = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    return (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "")


def test_alignment_equals_a_plain_one(spark):
    # Texts that could be mistaken for control tokens are made up for this test.
    odd = ["<|endoftext|> x", "</s><s>", "▁ a", "\x85   b　", "\U0001f468‍\U0001f469 क्ष", "a" * 5000, " " * 3000 + "b",
           "12345 678", "it's I'LL", "éﬁΩ", "\0\x7f", "\r\n\r\n x\t", "ab" * 2000 + "0" * 900]
    docs = documents(spark, 40).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 5000)), "doc_id long, text string"))
    rows = [tuple(row) for row in docs.collect()]
    groups = {text: plain_groups(text) if text and "▁" not in text else [] for _, text in rows}
    counts = collections.Counter(link for _, text in rows for link in {(a, b) for left, right in groups[text] for a in left for b in right})
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = collections.Counter(map(tuple, ta.align_documents(docs.repartition(3), *FILES).select(names).collect()))
    assert found == collections.Counter((doc_id, *measures(groups[text], counts)) for doc_id, text in rows)


def test_links_are_the_same_when_formed_in_small_spans(monkeypatch):
    texts = ["a" * 5000 + " the same, the same", "", "ka lo mi " * 50, "漢字" * 40]
    encoders = ta.byte_level_encoder(FILES[0]), ta.piece_encoder(FILES[1])
    whole = ta.align(texts, *encoders)
    monkeypatch.setattr(ta, "SPAN", 7)
    assert ta.align(texts, *encoders).equals(whole)


def test_empty_table(spark):
    assert ta.align_documents(empty(spark), *FILES).count() == 0
