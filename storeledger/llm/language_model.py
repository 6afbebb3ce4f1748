"""Interpolated modified Kneser-Ney language model over word pairs, for perplexity and other scores of whole texts.

``train`` counts all pairs of neighbouring tokens with Spark.  Each task packs its counts by shard, so that the shuffle
moves arrays instead of rows.  The pairs of a first word fall into at most ``SPREAD`` shards: few, so that the word is
written once for many pairs, yet enough to split one that is in every text.  The
counts are stored as sorted hash arrays in the shared folder, and ``score`` looks them up through memory maps: neither the
driver nor a worker ever holds the model.

Tokens are runs of anything but ASCII white space, with A-Z as a-z, and one end token for each text, which is also what
the first word follows.  The probability of a token after another is its discounted count, interpolated with its discounted
number of different predecessors, interpolated with an equal share for every known token and one unknown one.

Defined cases: a null text counts as empty and has only its end token.  Repeated rows count repeatedly.  A model of an empty
table knows no token and gives each the probability 1.  All columns of the scored table but ``text`` are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm import shared_arrays
from storeledger.llm.words import mix, slices, word_hashes
from storeledger.session import new_run_folder

END = np.uint64(0x1F83D9ABFB41BD6B)
_STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = 8
_HELD_TOKENS = 2_000_000  # tokens that a task counts before it passes their sums on

_PAIR = ("before", "token", "n")
# Of each token: its count, its different predecessors, how many tokens follow it, how many different ones, and how many of
# these came once, twice, three and four times.
_WORD = ("n", "predecessors", "followed", "followers", "once", "twice", "thrice", "four_times")
_SCORED = ("n", "predecessors", "followed", "followers", "once", "twice")  # of these, what scoring needs
STATS = ("tokens", "known", "pairs", "p1", "p2", "p3", "p4", "w1", "w2", "w3", "w4")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each followed by its end token, and where each text begins."""
    words, first = word_hashes(texts)
    starts = first + np.arange(len(first))
    out = np.full(starts[-1], END, np.uint64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = words
    return out, starts


def _predecessors(tokens: np.ndarray) -> np.ndarray:
    return np.append(END, tokens[:-1])[:len(tokens)]


def _pair_keys(before: np.ndarray, token: np.ndarray, bits: int) -> np.ndarray:
    """A pair's hash; its leading bits, which choose the shard, are the first word's but for the last few."""
    shared = np.uint64(max(0, bits - (SPREAD - 1).bit_length()))
    both = mix(before * _STEP + token)
    return both if not shared else (before >> (np.uint64(64) - shared) << (np.uint64(64) - shared)) | (both >> shared)


def _sums(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each column over the rows of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns), order[first]


def _packed(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each shard, with the columns of its rows as bytes; ``keys`` are in order."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1))
    shards = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_pydict({"shard": pa.array(shards)} | {
        name: pa.array([values[edges[s]:edges[s + 1]].tobytes() for s in shards], pa.binary())
        for name, values in columns.items()})


def _by_shard(batches, kinds: dict[str, type]):
    """Unpack rows again: gives (shard, columns) with all that the partition has of a shard."""
    found: dict[int, list] = {}
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            found.setdefault(shard, []).append([batch[name][row].as_py() for name in kinds])
    for shard in sorted(found):
        rows = found.pop(shard)
        yield shard, [np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate(kinds.values())]


@dataclass
class LanguageModel:
    folder: str
    bits: int
    tokens: int  # in all training texts
    known: int  # different ones
    pairs: int  # different ones
    pair_discounts: np.ndarray  # for counts of 0, 1, 2, and 3 or more
    word_discounts: np.ndarray
    word_taken: float  # what the latter take away in all


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """The modified discounts from how many counts are 1, 2, 3 and 4; plain values where a table is too small for them."""
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])])


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    spark = docs.sparkSession
    folder = new_run_folder(spark, "language-model")
    bits = shared_arrays.shard_bits(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def count(batches):
        held, size = [], 0

        def summed():
            token = np.concatenate(held)
            before = _predecessors(token)
            keys, n, at = _sums(_pair_keys(before, token, bits), np.ones(len(token), np.int64))
            # Within a shard, equal first words stand together, which the shuffle's compression makes use of.
            rest = np.uint64(64 - bits)
            order = np.argsort((keys >> rest << rest) | (before[at] >> np.uint64(bits)))
            at = at[order]
            return _packed(keys[order], bits, {"before": before[at], "token": token[at], "n": n[order]})

        for batch in batches:
            for _, part in slices(batch.column(0)):
                held.append(_tokens(part)[0])
                size += len(held[-1])
                if size >= _HELD_TOKENS:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    def save_pairs(batches):
        for shard, (before, token, n) in _by_shard(batches, dict(zip(_PAIR, (np.uint64, np.uint64, np.int64)))):
            keys, n, at = _sums(_pair_keys(before, token, bits), n)
            shared_arrays.save(f"{folder}/pairs", shard, {"key": keys, "n": n.astype(np.float32)})
            before, token, one, none = before[at], token[at], np.ones(len(n), np.int64), np.zeros(len(n), np.int64)
            columns = [np.append(n, none), np.append(one, none), np.append(none, n), np.append(none, one),
                       *(np.append(none, (n == times).astype(np.int64)) for times in (1, 2, 3, 4))]
            words, *columns, _ = _sums(np.append(token, before), *columns)
            yield _packed(words, bits, {"key": words} | dict(zip(_WORD, columns)))

    def save_words(batches):
        for shard, (keys, *columns) in _by_shard(batches, {"key": np.uint64} | dict.fromkeys(_WORD, np.int64)):
            keys, *columns, _ = _sums(keys, *columns)
            word = dict(zip(_WORD, columns))
            shared_arrays.save(f"{folder}/words", shard, {"key": keys, "n": word["n"]} | {
                name: word[name].astype(np.float32) for name in _SCORED[1:]})
            four = [(columns[1] == i).sum() for i in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_pydict({k: pa.array([int(v)]) for k, v in zip(
                STATS, [word["n"].sum(), len(keys), word["predecessors"].sum(), word["once"].sum(), word["twice"].sum(),
                        word["thrice"].sum(), word["four_times"].sum(), *four])})

    blobs = lambda names: "shard long, " + ", ".join(f"{name} binary" for name in names)
    stats = (docs.select(text).mapInArrow(count, blobs(_PAIR)).repartition(2**bits, "shard")
             .mapInArrow(save_pairs, blobs(("key", *_WORD))).repartition(2**bits, "shard")
             .mapInArrow(save_words, ", ".join(f"{name} long" for name in STATS))
             .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in STATS)).first())
    discounts = _discounts(stats.w1, stats.w2, stats.w3, stats.w4)
    taken = discounts @ [0, stats.w1, stats.w2, stats.known - stats.w1 - stats.w2]
    return LanguageModel(folder, bits, stats.tokens, stats.known, stats.pairs,
                         _discounts(stats.p1, stats.p2, stats.p3, stats.p4), discounts, float(taken))


def _look_up(folder: str, bits: int, keys: np.ndarray, names: tuple[str, ...]) -> list[np.ndarray]:
    """The stored values of each key, 0 for unknown ones."""
    asked, place = np.unique(keys, return_inverse=True)
    out = [np.zeros(len(asked)) for _ in names]
    for at, arrays, rows in shared_arrays.find(folder, bits, asked):
        for values, name in zip(out, names):
            values[at] = arrays[name][rows]
    return [values[place] for values in out]


def _chances(model: LanguageModel, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each token after the one before it, and the token's count."""
    asked, place = np.unique(np.append(before, token), return_inverse=True)
    ahead, at = place[:len(before)], place[len(before):]
    n, predecessors, followed, followers, once, twice = _look_up(f"{model.folder}/words", model.bits, asked, _SCORED)

    less = model.word_discounts[np.minimum(predecessors, 3).astype(np.int64)]
    alone = (predecessors - less + (model.word_taken or 1) / (model.known + 1)) / max(model.pairs, 1)
    passed_on = np.stack([once, twice, followers - once - twice], axis=1) @ model.pair_discounts[1:]
    pair, = _look_up(f"{model.folder}/pairs", model.bits, _pair_keys(before, token, model.bits), ("n",))
    pair -= model.pair_discounts[np.minimum(pair, 3).astype(np.int64)]
    seen = np.maximum(followed, 1)
    share = np.where(followed > 0, passed_on / seen, 1)  # left to the lower order
    return pair / seen[ahead] + share[ahead] * alone[at], n[at]


def chances(model: LanguageModel, before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The probability of each token hash after the one before it."""
    return _chances(model, before, token)[0]


def _score(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    token, starts = _tokens(texts)
    chance, n = _chances(model, _predecessors(token), token)
    base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.known + 1)))
    return {"n_tokens": np.diff(starts), "n_known": np.add.reduceat((n > 0).astype(np.int64), starts[:-1]),
            "base_score": np.add.reduceat(base, starts[:-1]), "score": np.add.reduceat(np.log10(chance), starts[:-1])}


def score(model: LanguageModel, text: Column) -> Column:
    """For each text the struct (n_tokens, n_known, base_score, score): its tokens, those seen in training, and its log10
    probability under single token counts (each raised by 0.5) and under the model.  Perplexity is
    ``10 ** (-score / n_tokens)``."""
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    def run(texts: pa.Array) -> pa.Array:
        parts = [_score(model, part) for _, part in slices(texts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *(p[k] for p in parts)]), kind, safe=False)
                                           for k, kind in kinds.items()], list(kinds))

    return F.arrow_udf(run, "n_tokens long, n_known long, base_score double, score double")(text)
