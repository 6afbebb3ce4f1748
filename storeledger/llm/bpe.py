"""Byte-level BPE encoding and decoding with Spark higher-order functions.

``encode`` splits every text with the tokenizer's split pattern, folds ranked merges over the bytes of each distinct word
once, and puts the ids back in text order.  ``decode`` concatenates the byte pieces of the ids.

The rank table has one entry per vocabulary item, so its size is fixed by the tokenizer.  ``encode`` brings it into the plan as
a scalar subquery: a literal would be part of the plan's text, which the driver writes anew whenever a running query is planned
again, and keeps.
The distinct words grow with the corpus.  They are never broadcast or joined to the texts (which would shuffle every word
of every text): their ids are stored as sorted hash arrays in the shared folder, which the workers memory-map.  Words are
told apart by 64-bit hashes; with n distinct words the chance that any two are confused is about n * n / 2**65.

Defined cases: a null text counts as empty; an empty text has no ids and decodes to empty bytes; repeated rows each get
their own ids; an empty table gives an empty table.  All columns are kept; ``ids`` is replaced if it exists.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm import shared_arrays
from storeledger.llm.words import runs
from storeledger.session import new_run_folder

# White space as Unicode defines it; Java's own \s knows ASCII only.
WHITE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The tokenizer's split pattern: contractions, then letters, digits and other marks with one leading blank, then blanks.
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                 rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

RANK_BUCKETS = 16_384
NO_MERGE = 2**31 - 1
SLICE_WORDS = 250_000  # words whose ids are put in order at once


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file: base64 token, blank, rank per line.  It is read on the driver, as tokenizer files are installed
    beside the program and hold some ten thousand lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}


def rank_map(ranks: dict[bytes, int]) -> str:
    """The ranks as JSON: an array of small maps from piece to rank, addressed by the piece's crc32."""
    buckets: list[dict[str, int]] = [{} for _ in range(RANK_BUCKETS)]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        buckets[zlib.crc32(key.encode()) % RANK_BUCKETS][key] = rank
    return json.dumps(buckets)


def _rank(table: Column, piece: Column) -> Column:
    return F.coalesce(F.try_element_at(F.get(table, (F.crc32(piece) % RANK_BUCKETS).cast("int")), piece), F.lit(NO_MERGE))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used: a transform over one element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class Merges:
    """The merges of a vocabulary: which two pieces join to which third.  ``pairs`` has them as JSON.

    While a word is merged, a piece is known by its id alone.  Single bytes that the vocabulary lacks get spare ids behind all
    others; they come out as ``NO_MERGE``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.spare = max(ranks.values(), default=-1) + 1
        self.bits = (self.spare + 255).bit_length()  # of an id
        single = {bytes([byte]): self.spare + byte for byte in range(256)}
        ids = single | ranks
        buckets: list[dict[int, int]] = [{} for _ in range(RANK_BUCKETS)]
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    buckets[self._bucket(left, right)][left << self.bits | right] = rank
        self.pairs = json.dumps(buckets)
        self.single = F.from_json(F.lit(json.dumps([ids[byte] for byte in single])), "array<bigint>")

    @staticmethod
    def _bucket(left, right):
        return (left * 31 + right * 7919) % RANK_BUCKETS

    def fold(self, word: Column, pairs: Column) -> Column:
        """Token ids of one word: start from its single bytes and keep joining the neighbours whose joined bytes have the
        lowest rank (the first of them on ties) until no joined pair is in the vocabulary.

        The state has one number for each piece: the rank of the piece joined with the next one, the piece's place and its
        id, from high bits to low.  So the least number is the pair to join next, and says where it is.
        """
        return _bind(pairs, lambda pairs: self._fold(word, pairs))

    def _fold(self, word: Column, pairs: Column) -> Column:
        high, none = 62 - self.bits, 1 << self.bits
        id_mask, place_mask = none - 1, (1 << high) - none

        def id_of(entry: Column) -> Column:
            return entry.bitwiseAND(F.lit(id_mask))

        def entry(piece: Column, following: Column, place: Column) -> Column:
            joined = F.try_element_at(F.get(pairs, self._bucket(piece, following).cast("int")),
                                      F.shiftleft(piece, self.bits).bitwiseOR(following))
            return F.shiftleft(F.coalesce(joined, F.lit(none)).cast("bigint"), high).bitwiseOR(place).bitwiseOR(piece)

        def join(state: Column, best: Column) -> Column:
            place = best.bitwiseAND(F.lit(place_mask))
            i, both = F.shiftright(place, self.bits).cast("int"), F.shiftright(best, high)
            joined = entry(both, id_of(F.get(state, i + 2)), place)
            before = entry(id_of(F.get(state, i - 1)), both, place - F.lit(none))
            after = F.transform(F.slice(state, i + 3, F.size(state)), lambda x: x - F.lit(none))  # one place to the left
            return F.when(i == 0, F.concat(F.array(joined), after)).otherwise(
                F.concat(F.slice(state, F.lit(1), i - 1), F.array(before, joined), after))

        def join_best(state: Column, _: Column) -> Column:
            return _bind(F.array_min(state), lambda best: F.when(best >= F.lit(none << high), state).otherwise(join(state, best)))

        ids = F.transform(F.split(word, ""), lambda byte: F.get(self.single, F.ascii(byte)))
        start = _bind(ids, lambda ids: F.transform(
            ids, lambda x, i: entry(x, F.get(ids, i + 1), F.shiftleft(i.cast("bigint"), self.bits))))
        return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, join_best, lambda state: F.transform(
            state, lambda x: F.when(id_of(x) < self.spare, id_of(x).cast("int")).otherwise(NO_MERGE)))


def _tables(ranks: Column, pairs: Column) -> tuple[Column, Column]:
    """The ranks and merges, read from their JSON."""
    kind = "array<map<string, int>>"
    return F.from_json(ranks, kind), F.from_json(pairs, kind).cast("array<map<bigint, int>>")


def _encoded(word: Column, merges: Merges, ranks: Column, pairs: Column) -> Column:
    """Token ids of a non-empty word.  Bytes are handled as Latin-1 characters, one for each byte, so that they can be map
    keys."""
    raw = F.decode(word.cast("binary"), "ISO-8859-1")
    whole = _bind(ranks, lambda table: F.when(_rank(table, raw) != NO_MERGE, F.array(_rank(table, raw))))
    return F.coalesce(whole, merges.fold(raw, pairs))


def encode_word(word: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids (array<int>) of a non-empty word, with the vocabulary as literals."""
    merges = Merges(ranks)
    return _encoded(word, merges, *_tables(F.lit(rank_map(ranks)), F.lit(merges.pairs)))


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Rows (word, ids) for the non-empty words in ``word``."""
    merges = Merges(ranks)
    vocabulary = words.sparkSession.createDataFrame([(rank_map(ranks), merges.pairs)], "ranks string, pairs string")
    ranked, paired = (vocabulary.select(table.alias("held")).scalar() for table in _tables(F.col("ranks"), F.col("pairs")))
    # Higher-order functions take no subquery itself, but a column that is one.  Each is used once, so Spark puts it in its place
    # and no row carries it.
    held = words.select("word", ranked.alias("ranks"), paired.alias("pairs"))
    return held.select("word", _encoded(F.col("word"), merges, F.col("ranks"), F.col("pairs")).alias("ids"))


def words_of(text: Column) -> Column:
    """The matches of the split pattern, in order; together they are the whole text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def _write_word_ids(words: DataFrame, folder: str, bits: int) -> None:
    """Store (key, ids) rows as sorted hash arrays; ``starts`` says where a word's ids begin in ``ids``."""
    def write(batches):
        tables = [b for b in batches if b.num_rows]
        if tables:
            rows = pa.Table.from_batches(tables).combine_chunks()
            keys = rows["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            shards = keys[order] >> np.uint64(64 - bits)
            for shard in np.unique(shards):
                part = order[np.searchsorted(shards, shard):np.searchsorted(shards, shard, "right")]
                ids = rows["ids"].take(pa.array(part)).combine_chunks()
                starts = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
                shared_arrays.save(folder, int(shard), {"key": keys[part], "starts": starts[:-1].astype(np.int64),
                                                        "sizes": np.diff(starts).astype(np.int32),
                                                        "ids": ids.flatten().to_numpy().astype(np.int32)})
        yield pa.RecordBatch.from_pydict({"rows": pa.array([sum(b.num_rows for b in tables)], pa.int64())})

    shard = F.shiftrightunsigned("key", 64 - bits)
    words.repartition(2**bits, shard).mapInArrow(write, "rows long").agg(F.sum("rows")).collect()


def _ids_of_words(folder: str, bits: int, words: pa.Array) -> pa.Array:
    """``ids_in_order`` for one slice of the texts."""
    keys, place = np.unique(words.flatten().to_numpy(zero_copy_only=False).view(np.uint64), return_inverse=True)
    sizes, starts, found, filled = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), [], 0
    for at, arrays, rows in shared_arrays.find(folder, bits, keys):
        n = arrays["sizes"][rows].astype(np.int64)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found.append(arrays["ids"][np.repeat(arrays["starts"][rows], n) + within])
        sizes[at], starts[at] = n, filled + np.cumsum(n) - n
        filled += n.sum()
    if (sizes == 0).any():
        raise RuntimeError("a word has no stored ids")
    n = sizes[place]
    ends = np.cumsum(n)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - n, n)
    flat = np.concatenate([np.zeros(0, np.int32), *found])[np.repeat(starts[place], n) + within]
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends)[_word_starts(words)].astype(np.int32)), pa.array(flat))


def _word_starts(words: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))


def ids_in_order(folder: str, bits: int, words: pa.Array) -> pa.Array:
    """The ids of each text, given the hashes of its words in order.  Works on a slice of the texts at a time, as the arrays
    that put the ids in order take several times the memory of the words."""
    parts = [_ids_of_words(folder, bits, words.slice(first, rows)) for first, rows in runs(_word_starts(words), SLICE_WORDS)]
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``ids`` (array<int>): the token ids of ``text``, without special tokens."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "word-ids")
    bits = shared_arrays.shard_bits(int(spark.conf.get("spark.sql.shuffle.partitions")))
    words = docs.select(F.explode(F.array_distinct(words_of(F.col(text)))).alias("word")).distinct()
    _write_word_ids(encode_words(words, ranks).select(F.xxhash64("word").alias("key"), "ids"), folder, bits)
    hashes = F.transform(words_of(F.col(text)), lambda word: F.xxhash64(word))
    return docs.withColumn("ids", F.arrow_udf(lambda words: ids_in_order(folder, bits, words), "array<int>")(hashes))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that the ids stand for: their pieces, one behind the other."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    joined = F.transform(F.array(table), lambda t: F.array_join(F.transform(ids, lambda i: F.get(t, i)), ""))
    return F.encode(F.get(joined, F.lit(0)), "ISO-8859-1")
