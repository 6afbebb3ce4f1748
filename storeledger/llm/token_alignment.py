"""Aligns the tokens of two tokenizers over a corpus, and tells how steadily tokens of one stand for tokens of the other.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, the text is cut into groups; every token of
the first in a group is linked with every token of the second in it.  The count of a pair of ids is the number of documents
that hold it linked.

Documents are first grouped by their full text, so each distinct text is encoded and aligned once, and its pairs count as
often as it occurs.  The links of each text and the counts of all pairs are written to the shared folder.  Workers look the
counts up in memory-mapped arrays; neither they nor the driver ever hold all pairs.

The first tokenizer is a byte-level BPE file whose ids follow the order of its merges, the second a sentencepiece model.  The
files are read where the tasks run, from the same path on every machine.

Defined cases: null and empty texts have no tokens, and neither have texts whose bytes one of the tokenizers changes; all
their measures are 0 and their groups ''.  Repeated rows count as documents of their own.  An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm import shared_arrays
from storeledger.llm.words import mix, slices
from storeledger.session import new_run_folder

SLICE_BYTES = 1_000_000  # text aligned at once; a longer single text forms a slice of its own
SPAN = 4_000_000  # links formed at once
ID_BITS = 20  # a pair is the first id, shifted by this, plus the second
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Encoder(NamedTuple):
    encode: Callable[[str], Sequence[int]]
    pieces: np.ndarray  # the bytes of all ids, one behind the other
    sizes: np.ndarray  # the number of bytes of each id


def _encoder(encode: Callable[[str], Sequence[int]], pieces: dict[int, bytes]) -> Encoder:
    table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
    return Encoder(encode, np.frombuffer(b"".join(table), np.uint8), np.array([len(piece) for piece in table], np.int64))


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> Encoder:
    """The byte-level BPE tokenizer of a JSON file; it encodes a blank and the text, special tokens as plain text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable Latin-1 characters stand for their own byte, characters from 256 on for the other bytes in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
    order = [model["vocab"][token] for token in merged]
    if order != sorted(order):
        raise ValueError(f"the ids of {path} don't follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in [*byte_of, *merged]}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoder(lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=()), {rank: piece for piece, rank in ranks.items()})


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> Encoder:
    """The tokenizer of a sentencepiece model, which adds the blank itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())}
    return _encoder(model.encode, pieces)


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over runs that end before the positions ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _linked_pairs(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, text_of: np.ndarray):
    """Each text's linked id pairs (text and pair in one number) and how often they are linked.  Ids that a group repeats are
    counted before they are paired, and pairs are formed a span at a time, so that a long group needs little memory."""
    a, n_a = np.unique(group_a << ID_BITS | a, return_counts=True)
    b, n_b = np.unique(group_b << ID_BITS | b, return_counts=True)
    in_group = np.bincount(b >> ID_BITS, minlength=len(text_of))
    first = np.cumsum(in_group) - in_group
    partners = in_group[a >> ID_BITS]
    edges = np.searchsorted(np.cumsum(partners), np.arange(SPAN, partners.sum() + SPAN, SPAN), "right")
    keys, links, low = [], [], 0
    for high in np.unique(np.append(edges, len(a))):
        n, group = partners[low:high], a[low:high] >> ID_BITS
        other = _ranges(first[group], n)
        own = np.repeat(np.arange(low, high), n)
        ids = (a[own] & (2**ID_BITS - 1)) << ID_BITS | b[other] & (2**ID_BITS - 1)
        found = _sums(text_of[a[own] >> ID_BITS] << 2 * ID_BITS | ids, n_a[own] * n_b[other])
        keys.append(found[0])
        links.append(found[1])
        low = high
    return _sums(np.concatenate(keys), np.concatenate(links)) if len(keys) > 1 else (keys[0], links[0])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges that begin at ``starts``, one range behind the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _faithful(sources: list[bytes], ids: np.ndarray, n: np.ndarray, encoder: Encoder) -> np.ndarray:
    """Whether the ids of each text stand for exactly its bytes."""
    sizes = encoder.sizes[ids]
    length = _per_text(sizes, np.cumsum(n))
    same = length == [len(source) for source in sources]
    kept = np.repeat(same, n)
    found = encoder.pieces[_ranges((np.cumsum(encoder.sizes) - encoder.sizes)[ids[kept]], sizes[kept])]
    other = found != np.frombuffer(b"".join(compress(sources, same)), np.uint8)
    same[same] = _per_text(other, np.cumsum(length[same])) == 0
    return same


@lru_cache(maxsize=1)
def _marked(ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id as decimal text with a comma, a bar or a semicolon behind it, in rows of equal length, and the texts' lengths."""
    texts = np.array([b"%d%s" % (i, mark) for i in range(ids) for mark in (b",", b"|", b";")])
    return texts.view(np.uint8).reshape(len(texts), -1), np.char.str_len(texts)


def _digests(written: np.ndarray, n: np.ndarray, ids: int) -> list[str]:
    """The sha256 of each text's written tokens without the last mark; empty for texts without tokens."""
    texts, sizes = _marked(ids)
    rows, sizes = texts[written], sizes[written]
    data = rows[np.arange(rows.shape[1]) < sizes[:, None]].tobytes()
    ends = np.cumsum(_per_text(sizes, np.cumsum(n)))
    return [hashlib.sha256(data[low:high - 1]).hexdigest() if high > low else "" for low, high in zip(np.append(0, ends), ends)]


def align(texts: list[str], first: Encoder, second: Encoder) -> pa.Table:
    """The measures of each text, its linked pairs of ids and how often each is linked."""
    sources = [b" " + text.encode() for text in texts]
    found = []
    for encoder in (first, second):
        ids = [np.array(encoder.encode(text) if text else [], np.int64) for text in texts]
        n = np.array([len(own) for own in ids], np.int64)
        found.append((np.concatenate([*ids, np.zeros(0, np.int64)]), n, encoder))
    used = np.logical_and(*[_faithful(sources, *side) for side in found])
    (a, n_a), (b, n_b) = ((ids[np.repeat(used, n)], n * used) for ids, n, _ in found)
    ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    # A token is the last of its group if a token of the other tokenizer ends at the same byte.
    marks = np.zeros((2, (ends_a[-1] if len(a) else 0) + 1), bool)
    marks[0, ends_a] = marks[1, ends_b] = True
    last_a, last_b = marks[1, ends_a], marks[0, ends_b]
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    n_groups = _per_text(last_a, np.cumsum(n_a))
    text_of = np.repeat(np.arange(len(texts)), n_groups)
    in_a, in_b = np.bincount(group_a, minlength=len(text_of)), np.bincount(group_b, minlength=len(text_of))
    keys, links = _linked_pairs(a, group_a, b, group_b, text_of)
    # Each group's tokens in writing order: those of the first tokenizer, then those of the second.
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 3 * a + last_a
    written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 3 * b + 2 * last_b
    digests = _digests(written, n_a + n_b, max(len(first.sizes), len(second.sizes)))
    starts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.table({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": _per_text(in_a * in_b, np.cumsum(n_groups)),
                     "groups_sha256": digests, "pairs": pa.ListArray.from_arrays(starts, keys & (2**(2 * ID_BITS) - 1)),
                     "links": pa.ListArray.from_arrays(starts, links)})


def _aligned(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The rows of ``texts`` (text, copies, key) with the measures and links of each text instead of the text."""
    def rows(batches):
        first, second = byte_level_encoder(a_path), piece_encoder(b_path)
        for batch in batches:
            for start, part in slices(batch["text"], SLICE_BYTES):
                found = align(part.to_pylist(), first, second)
                for name in ("key", "copies"):
                    found = found.append_column(name, batch[name].slice(start, len(part)))
                yield from found.combine_chunks().to_batches()

    return texts.mapInArrow(rows, f"{MEASURES}, pairs array<long>, links array<long>, key string, copies long")


def _write_counts(counts: DataFrame, folder: str, bits: int) -> None:
    """Store the counts of all pairs as sorted hash arrays, and whether each is the highest of its first id."""
    def write(batches):
        tables = [batch for batch in batches if batch.num_rows]
        if tables:
            rows = pa.Table.from_batches(tables)
            keys = mix(rows["pair"].to_numpy().astype(np.uint64))
            order = np.argsort(keys)
            shards = keys[order] >> np.uint64(64 - bits)
            for shard in np.unique(shards):
                part = order[np.searchsorted(shards, shard):np.searchsorted(shards, shard, "right")]
                shared_arrays.save(folder, int(shard), {"key": keys[part], "n": rows["n"].to_numpy()[part], "best": rows["best"].to_numpy()[part]})
        yield pa.RecordBatch.from_pydict({"rows": pa.array([sum(t.num_rows for t in tables)], pa.int64())})

    def hashed(pairs: pa.Array) -> pa.Array:
        return pa.array((mix(pairs.to_numpy().astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32))

    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    marked = counts.join(F.broadcast(most), first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    shard = F.arrow_udf(hashed, "int")
    marked.repartition(2**bits, shard("pair")).mapInArrow(write, "rows long").agg(F.sum("rows")).collect()


def _scored(aligned: DataFrame, folder: str, bits: int) -> DataFrame:
    """Each text's measures with the counts of its links."""
    def rows(batches):
        for batch in batches:
            ends = np.cumsum(batch["links"].value_lengths().to_numpy(zero_copy_only=False))
            best, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + SPAN // 4, "right")))
                pairs, links = (batch[name].slice(low, high - low).flatten().to_numpy() for name in ("pairs", "links"))
                keys, place = np.unique(mix(pairs.astype(np.uint64)), return_inverse=True)
                n, highest = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
                for at, arrays, found in shared_arrays.find(folder, bits, keys):
                    n[at], highest[at] = arrays["n"][found], arrays["best"][found]
                if not n.all():
                    raise RuntimeError("a pair has no stored count")
                own = ends[low:high] - (ends[low - 1] if low else 0)
                best[low:high], total[low:high] = _per_text(links * highest[place], own), _per_text(links * n[place], own)
                low = high
            found = batch.select(["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            yield found.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))

    return aligned.drop("copies").mapInArrow(rows, f"key string, {MEASURES}, n_best long, count_sum long")


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the texts of ``docs`` (doc_id, text) as the tokenizers of the two files cut them.

    Per document: doc_id, numbers of tokens of both (n_a, n_b), of groups and of links, how many links have the highest count of their
    first id (n_best), the sum of the counts over all links, and the digest of all groups, written as ids ``a1,a2|b1;a3|b2,b3``.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "token-alignment")
    bits = shared_arrays.shard_bits(int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    key = F.sha2(F.col("text").cast("binary"), 256)
    _aligned(texts.withColumn("key", key), a_path, b_path).write.option("compression", "zstd").parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    counts.write.parquet(f"{folder}/counts")
    _write_counts(spark.read.parquet(f"{folder}/counts"), f"{folder}/arrays", bits)
    measures = _scored(aligned, f"{folder}/arrays", bits)
    found = docs.select("doc_id", key.alias("own")).join(measures, F.col("own") == F.col("key"), "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select("doc_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
