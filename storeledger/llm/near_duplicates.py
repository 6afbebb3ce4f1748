"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Two texts are linked when their sets of distinct word shingles overlap by at least ``threshold`` (intersection over
union).  Linked texts form components; the smallest document id of a component names it.

* Sketch: every shingle is thrown into one of ``bands * rows`` bins, round after round, until no bin is empty; a bin keeps
  its smallest value of its first round.  After as many rounds as there are bins, each round fills one bin for certain, so
  even a single shingle gives a full sketch.  Two sketches agree in a bin with the probability of the sets' overlap.
* Banding: texts that agree in all bins of a band become candidates.  With 36 bands of 8, a pair at an overlap of 0.85 is
  missed with a probability of about 1e-5, and only if no other text links them.
* Verification: candidates are compared by their sketches first (a pair 6 standard deviations below the threshold is
  left out), then on their full sets.

Texts with equal sets are one class from the start, so thousands of copies cost no comparison.  The sets of candidate
classes lie in the shared folder as memory-mapped arrays and are never shuffled to their partners.  A band that many
classes share is cut into cells, each comparing one block of classes with another, which Spark spreads over tasks.
Each pair is compared in the first band that it shares, and pairs that are already connected there are skipped.

Defined cases: words are runs of anything but ASCII white space, with A-Z as a-z.  A text with fewer words than a shingle
has one: all its words.  A null text or one without words has none and is linked with nothing, not even with its like.
Repeated rows are exact copies.  A null id is no one's smallest id unless all ids of a component are null.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm import shared_arrays
from storeledger.llm.components import connected_components
from storeledger.llm.words import mix, slices, word_hashes
from storeledger.session import new_run_folder

CELL = 1024  # classes of one band that are compared with each other at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one text behind the other, and where each text's begin."""
    words, first = word_hashes(texts)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        joined = mix(joined * _STEP + words[j:j + len(joined)])
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            s = np.sort(joined[a:b - size + 1])
            sets.append(s[np.append(True, s[1:] != s[:-1])])
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for word in words[a:b]:
                whole = mix(whole * _STEP + word + np.uint64(b - a))
            sets.append(whole)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def sketches(shingles: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set; an empty set's row has no meaning."""
    out = np.full((len(first) - 1) * bins, 2**64 - 1, np.uint64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn in range(2 * bins):
        if not len(owner):
            break
        h = mix(shingles + np.uint64((turn + 1) * int(_STEP) % 2**64))
        place = ((h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, owner * bins + place, (np.uint64(turn) << np.uint64(52)) | (mix(h) >> np.uint64(12)))
        if turn < 8 or turn % 8 == 0:
            open_rows = (out.reshape(-1, bins) == np.uint64(2**64 - 1)).any(axis=1)[owner]
            owner, shingles = owner[open_rows], shingles[open_rows]
    return out.reshape(-1, bins)


def band_hashes(sketch: np.ndarray, bands: int) -> np.ndarray:
    parts = sketch.reshape(len(sketch), bands, -1)
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(sketch), 1))
    for r in range(parts.shape[2]):
        out = mix(out * _STEP + parts[:, :, r])
    return out


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(shingles + _STEP)))
    return mix((sums[first[1:]] - sums[first[:-1]]) * _STEP + np.diff(first).astype(np.uint64))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.reshape(-1).view(np.int64)))


def _describe(size: int, bands: int, rows: int):
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for _, part in slices(texts):
            sets, first = shingle_sets(part, size)
            full = np.diff(first) > 0
            found = band_hashes(sketches(sets, first, bands * rows), bands)[full]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), pa.array(set_keys(sets, first).view(np.int64)),
                 _lists(found, np.append(0, np.cumsum(full * bands)))], ["size", "key", "bands"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("size", pa.int64()), ("key", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return F.arrow_udf(run, "size long, key long, bands array<long>")


def _store_sets(docs: DataFrame, text: str, wanted: DataFrame, folder: str, bits: int, size: int, bands: int, rows: int):
    """Store the set, sketch and bands of every class named in ``wanted`` (key)."""
    spark = docs.sparkSession

    def save_keys(batches):
        keys = np.sort(np.concatenate([np.zeros(0, np.int64), *(b["key"].to_numpy() for b in batches)]).view(np.uint64))
        for shard in np.unique(keys >> np.uint64(64 - bits)):
            shared_arrays.save(f"{folder}/wanted", int(shard), {"key": keys[keys >> np.uint64(64 - bits) == shard]})
        yield pa.RecordBatch.from_pydict({"n": pa.array([len(keys)], pa.int64())})

    def pick(batches):
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, part in slices(batch["text"]):
                sets, first = shingle_sets(part, size)
                keys, at = np.unique(set_keys(sets, first), return_index=True)
                hits = [a for a, _, _ in shared_arrays.find(f"{folder}/wanted", bits, keys)]
                hits = np.concatenate([np.zeros(0, np.int64), *hits])
                hits = hits[~np.isin(keys[hits], seen)]
                seen = np.union1d(seen, keys[hits])
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys[hits].view(np.int64)),
                    "shingles": pa.array([sets[first[i]:first[i + 1]].tobytes() for i in at[hits]], pa.binary())})

    def save_sets(batches):
        found = {}
        for batch in batches:
            found.update(zip(batch["key"].to_numpy().view(np.uint64).tolist(), batch["shingles"].to_pylist()))
        keys = np.array(sorted(found), np.uint64)
        for shard in np.unique(keys >> np.uint64(64 - bits)):
            own = keys[keys >> np.uint64(64 - bits) == shard]
            sets = [np.frombuffer(found[int(k)], np.uint64) for k in own]
            first = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)
            shingles = np.concatenate(sets)
            sketch = sketches(shingles, first, bands * rows)
            shared_arrays.save(folder, int(shard), {
                "key": own, "first": first, "shingles": shingles, "sketch": (sketch & np.uint64(255)).astype(np.uint8),
                "bands": band_hashes(sketch, bands)})
        yield pa.RecordBatch.from_pydict({"n": pa.array([len(keys)], pa.int64())})

    shard = F.shiftrightunsigned("key", 64 - bits)
    wanted.select("key").repartition(2**bits, shard).mapInArrow(save_keys, "n long").agg(F.sum("n")).collect()
    sets = docs.select(F.col(text).alias("text")).mapInArrow(pick, "key long, shingles binary")
    sets.repartition(2**bits, shard).mapInArrow(save_sets, "n long").agg(F.sum("n")).collect()


def _compare(folder: str, bits: int, threshold: int, bins: int):
    """Links within each cell of a band: enough of them to connect all classes that the cell's links connect."""
    share = threshold / 100
    least = math.floor(bins * (share - 6 * math.sqrt(share * (1 - share) / bins)))

    def load(keys: np.ndarray):
        sketch, bands, sets = [None] * len(keys), [None] * len(keys), [None] * len(keys)
        for at, arrays, rows in shared_arrays.find(folder, bits, keys):
            for i, row in zip(at, rows):
                sketch[i], bands[i] = arrays["sketch"][row], arrays["bands"][row]
                sets[i] = arrays["shingles"][arrays["first"][row]:arrays["first"][row + 1]]
        return np.array(sketch), np.array(bands), sets

    def links(keys: np.ndarray, side: np.ndarray, band: int, apart: bool):
        order = np.argsort(keys)
        keys, side = keys[order], side[order]
        sketch, bands, sets = load(keys)
        sizes = np.array([len(s) for s in sets])
        group = np.arange(len(keys))
        for i in range(len(keys) - 1):
            rest = np.arange(i + 1, len(keys))
            small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
            rest = rest[(100 * small >= threshold * large) & (group[rest] != group[i]) & ((side[rest] != side[i]) | (not apart))]
            rest = rest[(sketch[rest] == sketch[i]).sum(axis=1) >= least]
            rest = rest[~(bands[rest, :band] == bands[i, :band]).any(axis=1)]
            for j in rest:
                if group[i] != group[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= threshold * (sizes[i] + sizes[j] - both):
                        group[group == group[j]] = group[i]
                        yield int(keys[i]), int(keys[j])

    def run(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        hashes, cells = rows["hash"].to_numpy(), rows["cell"].to_numpy()
        order = np.lexsort((cells, hashes))
        edges = np.flatnonzero((np.diff(hashes[order]) != 0) | (np.diff(cells[order]) != 0)) + 1
        edges = np.concatenate(([0], edges, [len(order)]))
        keys, sides, bands = rows["key"].to_numpy().view(np.uint64), rows["side"].to_numpy(), rows["band"].to_numpy()
        aparts = rows["apart"].to_numpy(zero_copy_only=False)
        found = []
        for g in np.flatnonzero(np.diff(edges) > 1):
            own = order[edges[g]:edges[g + 1]]
            found += links(keys[own], sides[own], int(bands[own[0]]), bool(aparts[own[0]]))
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return run


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, threshold: int = 85,
                    bands: int = 36, rows: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.  ``threshold`` is in percent."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    bits = shared_arrays.shard_bits(int(spark.conf.get("spark.sql.shuffle.partitions")))
    described = docs.select(F.col(doc_id).alias("doc_id"), _describe(shingle, bands, rows)(F.col(text)).alias("d"))
    described.select("doc_id", "d.*").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")

    # One row per class, with its bands.  Copies have equal bands, so any of them will do.
    classes = described.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    banded = (described.where("size > 0").select("key", F.posexplode("bands").alias("band", "hash")).distinct())
    shared = banded.groupBy("hash").agg(F.count("*").alias("members")).where("members > 1")
    members = banded.join(shared, "hash").select("hash", "band", "key", "members")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    _store_sets(docs, text, members.select("key").distinct(), f"{folder}/sets", bits, shingle, bands, rows)

    # A band's classes form n blocks; cell (i, j) compares block i with block j, so each class goes to n cells.
    n = F.ceil(F.col("members") / CELL).cast("int")
    side = F.pmod(F.xxhash64("key", "hash"), n).cast("int")
    cells = (members.withColumns({"n": n, "side": side})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .select("hash", "band", "key", "side", (F.col("other") != F.col("side")).alias("apart"),
                     (F.greatest("side", "other") * F.col("n") + F.least("side", "other")).alias("cell")))
    links = (cells.repartition("hash", "cell")
             .mapInArrow(_compare(f"{folder}/sets", bits, threshold, bands * rows), "a long, b long"))
    grouped = connected_components(links, f"{folder}/links")
    named = (classes.join(grouped, classes["key"] == grouped["node"], "left")
             .select("key", "first_id", F.coalesce("component", "key").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.join(named, "key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id")))
