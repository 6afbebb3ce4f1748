"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into equal segments.  From the segments' means and standard deviations follows a lower bound of the distance
between two vectors, and with their lengths an upper bound of their inner product.  Few long segments rule most pairs out;
more and shorter ones are tried on those that are left; only the survivors are multiplied out, in whole numbers.

The queries lie in the shared folder in blocks of bounded size.  Every task holds a bounded part of the candidates against one
block after the other and passes on its best ``k`` per query, which Spark merges.

Defined cases: vectors that are null, or hold a null component, take no part.  Shorter vectors count as padded with zeros.
Equal scores are ordered by the smaller ``vec_id``.  With ``others_only``, a query row doesn't find its own row; a repetition of
that row is another row.  Repeated query rows are answered each.  Components are whole numbers below 2**22 in size, so that products of up to 512 of them are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm import shared_arrays
from storeledger.session import new_run_folder

LEVELS = (4, 16)  # segments, coarse to fine
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 128
CANDIDATES_AT_ONCE = 65_536


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that the product of two rows bounds the vectors' product."""
    cut = vectors.reshape(len(vectors), segments, -1).astype(np.float64)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(cut.shape[2])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(vectors)), sizes), place] = vectors.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Products of the rows of ``a`` and ``b`` where ``pairs`` is set, -inf elsewhere.  Where many pairs are left, one matrix
    product is cheaper than picking them."""
    if pairs.mean() > 1 / 16:
        return np.where(pairs, a @ b.T, -np.inf)
    out = np.full(pairs.shape, -np.inf)
    i, j = np.nonzero(pairs)
    for at in range(0, len(i), 100_000):
        part = slice(at, at + 100_000)
        out[i[part], j[part]] = np.einsum("pd,pd->p", a[i[part]], b[j[part]])
    return out


def _best(queries: np.ndarray, candidates: np.ndarray, stats: list[np.ndarray], k: int):
    """Pairs (query, candidate, product) that hold each query's best ``k`` products.  The vectors are whole numbers as floats,
    whose products are exact."""
    own = [_statistics(queries, n) for n in LEVELS]
    slack = 1e-9 * (1 + np.sqrt((queries**2).sum(axis=1) * float((candidates**2).sum(axis=1).max(initial=0))))
    bound = own[0] @ stats[0].T
    k = min(k, len(candidates))
    # The products of the most promising candidates give a score that the k-th best one reaches at least.
    first = np.argpartition(-bound, k - 1, axis=1)[:, :k]
    reached = (np.einsum("qd,qkd->qk", queries, candidates[first]).min(axis=1) - slack)[:, None]
    left = bound >= reached
    for mine, theirs in zip(own[1:], stats[1:]):
        left = _products(mine, theirs, left) >= reached
    product = _products(queries, candidates, left)
    least = -np.partition(-product, k - 1, axis=1)[:, [k - 1]]
    q, c = np.nonzero(left & (product >= least))
    return q, c, product[q, c].astype(np.int64)


def _best_of_large(queries: np.ndarray, candidates: np.ndarray, k: int):
    """As ``_best``, for whole numbers whose products are too large for floats to hold exactly."""
    product = queries @ candidates.T
    k = min(k, len(candidates))
    q, c = np.nonzero(product >= -np.partition(-product, k - 1, axis=1)[:, [k - 1]])
    return q, c, product[q, c]


def top_k(queries: DataFrame, candidates: DataFrame, k: int, others_only: bool = False) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query row.

    ``queries`` and ``candidates`` hold ``vec_id`` (long) and ``vector`` (array<long>); the result holds query_id, rank (from 1),
    vec_id and score.
    """
    spark = queries.sparkSession
    folder = new_run_folder(spark, "vector-search")
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    queries, candidates = (df.where(usable).select("vec_id", "vector") for df in (queries, candidates))
    size = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    longest = candidates.agg(F.max(F.size("vector"))).first()[0]
    width = -(-max(size.width or 1, longest or 1) // LEVELS[-1]) * LEVELS[-1]
    blocks = max(1, -(-size.n // QUERY_BLOCK))

    def save(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches).combine_chunks()
            for block in np.unique(rows["block"].to_numpy()):
                own = rows.filter(pa.array(rows["block"].to_numpy() == block)).combine_chunks()
                shared_arrays.save(folder, int(block), {"key": own["vec_id"].to_numpy(),
                                                        "vector": _matrix(own["vector"].combine_chunks(), width)})
        yield pa.RecordBatch.from_pydict({"n": pa.array([sum(batch.num_rows for batch in batches)], pa.int64())})

    def search(batches):
        held, size = [], 0

        def found():
            rows = pa.Table.from_batches(held).combine_chunks()
            ids = rows["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")  # then a smaller position is a smaller id
            ids, whole = ids[order], _matrix(rows["vector"].combine_chunks(), width)[order]
            vectors = whole.astype(np.float64)
            largest = np.abs(vectors).max(initial=0)
            stats = [_statistics(vectors, n) for n in LEVELS]
            for block in range(blocks):
                stored = shared_arrays.open_shard(folder, block)
                for at in range(0, len(stored.get("key", ())), QUERIES_AT_ONCE):
                    asked = np.array(stored["vector"][at:at + QUERIES_AT_ONCE])
                    floats = asked.astype(np.float64)
                    exact = np.abs(floats).max(initial=0) * largest * width < 2**53
                    q, c, score = _best(floats, vectors, stats, k + 1) if exact else _best_of_large(asked, whole, k + 1)
                    order = np.lexsort((c, -score, q))
                    q, c, score = q[order], c[order], score[order]
                    kept = np.arange(len(q)) - np.searchsorted(q, q) <= k
                    q, c, score = q[kept], c[kept], score[kept]
                    query_id = stored["key"][at:at + QUERIES_AT_ONCE][q]
                    own = (ids[c] == query_id) & (score == (asked**2).sum(axis=1)[q])
                    yield pa.RecordBatch.from_pydict({"query": pa.array(block * QUERY_BLOCK * 1024 + at + q), "query_id": pa.array(query_id),
                                                      "vec_id": pa.array(ids[c]), "score": pa.array(score), "own": pa.array(own)})

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= CANDIDATES_AT_ONCE:
                yield from found()
                held, size = [], 0
        if held:
            yield from found()

    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))
    queries.withColumn("block", block).repartition(blocks, "block").mapInArrow(save, "n long").agg(F.sum("n")).collect()
    pairs = candidates.mapInArrow(search, "query long, query_id long, vec_id long, score long, own boolean")
    order = [F.desc("score"), "vec_id"]
    if others_only:
        same = Window.partitionBy("query", "own").orderBy(*order)
        pairs = pairs.withColumn("nth", F.row_number().over(same)).where("not own or nth > 1")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
