"""Document fingerprints as quartile bucket digests.

Every three bytes that follow each other are hashed into one of ``BUCKETS`` buckets.  The digest keeps two bits for each
bucket (which quartile of the text's own counts its count lies in) and one byte for the length on a logarithmic scale, so
it has the same size for every text.  ``likeness`` turns the difference of two digests into a score from 0 to 1.

Defined cases: equal texts have equal digests.  A null text counts as empty; texts under three bytes differ only by their
length.  Repeated rows, other columns and an empty table need no care, as both functions work on single values; the
likeness to a null digest is null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from storeledger.llm.words import slices, text_bytes

BUCKETS = 256
LENGTH_WEIGHT = 4  # a doubled length counts as much as this many buckets that moved by one quartile


def digests(texts: pa.Array) -> np.ndarray:
    """One row of ``BUCKETS / 4 + 1`` bytes for each text."""
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    counts = np.zeros((len(sizes), BUCKETS), np.int64)
    if len(data) > 2:
        code = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
        bucket = (code * np.uint32(2_654_435_761) >> np.uint32(24)).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        inside = owner[:-2] == owner[2:]
        counts = np.bincount(owner[:-2][inside] * BUCKETS + bucket[inside], minlength=counts.size).reshape(counts.shape)
    edges = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4], axis=1)
    quartile = sum((counts > edges[:, [at]]).astype(np.uint8) for at in (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4))
    packed = quartile.reshape(len(sizes), -1, 4) << np.array([0, 2, 4, 6], np.uint8)
    length = np.round(8 * np.log2(sizes + 1)).clip(0, 255).astype(np.uint8)
    return np.concatenate([np.bitwise_or.reduce(packed, axis=2), length[:, None]], axis=1)


def differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of the digests in the rows of ``a`` and ``b``."""
    shifts = np.array([0, 2, 4, 6], np.uint8)
    x, y = ((d[:, :-1, None] >> shifts & 3).astype(np.int16) for d in (a, b))
    moved = np.abs(x - y).sum(axis=(1, 2)) + LENGTH_WEIGHT * np.abs(a[:, -1].astype(float) - b[:, -1]) / 8
    # Digests of unrelated texts differ by 1.25 quartiles a bucket; that and anything beyond it is a likeness of 0.
    return np.maximum(0.0, 1 - moved / (1.25 * BUCKETS))


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The digest (binary) of each text."""
    rows = [row.tobytes() for _, part in slices(texts, 1_000_000) for row in digests(part)]
    return pa.array(rows, pa.binary())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two digests are: 1 for equal ones, 0 for unrelated ones."""
    full = np.flatnonzero(a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False))
    out = np.full(len(a), np.nan)
    if len(full):
        x, y = (np.frombuffer(b"".join(c.take(pa.array(full)).to_pylist()), np.uint8).reshape(len(full), -1) for c in (a, b))
        out[full] = differences(x, y)
    return pa.array(out, mask=np.isnan(out))
