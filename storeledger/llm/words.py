"""Words of many texts at once, as 64-bit hashes: the shared first step of the language model and the near-duplicate
search.  Everything works on whole Arrow columns with numpy, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000  # text handled at once; a longer single text forms a slice of its own

_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_BLANK = np.isin(_BYTE, [32, 9, 10, 11, 12, 13])
_CODE = np.random.default_rng(20_240_101).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind each other, and where each text starts (one more entry than texts).  A null
    text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def runs(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``size``, given where each row starts (one more entry than rows); gives each run's
    first row and number of rows.  A larger single row forms a run of its own."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last - first
        first = last


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of about ``size`` bytes; gives each run's first row and its texts."""
    _, starts = text_bytes(texts)
    for first, rows in runs(starts, size):
        yield first, texts.slice(first, rows)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the position of each text's first word (one more entry than texts).

    Words are runs of anything but blank, tab, line feed, vertical tab, form feed and carriage return; A-Z count as a-z.
    """
    data, starts = text_bytes(texts)
    inside = np.append(~_BLANK[data], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[starts] = inside[starts]  # the end of one text and the start of the next are different words
    first = np.flatnonzero(first)
    words = np.searchsorted(first, starts)
    if not len(first):
        return np.zeros(0, np.uint64), words
    inside = inside[:-1]
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data)))) if first[0] == 0 else \
        np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate(([0], first, [len(data)]))))
    place[~inside] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    terms = _CODE[data] * powers[place]
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, first)), words
