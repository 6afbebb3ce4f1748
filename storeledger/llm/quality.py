"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over every byte of the text, which is read in overlapping chunks: neighbouring chunks share
``width - 1`` bytes, so no position is left out.  Each filter keeps its largest response in each chunk; the means of those over all
chunks, and their largest ones, are combined into one probability.

The network is small (``FILTERS * WIDTH * 256`` numbers) and is fitted in one task, on a bounded sample of labelled rows.  It reads nothing but the text.

Defined cases: a null or empty text is scored like a chunk without any response.  Repeated rows get equal scores; an empty
table or one without labels gives a model that scores everything 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.labelled import fit_on_sample
from storeledger.llm.words import slices, text_bytes

FILTERS = 16
WIDTH = 5
CHUNK = 512
CHUNKS_AT_ONCE = 128
SAMPLE_ROWS = 6_000


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): the response to each byte value at each place
    bias: np.ndarray
    output: np.ndarray  # weights of the chunk means, then of the chunk maxima, then the constant


def _responses(filters: np.ndarray, bias: np.ndarray, data: np.ndarray, ends: np.ndarray, low: int, high: int) -> np.ndarray:
    """Filter responses at the positions from ``low`` to ``high``.  Beyond the end of its own text (one of ``ends``), a filter
    sees zero bytes."""
    out = np.take(filters[0], data[low:high], axis=0)
    out += bias
    for place in range(1, WIDTH):
        ahead = np.zeros(high - low, np.uint8)
        seen = data[low + place:high + place]
        ahead[:len(seen)] = seen
        for back in range(1, place + 1):
            last = ends - back
            ahead[last[(last >= low) & (last < high)] - low] = 0
        out += np.take(filters[place], ahead, axis=0)
    return out


def _pooled(net: Network, texts: pa.Array) -> np.ndarray:
    """For each text, the means and the maxima over its chunks of the filters' largest responses."""
    data, starts = text_bytes(texts)
    features = np.zeros((len(texts), 2 * FILTERS), np.float32)
    sizes = np.diff(starts)
    full = np.flatnonzero(sizes)
    if len(full):
        chunks = -(-sizes[full] // CHUNK)
        first = np.append(0, np.cumsum(chunks))
        at = np.repeat(starts[full] - first[:-1] * CHUNK, chunks) + np.arange(first[-1]) * CHUNK
        best = np.zeros((len(at), FILTERS), np.float32)
        # Filters look WIDTH - 1 bytes ahead, into the next chunk; that is the chunks' overlap.  Only some chunks' responses
        # are held at a time, however long a text is.
        for i in range(0, len(at), CHUNKS_AT_ONCE):
            own = at[i:i + CHUNKS_AT_ONCE]
            high = at[i + CHUNKS_AT_ONCE] if i + CHUNKS_AT_ONCE < len(at) else len(data)
            ends = starts[np.searchsorted(starts, own[0], "right"):np.searchsorted(starts, high + WIDTH, "right")]
            response = _responses(net.filters, net.bias, data, ends, own[0], high)
            np.maximum(np.maximum.reduceat(response, own - own[0], axis=0), 0, out=best[i:i + len(own)])
        features[full, :FILTERS] = np.add.reduceat(best, first[:-1], axis=0) / chunks[:, None]
        features[full, FILTERS:] = np.maximum.reduceat(best, first[:-1], axis=0)
    return features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Adam:
    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.turn = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.turn += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        scale = self.rate / (np.sqrt(self.square / (1 - 0.99**self.turn)) + 1e-8)
        self.values -= scale * self.mean / (1 - 0.9**self.turn)


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 12, seed: int = 7) -> Network:
    """Learn the filters on single chunks (a new one of each text in each epoch), then the combination on whole texts."""
    draw = np.random.default_rng(seed)
    filters = draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    bias, top = np.zeros(FILTERS, np.float32), draw.normal(0, 0.1, FILTERS + 1).astype(np.float32)
    net = Network(filters, bias, np.zeros(2 * FILTERS + 1))
    data, starts = text_bytes(texts)
    usable = np.flatnonzero(np.diff(starts) > 0)
    if len(np.unique(labels[usable])) < 2:
        return net
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    steps = [_Adam(filters, 0.01), _Adam(bias, 0.01), _Adam(top, 0.01)]
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(usable), max(1, len(usable) // 64)):
            size = np.minimum(starts[batch + 1] - starts[batch], CHUNK)
            begin = starts[batch] + (draw.random(len(batch)) * (starts[batch + 1] - starts[batch] - size + 1)).astype(np.int64)
            piece = np.concatenate([data[b:b + n] for b, n in zip(begin, size)])
            edges = np.append(0, np.cumsum(size))
            response = _responses(filters, bias, piece, edges[1:], 0, len(piece))
            peaks = np.stack([edges[i] + response[edges[i]:edges[i + 1]].argmax(axis=0) for i in range(len(batch))])
            best = np.maximum(response[peaks, np.arange(FILTERS)], 0)
            error = ((_sigmoid(best @ top[:-1] + top[-1]) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * top[:-1] * (best > 0)
            gradient = np.zeros_like(filters)
            for place in range(WIDTH):
                inside = peaks + place < edges[1:, None]
                seen = np.where(inside, piece[np.minimum(peaks + place, len(piece) - 1)], 0)
                np.add.at(gradient[place], (seen, np.arange(FILTERS)), back)
            for step, g in zip(steps, (gradient, back.sum(axis=0), np.append(error @ best, error.sum()))):
                step.step(g)
    features = np.concatenate([_pooled(net, part) for _, part in slices(texts)])
    x, output = np.hstack([features, np.ones((len(features), 1))]), _Adam(np.zeros(2 * FILTERS + 1), 0.05)
    for _ in range(1500):
        output.step(x.T @ (_sigmoid(x @ output.values) - labels) / len(x) + 1e-4 * np.append(output.values[:-1], 0))
    net.output = output.values
    return net


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """A network fitted on up to ``rows`` labelled documents (``labels`` holds doc_id and quality)."""
    return fit_on_sample(docs, labels, "quality", rows, fit)


def scores(net: Network, texts: pa.Array) -> np.ndarray:
    parts = [_sigmoid(_pooled(net, part) @ net.output[:-1] + net.output[-1]) for _, part in slices(texts, 1_000_000)]
    return np.concatenate([np.zeros(0), *parts])


def quality(net: Network, text: Column) -> Column:
    """The probability (double) that each text is of good quality."""
    return F.arrow_udf(lambda texts: pa.array(scores(net, texts), pa.float64()), "double")(text)
