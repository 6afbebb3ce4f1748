"""Toxicity with noisy-channel deobfuscation.

Writers hide insults by look-alike characters, spacing and repetition.  Every disguised stretch of a text is turned into a
lattice of the letters that each character may stand for (itself, look-alikes, one or two copies of a repeated letter,
nothing for a separator), and the likeliest path under a character language model is taken as what was meant (Viterbi).
The restored words are then scored together with the others.  Words with doubled letters are read without the doubling, too.

* ``character_counts`` counts the language model's character triples over all documents.
* ``fit`` learns from a bounded sample of labelled rows which words and word beginnings mark toxic texts.
* ``toxicity`` scores texts; only the text is read.

A word tells by how much more often it occurs in toxic texts than in clean ones; words for which chance explains the difference
tell nothing.  A text scores by the summed evidence of its most telling passage, in which every ordinary word takes a little
away.  So many faint words close together count like one plain insult, a single insult counts in a text of any length, and faint
words scattered over a long clean text don't add up.

Defined cases: a null or empty text has no telling word and scores like the sampled texts without one.  Repeated rows get
equal scores.  Without labels of both kinds everything scores 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.labelled import fit_on_sample
from storeledger.llm.words import mix, slices, text_bytes

SAMPLE_ROWS = 12_000
SYMBOLS = 64
LEAST_RATIO = 4  # how much more often a telling word occurs in toxic texts
MOST_PER_TEXT = 3  # occurrences of a word that one text adds to its counts, so that no single text makes a word telling
CACHED_WORDS = 200_000
PIECE = 64  # letters of a disguised stretch that are restored at once; pieces overlap by half

# What a character may stand for besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
SEPARATORS = b" .-_*"

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_LETTER = ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_STAND_IN = np.isin(_BYTE, [ord(c) for c in LOOK_ALIKES])
_SEPARATOR = np.isin(_BYTE, list(SEPARATORS))
# Letters a-z are 1 to 26, bytes of other letters share 27 to 58, everything else is a word's edge.
_SYMBOL = np.where((_BYTE >= 97) & (_BYTE <= 122), _BYTE - 96, np.where(_BYTE >= 128, 27 + _BYTE % 32, 0)).astype(np.int64)
_SPACED = re.compile(rb"(?<![a-z0-9])[a-z0-9@$!|+](?:[ .\-_*][a-z0-9@$!|+]){3,}(?![a-z0-9])")


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each triple of symbols occurs in all documents; the table has a fixed size."""
    def count(batches):
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0), 1_000_000):
                s = _SYMBOL[_LOWER[text_bytes(part)[0]]]
                if len(s) > 2:
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"triple": pa.array(found), "n": pa.array(total[found])})

    counts = np.zeros(SYMBOLS**3)
    rows = docs.select(text).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts[rows["triple"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def character_model(counts: np.ndarray) -> np.ndarray:
    """log P(third | first two), smoothed with the counts of pairs and of single symbols."""
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
    pair = (counts.sum(axis=0) + 5 * single) / (counts.sum(axis=(0, 2))[:, None] + 5)
    return np.log((counts + 5 * pair) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def restore(disguised: bytes, model: np.ndarray) -> bytes:
    """The likeliest reading of one disguised stretch (lower case)."""
    paths = {(0, 0): (0.0, b"")}
    for run in re.finditer(rb"(.)\1*", disguised, re.DOTALL):
        seen, copies = run[1], len(run[0])
        if seen in b" .-_*":
            continue
        letters = [c.encode() for c in LOOK_ALIKES.get(seen.decode("latin-1"), "")] or [seen]
        steps = [letter * n for letter in letters for n in range(1, min(copies, 2) + 1)]
        following: dict = {}
        for (a, b), (score, so_far) in paths.items():
            for step in steps:
                x, y, total = a, b, score
                for byte in step:
                    z = int(_SYMBOL[byte])
                    total += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in following or following[x, y][0] < total:
                    following[x, y] = (total, so_far + step)
        paths = following
    return max((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items())[1]


def _pieces(disguised: bytes) -> list[bytes]:
    """A stretch without separators and with at most two copies of a character in a row, cut into overlapping pieces."""
    letters = re.sub(rb"(.)\1{2,}", rb"\1\1", disguised.translate(None, SEPARATORS), flags=re.DOTALL)
    return [letters[at:at + PIECE] for at in range(0, max(1, len(letters) - PIECE // 2), PIECE // 2)]


def _undoubled(data: np.ndarray, letter: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words (rows of ``first``) with a letter twice or more in a row, and their marks with each such letter once."""
    again = np.zeros(len(data), bool)
    again[1:] = letter[1:] & (data[1:] == data[:-1]) & (data[1:] < 128)
    # Letters of two bytes, such as those with accents.
    two = 2 + np.flatnonzero((data[2:-1] >= 0xC3) & (data[2:-1] < 0xE0) & (data[2:-1] == data[:-3]) & (data[3:] == data[1:-2]))
    again[two] = again[two + 1] = True
    again[first] = False
    dropped = np.append(0, np.cumsum(again))
    fewer = dropped[first + size] - dropped[first]
    row = np.flatnonzero(fewer)
    return row, _marks(data[~again], (first - dropped[first])[row], (size - fewer)[row])


def _marks(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Five marks for each word: its beginning of 4, 5, 6 and 7 bytes (0 if it is shorter) and its first 8 bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded.tobytes(), strides=(1,))[first]
    out = np.zeros((len(first), 5), np.uint64)
    for i, n in enumerate((4, 5, 6, 7)):
        out[:, i] = np.where(size >= n, mix((eight & np.uint64(256**n - 1)) * np.uint64(8) + np.uint64(n)), 0)
    keep = np.uint64(64) - np.minimum(size, 8).astype(np.uint64) * np.uint64(8)
    out[:, 4] = mix((eight << keep >> keep) ^ np.uint64(0x5555555555555555))
    return out


@dataclass
class Scorer:
    model: np.ndarray
    marks: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))  # log of how much more often toxic texts have each mark
    ordinary: float = 0.0  # the (negative) weight of a word without such a mark
    odds: tuple[float, float] = (-np.inf, 0.0)  # log odds of a text without evidence, and what evidence adds to them
    known: dict = field(default_factory=dict)

    def _restored(self, disguised: bytes) -> bytes:
        if disguised not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[disguised] = restore(disguised, self.model)
        return self.known[disguised]

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The marks of all words, disguised ones restored, the text that each belongs to and the byte where it begins.  The
        readings of a disguised word begin at the same byte."""
        data, starts = text_bytes(texts)
        data = _LOWER[data]
        if not len(data):
            return np.zeros((0, 5), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        letter = np.append(_LETTER[data], False)
        letter_before = np.append(False, letter[:-1])
        letter_before[starts] = False
        first = np.flatnonzero(letter & ~letter_before)
        size = _run_lengths(letter, first, starts)
        marks, owner = _marks(data, first, size), np.searchsorted(starts, first, "right") - 1
        row, single = _undoubled(data, letter[:-1], first, size)
        single[single == marks[row]] = 0  # a beginning before the doubled letter counts once
        marks, owner, first = np.vstack([marks, single]), np.append(owner, owner[row]), np.append(first, first[row])
        extra, extra_owner, extra_first, long = [], [], [], []
        for text, place, stretch in self._disguised(data, starts, letter):
            pieces = _pieces(stretch)
            restored = [self._restored(piece) for piece in pieces]
            restored += [single for word in restored if (single := re.sub(rb"(.)\1+", rb"\1", word)) != word]
            extra += restored
            extra_owner += [text] * len(restored)
            extra_first += [place] * len(restored)
            long += [len(pieces) > 1] * len(restored)
        if extra:
            # The separators inside a stretch hide where its words begin, so each of its letters may begin one.
            size = np.array([len(e) for e in extra])
            joined = np.frombuffer(b"".join(extra), np.uint8)
            left = np.repeat(np.cumsum(size), size) - np.arange(len(joined))
            found, long = _marks(joined, np.arange(len(joined)), left), np.repeat(long, size)
            # Long stretches (keys, encoded files) have any four letters by chance, so five must agree there.
            found[long, 0] = 0
            found[long & (left < 5)] = 0
            marks = np.vstack([marks, found])
            owner, first = np.append(owner, np.repeat(extra_owner, size)), np.append(first, np.repeat(extra_first, size))
        return marks, owner, first

    def _disguised(self, data: np.ndarray, starts: np.ndarray, letter: np.ndarray):
        """(text, first byte, stretch) for words with a look-alike before a letter or a letter three times, and for spaced letters."""
        stand_in, apart = _STAND_IN[data], _SEPARATOR[data]
        odd = stand_in & letter[1:]
        odd[:-2] |= letter[:-3] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
        edges = np.flatnonzero(~(stand_in | letter[:-1]))
        edges = np.unique(np.concatenate([edges, starts[1:] - 1 + 0.5, [-1]]))
        places = np.flatnonzero(odd)
        slots = np.unique(np.searchsorted(edges, places))
        raw = data.tobytes()
        for slot in slots:
            a = int(np.floor(edges[slot - 1])) + 1
            b = int(np.ceil(edges[slot])) if slot < len(edges) else len(data)
            if b - a >= 4:
                yield int(np.searchsorted(starts, a, "right")) - 1, a, raw[a:b]
        lone = ~apart
        spaced = lone[:-6] & apart[1:-5] & lone[2:-4] & apart[3:-3] & lone[4:-2] & apart[5:-1] & lone[6:] if len(data) > 6 else []
        done = -1
        for place in np.flatnonzero(spaced):
            if place >= done:
                text = int(np.searchsorted(starts, place, "right")) - 1
                found = _SPACED.match(raw, int(place), int(starts[text + 1]))
                if found and re.search(rb"[a-z]", found[0]):
                    done = found.end()
                    yield text, int(place), found[0]

    def told(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The weights of all telling words in order, the text of each and its number among all words."""
        marks, owner, first = self.words(texts)
        row = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
        weight = np.where(self.marks[row] == marks, self.weights[row], 0).max(axis=1, initial=0)
        _, one, reading = np.unique(first, return_index=True, return_inverse=True)
        best = np.zeros(len(one))
        np.maximum.at(best, reading, weight)
        number = np.flatnonzero(best)
        return best[number], owner[one[number]], number

    def score(self, texts: pa.Array) -> np.ndarray:
        evidence = np.zeros(len(texts))
        if len(self.marks):
            for at, part in slices(texts, 1_000_000):
                evidence[at:at + len(part)] = passages(*self.told(part), self.ordinary, len(part))
        return _probability(self.odds, evidence)


def passages(weight: np.ndarray, owner: np.ndarray, number: np.ndarray, ordinary: float, texts: int) -> np.ndarray:
    """The largest sum of weights of words that follow each other, for each text; 0 for texts without a telling word."""
    out = np.zeros(texts)
    if len(weight):
        total = np.cumsum(weight) + ordinary * (number - np.arange(len(number)))
        # Each text lies lower than the one before by more than all sums together, so the least sum so far is its own.
        lower = owner * (weight.sum() - ordinary * number[-1] + 1)
        np.maximum.at(out, owner, total - lower - np.minimum.accumulate(total - weight - lower))
    return out


def _probability(odds: tuple[float, float], evidence: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds[0] + odds[1] * np.log1p(evidence), -700, 700))) if np.isfinite(odds[0]) else np.zeros(len(evidence))


def _run_lengths(letter: np.ndarray, first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Letters from each word's first to its end or the end of its text."""
    stops = np.union1d(np.flatnonzero(~letter), starts[1:])
    return stops[np.searchsorted(stops, first, "right")] - first


def fit(model: np.ndarray, texts: pa.Array, labels: np.ndarray) -> Scorer:
    """Find the telling words of the sampled texts."""
    scorer = Scorer(model)
    toxic = labels == 1
    if toxic.all() or not toxic.any():
        return scorer

    def counts(part: pa.Array, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Marks, the number of texts that have them, how often they occur, and the number of all words."""
        found, words = [], 0
        for _, piece in slices(part, 1_000_000):
            marks, owner, _ = scorer.words(piece)
            words += len(marks)
            owner, marks = np.repeat(owner, marks.shape[1]).astype(np.uint64), marks.ravel()
            kept = marks != 0 if among is None else np.isin(marks, among)
            owner, marks = owner[kept], marks[kept]
            _, first, times = np.unique(mix(marks + mix(owner + np.uint64(1))), return_index=True, return_counts=True)
            marks, row, n = np.unique(marks[first], return_inverse=True, return_counts=True)
            found.append((marks, n, np.bincount(row, np.minimum(times, MOST_PER_TEXT), len(marks))))
        marks, n, times = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(marks)
        marks = marks[order]
        first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[:len(marks)])
        if not len(first):
            return marks, n, times, words
        return marks[first], np.add.reduceat(n[order], first), np.add.reduceat(times[order], first), words

    marks, n, in_toxic, toxic_words = counts(texts.filter(pa.array(toxic)), None)
    tried = len(marks)
    marks, in_toxic = marks[n > 2], in_toxic[n > 2]
    seen, _, times, clean_words = counts(texts.filter(pa.array(~toxic)), marks)
    in_clean = np.zeros(len(marks))
    in_clean[np.searchsorted(marks, seen)] = times
    usual, share = (toxic_words + 1) / (toxic_words + clean_words + 2), in_toxic / (in_toxic + in_clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        proof = in_toxic * np.log(share / usual) + np.nan_to_num(in_clean * np.log((1 - share) / (1 - usual)))
    weights = np.log((in_toxic + 0.5) / (in_clean + 0.5) * (1 - usual) / usual)
    telling = (weights >= np.log(LEAST_RATIO)) & (proof > np.log(tried + 1) + 2)
    scorer.marks, scorer.weights = marks[telling], weights[telling]
    evidence = np.zeros(len(texts))
    if telling.any():
        told = [(at, len(part), *scorer.told(part)) for at, part in slices(texts, 1_000_000)]
        rate = [(sum((toxic[at + owner] == kind).sum() for at, _, _, owner, _ in told) + 1) / (n + 2)
                for kind, n in ((True, toxic_words), (False, clean_words))]
        scorer.ordinary = min(0.0, float(np.log((1 - rate[0]) / (1 - rate[1]))))
        for at, size, *words in told:
            evidence[at:at + size] = passages(*words, scorer.ordinary, size)
    scorer.odds = _odds(np.log1p(evidence), toxic)
    scorer.known.clear()
    return scorer


def _odds(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Constant and slope of a logistic regression, held back a little so that a clean cut between the kinds stays finite."""
    x, at = np.stack([np.ones(len(x)), x], axis=1), np.array([np.log(toxic.mean() / (1 - toxic.mean())), 0.0])
    hold = np.array([1e-3, 1e-2])

    def loss(b: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(toxic, -1, 1) * (x @ b)).sum() + (hold * b * b).sum() / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -700, 700)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (p - toxic) + hold * at)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), max(0.0, float(at[1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Scorer:
    """A scorer with the character model of all ``docs`` and the telling words of up to ``rows`` labelled ones
    (``labels`` holds doc_id and toxic)."""
    return fit_on_sample(docs, labels, "toxic", rows, partial(fit, character_model(character_counts(docs))))


def toxicity(scorer: Scorer, text: Column) -> Column:
    """The probability (double) that each text is toxic."""
    return F.arrow_udf(lambda texts: pa.array(scorer.score(texts), pa.float64()), "double")(text)
