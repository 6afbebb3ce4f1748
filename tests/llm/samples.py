"""Small invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, key string, size string, ids string"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def documents(spark, n: int = 120):
    """Invented texts with odd ones among them: null, empty, blank, very long, repeated rows, a null id and source, and
    columns whose names the operators use themselves."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(6, 80)) for _ in range(n)]
    rows = [(i, t, f"s{i % 4}", "k", "z", "i") for i, t in enumerate(texts)]
    rows += [(1000, None, "s1", None, None, None), (1001, "", "s2", "", "", ""), (1002, " \n\t ", None, "a", "b", "c"),
             (1003, "ka lo", "s1", "a", "b", "c"), (1004, sentence(draw, 20_000), "s3", "a", "b", "c"), (None, "mi ru te", "s0", "a", "b", "c"),
             (1005, "Größe 漢字 \U0001f600 don't  x y 12345 --- ===\r\n", "s0", "a", "b", "c"), (1006, "z" * 700, "s0", "a", "b", "c")]
    rows += [rows[0], rows[0]]  # the same row again
    rows += [(2000 + i, texts[1] + f" te{i}", "s1", "k", "z", "i") for i in range(30)]  # near copies
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
