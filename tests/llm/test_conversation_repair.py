"""Repairing conversations, against a plain search over all edits and a plain reading of the same rows."""

from __future__ import annotations

import collections
import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from storeledger.llm import conversation_repair as cr


def plain_search(codes):
    """Cost and letters of the cheapest repair: paths leave a queue by cost, then letters, until one is sound."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        tail = roles[-1:]
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (at, tail) in seen:
            continue
        seen.add((at, tail))
        role = "a" if tail == "u" else "u"
        heapq.heappush(queue, (cost + 2, letters + "I", at, roles + role))
        if at < len(codes):
            code, cut = codes[at].lower(), codes[at].isupper()
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, roles))
            if code != "d":
                heapq.heappush(queue, (cost + 2 + cut, letters + "R", at + 1, roles + role))
                if re.fullmatch("s?(ua)*u?", roles + code):
                    heapq.heappush(queue, (cost + cut, letters + "K", at + 1, roles + code))


def test_search_equals_a_plain_one(monkeypatch):
    draw = random.Random(2)
    for block in (64, 3):  # in blocks of 3 most conversations need several
        monkeypatch.setattr(cr, "BLOCK", block)
        for size in [*range(12)] * 25:
            codes = "".join(draw.choices("suaxdSUAX", [1, 4, 4, 1, 1, 1, 1, 1, 1], k=size))
            assert cr.cheapest_edits(codes) == plain_search(codes), codes


def test_long_conversations_are_searched_in_blocks():
    draw = random.Random(3)
    codes = "".join(draw.choice("ua" * 8 + "dxUA") for _ in range(3000))
    assert cr.cheapest_edits(codes) == plain_search(codes)


def test_repairs_and_their_report(spark):
    draw = random.Random(4)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No!", "cut off", "", " \t", None, "Größe? \n", "Yes.\n."]
    rows = [(i, draw.choice([None, *range(9)]), draw.choices(roles, [1, 6, 6, 1, 1, 1])[0], draw.choice(texts) if i % 2 else f"text {t}.", "x")
            for i in range(60) for t in range(draw.randint(1, 9))]
    rows += [rows[0], rows[0], (None, None, None, None, None)]  # repeated rows and one of nulls
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string").repartition(5)
    ids = turns.select("conv_id").union(spark.range(500, 502))
    found = {r.conv_id: r for r in cr.repair_digests(turns, ids).collect()}
    repaired = collections.defaultdict(list)
    for r in cr.repair(turns).turns.orderBy("turn").collect():
        repaired[r.conv_id].append((r.role, r.text))
    groups = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        groups[conv].append((turn if turn is not None else -1, role or "", text or ""))
    assert set(found) == set(groups) | {500, 501}
    for conv, group in groups.items():
        group.sort(key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        codes, counts, seen = "", collections.Counter(), set()
        for _, role, text in group:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            code = role[:1] if role[:1] in tuple("sua") else "x"
            codes += "d" if fault in ("blank", "duplicate") else code.upper() if fault else code
            counts[fault] += 1
            seen.add((role, text))
        numbers = {t for t, _, _ in group if t >= 0}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:]))
        r = found[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (gaps, *(counts[f] for f in ("blank", "duplicate", "truncated")), illegal)
        assert (r.cost, r.audit) == plain_search(codes)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired[conv]))
        kept = [text for text, letter in zip([t[2] for t in group], r.audit.replace("I", "")) if letter != "D"]
        assert [text for _, text in repaired[conv] if text] == kept
        lines = "\n".join(f"{role}:{text}" for role, text in repaired[conv])
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert (found[500].cost, found[500].audit, found[500].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    assert cr.repair_digests(turns.limit(0), ids.limit(0)).count() == 0
    assert cr.repair_digests(turns.limit(0), ids.where(F.col("conv_id") == 500)).count() == 1
