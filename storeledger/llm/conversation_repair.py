"""Repairs damaged conversations with the cheapest edits, found by iterative-deepening A*.

A sound conversation has the roles ``(system? (user assistant)+)?``.  Its turns say something, don't repeat an earlier turn and
end in a full stop, question or exclamation mark.  ``repair`` names each turn's first fault and searches for the cheapest
edits that make the conversation sound:

==============  ======  =======================================================
``K`` keep      0       plus 1 if the turn is truncated
``R`` rerole    2       to user or assistant, plus 1 if the turn is truncated
``D`` delete    3       the only edit for blank and repeated turns
``I`` insert    2       an empty turn of the user or the assistant
==============  ======  =======================================================

The search goes through the edits in the order of their letters, so of equally cheap repairs it finds the one whose letters
come first.  It sees one letter per turn; texts stay in Spark's rows, so memory does not grow with them.  Long conversations
are searched in blocks of turns from the last to the first: what a later block costs is then known exactly, and deepening
repeats one block, never the whole conversation.

Defined cases: turns are ordered by their number, nulls first, then by role and text.  Null roles and texts count as empty.
Rows without a conversation id form one conversation.  An empty table has no conversations.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import new_run_folder

BLOCK = 64  # turns searched at once
WHITE = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end with
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# What completing a conversation after its last turn costs, the edits and the end.
CLOSING = {START: (0, "", START), SYSTEM: (4, "II", ASSISTANT), USER: (2, "I", ASSISTANT), ASSISTANT: (0, "", ASSISTANT)}


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _least(code: str) -> int:
    """What any edit of the turn costs at least."""
    return 3 if code == "d" else int(code.isupper())


def _edits(code: str, state: int):
    """The edits possible at a turn, in the order of their letters: letter, cost, whether it uses the turn, state after it."""
    yield "D", 3, 1, state
    yield "I", 2, 0, FOLLOWING[state]
    if code != "d":
        cut = int(code.isupper())
        kept = KEPT.get(code.lower(), {}).get(state)
        if kept is not None:
            yield "K", cut, 1, kept
        yield "R", 2 + cut, 1, FOLLOWING[state]


def _search(codes: str, start: int, after: dict[int, tuple[int, str, int]]) -> tuple[int, str, int]:
    """Cost, letters and last state of the cheapest edits of ``codes`` from ``start``, when the turns behind them cost what
    ``after`` says."""
    floor = [min(cost for cost, _, _ in after.values())]
    for code in reversed(codes):
        floor.append(floor[-1] + _least(code))
    floor.reverse()
    failed: dict[tuple[int, int], int] = {}  # what the rest costs at least, learned from states that failed

    def descend(at: int, state: int, budget: int) -> tuple[int, str | None, int]:
        if at == len(codes):
            cost = after[state][0]
            return cost, "" if cost <= budget else None, state
        bound = failed.get((at, state), floor[at])
        if bound > budget:
            return bound, None, state
        bound = None
        for letter, cost, used, following in _edits(codes[at], state):
            rest, letters, end = descend(at + used, following, budget - cost)
            if letters is not None:
                return cost + rest, letter + letters, end
            bound = cost + rest if bound is None else min(bound, cost + rest)
        failed[at, state] = max(bound, failed.get((at, state), 0))
        return bound, None, state

    bound, letters, end = floor[0], None, start
    while letters is None:
        bound, letters, end = descend(0, start, bound)
    return bound, letters, end


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation.  ``codes`` has a letter for each turn: the first letter of its
    role (x: neither of the three roles), in capitals if the turn is truncated, or d if it must be deleted."""
    firsts = list(range(0, len(codes), BLOCK))
    known = [CLOSING]
    for first in reversed(firsts):
        states = range(4) if first else [START]
        known.append({state: _search(codes[first:first + BLOCK], state, known[-1]) for state in states})
    known.reverse()
    state, letters = START, []
    for block in known:
        _, part, state = block[state]
        letters.append(part)
    return known[0][START][0], "".join(letters)


def _repaired(codes: str, letters: str) -> list[dict]:
    """The turns after the edits: position of the source turn (None: inserted) and new role (None: as it was)."""
    turns, at, state = [], 0, START
    for letter in letters:
        if letter != "D":
            state = KEPT[codes[at].lower()][state] if letter == "K" else FOLLOWING[state]
            role = None if letter == "K" else "user" if state == USER else "assistant"
            turns.append({"at": None if letter == "I" else at, "role": role})
        at += letter != "I"
    return turns


def _plans(codes: pa.Array) -> pa.Array:
    codes = codes.to_pylist()
    found = [cheapest_edits(text) for text in codes]
    turns = [_repaired(text, letters) for text, (_, letters) in zip(codes, found)]
    kind = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
    return pa.StructArray.from_arrays([pa.array([cost for cost, _ in found], pa.int64()), pa.array([letters for _, letters in found], pa.string()),
                                       pa.array(turns, kind)], ["cost", "audit", "turns"])


def faults(turns: DataFrame) -> DataFrame:
    """The turns in order (``at``: 0, 1, ...) with their first fault: blank, duplicate, truncated or none (null)."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initials = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    placed = turns.select(
        "*", (F.row_number().over(order) - 1).alias("at"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("at")
    return placed.withColumn("fault", F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                             .when(~last.isin(".", "!", "?"), "truncated")).drop("digest")


def repair(turns: DataFrame) -> Repair:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    ``report``: conv_id, gaps (missing turn numbers), numbers of blank, duplicate and truncated turns and of illegal
    neighbours, cost and letters (``audit``) of the cheapest repair.  ``turns``: conv_id, turn (from 0), role, text.
    """
    rows = faults(turns)
    initial = F.left("role", F.lit(1))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").otherwise(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"))
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    plans = rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counts, F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("at", code.alias("code")))).alias("codes"))
    search = F.arrow_udf(_plans, "cost long, audit string, turns array<struct<at:int, role:string>>")
    plans = plans.withColumn("plan", search(F.array_join("codes.code", "")))
    folder = new_run_folder(turns.sparkSession, "conversation-repairs")  # written once, as both results need the search
    plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.*").write.parquet(folder)
    plans = turns.sparkSession.read.parquet(folder)
    edited = plans.select(F.col("conv_id").alias("conv"), F.posexplode("turns").alias("turn", "edit"))
    sources = rows.select("conv_id", "at", F.col("role").alias("old_role"), "text")
    joined = edited.join(sources, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("edit.at") == F.col("at")), "left")
    repaired = joined.select(F.col("conv").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                             F.coalesce("edit.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(plans.drop("turns"), repaired)


def text_digests(turns: DataFrame) -> DataFrame:
    """conv_id and ``sha256`` of each conversation's lines ``role:text``, joined by line feeds.  The lines pass through in order,
    so that no conversation is held as a whole."""
    def digests(batches):
        conv, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv_id != conv:
                    done += [] if digest is None else [(conv, digest.hexdigest())]
                    conv, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield _rows(done)
        yield _rows([] if digest is None else [(conv, digest.hexdigest())])

    def _rows(done):
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                          ["conv_id", "sha256"])

    lines = turns.select(F.col("conv_id").cast("long"), "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(digests, "conv_id long, sha256 string")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` with a digest of each repaired conversation, for every conv_id of ``conversations``; those without
    any turn in ``turns`` have zeros and empty texts."""
    report, repaired = repair(turns)
    names = [name for name in report.columns if name != "conv_id"]
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv")).distinct()
    found = ids.join(report, F.col("conv").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    digests = text_digests(repaired)
    found = found.join(digests, F.col("conv").eqNullSafe(F.col("conv_id")), "left")
    empty = {"audit": F.lit(""), "sha256": F.lit(hashlib.sha256().hexdigest())}
    return found.select(F.col("conv").alias("conv_id"), *[F.coalesce(name, empty.get(name, F.lit(0))).alias(name) for name in names],
                        F.coalesce("sha256", empty["sha256"]).alias("repaired_sha256"))
