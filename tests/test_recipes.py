"""Recipe faults over made-up catalogs, against hand-worked results and a plain search from every item."""

from __future__ import annotations

import random

from storeledger.operators.recipes import recipe_faults

ITEM = "item_id string, has_bom boolean"
COMPONENT = "item_id string, component_id string, quantity double"


def _faults(spark, items, components):
    rows = recipe_faults(spark.createDataFrame(items, ITEM), spark.createDataFrame(components, COMPONENT)).collect()
    assert len({(r.item_id, r.problem) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_each_kind_of_fault_and_what_it_reaches(spark):
    items = [("menu", True), ("sauce", True), ("salt", None), ("bare", True), ("a", False), ("b", False), ("holder", True)]
    components = [
        ("menu", "sauce", 1.0), ("menu", "sauce", 2.0), ("menu", "bare", 1.0), ("sauce", "salt", 0.0), ("sauce", "salt", None),
        ("a", "b", 1.0), ("b", "a", 1.0), ("holder", "a", 1.0), ("unlisted", "gone", 1.0), ("unlisted", None, 1.0), ("unlisted", "unlisted", 1.0),
    ]
    assert _faults(spark, items, components) == {
        ("sauce", "no_quantity", 1), ("bare", "missing", 1), ("a", "loop", 2), ("b", "loop", 2),
        ("unlisted", "unknown_component", 0), ("unlisted", "loop", 0)}
    assert _faults(spark, [], []) == set()


def test_loops_and_reach_equal_a_plain_search(spark):
    draw = random.Random(3)
    names = [f"i{n}" for n in range(40)]
    edges = {(draw.choice(names), draw.choice(names)) for _ in range(45)}

    def holders(name):
        found, open_ = set(), [name]
        while open_:
            last = open_.pop()
            new = {a for a, b in edges if b == last} - found
            found |= new
            open_ += new
        return found

    want = {(n, "loop", len(holders(n) - {n})) for n in names if n in holders(n)}
    want |= {(a, "no_quantity", len(holders(a) - {a})) for a, _ in edges}
    assert any(problem == "loop" for _, problem, _ in want)
    assert _faults(spark, [(n, False) for n in names], [(a, b, -1.0) for a, b in edges]) == want
