"""Merging a reviewed sheet into the catalog: one item for each of the four actions."""

from __future__ import annotations

from decimal import Decimal

from storeledger.operators.review import match_temp_items, merge_catalog

# made-up catalog rows: two temporary items, one of which has a canonical twin, and an untouched item
ITEMS = """
select id item_id, id barcode, text description, 'short' short_name, '0001' category, size size_id, cast(null as string) measure_id,
       'RM' item_type, brand brand_id, brand model_id, cast(null as string) image_path, 5.00BD unit_price, 5.00BD selling_price,
       discount discount_1, 0.00BD discount_2, 0.00BD discount_3, 0.00BD dealer_discount, combo is_combo, false has_promo, true active,
       timestamp_ntz'2024-01-01' priced_at, 'someone' modified_by, timestamp_ntz'2024-01-01' modified_at
from values ('POS001X00001', 'Cake', 'S', 'b1', 1.50BD, true), ('POS001000001', 'Cake, whole', 'L', 'b2', 0.00BD, false),
            ('POS001X00002', 'Tea ', null, 'b3', 0.00BD, false), ('POS001000009', 'Milk', 'M', 'b4', 0.00BD, false)
     t(id, text, size, brand, discount, combo)
"""
SHEET = """
select 'f' path, row_no, id old_barcode, old old_description, id new_id, id new_barcode, concat('New ', old) new_description,
       'New' short_name, '0002' category, 9.00BD price
from values (2, 'CAKE', 'POS001000001'), (3, 'tea', 'POS001000002'), (4, 'jam', 'POS001000003'), (5, 'rice', 'POS001000009')
     t(row_no, old, id)
"""


def test_each_action(spark):
    item = spark.sql(ITEMS)
    counts = spark.sql("select 'POS001X00001' item_id, 2L sale_lines")
    matches = match_temp_items(spark.sql(SHEET), item, counts)
    assert {r.row_no: r.action for r in matches.collect()} == {2: "merge", 3: "rename", 4: "insert", 5: "noop"}

    used = spark.sql("select * from values ('POS001X00001'), ('POS001X00002'), ('POS001000009') t(item_id)")
    catalog, tables = merge_catalog(matches, item, {"sale_line": used, "branch_stock": used}, "2025-01-01 00:00:00")
    rows = {r.item_id: r for r in catalog.collect()}
    assert set(rows) == {"POS001X00001", "POS001000001", "POS001000002", "POS001000003", "POS001000009"}
    merged = rows["POS001000001"]
    assert (merged.description, merged.size_id, merged.measure_id, merged.brand_id) == ("New CAKE", "S", "", "b2")
    assert (merged.discount_1, merged.is_combo, merged.unit_price) == (Decimal("1.50"), True, Decimal("9.00"))
    assert not rows["POS001X00001"].active and merged.active
    assert (rows["POS001000002"].short_name, rows["POS001000002"].brand_id) == ("short", "b3")
    assert (rows["POS001000003"].short_name, rows["POS001000003"].item_type) == ("New", "FG")
    written = {i for i, r in rows.items() if str(r.modified_at) == "2025-01-01 00:00:00" and r.modified_by != "someone"}
    assert written == {"POS001000001", "POS001000002", "POS001000003"}
    assert rows["POS001000009"] == item.where("item_id = 'POS001000009'").first()

    assert sorted(r.item_id for r in tables["sale_line"].collect()) == ["POS001000001", "POS001000002", "POS001000009"]
    assert sorted(r.item_id for r in tables["branch_stock"].collect()) == ["POS001000002", "POS001000009", "POS001X00001"]
