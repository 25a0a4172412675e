"""Feed-record rules, typing and last-record-wins upserts on small made-up feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators.validation import feed_violations, typed_feed
from orderlens.plans import refresh as rf
from orderlens.plans.feed_audit import (
    duplicate_feed_files,
    feed_file_audit,
    latest_record_per_order,
    superseded_feed_records,
)
from orderlens.sources.snapshots import Tables
from samples import HEADER15, feed, record, sample_customers, sample_orders, sample_products

# All feeds below are made up for the tests, with deliberately broken fields.
T0 = dt.datetime(2024, 7, 1, 8, 0, 0)
T1 = dt.datetime(2024, 7, 2, 8, 0, 0)


def _rules(spark, **fields):
    lines, files = feed(spark, [("f.csv", T0, HEADER15, [record(**fields)])])
    return {(r["rule"], r["value"]) for r in feed_violations(lines, files).collect()}


@pytest.mark.parametrize(
    "field, value, broken",
    [
        ("sale_date", "2024/08/03", True),
        ("sale_date", "2024-8-3", True),
        ("sale_date", "2024-02-30", True),
        ("sale_date", "2024-02-29", False),
        ("quantity", "2.5", True),
        ("quantity", " 4", True),
        ("quantity", "99999999999", True),
        ("quantity", "-3", False),
        ("quantity", "", True),
        ("unit_price", "$5.00", False),
        ("unit_price", "$$5.00", True),
        ("unit_price", "1,299.00", True),
        ("unit_price", "99999999.995", True),
        ("discount", "100", True),
        ("discount", "10%", True),
        ("discount", "0.155", False),
        ("discount", "1.50", False),
        ("order_id", "x" * 51, True),
        ("order_id", "x" * 50, False),
        ("product_name", "é" * 100, False),
        ("product_name", "é" * 101, True),
        ("customer_email", "", False),
        ("customer_address", "é" * 40000, True),
        ("customer_address", "a" * 65535, False),
    ],
)
def test_rules(spark, field, value, broken):
    found = _rules(spark, **{field: value})
    assert ((field, value) in found) is broken, found


def test_width_and_header_rules(spark):
    narrow_header = ",".join(HEADER15.split(",")[:14])
    lines, files = feed(
        spark,
        [
            ("a.csv", T0, HEADER15, [record(field_count=14), record(extra=("web",))]),
            ("b.csv", T0, narrow_header, [record(field_count=14)]),
        ],
    )
    got = {(r["feed_file"], r["record_no"], r["rule"]) for r in feed_violations(lines, files).collect()}
    assert got == {("a.csv", 1, "width"), ("a.csv", 2, "width"), ("b.csv", 1, "header")}
    audit = {r["feed_file"]: (r["outcome"], r["reason"], r["header_width"]) for r in feed_file_audit(lines, files).collect()}
    assert audit == {"a.csv": ("rejected", "invalid records", 15), "b.csv": ("rejected", "narrow header", 14)}


def test_header_only_and_missing_header_files(spark):
    lines, files = feed(spark, [("a.csv", T0, HEADER15, []), ("b.csv", T0, None, [])])
    audit = {r["feed_file"]: (r["outcome"], r["reason"], r["records"]) for r in feed_file_audit(lines, files).collect()}
    assert audit == {"a.csv": ("accepted", None, 0), "b.csv": ("rejected", "no header", 0)}


def test_typing_rounds_and_keeps_text(spark):
    lines, files = feed(
        spark,
        [("f.csv", T0, HEADER15, [record(unit_price="$5.005", discount="0.155", region="Asia ", customer_email="")])],
    )
    row = typed_feed(lines, files).first()
    assert row["unit_price"] == Decimal("5.01")
    assert row["discount"] == Decimal("0.16")
    assert row["region"] == "Asia "
    assert row["customer_email"] == ""
    assert row["sale_date"] == dt.date(2024, 7, 1)


def _plan(spark, files_spec, **kw):
    lines, files = feed(spark, files_spec)
    current = Tables(sample_customers(spark), sample_products(spark), sample_orders(spark))
    return rf.plan_refresh(lines, files, current, **kw)


def test_last_record_wins_and_superseded_line_still_supplies_dimensions(spark):
    plan = _plan(
        spark,
        [
            ("a.csv", T0, HEADER15, [record(order_id="9001", product_id="PNEW1", customer_id="CNEW1")]),
            ("b.csv", T1, HEADER15, [record(order_id="9001", product_id="PNEW2", customer_id="CNEW2", quantity="7")]),
        ],
    )
    assert plan.accepted
    order = plan.orders.where("order_id = '9001'").first()
    assert (order["product_id"], order["customer_id"], order["quantity"]) == ("PNEW2", "CNEW2", 7)
    assert order["created_at"] == T1
    products = {r["product_id"] for r in plan.products.collect()}
    customers = {r["customer_id"] for r in plan.customers.collect()}
    assert {"PNEW1", "PNEW2"} <= products and {"CNEW1", "CNEW2"} <= customers
    assert plan.orders.count() == 7
    assert rf.orphan_orders(plan).count() == 0


def test_update_keeps_created_at_and_moves_month(spark):
    plan = _plan(
        spark,
        [("a.csv", T1, HEADER15, [record(order_id="s1", product_id="lamp", customer_id="buyer-a", sale_date="2024-06-30")])],
        load_ts=T1,
    )
    order = plan.orders.where("order_id = 's1'").first()
    assert order["sale_date"] == dt.date(2024, 6, 30)
    assert order["created_at"] == dt.datetime(2024, 6, 1)
    months = {r["month"]: (r["added"], r["removed"], r["changed"]) for r in rf.months_touched_by_refresh(plan).collect()}
    assert months == {dt.date(2023, 11, 1): (0, 1, 0), dt.date(2024, 6, 1): (1, 0, 0)}
    change = rf.refresh_change_set(plan).first()
    assert change["change"] == "update"
    assert change["changed_columns"] == ["quantity", "region", "sale_date", "shipping_cost", "unit_price"]


def test_rename_restates_past_revenue(spark):
    plan = _plan(
        spark,
        [("a.csv", T1, HEADER15, [record(order_id="9100", product_id="lamp", category="Lamps", product_name="Reading lamp")])],
    )
    rows = {r["category"]: (r["revenue_before"], r["revenue_after"], r["delta"]) for r in rf.category_revenue_restatement(plan, "2023-01-01", "2024-12-31").collect()}
    assert rows["Lighting"] == (Decimal("70.0000"), Decimal("0"), Decimal("-70.0000"))
    assert rows["Lamps"] == (Decimal("0"), Decimal("70.0000"), Decimal("70.0000"))
    changes = rf.product_changes(plan).collect()
    assert [(c["product_id"], c["change"], c["old_category"], c["new_category"]) for c in changes] == [
        ("lamp", "update", "Lighting", "Lamps")
    ]


def test_one_bad_record_rejects_everything_even_if_superseded(spark):
    plan = _plan(
        spark,
        [
            ("a.csv", T0, HEADER15, [record(order_id="9001", quantity="2.5")]),
            ("b.csv", T1, HEADER15, [record(order_id="9001", quantity="2")]),
        ],
    )
    assert not plan.accepted
    assert plan.orders.count() == 6
    assert rf.refresh_change_set(plan).count() == 0


def test_same_feed_twice_changes_nothing(spark):
    spec = [("a.csv", T0, HEADER15, [record(order_id="9001")])]
    first = _plan(spark, spec)
    lines, files = feed(spark, spec)
    second = rf.plan_refresh(lines, files, Tables(first.customers, first.products, first.orders))
    assert second.orders.exceptAll(first.orders).count() == 0
    kinds = {r["change"] for r in rf.refresh_change_set(second).collect()}
    assert kinds == {"unchanged"}


def test_feed_order_audits(spark):
    same = record(order_id="9001")
    lines, files = feed(
        spark,
        [
            ("a.csv", T0, HEADER15, [same, record(order_id="9002")]),
            ("a-resend.csv", T1, HEADER15, [same, record(order_id="9002")]),
            ("c.csv", T1, HEADER15, [same, record(order_id="9003")]),
        ],
    )
    latest = {r["order_id"]: (r["feed_file"], r["record_no"], r["records"]) for r in latest_record_per_order(lines).collect()}
    assert latest["9001"] == ("c.csv", 1, 3)
    sup = {(r["feed_file"], r["record_no"]): (r["next_file"], r["identical"]) for r in superseded_feed_records(lines).collect()}
    assert sup[("a-resend.csv", 1)] == ("a.csv", True)
    assert sup[("a.csv", 1)] == ("c.csv", True)
    copies = [(r["feed_file"], r["copy_of"], r["records"]) for r in duplicate_feed_files(lines).collect()]
    assert copies == [("a.csv", "a-resend.csv", 2)]


def test_next_record_pairing_with_one_hot_order_id(spark):
    # Made-up feed: order 9000 carries most records, spread over files and partitions.
    specs = []
    for f in range(6):
        recs = [record(order_id="9000", quantity=str(i % 3 + 1)) for i in range(40)]
        recs += [record(order_id=f"70{f}{i}") for i in range(3)] + [record(order_id="9000")]
        specs.append((f"f{f}.csv", T0, HEADER15, recs))
    lines, _ = feed(spark, specs)
    got = {
        (r["feed_file"], r["record_no"]): (r["next_file"], r["next_record_no"], r["identical"])
        for r in superseded_feed_records(lines).collect()
    }
    rows = sorted(
        ((r["order_id"], r["feed_file"], r["record_no"], r["quantity"]) for r in lines.collect()),
        key=lambda x: (x[0], x[1], x[2]),
    )
    expected = {}
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            expected[(a[1], a[2])] = (b[1], b[2], a[3] == b[3])
    assert got == expected


def test_a_line_break_at_the_end_breaks_the_rules(spark):
    for field, value in (("sale_date", "2024-07-01\n"), ("quantity", "4\n"), ("unit_price", "5.00\n"), ("discount", "0.1\n")):
        plan = _plan(spark, [("a.csv", T1, HEADER15, [record(**{field: value})])])
        assert not plan.accepted, field


def test_unknown_files_are_an_error(spark):
    with pytest.raises(FileNotFoundError):
        _plan(spark, [("a.csv", T1, HEADER15, [record()])], files=["typo.csv"])
