"""Scans that broke off, and what they must not do to assortments, price levels and histories.

Captures below are made up for the tests.
"""

import json
import math
from datetime import datetime

from test_api_products import capture

from vitrine.jobs import planning

BASE = "https://shop.example.com/shop/eu"


def page(*products, fill=0):
    """A response with these (name, price) and ``fill`` elements that are no products."""
    listed = [{"url": f"/p/{name}", "price": price} for name, price in products]
    return json.dumps({"data": {"category": {"products": listed + [{}] * fill}}})


def test_scans_that_broke_off_are_read_again(spark, tables):
    full, short = page(fill=90), page(fill=3)
    captures = [
        capture(1, full, category="1"), capture(2, short, category="1", start=90),  # complete
        capture(3, full, category="2"), capture(4, full, category="2", start=180),  # page 90 is missing
        capture(5, full, category="3"), capture(6, "<html>", category="3", start=90), capture(7, short, category="3", start=180),
        capture(8, short, category="4"), capture(9, None, category="4", start=90, status=500),  # complete before the failure
        capture(10, None, category="5", status=403), capture(11, page(), category="5"),  # the second try finds an empty category
        capture(12, full, category="9"),  # not planned
        *[capture(20 + i, full, category="7", start=90 * i) for i in range(12)],  # full up to the last offset
        capture(50, full, category="1", run_id=2), capture(51, full, category="2", run_id=2), capture(52, full, category="2", run_id=2, start=90),
    ]
    nav = [("s", i, f"{BASE}/c{i}", str(i), None, None) for i in (1, 2, 3, 4, 5, 6)]
    seeds = ["s", f"{BASE}/x?categoryId=7", "s", "unknown"]
    runs = [(1, "api", datetime(2026, 5, 1), None, None, seeds), (2, "api", datetime(2026, 5, 1), None, 2, ["s"]), (3, "html", datetime(2026, 5, 1), None, None, ["s"])]
    folder = tables(api_captures=captures + captures[:3], category_nav=nav, crawl_runs=runs)
    got = sorted(map(tuple, planning.recrawl_plan(spark, folder).collect()))
    assert got == [
        (1, "2", 90, "missing"), (1, "3", 90, "failed"), (1, "6", 0, "missing"),
        (2, "1", 90, "missing"), *[(2, c, 0, "missing") for c in "3456"],
    ]
