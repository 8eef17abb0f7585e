"""API records against product pages. Captures and pages below are made up for the tests."""

import json

from test_api_products import capture
from test_html_pages import page

from vitrine.jobs import feeds

BASE = "https://shop.example.com/shop/eu"


def listed(*products):
    return json.dumps({"data": {"category": {"products": [{"url": u and f"/p/{u}", "name": n, "price": p} for u, n, p in products]}}})


def shown(title, price):
    return f'<html><body><h1 class="product-title">{title}</h1><span class="price">{price}</span></body></html>'


def test_products_are_matched_by_run_and_url(spark, tables, tmp_path):
    calls = [
        capture(1, listed(("a?color=1", " Shirt\u2003", 20), ("b", "Hat", 5), ("a?color=2", "Other", 9), ("c", "Scarf", None)), run_id=7),
        capture(2, listed(("only", "Listed", 1), ("", "No URL", 1), ("bot", "Checked", 1)), run_id=7),
        capture(3, "<html>", run_id=7), capture(4, None, status=500, run_id=7), capture(5, listed(("a", "Shirt", 20)), run_id=8),
    ]
    pages = [
        page(1, f"{BASE}/p/a", shown("Older", "€1.00")), page(2, f"{BASE}/p/a?x=1#top", shown("Shirt", "€20.00")),
        page(3, f"{BASE}/p/b", shown("hat", "€5.01")), page(4, f"{BASE}/p/c", shown("Scarf", "")), page(5, f"{BASE}/p/new", shown("New", "€3.00")),
        page(6, f"{BASE}/p/bot", "<html>Verify you are human</html>"), page(7, f"{BASE}/p/only", " "), page(8, f"{BASE}/p/only", "x", status=500),
    ]
    folder = tables(daily_captures=calls + calls[:3], daily_pages=pages + pages[2:7])
    rows = feeds.feed_comparison(spark, folder, out_root=str(tmp_path / "out")).collect()
    got = {(r.run_id, r.product_url.removeprefix(f"{BASE}/p/")): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 7
    differs = {key: [d for d in row[-1] if d in ("title", "price")] for key, row in got.items() if row[-1] is not None}
    assert differs == {(7, "a"): [], (7, "b"): ["title", "price"], (7, "c"): []}
    assert got[7, "a"][:5] == ("both", " Shirt\u2003", "Shirt", 20, 20)
    assert got[7, "new"] == ("page", None, "New", None, 3, None)
    assert got[7, "only"] == ("api", "Listed", None, 1, None, None)
    assert got[7, "bot"][0] == got[8, "a"][0] == "api"
    reasons = {name: sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/quarantine" / name)).select(key, "reason").collect()))
               for name, key in (("calls", "capture_id"), ("pages", "page_id"))}
    assert reasons == {"calls": [(3, "bad_json"), (4, "bad_status")], "pages": [(6, "blocked"), (7, "empty"), (8, "failed")]}
