"""Golden cases for the catalog-API path, on small captures built here.

All storefront data below is made up for the tests.
"""

import json
from datetime import datetime

from vitrine.jobs import api

CATALOG = "https://shop.example.com/api/storefront/catalog?catalogId=10001&variables="


def call_url(category_id, start):
    from urllib.parse import quote_plus

    variables = json.dumps({"categoryId": category_id, "facet": [], "rows": "90", "start": str(start)},
                           separators=(",", ":"))
    return CATALOG + quote_plus(variables)


def capture(cid, body, start=0, status=200, category="11", run_id=1, minute=0, url=None):
    return (cid, run_id, datetime(2026, 5, 1, 10, minute), url or call_url(category, start), status,
            "application/json", "browser", body)


GOLDEN = [
    {"id": "101", "name": "Straight Jean", "productPageUrl": "/shop/eu/p/jean-101", "gender": "F",
     "shortDescription": "Rigid denim", "price": {"originalPrice": "€75", "discountPrice": "€60"},
     "imageSet": {"primaryFaceOutImage": "K101"}, "categories": [{"name": "Jeans"}], "sizes": ["S", {"name": "M"}]},
    {"title": "Tee", "url": "/p/b-2", "price": "1,299.50", "images": [{"url": "/t.jpg"}]},
    {"id": "103", "name": "Jean again", "productPageUrl": "/shop/eu/p/jean-101"},
    {"displayName": "Belt"},
    {"id": "105"},
]


def _by_pos(df):
    return {r["pos"]: r for r in df.collect()}


def test_golden_response_under_every_list_location(spark, tables):
    bodies = [
        {"data": {"category": {"products": GOLDEN}}},
        {"data": {"category": {"productList": GOLDEN}}},
        {"data": {"category": {"items": GOLDEN}}},
        {"data": {"category": None, "products": GOLDEN}},
    ]
    rows = [capture(i + 1, json.dumps(b), minute=i) for i, b in enumerate(bodies)]
    rows += [capture(10, "{}"), capture(11, '{"data": null}'), capture(12, "not json"),
             capture(1, json.dumps(bodies[0]))]  # a replay of call 1
    folder = tables(api_captures=rows)
    recs = api.normalize_api_products(spark, folder).collect()
    assert len(recs) == 4 * 4  # element 4 (only an id) is rejected in each
    first = {r["pos"]: r for r in recs if r["capture_id"] == 1}
    assert first[0]["id"] == "101" and first[0]["price"] == 75.0
    assert first[0]["image_url"] == "https://img.example.com/i/K101_prod1"
    assert first[0]["category"] == "Jeans" and first[0]["size"] == "S, M" and first[0]["gender"] == "WOMAN"
    assert first[1]["product_url"] == "https://shop.example.com/shop/eu/p/b-2"
    assert first[1]["id"] == "4f0b23e7840c9de61ba47b03f1d483c2"
    assert first[1]["price"] == 1299.5 and first[1]["image_url"] == "https://shop.example.com/t.jpg"
    assert first[1]["description"] == ""
    assert first[3]["id"] == "d1d0518303e6170ce9bb8bc1bd54248c" and first[3]["product_url"] == ""
    assert json.loads(first[0]["metadata"]) == GOLDEN[0]
    compat = {r["pos"]: r["gender"] for r in api.api_gender_compat(spark, folder).collect() if r["capture_id"] == 1}
    assert compat == {0: "MAN", 1: "MAN", 2: "MAN", 3: "MAN"}


def test_dedup_and_counts(spark, tables):
    body = json.dumps({"data": {"category": {"products": GOLDEN}}})
    folder = tables(api_captures=[capture(1, body)])
    dedup = api.dedup_products(spark, folder).collect()
    assert sorted((r["product_url"], r["pos"]) for r in dedup) == [
        ("https://shop.example.com/shop/eu/p/b-2", 1), ("https://shop.example.com/shop/eu/p/jean-101", 0)]
    counts = api.category_counts(spark, folder).collect()
    assert [(r["total"], r["unique_urls"], r["no_url"]) for r in counts] == [(4, 2, 1)]
    valid = _by_pos(api.filter_valid_products(spark, folder))
    assert valid[4]["valid"] is False and valid[4]["reason"] == "no_title_or_url"
    assert valid[3]["valid"] is True and valid[3]["reason"] is None


PRICE_CASES = [
    # product fields, price as the original client read it, price
    ({"price": {"originalPrice": "€75,90"}}, 75.0, 75.9),
    ({"price": {"originalPrice": "€1,299.00"}}, 1.0, 1299.0),
    ({"price": {"originalPrice": "1.299,00 €"}}, 1.299, 1299.0),
    ({"price": {"originalPrice": "", "value": 12}}, 12.0, 12.0),
    ({"price": "€75", "salePrice": {"value": 50}}, None, 75.0),
    ({"price": 0, "salePrice": {"value": 50}}, 50.0, 50.0),
    ({"price": "0", "salePrice": {"value": 50}}, 0.0, 0.0),
    ({"price": {"originalPrice": "n/a"}, "memberPrice": 40}, 40.0, 40.0),
    ({"price": None, "memberPrice": "€40,50"}, None, 40.5),
    ({"price": None, "memberPrice": [40]}, None, None),
    ({"price": {"originalPrice": "n/a"}, "memberPrice": {"discountPrice": "€40,50"}}, 40.0, 40.5),
    ({"salePrice": 50}, None, None),
    ({"price": {"originalPrice": "."}, "salePrice": {"value": 9}}, None, 9.0),
    ({"price": True, "salePrice": {"amount": "7"}}, None, 7.0),
]


def test_price_rules_both_modes(spark, tables):
    products = [dict(name=f"p{i}", **fields) for i, (fields, _, _) in enumerate(PRICE_CASES)]
    folder = tables(api_captures=[capture(1, json.dumps({"data": {"products": products}}))])
    fixed = {r["pos"]: r["price"] for r in api.api_price(spark, folder).collect()}
    compat = {r["pos"]: r["price"] for r in api.api_price_compat(spark, folder).collect()}
    for i, (_, ref, default) in enumerate(PRICE_CASES):
        assert fixed[i] == default, (i, PRICE_CASES[i], fixed[i])
        assert compat[i] == ref, (i, PRICE_CASES[i], compat[i])


def test_field_rules_on_odd_values(spark, tables):
    products = [
        {"id": 0, "productId": 7, "name": "", "title": "T", "gender": None, "productPageUrl": "/mens/p/x"},
        {"id": "", "itemId": "9", "gender": "male", "url": "/womens/p/y", "sizes": [{"name": None}, "S"]},
        {"gender": "U", "productPageUrl": "/x/mens/p", "sizes": [], "categories": [{}]},
        {"name": "N", "gender": 5, "link": "p/z?seq=1", "categories": ["Tops", "All"],
         "imageSet": {"primaryFaceOutImage": "", "prodImage": "K9_model1"}, "sizes": ["S", {"x": 1}]},
        {"name": "M", "thumbnail": "https://cdn.example.com/t.jpg", "images": [], "imageSet": "bad"},
        [1, 2],
    ]
    folder = tables(api_captures=[capture(1, json.dumps({"data": {"category": {"items": products}}}))])
    t = _by_pos(api.first_truthy_fields(spark, folder))
    assert (t[0]["raw_id"], t[0]["title"], t[0]["path"]) == ("7", "T", "/mens/p/x")
    assert (t[1]["raw_id"], t[1]["title"], t[1]["path"]) == ("9", "", "/womens/p/y")
    assert 5 not in t  # not an object
    g = {k: r["gender"] for k, r in _by_pos(api.api_gender(spark, folder)).items()}
    assert g == {0: "OTHER", 1: "MAN", 2: "MAN", 3: "OTHER", 4: "OTHER"}
    s = {k: r["size"] for k, r in _by_pos(api.api_sizes(spark, folder)).items()}
    assert s == {0: None, 1: None, 2: None, 3: "S, ", 4: None}
    c = {k: r["category"] for k, r in _by_pos(api.api_category(spark, folder)).items()}
    assert c == {0: None, 1: None, 2: "", 3: "Tops", 4: None}
    im = {k: r["image_url"] for k, r in _by_pos(api.api_image_url(spark, folder)).items()}
    assert im[3] == "https://img.example.com/i/K9_model1" and im[4] == "https://cdn.example.com/t.jpg"
    assert im[0] == ""
    u = {k: r["product_url"] for k, r in _by_pos(api.absolute_product_url(spark, folder)).items()}
    assert u[3] == "https://shop.example.com/shop/eu/p/z?seq=1"
    assert u[2] == "https://shop.example.com/shop/eu/x/mens/p"


def _page(n, prefix):
    return json.dumps({"data": {"category": {"products": [
        {"title": f"{prefix}{i}", "url": f"/p/{prefix}-{i}"} for i in range(n)]}}})


def test_api_page_cutoff(spark, tables):
    runs = [(1, "api", datetime(2026, 5, 1), datetime(2026, 5, 2), None, [])]
    rows = [
        # category 11: full, full, short (kept), then a page the scan never reaches
        capture(1, _page(90, "a"), start=0), capture(2, _page(90, "b"), start=90),
        capture(3, _page(40, "c"), start=180), capture(4, _page(90, "d"), start=270),
        # category 12: offset 0 failed, the scan from 90 on still reads 90
        capture(5, None, start=0, status=500, category="12"), capture(6, _page(90, "e"), start=90, category="12"),
        # category 13: a 403 answered by the fallback, then an empty page ends the scan
        capture(7, _page(90, "f"), start=0, category="13"),
        capture(8, None, start=90, status=403, category="13", minute=1),
        capture(9, _page(90, "g"), start=90, category="13", minute=2),
        capture(10, _page(0, "h"), start=180, category="13"), capture(11, _page(90, "i"), start=270, category="13"),
        # category 14: offset 90 was never captured, so 180 is not reached
        capture(12, _page(90, "j"), start=0, category="14"), capture(13, _page(90, "k"), start=180, category="14"),
        # category 15: a body that is not JSON counts as failed
        capture(14, "<html>oops</html>", start=0, category="15"),
    ]
    folder = tables(api_captures=rows, crawl_runs=runs)
    kept = sorted((r["category_id"], r["start"], r["capture_id"], r["n"]) for r in api.api_page_cutoff(spark, folder).collect())
    assert kept == [
        ("11", 0, 1, 90), ("11", 90, 2, 90), ("11", 180, 3, 40),
        ("12", 90, 6, 90),
        ("13", 0, 7, 90), ("13", 90, 9, 90),
        ("14", 0, 12, 90),
    ]
