"""Product and listing pages parsed on small pages built here.

All pages, products and prices below are made up for the tests.
"""

import hashlib
import json
from datetime import datetime

from vitrine.jobs import html

BASE = "https://shop.example.com/shop/eu"

PRODUCT_PAGE = """<html><head><title>Linen Shirt | Acme</title>
<meta property="og:title" content="OG Linen Shirt">
<meta property="og:image" content="https://img.example.com/i/K900_prod1">
<script type="application/ld+json">{"@type": "Product", "offers": {"price": "12.00", "priceCurrency": "EUR"}}</script>
</head><body>
<nav class="breadcrumb"><a href="/shop/eu/mens">Men</a> <a href="/shop/eu/mens/shirts">Shirts</a></nav>
<h1 class="product-title">  Linen Shirt  </h1>
<div class="product-price"><span>€1.299,90</span></div>
<div class="product-description">Light <b>linen</b>.</div>
<div class="size-selector"><button><span>S</span></button><button>M</button></div>
</body></html>"""

TEXT_PRICE_PAGE = """<html><body><h1 class="product-title">Cap</h1>
<p>Now only 19,50 € while stocks last</p></body></html>"""

JSONLD_PAGE = """<html><body><h1>Scarf</h1>
<script type="application/ld+json">{"offers": {"price": "35", "priceCurrency": "GBP"}}</script>
</body></html>"""

# A made-up bot-check interstitial.
BOT_PAGE = "<html><head><title>Just a moment...</title></head><body>Please complete the CAPTCHA to continue</body></html>"


def page(pid, url, body, kind="product", status=200, run_id=7, final_url=None):
    return (pid, run_id, datetime(2026, 5, 2, 9, pid % 60), url, final_url or url, status, kind, body)


def test_product_page_fields(spark, tables):
    url = BASE + "/p/linen-shirt-900"
    rows = [
        page(1, url, PRODUCT_PAGE),
        page(1, url, PRODUCT_PAGE),  # a replayed capture of the same page
        page(2, BASE + "/p/cap-1", TEXT_PRICE_PAGE),
        page(3, BASE + "/womens/p/scarf-2", JSONLD_PAGE),
        page(4, BASE + "/p/empty-3", ""),
        page(5, BASE + "/p/failed-4", None, status=500, final_url=None),
    ]
    folder = tables(html_captures=rows)
    recs = {r["page_id"]: r for r in html.extract_html_products(spark, folder).collect()}
    assert sorted(recs) == [1, 2, 3, 4]
    shirt = recs[1]
    assert shirt["id"] == hashlib.md5(url.encode("utf-8")).hexdigest()
    assert shirt["title"] == "Linen Shirt"
    assert shirt["price"] == 1299.9 and shirt["currency"] == "EUR"
    assert shirt["image_url"] == "https://img.example.com/i/K900_prod1"
    assert shirt["gender"] == "MAN"
    assert shirt["category"] == "Shirts"
    assert shirt["size"] == "S, M"
    assert shirt["brand"] == "Acme" and shirt["source"] == "scraper" and shirt["second_hand"] is False
    assert isinstance(json.loads(shirt["metadata"]), dict)
    assert recs[2]["price"] == 19.5 and recs[2]["currency"] == "EUR"
    assert recs[3]["price"] == 35.0 and recs[3]["currency"] == "GBP" and recs[3]["gender"] == "WOMAN"
    empty = recs[4]
    assert (empty["title"], empty["price"], empty["currency"], empty["image_url"], empty["gender"]) == (
        "Unknown Product", None, "EUR", "", "OTHER")


def test_blocked_and_redirected_pages(spark, tables):
    rows = [
        page(1, BASE + "/p/a-1", BOT_PAGE),
        page(2, BASE + "/p/b-2", PRODUCT_PAGE, final_url=BASE + "/mens"),
        page(3, BASE + "/p/c-3", PRODUCT_PAGE),
    ]
    folder = tables(html_captures=rows)
    flags = {r["page_id"]: r for r in html.flag_blocked_pages(spark, folder).collect()}
    assert flags[1]["blocked"] is True and flags[3]["blocked"] is False
    assert flags[2]["redirected"] is True and flags[3]["redirected"] is False


def listing(n_links, start, category="5001", pid=None, next_control=True, anchors=True):
    links = "".join(
        f'<a href="{BASE}/p/item-{start + i}?seq={i}">x</a>' if anchors else f'<div data-product-url="/p/item-{start + i}"></div>'
        for i in range(n_links)
    )
    nav = '<a aria-label="Next page" href="#">next</a>' if next_control else ""
    body = f'<html><body><a href="{BASE}/category/shoes/p/x">cat</a>{links}{links[:60]}{nav}</body></html>'
    url = f"{BASE}/shoes?categoryId={category}&filtered=true&rows=90&start={start}"
    return page(pid if pid is not None else 100 + start // 90, url, body, kind="listing")


def test_listing_links_and_fallback(spark, tables):
    rows = [listing(3, 0, pid=1), listing(2, 0, pid=2, anchors=False)]
    folder = tables(html_captures=rows)
    links = {}
    for r in html.extract_product_links(spark, folder).collect():
        links.setdefault(r["page_id"], {})[r["pos"]] = r["url"]
    assert links[1] == {0: f"{BASE}/p/item-0", 1: f"{BASE}/p/item-1", 2: f"{BASE}/p/item-2"}
    # An absolute path replaces the base path when resolved.
    assert links[2] == {0: "https://shop.example.com/p/item-0", 1: "https://shop.example.com/p/item-1"}


def test_listing_cutoff_stops_after_a_short_page(spark, tables):
    runs = [(7, "html", datetime(2026, 5, 2), datetime(2026, 5, 3), None, [BASE + "/shoes"])]
    pages = [listing(90, 0), listing(90, 90), listing(40, 180), listing(90, 270),
             listing(90, 0, category="6001"), listing(0, 90, category="6001")]
    pages[-2] = pages[-2][:0] + (200,) + pages[-2][1:]
    pages[-1] = pages[-1][:0] + (201,) + pages[-1][1:]
    folder = tables(html_captures=pages, crawl_runs=runs)
    kept = sorted((r["category_id"], r["start"], r["links"]) for r in html.listing_page_cutoff(spark, folder).collect())
    assert kept == [("5001", 0, 90), ("5001", 90, 90), ("5001", 180, 40), ("6001", 0, 90)]
