"""The HTML refresh from captured pages to the product table.

Pages and products below are made up for the tests.
"""

from datetime import datetime

from test_html_pages import BASE, listing, page
from test_store import product

from vitrine.plans.html_crawl import html_catalog_refresh_job

BOT_CHECK = "<html><body>Please verify you are human</body></html>"


def shop_page(title, price="€20.00", extra=""):
    return f'<html><body><h1 class="product-title">{title}</h1><span class="price">{price}</span>{extra}</body></html>'


def test_only_clean_pages_reach_the_table(spark, tables, tmp_path):
    item = BASE + "/p/item-"
    rows = [
        listing(90, 0, pid=1), listing(90, 90, pid=2), page(3, BASE + "/shoes?categoryId=5001&filtered=true&rows=90&start=180", BOT_CHECK, kind="listing"),
        listing(2, 270, pid=4),  # a crawl that met the bot check would not have come here
        page(10, item + "0", shop_page("New shoe")), page(11, item + "1", shop_page("Old shoe", price="")), page(12, item + "2", BOT_CHECK),
        page(13, item + "3", " "), page(14, item + "4", shop_page("Moved"), final_url=BASE + "/mens"), page(15, item + "270", shop_page("Behind the bot check")),
        page(16, item + "100", shop_page("Second page")), page(17, BASE + "/p/unlisted", shop_page("Not listed")),
    ]
    store = [product(item + "1", title="Older name", price=9.0), product(item + "2", title="Stays", price=1.0), product("u/else", title="Other")]
    runs = [(7, "html", datetime(2026, 5, 2), None, None, [BASE + "/shoes"])]
    folder = tables(html_captures=rows + rows[4:6], crawl_runs=runs, product_store=store + store[:1])

    def refresh():
        return sorted((r.product_url, r.title, r.price, r.created_at.day, r.embedding is None) for r in html_catalog_refresh_job(
            spark, folder, out_root=str(tmp_path / "table")).collect())

    expected = [
        (item + "0", "New shoe", 20.0, 2, False), (item + "1", "Old shoe", 9.0, 1, False), (item + "100", "Second page", 20.0, 2, False),
        (item + "2", "Stays", 1.0, 1, True), ("u/else", "Other", 10.0, 1, True),
    ]
    assert refresh() == expected == refresh()
    summary = spark.read.parquet(str(tmp_path / "table/summary")).first()
    assert (summary.unique_products, summary.embedded, summary.encoded, summary.changed) == (3, 3, 0, 0)
    reasons = spark.read.parquet(*[str(p) for p in (tmp_path / "table/crawl").glob("*/pages")][:1]).groupBy("outcome").count().collect()
    assert dict(map(tuple, reasons)) == {"clean": 8, "blocked": 3, "empty": 1}
