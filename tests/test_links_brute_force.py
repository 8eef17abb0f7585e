"""Product links of every listing page, recomputed page by page in plain Python.

The brute-force version follows the rule directly: anchors in document order,
resolved against the page and reduced to scheme://host/path; only when no
anchor qualifies, data-product-url values resolved against the storefront
base; first occurrence kept.
"""

import os
from html.parser import HTMLParser
from urllib.parse import urljoin, urlparse

import pyarrow.parquet as pq
import pytest

from vitrine.jobs import html

BASE = "https://shop.example.com/shop/eu"


class _Collect(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs, self.attrs = [], []

    def handle_starttag(self, tag, attrs):
        d = dict(attrs)
        if tag == "a" and d.get("href") is not None:
            self.hrefs.append(d["href"])
        if d.get("data-product-url") is not None:
            self.attrs.append(d["data-product-url"])

    handle_startendtag = handle_starttag


def _canonical(base, href):
    try:
        u = urlparse(urljoin(base, href))
    except ValueError:
        return None
    if not u.scheme or not u.netloc:
        return None
    return f"{u.scheme}://{u.netloc}{u.path}"


def _product(u):
    return u is not None and "/p/" in u and "category" not in u.lower()


def _links(url, page):
    c = _Collect()
    c.feed(page or "")
    c.close()
    tier1 = [u for u in (_canonical(url, h) for h in c.hrefs) if _product(u)]
    chosen = tier1 or [u for u in (_canonical(BASE, h) for h in c.attrs) if _product(u)]
    return list(dict.fromkeys(chosen))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(path, "html_captures.parquet")).to_pylist()
    expected = {}
    for r in rows:
        if r["page_kind"] == "listing" and r["status"] == 200 and r["page_id"] not in expected:
            expected[r["page_id"]] = _links(r["url"], r["html"])
    got = {}
    for r in html.extract_product_links(spark, path).collect():
        got.setdefault(r["page_id"], {})[r["pos"]] = r["url"]
    got = {pid: [links[i] for i in range(len(links))] for pid, links in got.items()}
    assert {k: v for k, v in expected.items() if v} == got


class _Census(HTMLParser):
    """Anchor counts, the first title and the visible text of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors = self.with_href = self.product = 0
        self.title, self.in_title, self.skip = None, False, 0
        self.title_parts, self.text = [], []

    def handle_starttag(self, tag, attrs):
        d = dict(attrs)
        if tag == "a":
            self.anchors += 1
            if "href" in d:
                self.with_href += 1
                if "/p/" in (d["href"] or ""):
                    self.product += 1
        if tag in ("script", "style"):
            self.skip += 1
        if tag == "title" and self.title is None:
            self.in_title = True

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        if tag == "title" and self.in_title:
            self.in_title = False
            self.title = "".join(self.title_parts)

    def handle_data(self, data):
        if self.in_title:
            self.title_parts.append(data)
        if not self.skip:
            self.text.append(data.strip())


def _census(page):
    c = _Census()
    c.feed(page or "")
    c.close()
    if c.in_title:
        c.title = "".join(c.title_parts)
    return c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_census_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(path, "html_captures.parquet")).to_pylist()
    expected = {}
    for r in rows:
        if r["page_id"] not in expected:
            c = _census(r["html"])
            expected[r["page_id"]] = (c.anchors, c.with_href, c.product)
    got = {r["page_id"]: (r["anchors"], r["with_href"], r["product_links"]) for r in html.link_census(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocked_pages_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(path, "html_captures.parquet")).to_pylist()
    words = ("captcha", "verify", "robot", "blocked", "access denied")
    expected = {}
    for r in rows:
        if r["page_id"] in expected:
            continue
        c = _census(r["html"])
        text = "".join(c.text)
        redirected = r["final_url"] is not None and r["final_url"] != r["url"]
        expected[r["page_id"]] = (c.title, len(text), redirected, any(w in text.lower() for w in words))
    got = {r["page_id"]: (r["title"], r["text_length"], r["redirected"], r["blocked"])
           for r in html.flag_blocked_pages(spark, path).collect()}
    assert got == expected
