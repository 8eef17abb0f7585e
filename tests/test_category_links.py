"""Subcategory links found on pages, with the ids that belong to them.

Pages below are made up for the tests.
"""

from test_html_pages import BASE, page

from vitrine.jobs import planning

GRID = """<html><body>
<div data-category-id="70"><p><a href="/shop/eu/mens-shirts">Shirts</a></p>
  <ul data-category-id="71"><li><a href="/shop/eu/mens-vests">Vests</a><a href="/shop/eu/mens-caps" data-id="72">Caps</a></li></ul>
  <a href="/shop/eu/mens-belts" data-category-id="">Belts</a></div>
<a href="/shop/eu/x?categoryId=73">  By id  </a><a href="/shop/eu/y?categoryId=">No id</a>
<a class="category-link" href="/shop/eu/womens-hats"></a><a href="/shop/eu/mens-socks">Socks</a>
<a href="/shop/eu/mens-shirts/p/one">product</a><a href="/shop/eu/mens-12345678">digits</a><a href="/shop/eu/help">Help</a>
<nav><a href="/shop/eu/mens-vests">Again</a></nav>
<div class="subcategory"><b>Sale</b><a href="/shop/eu/sale">Now</a><a href="/shop/eu/later">Later</a></div><div class="subcategory">none</div><a href="/z">z</a>
</body></html>"""


def test_plain_grid_links_get_the_nearest_id(spark, tables):
    folder = tables(html_captures=[page(1, BASE + "/mens", GRID, kind=None)], category_slugs=[("mens-socks", "74"), ("mens-shirts", "99")])
    found = {r.href.removeprefix("/shop/eu/"): (r.category_id, r.name) for r in planning.discover_subcategories(spark, folder).collect()}
    assert found == {
        "mens-shirts": ("70", "Shirts"), "mens-vests": ("71", "Vests"), "mens-caps": ("72", "Caps"), "mens-belts": ("70", "Belts"),
        "x?categoryId=73": ("73", "By id"), "womens-hats": ("", "womens-hats"), "mens-socks": ("74", "Socks"),
    }
    nav = [(r.selector, r.href, r.category_id) for r in planning.extract_category_nav(spark, folder).orderBy("pos").collect()]
    assert ("nav a", "/shop/eu/mens-vests", None) in nav
    assert [r for r in nav if r[0] == ".subcategory"] == [(".subcategory", "/shop/eu/sale", None)]
    assert [r[1:] for r in nav if r[0] == "[data-category-id]"] == [
        ("/shop/eu/mens-shirts", "70"), ("/shop/eu/mens-vests", "71"), ("/shop/eu/mens-belts", "70")]
