"""One parse per page: HTML → candidate texts and attributes, as a struct column.

The page is parsed on the executors with the standard library's
``html.parser`` into a flat element list; a small CSS matcher (tag, .class,
[attr], [attr=v], [attr*=v] with the ``i`` flag, :not([attr]), descendant and
comma lists) finds the elements the profile's selectors name. Only raw
candidates leave Python; every choice between them (fallback order, number
reading, currency, gender) is a native Spark expression applied afterwards.

Text of an element follows the usual "get text, stripped" rule: each text
node stripped of white space, joined with nothing, skipping script and style
content.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.session import ship_code_with_udfs

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TEXT = frozenset(("script", "style", "template"))
# Pages whose features a worker holds as Python objects at a time; Spark hands it thousands at once.
PAGES_TOGETHER = 64


class _Tree(HTMLParser):
    """Flat element list: tag, attrs, parent, text-node range.

    Elements are numbered as they open. ``end`` is the number that the next element
    gets when one closes, so those inside element i are i + 1 to end[i] - 1.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[dict] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.text_start: list[int] = []
        self.text_end: list[int] = []
        self.texts: list[str] = []
        self.text_skip: list[bool] = []
        self.stack: list[int] = []

    def _open(self, tag, attrs):
        idx = len(self.tags)
        self.tags.append(tag)
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        self.attrs.append(d)
        self.parent.append(self.stack[-1] if self.stack else -1)
        self.text_start.append(len(self.texts))
        self.text_end.append(-1)
        self.end.append(-1)
        return idx

    def _shut(self, idx):
        self.text_end[idx] = len(self.texts)
        self.end[idx] = len(self.tags)

    def handle_starttag(self, tag, attrs):
        idx = self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._shut(idx)
        else:
            self.stack.append(idx)

    def handle_startendtag(self, tag, attrs):
        self._shut(self._open(tag, attrs))

    def handle_endtag(self, tag):
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.tags[self.stack[pos]] == tag:
                for idx in self.stack[pos:]:
                    self._shut(idx)
                del self.stack[pos:]
                return

    def handle_data(self, data):
        owner = self.stack[-1] if self.stack else -1
        self.texts.append(data)
        self.text_skip.append(owner >= 0 and self.tags[owner] in SKIPPED_TEXT)

    def finish(self):
        self.close()
        for idx in self.stack:
            self._shut(idx)
        self.stack = []
        return self


def parse_tree(html: str) -> _Tree:
    tree = _Tree()
    tree.feed(html or "")
    return tree.finish()


def element_text(tree: _Tree, idx: int, strip: bool = True) -> str:
    own_skip = tree.tags[idx] in SKIPPED_TEXT
    parts = []
    for t in range(tree.text_start[idx], tree.text_end[idx]):
        if tree.text_skip[t] and not own_skip:
            continue
        parts.append(tree.texts[t].strip() if strip else tree.texts[t])
    return "".join(parts)


def visible_text(tree: _Tree) -> str:
    return "".join(t.strip() for t, skip in zip(tree.texts, tree.text_skip) if not skip)


# ---- a small CSS selector matcher -------------------------------------------------

_ATTR = re.compile(r"""\[\s*([\w:.-]+)\s*(?:([*^$~|]?=)\s*("[^"]*"|'[^']*'|[^\]\s]+)\s*(i)?\s*)?\]""")
_COMPOUND = re.compile(r"""(\*|[\w-]+)?((?:\.[\w-]+|\[[^\]]*\]|:not\(\[[^\]]*\]\))*)""")


def _split_outside(text: str, sep: str) -> list[str]:
    parts, depth, cur, quote = [], 0, "", None
    for ch in text:
        if quote:
            cur += ch
            if ch == quote:
                quote = None
            continue
        if ch in "\"'":
            quote = ch
        elif ch in "[(":
            depth += 1
        elif ch in "])":
            depth -= 1
        if depth == 0 and (ch == sep or (sep == " " and ch.isspace())):
            if cur.strip():
                parts.append(cur.strip())
            cur = ""
            continue
        cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


def _parse_attr(text: str):
    m = _ATTR.fullmatch(text.strip())
    if not m:
        raise ValueError(f"unsupported attribute test {text!r}")
    name, op, value, flag = m.groups()
    if value and value[0] in "\"'":
        value = value[1:-1]
    return (name.lower(), op, value, flag == "i")


def _parse_compound(text: str):
    m = _COMPOUND.fullmatch(text)
    if not m:
        raise ValueError(f"unsupported selector {text!r}")
    tag = m.group(1)
    rest = m.group(2) or ""
    classes, attrs, nots = [], [], []
    for piece in re.findall(r"\.[\w-]+|\[[^\]]*\]|:not\(\[[^\]]*\]\)", rest):
        if piece.startswith("."):
            classes.append(piece[1:])
        elif piece.startswith(":not"):
            nots.append(_parse_attr(piece[5:-1]))
        else:
            attrs.append(_parse_attr(piece))
    return (None if tag in (None, "*") else tag.lower(), classes, attrs, nots)


def parse_selector(css: str) -> list[list[tuple]]:
    """'a b, .c' → [[compound a, compound b], [compound .c]]."""
    return [[_parse_compound(c) for c in _split_outside(group, " ")] for group in _split_outside(css, ",")]


def _attr_ok(attrs: dict, test) -> bool:
    name, op, value, fold = test
    if name not in attrs:
        return False
    if op is None:
        return True
    have = attrs[name]
    if fold:
        have, value = have.lower(), value.lower()
    if op == "=":
        return have == value
    if op == "*=":
        return bool(value) and value in have
    if op == "^=":
        return bool(value) and have.startswith(value)
    if op == "$=":
        return bool(value) and have.endswith(value)
    if op == "~=":
        return value in have.split()
    if op == "|=":
        return have == value or have.startswith(value + "-")
    return False


def _compound_ok(tree: _Tree, idx: int, comp) -> bool:
    tag, classes, attrs, nots = comp
    if tag is not None and tree.tags[idx] != tag:
        return False
    a = tree.attrs[idx]
    if classes:
        tokens = a.get("class", "").split()
        if any(c not in tokens for c in classes):
            return False
    if any(not _attr_ok(a, t) for t in attrs):
        return False
    if any(_attr_ok(a, t) for t in nots):
        return False
    return True


def _chain_ok(tree: _Tree, idx: int, chain: list) -> bool:
    if not _compound_ok(tree, idx, chain[-1]):
        return False
    need = len(chain) - 2
    node = tree.parent[idx]
    while need >= 0 and node >= 0:
        if _compound_ok(tree, node, chain[need]):
            need -= 1
        node = tree.parent[node]
    return need < 0


def select(tree: _Tree, parsed: list[list[tuple]], within: int | None = None) -> list[int]:
    """Indexes of matching elements in document order (descendants of ``within`` only)."""
    candidates = range(len(tree.tags)) if within is None else range(within + 1, tree.end[within])
    return [i for i in candidates if any(_chain_ok(tree, i, chain) for chain in parsed)]


def _links_inside(tree: _Tree, idx: int) -> list[int]:
    return [j for j in range(idx + 1, tree.end[idx]) if tree.tags[j] == "a"]


# ---- the per-page feature struct ---------------------------------------------------

LINK = StructType([StructField("href", StringType()), StructField("text", StringType())])
SCRIPT = StructType([
    StructField("has_src", BooleanType()), StructField("type", StringType()), StructField("content", StringType()),
])
CRUMB = StructType([
    StructField("tag", StringType()), StructField("text", StringType()), StructField("last_link", StringType()),
])
SIZE_BLOCK = StructType([
    StructField("matched", BooleanType()),
    StructField("all_texts", ArrayType(StringType())),
    StructField("inner_texts", ArrayType(StringType())),
])
NAV_LINK = StructType([
    StructField("selector", StringType()), StructField("href", StringType()), StructField("text", StringType()),
    StructField("data_category_id", StringType()), StructField("data_id", StringType()),
    StructField("ancestor_category_id", StringType()),
])
PAGE = StructType([
    StructField("ok", BooleanType()),
    StructField("title", StringType()),
    StructField("text", StringType()),
    StructField("anchors", ArrayType(LINK)),
    StructField("product_url_attrs", ArrayType(StringType())),
    StructField("has_next_control", BooleanType()),
    StructField("scripts", ArrayType(SCRIPT)),
    StructField("og_title", StringType()),
    StructField("og_description", StringType()),
    StructField("og_image", StringType()),
    StructField("title_cands", ArrayType(StringType())),
    StructField("price_cands", ArrayType(StringType())),
    StructField("desc_cands", ArrayType(StringType())),
    StructField("image_sel_sources", ArrayType(StringType())),
    StructField("img_sources", ArrayType(StringType())),
    StructField("crumbs", ArrayType(CRUMB)),
    StructField("sizes", ArrayType(SIZE_BLOCK)),
    StructField("coverage", ArrayType(IntegerType())),
    StructField("nav_links", ArrayType(NAV_LINK)),
])

GROUPS = ("links", "scripts", "text", "product", "coverage", "nav")


def _source(attrs: dict) -> str | None:
    for key in ("src", "data-src", "data-lazy-src"):
        v = attrs.get(key)
        if v:
            return v
    return None


def _first_meta(tree: _Tree, prop: str) -> str | None:
    for i, tag in enumerate(tree.tags):
        if tag == "meta" and tree.attrs[i].get("property") == prop:
            return tree.attrs[i].get("content", "")
    return None


class PageReader:
    """Computes the requested feature groups of one page."""

    def __init__(self, profile: SiteProfile, groups: tuple[str, ...]):
        self.p = profile
        self.groups = frozenset(groups)
        self.title_sel = [parse_selector(s) for s in profile.title_selectors]
        self.price_sel = [parse_selector(s) for s in profile.price_selectors]
        self.desc_sel = [parse_selector(s) for s in profile.description_selectors]
        self.image_sel = [parse_selector(s) for s in profile.image_selectors]
        self.size_sel = [parse_selector(s) for s in profile.size_selectors]
        self.cover_sel = [parse_selector(s) for s in profile.coverage_selectors]
        self.nav_sel = [(s, parse_selector(s)) for s in dict.fromkeys((*profile.nav_selectors, *profile.subcategory_selectors))]
        self.size_parts = parse_selector("button, span, div")

    def read(self, html: str) -> dict:
        tree = parse_tree(html)
        out: dict = {"ok": True}
        g = self.groups
        if "text" in g:
            titles = [i for i, t in enumerate(tree.tags) if t == "title"]
            out["title"] = element_text(tree, titles[0]) if titles else None
            out["text"] = visible_text(tree)
        if "links" in g:
            out["anchors"] = [
                {"href": tree.attrs[i].get("href"), "text": element_text(tree, i)}
                for i, t in enumerate(tree.tags) if t == "a"
            ]
            out["product_url_attrs"] = [a["data-product-url"] for a in tree.attrs if "data-product-url" in a]
            out["has_next_control"] = any(a.get("aria-label") == self.p.next_page_label for a in tree.attrs)
        if "scripts" in g or "product" in g:
            out["scripts"] = [
                {"has_src": "src" in tree.attrs[i], "type": tree.attrs[i].get("type"),
                 "content": element_text(tree, i, strip=False)}
                for i, t in enumerate(tree.tags) if t == "script"
            ]
        if "product" in g:
            self._product(tree, out)
        if "coverage" in g:
            out["coverage"] = [len(select(tree, s)) for s in self.cover_sel]
        if "nav" in g:
            out["nav_links"] = self._nav(tree)
        return out

    def _first_text(self, tree, parsed) -> str | None:
        hits = select(tree, parsed)
        return element_text(tree, hits[0]) if hits else None

    def _product(self, tree: _Tree, out: dict) -> None:
        if "text" not in out:
            out["text"] = visible_text(tree)
        out["og_title"] = _first_meta(tree, "og:title")
        out["og_description"] = _first_meta(tree, "og:description")
        out["og_image"] = _first_meta(tree, "og:image")
        out["title_cands"] = [self._first_text(tree, s) for s in self.title_sel]
        out["price_cands"] = [self._first_text(tree, s) for s in self.price_sel]
        out["desc_cands"] = [self._first_text(tree, s) for s in self.desc_sel]
        sources = []
        for s in self.image_sel:
            hits = select(tree, s)
            sources.append(_source(tree.attrs[hits[0]]) if hits else None)
        out["image_sel_sources"] = sources
        out["img_sources"] = [_source(tree.attrs[i]) for i, t in enumerate(tree.tags) if t == "img"]
        crumbs = []
        for i, t in enumerate(tree.tags):
            if t in ("nav", "ol", "ul") and "breadcrumb" in tree.attrs[i].get("class", "").lower():
                links = _links_inside(tree, i)
                crumbs.append({
                    "tag": t, "text": element_text(tree, i, strip=False),
                    "last_link": element_text(tree, links[-1]) if links else None,
                })
        out["crumbs"] = crumbs
        blocks = []
        for s in self.size_sel:
            hits = select(tree, s)
            if not hits:
                blocks.append({"matched": False, "all_texts": None, "inner_texts": None})
                continue
            parts = select(tree, self.size_parts, within=hits[0])
            inner = [j for j, after in zip(parts, [*parts[1:], len(tree.tags)]) if after >= tree.end[j]]
            blocks.append({
                "matched": True,
                "all_texts": [element_text(tree, j) for j in parts],
                "inner_texts": [element_text(tree, j) for j in inner],
            })
        out["sizes"] = blocks

    def _nav(self, tree: _Tree) -> list[dict]:
        """Links that a navigation selector finds; of another element, the first link inside it."""
        around: list[str | None] = []  # the nearest category id above each element
        for up in tree.parent:
            around.append(None if up < 0 else tree.attrs[up].get("data-category-id") or around[up])
        next_link, following = len(tree.tags), []
        for i in range(len(tree.tags) - 1, -1, -1):
            following.append(next_link)
            next_link = i if tree.tags[i] == "a" else next_link
        following.reverse()
        rows = []
        for css, parsed in self.nav_sel:
            for i in select(tree, parsed):
                link = i if tree.tags[i] == "a" else following[i]
                if i != link and link >= tree.end[i]:
                    continue
                attrs = tree.attrs[link]
                rows.append({
                    "selector": css, "href": attrs.get("href"), "text": element_text(tree, link),
                    "data_category_id": attrs.get("data-category-id"), "data_id": attrs.get("data-id"), "ancestor_category_id": around[link],
                })
        return rows


def features_in_parts(batches: Iterable[pa.Array], reader: PageReader) -> Iterator[pa.Array]:
    """The features of all pages in order, ``PAGES_TOGETHER`` at a time; ``ok`` is False where parsing failed."""
    kind = to_arrow_type(PAGE)
    for batch in batches:
        for start in range(0, len(batch), PAGES_TOGETHER):
            rows = []
            for html_text in batch.slice(start, PAGES_TOGETHER).to_pylist():
                try:
                    rows.append(reader.read(html_text or ""))
                except Exception:
                    rows.append({"ok": False})
            yield pa.array(rows, kind)


def page_features(html: Column, profile: SiteProfile = DEFAULT_PROFILE,
                  groups: tuple[str, ...] = GROUPS) -> Column:
    """Struct column of page features (see ``PAGE``); ``ok`` is False when parsing failed."""
    unknown = set(groups) - set(GROUPS)
    if unknown:
        raise ValueError(f"unknown feature groups {sorted(unknown)}")
    ship_code_with_udfs()

    @F.arrow_udf(PAGE)
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from features_in_parts(batches, PageReader(profile, tuple(groups)))

    return read_pages(html)
