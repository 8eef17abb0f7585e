"""URL rules as Column expressions: query values, absolute product paths, and
RFC 3986 reference resolution reduced to scheme://host/path.

Spark's ``parse_url`` raises on a stray ``%`` and does not resolve relative
references, so URLs are split with regular expressions here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.profile import DEFAULT_PROFILE, SiteProfile

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_DOT_SEGMENT = r"(^|/)\.\.?(/|$)"


def query_part(url: Column) -> Column:
    """Text between the first ``?`` and the fragment; '' when there is no query."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def query_values(url: Column, name: str) -> Column:
    """Percent-decoded values of query parameter ``name`` (case-sensitive), in order."""
    params = F.split(query_part(url), "&")
    prefix = name + "="
    picked = F.filter(params, lambda p: p.startswith(prefix))
    return F.transform(
        picked, lambda p: F.try_url_decode(F.substring(p, len(prefix) + 1, 1 << 30))
    )


def first_query_value(url: Column, name: str) -> Column:
    """First value of ``name`` that is not blank after trimming, decoded; else NULL."""
    values = query_values(url, name)
    nonblank = F.filter(values, lambda v: ~v.rlike(r"^(?U)\s*$"))
    return F.try_element_at(nonblank, F.lit(1))


def category_id_from_url(url: Column) -> Column:
    return first_query_value(url, "categoryId")


def strip_query_fragment(url: Column) -> Column:
    return F.regexp_extract(url, r"^([^?#]*)", 1)


def absolute_product_url(path: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """API product path → absolute storefront URL, query kept.

    '' stays ''; ``http…`` is unchanged; a path under the locale prefix gets the
    origin; any other absolute path gets origin + prefix; a bare path gets
    origin + prefix + '/'.
    """
    p = F.coalesce(path, F.lit(""))
    return (
        F.when(p == "", F.lit(""))
        .when(p.startswith("http"), p)
        .when(p.startswith(profile.locale_prefix), F.concat(F.lit(profile.origin), p))
        .when(p.startswith("/"), F.concat(F.lit(profile.base_url), p))
        .otherwise(F.concat(F.lit(profile.base_url + "/"), p))
    )


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 §5.2.4; only paths that contain a dot segment take the slow branch."""
    segs = F.split(path, "/")

    def step(acc: Column, seg: Column) -> Column:
        return (
            F.when(seg == ".", acc)
            .when(seg == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    kept = F.aggregate(segs, F.array().cast("array<string>"), step)
    last = F.element_at(segs, -1)
    kept = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    joined = F.array_join(kept, "/")
    fixed = F.when((joined == "") & path.startswith("/"), F.lit("/")).otherwise(joined)
    return F.when(path.rlike(_DOT_SEGMENT), fixed).otherwise(path)


def _split(url: Column):
    scheme = F.regexp_extract(url, _SCHEME, 1)
    rest = F.regexp_replace(url, _SCHEME, "")
    has_auth = rest.startswith("//")
    auth = F.when(has_auth, F.regexp_extract(rest, r"^//([^/?#]*)", 1))
    after_auth = F.when(has_auth, F.regexp_replace(rest, r"^//[^/?#]*", "")).otherwise(rest)
    pth = F.regexp_extract(after_auth, r"^([^?#]*)", 1)
    query = F.regexp_extract(after_auth, r"^[^?#]*(\?[^#]*)", 1)
    frag = F.regexp_extract(after_auth, r"^[^#]*(#.*)$", 1)
    return scheme, auth, pth, query, frag


def resolve_reference(base: Column, href: Column, keep_query: bool = False) -> Column:
    """Resolve ``href`` against the absolute ``base`` by RFC 3986 rules.

    With ``keep_query`` False the result is reduced to scheme://host/path, the
    path without query, fragment or the ``;params`` of its last segment; with it
    True, query and fragment are kept. Scheme and host are lower-cased. NULL for
    an empty or fragment-only href, and for anything that is not http(s).
    """
    b_scheme, b_auth, b_path, b_query, _ = _split(base)
    h_scheme, h_auth, h_path, h_query, h_frag = _split(href)
    h = F.coalesce(href, F.lit(""))

    has_scheme = h_scheme != ""
    net_path = ~has_scheme & h.startswith("//")
    abs_path = ~has_scheme & ~net_path & h.startswith("/")
    query_only = ~has_scheme & h.startswith("?")
    merged = F.when((F.coalesce(b_auth, F.lit("")) != "") & (b_path == ""), F.concat(F.lit("/"), h_path)).otherwise(
        F.concat(F.regexp_replace(b_path, r"[^/]*$", ""), h_path)
    )

    scheme = F.when(has_scheme, h_scheme).otherwise(b_scheme)
    auth = F.when(has_scheme | net_path, h_auth).otherwise(b_auth)
    pth = (
        F.when(has_scheme | net_path | abs_path, h_path)
        .when(query_only, b_path)
        .otherwise(merged)
    )
    query = F.when(has_scheme | net_path | abs_path | query_only, h_query).when(
        h_path == "", b_query
    ).otherwise(h_query)
    pth = remove_dot_segments(pth)
    if not keep_query:
        pth = F.regexp_replace(pth, r";[^/]*$", "")
    tail = F.concat(pth, query, h_frag) if keep_query else pth
    result = F.concat(F.lower(scheme), F.lit("://"), F.lower(auth), tail)
    ok = (
        (h != "")
        & ~h.startswith("#")
        & F.lower(scheme).isin("http", "https")
        & (F.coalesce(auth, F.lit("")) != "")
    )
    return F.when(ok, result)


def canonical_url(base: Column, href: Column) -> Column:
    return resolve_reference(base, href, keep_query=False)


def is_product_url(url: Column) -> Column:
    """A canonical product URL contains /p/ and, lower-cased, lacks 'category'."""
    return url.contains("/p/") & ~F.lower(url).contains("category")
