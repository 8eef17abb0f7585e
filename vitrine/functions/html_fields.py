"""Product-page fields chosen from the HTML pass's candidates, as Column expressions.

``f`` is the struct column produced by :func:`vitrine.operators.html_pass.page_features`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions import numbers as N
from vitrine.functions.urls import resolve_reference
from vitrine.profile import DEFAULT_PROFILE, SiteProfile

_NUM = N.NUMBER_RUN


def strip(text: Column) -> Column:
    """Python's str.strip(): Unicode white space at both ends."""
    return F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")


def first_non_null(arr: Column) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: x.isNotNull()), F.lit(1))


def title(f: Column) -> Column:
    """First matching title selector's text, else stripped og:title, else 'Unknown Product'."""
    first = first_non_null(f["title_cands"])
    og = strip(f["og_title"])
    return F.coalesce(F.nullif(first, F.lit("")), F.nullif(og, F.lit("")), F.lit("Unknown Product"))


def description(f: Column) -> Column:
    first = first_non_null(f["desc_cands"])
    return (
        F.when(first.isNotNull() & (first != ""), first)
        .when(f["og_description"].isNotNull(), strip(f["og_description"]))
        .otherwise(first)
    )


def _resolve(src: Column, p: SiteProfile) -> Column:
    return F.coalesce(resolve_reference(F.lit(p.base_url), src, keep_query=True), src)


def image_url(f: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    og = strip(f["og_image"])
    chosen = first_non_null(f["image_sel_sources"])
    fallback = F.try_element_at(
        F.filter(f["img_sources"], lambda s: F.lower(s).contains("product") | F.lower(s).contains("item")), F.lit(1)
    )
    return F.coalesce(F.nullif(og, F.lit("")), _resolve(chosen, p), _resolve(fallback, p), F.lit(""))


def _markup_currency(text: Column) -> Column:
    up = F.upper(text)
    return (
        F.when(text.contains("€") | up.contains("EUR"), F.lit("EUR"))
        .when(text.contains("$") | up.contains("USD"), F.lit("USD"))
        .when(text.contains("£") | up.contains("GBP"), F.lit("GBP"))
        .otherwise(F.lit("EUR"))
    )


def price_stages(f: Column, p: SiteProfile = DEFAULT_PROFILE) -> list[dict]:
    """Price and currency: markup, else patterns in the page text, else JSON-LD offers.

    Returns projections to apply in order; the last adds ``price`` and ``currency``.
    With ``p.compat`` commas are deleted before reading a number, as the
    original scraper did.
    """
    if p.compat:
        def number(text):
            run = F.regexp_extract(F.regexp_replace(text, ",", ""), r"[0-9]+\.?[0-9]*", 0)
            return F.when(run != "", run.try_cast("double"))
        num_re = r"[0-9,]+\.?[0-9]*"
    else:
        number = N.number_from_text
        num_re = _NUM
    cand = F.try_element_at(
        F.filter(f["price_cands"], lambda x: x.isNotNull() & number(x).isNotNull()), F.lit(1)
    )
    text = f["text"]
    pats = [
        (rf"€(?U)\s*({num_re})", True), (rf"({num_re})(?U)\s*€", True),
        (rf"\$(?U)\s*({num_re})", False), (rf"({num_re})(?U)\s*\$", False),
    ]
    stage2 = F.coalesce(*[
        F.when(text.rlike(pat), F.struct(F.regexp_extract(text, pat, 1).alias("run"), F.lit(euro).alias("euro")))
        for pat, euro in pats
    ])
    ld = F.try_element_at(
        F.filter(f["scripts"], lambda s: s["type"] == "application/ld+json"), F.lit(1)
    )["content"]
    first = {"_h_cand": cand, "_h_s2": stage2, "_h_ld": F.try_parse_json(ld)}
    offers = F.try_variant_get(F.col("_h_ld"), "$.offers", "variant")
    offers_ok = F.coalesce(F.schema_of_variant(offers).startswith("OBJECT"), F.lit(False)) & F.coalesce(
        F.schema_of_variant(F.col("_h_ld")).startswith("OBJECT"), F.lit(False)
    )
    second = {
        "_h_p1": number(F.col("_h_cand")),
        "_h_c1": _markup_currency(strip(F.col("_h_cand"))),
        "_h_p2": number(F.col("_h_s2.run")),
        "_h_c2": F.when(F.col("_h_s2.euro") | text.contains("EUR"), F.lit("EUR")).otherwise(F.lit("USD")),
        "_h_s3": offers_ok,
        "_h_p3": F.try_variant_get(offers, "$.price", "double"),
        "_h_c3": F.coalesce(F.try_variant_get(offers, "$.priceCurrency", "string"), F.lit("EUR")),
    }
    p1, p2, p3 = F.col("_h_p1"), F.col("_h_p2"), F.col("_h_p3")
    chosen = (
        F.when(p1.isNotNull() & (p1 != 0), F.struct(p1.alias("price"), F.col("_h_c1").alias("currency")))
        .when(p2.isNotNull() & (p2 != 0), F.struct(p2.alias("price"), F.col("_h_c2").alias("currency")))
        .when(F.col("_h_s3"), F.struct(p3.alias("price"), F.col("_h_c3").alias("currency")))
        .when(F.lit(p.compat) & p2.isNotNull(), F.struct(p2.alias("price"), F.col("_h_c2").alias("currency")))
        .when(F.lit(p.compat) & p1.isNotNull(), F.struct(p1.alias("price"), F.col("_h_c1").alias("currency")))
        .otherwise(F.struct(F.lit(None).cast("double").alias("price"), F.lit(p.currency).alias("currency")))
    )
    return [first, second, {"_h_price": chosen}, {"price": F.col("_h_price.price"), "currency": F.col("_h_price.currency")}]


def _word(words: str) -> str:
    return rf"(?U)(^|[^\p{{L}}])({words})([^\p{{L}}]|$)"


def gender(f: Column, url: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """MAN or WOMAN from the URL path, else from the first breadcrumb naming one, else OTHER."""
    if p.compat:
        def crumb(c):
            t = F.lower(c["text"])
            return F.when(t.contains("men"), F.lit("MAN")).when(t.contains("women"), F.lit("WOMAN"))
    else:
        def crumb(c):
            t = F.lower(c["text"])
            return F.when(t.rlike(_word("men|mens")), F.lit("MAN")).when(t.rlike(_word("women|womens")), F.lit("WOMAN"))
    from_crumbs = first_non_null(F.transform(f["crumbs"], crumb))
    u = F.coalesce(url, F.lit(""))
    return (
        F.when(u.contains("/mens"), F.lit("MAN"))
        .when(u.contains("/womens"), F.lit("WOMAN"))
        .otherwise(F.coalesce(from_crumbs, F.lit("OTHER")))
    )


def category(f: Column) -> Column:
    first = F.try_element_at(F.filter(f["crumbs"], lambda c: c["tag"].isin("nav", "ol")), F.lit(1))
    return first["last_link"]


def sizes(f: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    block = F.try_element_at(
        F.filter(f["sizes"], lambda b: b["matched"] & (F.size(b["all_texts"]) > 0)), F.lit(1)
    )
    texts = block["all_texts"] if p.compat else block["inner_texts"]
    return F.array_join(texts, ", ")


def metadata(fields: dict[str, Column], ld_script: Column) -> Column:
    """JSON object of the extracted fields, plus the first parseable JSON-LD as structured_data."""
    base = F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})
    ld = F.try_parse_json(ld_script)
    with_ld = F.concat(F.regexp_replace(base, r"\}$", ""), F.lit(',"structured_data":'), F.to_json(ld), F.lit("}"))
    return F.when(ld.isNotNull(), with_ld).otherwise(base)
