"""Fields of one raw catalog-API product as Column expressions.

Rules read a prepared :class:`JsonView` of the element (see ``product_view``):
each JSON path the rules need is a column of its own, with its type name, so
the fallback chains stay small and compile to whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import numbers as N
from vitrine.functions.urls import absolute_product_url
from vitrine.functions.variant import JsonValue, JsonView
from vitrine.profile import DEFAULT_PROFILE, SiteProfile


def product_view(p: SiteProfile = DEFAULT_PROFILE) -> JsonView:
    """Every JSON path of a product that the field rules read."""
    paths = [(a,) for a in (*p.id_aliases, *p.title_aliases, *p.url_aliases, *p.description_aliases)]
    paths += [("price",)] + [("price", k) for k in p.price_keys]
    paths += [("salePrice",)] + [("salePrice", k) for k in p.sale_price_keys]
    paths += [("memberPrice",)] + [("memberPrice", k) for k in p.member_price_keys]
    paths += [("imageSet",)] + [("imageSet", k) for k in p.image_set_keys]
    paths += [("images",), ("images", 0), ("images", 0, "url"), ("thumbnail",), ("imageUrl",)]
    paths += [("categories",), ("categories", 0), ("categories", 0, "name")]
    paths += [("gender",), ("sizes",)]
    return JsonView(paths)


def prepare(elements: DataFrame, p: SiteProfile = DEFAULT_PROFILE, item: str = "item") -> tuple[DataFrame, JsonView]:
    view = product_view(p)
    return view.prepare(elements, item), view


def apply_rules(elements: DataFrame, build, p: SiteProfile = DEFAULT_PROFILE, item: str = "item") -> DataFrame:
    """Apply ``build(view) -> (stages, columns)`` preparing only the JSON paths it reads.

    ``stages`` is a list of projections (see ``apply_stages``); ``columns`` the
    final Columns, selected after the element's own columns.
    """
    from vitrine.functions.variant import apply_stages

    view = product_view(p)
    stages, columns = build(view)
    prepared = apply_stages(view.prepare(elements, item, only_used=True), stages)
    return prepared.select(*elements.columns, *columns)


def _first_truthy(values: list[JsonValue]) -> JsonValue:
    """The first truthy value, as a JsonValue (value, type name, truthiness)."""
    return JsonValue(
        F.coalesce(*[F.when(v.truthy(), v.v) for v in values]),
        F.coalesce(*[F.when(v.truthy(), v.k) for v in values]),
        _any([v.truthy() for v in values]),
    )


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def _token_columns(name: str, tok: JsonValue) -> dict:
    """Materialize a chosen token: its value, type name and truthiness."""
    return {f"{name}_v": tok.v, f"{name}_k": tok.k, f"{name}_t": tok.truthy()}


def _token(name: str) -> JsonValue:
    return JsonValue(F.col(f"{name}_v"), F.col(f"{name}_k"), F.col(f"{name}_t"))


def _first_truthy_text(values: list[JsonValue]) -> Column:
    return F.coalesce(*[F.when(v.truthy(), v.text()) for v in values])


def _aliases(view: JsonView, keys) -> list[JsonValue]:
    return [view.get(k) for k in keys]


def raw_id(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    return F.coalesce(_first_truthy_text(_aliases(view, p.id_aliases)), F.lit(""))


def title(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    return F.coalesce(_first_truthy_text(_aliases(view, p.title_aliases)), F.lit(""))


def truthy_path(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    return F.coalesce(_first_truthy_text(_aliases(view, p.url_aliases)), F.lit(""))


def description(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    return F.coalesce(_first_truthy_text(_aliases(view, p.description_aliases)), F.lit(""))


def title_string(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """First non-empty string among the title aliases, else NULL (the validity test)."""
    return F.coalesce(*[v.nonempty_string() for v in _aliases(view, p.title_aliases)])


def url_path(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """First non-empty string among the URL aliases, else ''."""
    return F.coalesce(*[v.nonempty_string() for v in _aliases(view, p.url_aliases)], F.lit(""))


def product_url(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    return absolute_product_url(url_path(view, p), p)


def is_valid(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """A product with a title or a URL path."""
    return title_string(view, p).isNotNull() | (url_path(view, p) != "")


def product_id(raw: Column, url: Column, name: Column) -> Column:
    """Upstream id, else MD5 of the absolute URL, else MD5 of the title, else ''."""
    return (
        F.when(raw != "", raw)
        .when(url != "", F.md5(F.encode(url, "UTF-8")))
        .when(name != "", F.md5(F.encode(name, "UTF-8")))
        .otherwise(F.lit(""))
    )


def _token_number_stages(name: str) -> tuple[dict, Column]:
    """Text run of a token in one stage; the number read from it afterwards."""
    tok = _token(name)
    stage = {f"{name}_num": tok.number(), f"{name}_run": F.regexp_extract(tok.string(), r"[0-9.,]+", 0)}
    value = F.coalesce(F.col(f"{name}_num"), N.number_from_run(F.col(f"{name}_run")))
    return stage, value


def _object_or_scalar_token(view: JsonView, name: str, keys: tuple[str, ...]) -> JsonValue:
    """The first truthy of ``keys`` if ``name`` is an object, or ``name`` itself if it is a truthy number or string."""
    whole, inner = view.get(name), _first_truthy([view.get(name, k) for k in keys])
    scalar = whole.truthy() & (whole.is_number() | whole.is_string())
    return JsonValue(
        F.when(whole.is_object(), inner.v).when(scalar, whole.v), F.when(whole.is_object(), inner.k).when(scalar, whole.k), F.lit(True)
    )


def price_stages(view: JsonView, p: SiteProfile = DEFAULT_PROFILE, out: str = "price") -> list[dict]:
    """List price, else sale price, else member price; both decimal styles read.

    Returns projections to apply in order (see ``apply_stages``); the last one
    holds ``out``.
    """
    tok1 = _object_or_scalar_token(view, "price", p.price_keys)
    sale = view.get("salePrice")
    sale_tok = _first_truthy([view.get("salePrice", k) for k in p.sale_price_keys])
    tok2 = JsonValue(F.when(sale.is_object(), sale_tok.v), F.when(sale.is_object(), sale_tok.k), F.lit(True))
    tok3 = _object_or_scalar_token(view, "memberPrice", p.member_price_keys)
    first = {**_token_columns("_p1", tok1), **_token_columns("_p2", tok2), **_token_columns("_p3", tok3)}
    second, values = {}, []
    for name in ("_p1", "_p2", "_p3"):
        stage, value = _token_number_stages(name)
        second.update(stage)
        values.append(value)
    return [first, second, {out: F.coalesce(*values)}]


def price_compat_stages(view: JsonView, p: SiteProfile = DEFAULT_PROFILE, out: str = "price") -> list[dict]:
    """The original client's price: cut at a comma, and a bad scalar ends the search.

    Each stage yields struct(done, value); the first stage that is done decides
    the result, even when its value is NULL.
    """
    pv = view.get("price")
    sale = view.get("salePrice")
    member = view.get("memberPrice")
    first = {
        **_token_columns("_c1", _first_truthy([view.get("price", k) for k in p.price_keys])),
        **_token_columns("_c2", _first_truthy([view.get("salePrice", k) for k in p.sale_price_keys])),
        **_token_columns("_c3", _first_truthy([view.get("memberPrice", k) for k in p.member_price_keys])),
        "_c0_text": pv.text(), "_c4_text": member.text(),
    }
    second = {
        "_c1_run": N.first_decimal_run(_token("_c1").text()),
        "_c3_run": N.first_decimal_run(_token("_c3").text()),
        "_c2_text": _token("_c2").text(),
    }

    def decided(value: Column) -> Column:
        return F.struct(F.lit(True).alias("done"), value.cast("double").alias("value"))

    def scalar(text: Column) -> Column:
        return decided(N.python_float(F.regexp_replace(text, ",", "")))

    s1 = F.when(
        pv.is_object(), F.when(F.col("_c1_t") & (F.col("_c1_run") != ""), decided(F.col("_c1_run").try_cast("double")))
    ).when(pv.truthy(), scalar(F.col("_c0_text")))
    s2 = F.when(sale.is_object() & F.col("_c2_t"), scalar(F.col("_c2_text")))
    s3 = F.when(
        member.is_object(), F.when(F.col("_c3_t") & (F.col("_c3_run") != ""), decided(F.col("_c3_run").try_cast("double")))
    ).when(member.truthy(), scalar(F.col("_c4_text")))
    undecided = F.struct(F.lit(False).alias("done"), F.lit(None).cast("double").alias("value"))
    return [first, second, {out: F.coalesce(s1, s2, s3, undecided)["value"]}]


def image_url(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Image-set template, else images[0], thumbnail or imageUrl made absolute, else ''."""
    image_set = view.get("imageSet")
    key = F.when(image_set.is_object(), _first_truthy_text([view.get("imageSet", k) for k in p.image_set_keys]))
    templated = F.concat(
        F.lit(p.image_template_prefix),
        key,
        F.when(key.contains("_prod1") | key.contains("_model1"), F.lit("")).otherwise(F.lit("_prod1")),
    )
    first = view.get("images", 0)
    first_url = view.get("images", 0, "url")
    first_text = F.when(first.is_string() & first.truthy(), first.text()).when(
        first.is_object() & first_url.truthy(), first_url.text()
    )
    listed = F.coalesce(first_text, _first_truthy_text([view.get("thumbnail"), view.get("imageUrl")]))
    listed_abs = F.when(listed.startswith("http"), listed).otherwise(F.concat(F.lit(p.origin), listed))
    return F.coalesce(F.when(key.isNotNull(), templated), listed_abs, F.lit(""))


def category(view: JsonView) -> Column:
    """First entry of ``categories``: a string, or an object's string name ('' if absent)."""
    first = view.get("categories", 0)
    name = view.get("categories", 0, "name")
    return F.when(first.is_string(), first.string()).when(
        first.is_object(), F.when(name.is_absent(), F.lit("")).otherwise(name.string())
    )


def gender(view: JsonView, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """MAN, WOMAN or OTHER from the gender code, else from the product URL."""
    g = view.get("gender")
    code = F.upper(g.string())
    url = F.lower(F.coalesce(*[view.get(a).nonempty_string() for a in p.gender_url_aliases], F.lit("")))
    return (
        F.when(g.is_null(), F.lit("OTHER"))
        .when(code.isin(*p.male_codes), F.lit("MAN"))
        .when(code.isin(*p.female_codes), F.lit("WOMAN"))
        .when(url.contains("/mens"), F.lit("MAN"))
        .when(url.contains("/womens"), F.lit("WOMAN"))
        .otherwise(F.lit("OTHER"))
    )


def sizes(view: JsonView) -> Column:
    """Sizes joined with ', '; NULL when absent or empty, or when any entry maps to null."""
    arr = F.try_variant_get(view.get("sizes").v, "$", "array<variant>")

    def one(s: Column) -> Column:
        kind = F.schema_of_variant(s)
        name = F.try_variant_get(s, "$['name']", "variant")
        name_kind = F.schema_of_variant(name)
        return (
            F.when(kind == "STRING", F.try_variant_get(s, "$", "string"))
            .when(
                kind.startswith("OBJECT"),
                F.when(name.isNull(), F.lit(""))
                .when(name_kind == "STRING", F.try_variant_get(name, "$", "string"))
                .when(name_kind != "VOID", F.to_json(name)),
            )
            .when(kind != "VOID", F.to_json(s))
        )

    mapped = F.transform(arr, one)
    return F.when((F.size(arr) > 0) & ~F.exists(mapped, lambda x: x.isNull()), F.array_join(mapped, ", "))
