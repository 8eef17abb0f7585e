"""Typed access to schemaless JSON held in Spark's VARIANT type.

Catalog products change shape from row to row: a price may be an object, a
number or a string; sizes may be strings or objects. These helpers test the
JSON type of a value and implement "first truthy" fallbacks the way the
storefront's own client code reads them: absent, null, false, 0, '' and empty
containers are falsy, while the string "0" is truthy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse_json(text: Column) -> Column:
    """Text → VARIANT; NULL when the text is not valid JSON as a whole.

    The parser stops after the first value, whatever follows. So the text is parsed
    as the first element of an array that ends with a digest of it: only a single
    value that takes up the whole text has that digest next to it.
    """
    digest = F.xxhash64(text)
    ended = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    # Within a lambda the array is one variable; named twice in plain columns, it would be parsed twice.
    return F.get(F.transform(F.array(ended), lambda a: F.when(F.try_variant_get(a, "$[1]", "long") == digest, F.try_variant_get(a, "$[0]", "variant"))), F.lit(0))


def field(value: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as VARIANT; NULL if absent or not an object."""
    return F.try_variant_get(value, f"$['{key}']", "variant")


def path(value: Column, json_path: str) -> Column:
    return F.try_variant_get(value, json_path, "variant")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(json_type(value).rlike(_NUMBER_TYPES), F.lit(False))


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("ARRAY"), F.lit(False))


def is_json_null(value: Column) -> Column:
    """True for an explicit JSON null (not for an absent member)."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_array(value: Column) -> Column:
    """array<variant> for a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def text_of(value: Column) -> Column:
    """A string as is; any other JSON value as its compact JSON text."""
    return F.when(is_string(value), as_string(value)).when(
        value.isNotNull(), F.to_json(value)
    )


def truthy(value: Column) -> Column:
    """Truthiness of a JSON value: absent, null, false, 0, '', [] and {} are falsy."""
    kind = json_type(value)
    return (
        F.when(value.isNull() | kind.isNull(), F.lit(False))
        .when(kind == "VOID", F.lit(False))
        .when(kind == "BOOLEAN", F.coalesce(F.try_variant_get(value, "$", "boolean"), F.lit(False)))
        .when(kind.rlike(_NUMBER_TYPES), F.coalesce(as_double(value) != 0, F.lit(False)))
        .when(kind == "STRING", F.length(as_string(value)) > 0)
        .when(kind.startswith("ARRAY"), F.size(as_array(value)) > 0)
        .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
        .otherwise(F.lit(True))
    )


def first_truthy(value: Column, keys: Iterable[str]) -> Column:
    """The first truthy member among ``keys`` (as VARIANT), else NULL."""
    members = [field(value, k) for k in keys]
    return F.coalesce(*[F.when(truthy(m), m) for m in members])


def first_truthy_text(value: Column, keys: Iterable[str]) -> Column:
    """Text of the first truthy member among ``keys``, else NULL."""
    return text_of(first_truthy(value, keys))


def first_nonempty_string(value: Column, keys: Iterable[str]) -> Column:
    """The first member among ``keys`` that holds a non-empty string, else NULL."""
    parts = []
    for k in keys:
        m = field(value, k)
        parts.append(F.when(is_string(m) & (F.length(as_string(m)) > 0), as_string(m)))
    return F.coalesce(*parts)


def first_nonempty_array(value: Column, paths: Iterable[str]) -> Column:
    """The first JSON array among ``paths`` that has at least one element."""
    arrays = F.array(*[F.try_variant_get(value, p, "array<variant>") for p in paths])
    return F.get(F.filter(arrays, lambda a: F.size(a) > 0), F.lit(0))


def sorted_keys(value: Column) -> Column:
    """Sorted distinct key names of a JSON object; empty for anything else."""
    keys = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.coalesce(F.array_sort(F.array_distinct(keys)), F.array().cast("array<string>"))


class JsonValue:
    """A JSON value held in two columns: the VARIANT and its type name.

    Building the type name once and referring to it keeps the expressions of
    fallback rules small enough for whole-stage code generation.
    """

    def __init__(self, value: Column, kind: Column, truth: Column | None = None):
        self.v = value
        self.k = kind
        self.t = truth

    def is_string(self) -> Column:
        return F.coalesce(self.k == "STRING", F.lit(False))

    def is_number(self) -> Column:
        return F.coalesce(self.k.rlike(_NUMBER_TYPES), F.lit(False))

    def is_object(self) -> Column:
        return F.coalesce(self.k.startswith("OBJECT"), F.lit(False))

    def is_array(self) -> Column:
        return F.coalesce(self.k.startswith("ARRAY"), F.lit(False))

    def is_null(self) -> Column:
        """An explicit JSON null."""
        return F.coalesce(self.k == "VOID", F.lit(False))

    def is_absent(self) -> Column:
        return self.v.isNull()

    def string(self) -> Column:
        return F.when(self.is_string(), as_string(self.v))

    def nonempty_string(self) -> Column:
        s = as_string(self.v)
        return F.when(self.is_string() & (F.length(s) > 0), s)

    def number(self) -> Column:
        return F.when(self.is_number(), as_double(self.v))

    def text(self) -> Column:
        return F.when(self.is_string(), as_string(self.v)).when(self.v.isNotNull(), F.to_json(self.v))

    def truthy(self) -> Column:
        if self.t is not None:
            return self.t
        return self.truthy_expr()

    def truthy_expr(self) -> Column:
        k = self.k
        return (
            F.when(self.v.isNull() | k.isNull() | (k == "VOID"), F.lit(False))
            .when(k == "BOOLEAN", F.coalesce(F.try_variant_get(self.v, "$", "boolean"), F.lit(False)))
            .when(k.rlike(_NUMBER_TYPES), F.coalesce(as_double(self.v) != 0, F.lit(False)))
            .when(k == "STRING", F.length(as_string(self.v)) > 0)
            .when(k.startswith("ARRAY"), ~k.isin("ARRAY<>") & (F.size(as_array(self.v)) > 0))
            .when(k.startswith("OBJECT"), k != "OBJECT<>")
            .otherwise(F.lit(True))
        )


def json_path_of(keys: tuple) -> str:
    """('images', 0, 'url') → "$['images'][0]['url']"."""
    parts = [f"[{k}]" if isinstance(k, int) else f"['{k}']" for k in keys]
    return "$" + "".join(parts)


def column_name_of(keys: tuple) -> str:
    return "_j_" + "_".join(str(k) for k in keys)


def sql_path_of(keys: tuple) -> str:
    """('images', 0, 'url') → '$.images[0].url' (keys are plain identifiers)."""
    parts = []
    for k in keys:
        if isinstance(k, int):
            parts.append(f"[{k}]")
        elif k.replace("_", "").isalnum():
            parts.append(f".{k}")
        else:
            raise ValueError(f"JSON key {k!r} is not a plain identifier")
    return "$" + "".join(parts)


def truthy_sql(v: str, k: str) -> str:
    """SQL of JsonValue.truthy_expr over the columns named ``v`` (VARIANT) and ``k`` (its type)."""
    v, k = f"`{v}`", f"`{k}`"
    return (
        f"CASE WHEN {v} IS NULL OR {k} IS NULL OR {k} = 'VOID' THEN false "
        f"WHEN {k} = 'BOOLEAN' THEN coalesce(try_variant_get({v}, '$', 'boolean'), false) "
        f"WHEN {k} RLIKE '{_NUMBER_TYPES}' THEN coalesce(try_variant_get({v}, '$', 'double') != 0, false) "
        f"WHEN {k} = 'STRING' THEN length(try_variant_get({v}, '$', 'string')) > 0 "
        f"WHEN startswith({k}, 'ARRAY') THEN {k} != 'ARRAY<>' "
        f"AND size(try_variant_get({v}, '$', 'array<variant>')) > 0 "
        f"WHEN startswith({k}, 'OBJECT') THEN {k} != 'OBJECT<>' "
        "ELSE true END"
    )


class JsonView:
    """Named JSON paths of one VARIANT column, materialized as columns.

    ``prepare`` adds, for every path, the value, its type name and its
    truthiness in three projections; ``get`` returns the JsonValue of a path
    for use in rules. The projections are written as SQL text, so building
    them costs one call into the JVM per projection.
    """

    def __init__(self, paths: Iterable[tuple]):
        self.paths = tuple(dict.fromkeys(tuple(p) for p in paths))
        self.used: set[tuple] = set()

    def prepare(self, df, item: str = "item", only_used: bool = False):
        """Add the path columns; with ``only_used``, just those rules have asked for."""
        paths = [p for p in self.paths if p in self.used] if only_used else list(self.paths)
        self.prepared = tuple(paths)
        if not paths:
            return df
        names = [column_name_of(p) for p in paths]
        with_values = df.selectExpr(
            "*", *[f"try_variant_get(`{item}`, '{sql_path_of(p)}', 'variant') AS `{n}`" for p, n in zip(paths, names)]
        )
        with_kinds = with_values.selectExpr("*", *[f"schema_of_variant(`{n}`) AS `{n}__k`" for n in names])
        return with_kinds.selectExpr("*", *[f"{truthy_sql(n, n + '__k')} AS `{n}__t`" for n in names])

    def drop(self, df):
        names = [column_name_of(p) for p in getattr(self, "prepared", self.paths)]
        return df.drop(*names, *[n + "__k" for n in names], *[n + "__t" for n in names])

    def get(self, *keys) -> JsonValue:
        name = column_name_of(tuple(keys))
        if tuple(keys) not in self.paths:
            raise KeyError(f"path {keys} is not part of this view")
        self.used.add(tuple(keys))
        return JsonValue(F.col(name), F.col(name + "__k"), F.col(name + "__t"))


def apply_stages(df, stages):
    """Add each stage's columns in its own projection, in order.

    A column that later rules read several times is computed once this way
    instead of being inlined into every branch that reads it.
    """
    for stage in stages:
        if stage:
            df = df.select("*", *[c.alias(n) for n, c in stage.items()])
    return df
