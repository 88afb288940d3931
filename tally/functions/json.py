"""JSON expressions built on Spark's VARIANT type.

``try_parse_json`` is a strict RFC 8259 parser (no single quotes, unquoted
names, trailing commas, NaN or leading zeros) that keeps each value's JSON
type, so boolean ``true`` and the string ``"true"`` stay distinguishable. It
stops after the first value, though, so :func:`parse_object` adds a check
that nothing but white space follows it. An object may repeat a field name if
the session allows it (:func:`allow_repeated_fields`); the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names (first word of schema_of_variant) mapped to the names
# used by the schema report.
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
FRACTION_TYPES = ["DECIMAL", "DOUBLE", "FLOAT"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let the session's JSON parser accept objects that repeat a field name."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def wrapped_parses(text: Column | str) -> tuple[Column, Column]:
    """The two parses :func:`parse_object` decides on: ``[text]`` and ``[text,0]``."""
    t = _col(text)
    return (
        F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))),
        F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]"))),
    )


def object_from_parses(text: Column | str, wrapped: Column, guard: Column) -> Column:
    """:func:`parse_object` from already computed :func:`wrapped_parses`."""
    one_value = (
        wrapped.isNotNull()
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
        & F.try_variant_get(guard, "$[1]", "variant").isNotNull()
        & F.try_variant_get(guard, "$[2]", "variant").isNull()
    )
    starts_object = F.regexp_like(_col(text), F.lit(r"^[ \t\n\r]*\{"))
    return F.when(one_value & starts_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_object(text: Column | str) -> Column:
    """The JSON object in ``text`` as a VARIANT, or NULL unless the text is
    exactly one JSON object (surrounding JSON white space allowed).

    Two wrapped parses decide "exactly one value": ``[text]`` must hold one
    element and ``[text,0]`` two. Any trailing content either breaks a parse
    or changes an element count (a trailing ``]`` closes the second wrapper
    early; a trailing ``,`` adds elements to the first).
    """
    wrapped, guard = wrapped_parses(text)
    return object_from_parses(text, wrapped, guard)


def field(obj: Column, name: str, type_: str = "variant") -> Column:
    """Top-level field ``name`` of a variant object, cast to ``type_``.

    SQL NULL when absent; a JSON null gives NULL for scalar types and a
    variant null (see ``is_variant_null``) for ``variant``.
    """
    return F.try_variant_get(obj, f"$.{name}", type_)


def variant_kind(v: Column) -> Column:
    """The JSON kind of a variant: BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING,
    OBJECT, ARRAY or VOID (JSON null); NULL for SQL NULL."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def report_type(kind: Column) -> Column:
    """Variant kind mapped to boolean, bigint, double, string, struct or array."""
    return (
        F.when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.isin(*INTEGER_TYPES), F.lit("bigint"))
        .when(kind.isin(*FRACTION_TYPES), F.lit("double"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "OBJECT", F.lit("struct"))
        .when(kind == "ARRAY", F.lit("array"))
    )


def as_text(v: Column) -> Column:
    """A scalar variant as text: booleans as true/false, strings unquoted,
    numbers in decimal; objects and arrays as compact JSON."""
    return F.try_variant_get(v, "$", "string")


#: The next number outside of strings (group 2), with all that precedes it (group 1).
NEXT_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def number_as_written(text: Column, name: str) -> Column:
    """The digits that the JSON object ``text`` writes for its own numeric field
    ``name``, such as ``1.50`` or ``1e3``; parsing alone gives ``1.5`` and ``1000.0``."""
    quoted = F.regexp_replace(text, F.lit(NEXT_NUMBER), F.lit('$1"$2"'))
    return F.try_variant_get(F.try_parse_json(quoted), f"$.{name}", "string")


#: The normal form of the JSON object ``obj`` (a variant), as SQL text that views can
#: hold as well: an array of ``key`` and ``json``, sorted by key, without nulls and
#: the field ``{ignore}``. Values are serialized anew, so order, spacing and escaping
#: do not matter at any depth. Numbers of up to 15 digits are written as doubles, so
#: 100, 100.0 and 1e2 are the same; longer ones stay as exact as they were parsed.
NORMAL_FIELDS_SQL = """
transform(
  transform(
    map_entries(map_filter(try_variant_get(obj, '$', 'map<string,variant>'), (k, x) -> k <> '{ignore}' AND NOT is_variant_null(x))),
    e -> struct(e.key, to_json(e.value) AS json)),
  e -> struct(e.key, CASE WHEN e.json RLIKE '[0-9]' THEN
    array_join(zip_with(regexp_extract_all(e.json, r'{number}', 1), regexp_extract_all(e.json, r'{number}', 2),
      (before, n) -> before || CASE WHEN length(regexp_replace(n, '^-?[0.]*|[.]|0*(E.*)?$', '')) <= 15
        THEN string(try_cast(n AS DOUBLE) + 0) ELSE n END), '') || regexp_replace(e.json, r'{number}', '')
    ELSE e.json END AS json))
""".replace("{number}", NEXT_NUMBER)


def normal_fields_sql(ignore: str) -> str:
    """:data:`NORMAL_FIELDS_SQL` without the field ``ignore``."""
    return NORMAL_FIELDS_SQL.replace("{ignore}", ignore)


def object_entries(obj: Column) -> Column:
    """A variant object as ``MAP<STRING, VARIANT>`` (keys in sorted order)."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


def array_elements(arr: Column) -> Column:
    """A variant array as ``ARRAY<VARIANT>``."""
    return F.try_variant_get(arr, "$", "array<variant>")


def compact_record_json(name: Column, flag: Column) -> Column:
    """``{"name":N,"receiveTweets":F}`` with nulls written, no spaces; non-ASCII
    characters written as themselves, quotes, backslashes and control
    characters escaped."""
    return F.to_json(
        F.struct(name.cast("string").alias("name"), flag.cast("boolean").alias("receiveTweets")),
        {"ignoreNullFields": "false"},
    )
