"""Profile-record operators: parse landed JSON lines, apply the opt-in flag,
deduplicate, bind to the typed record and serialize.

A landed line is a record only when its text is exactly one JSON object.
The opt-in flag ``receiveTweets`` passes when it is boolean ``true`` or exactly
the string ``"true"``; ``"TRUE"``, ``1``, ``"yes"``, false, null and absent
fail. Everything here is column expressions plus one grouping for distinct
records, so parsing runs once per line inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.json import (
    FRACTION_TYPES,
    INTEGER_TYPES,
    allow_repeated_fields,
    as_text,
    compact_record_json,
    field,
    normal_fields_sql,
    number_as_written,
    object_from_parses,
    variant_kind,
    wrapped_parses,
)

FLAG = "receiveTweets"
#: What tells records apart: every field but the flag, which is true wherever it passes.
RECORD_KEY_SQL = normal_fields_sql(FLAG)


def with_parsed(lines: DataFrame, json_col: str = "json") -> DataFrame:
    """Add ``obj``: the line's JSON object as a VARIANT, NULL if not one object.

    The two parses run once per line: they are produced by a one-row
    generator, which later filters and projections cannot be pushed into, so
    the optimizer never copies the parse into each expression that reads
    ``obj``.
    """
    allow_repeated_fields(lines.sparkSession)
    wrapped, guard = wrapped_parses(json_col)
    parsed = lines.select(
        "*", F.inline(F.array(F.struct(wrapped.alias("_wrapped"), guard.alias("_guard"))))
    )
    obj = object_from_parses(json_col, F.col("_wrapped"), F.col("_guard"))
    return parsed.withColumn("obj", obj).drop("_wrapped", "_guard")


def flag_passes(flag: Column, kind: Column) -> Column:
    """Opt-in test: boolean true or the exact string "true"."""
    return F.coalesce(
        ((kind == "BOOLEAN") & (as_text(flag) == "true"))
        | ((kind == "STRING") & (as_text(flag) == "true")),
        F.lit(False),
    )


def typed_flag(flag: Column, kind: Column) -> Column:
    """The flag bound to BOOLEAN: true/false for booleans or the exact strings
    "true"/"false"; NULL for anything else."""
    text = as_text(flag)
    return F.when(kind.isin("BOOLEAN", "STRING") & text.isin("true", "false"), text == "true")


def knows_state(obj: Column) -> Column:
    """'none' when knows is absent or null, 'list' when it is an object with a
    friends entry, 'empty' for any other object ({} included)."""
    knows = field(obj, "knows")
    has_friends = F.try_variant_get(obj, "$.knows.friends", "variant").isNotNull()
    return (
        F.when(knows.isNull() | F.is_variant_null(knows), F.lit("none"))
        .when((variant_kind(knows) == "OBJECT") & has_friends, F.lit("list"))
        .when(variant_kind(knows) == "OBJECT", F.lit("empty"))
        .otherwise(F.lit("other"))
    )


def flag_as_text(text: Column, flag: Column) -> Column:
    """The flag's content as text, a number as the line writes it."""
    number = variant_kind(flag).isin(*INTEGER_TYPES, *FRACTION_TYPES)
    return F.when(number, number_as_written(text, FLAG)).otherwise(as_text(flag))


def flag_census(obj: Column, text: Column) -> tuple[Column, Column]:
    """How the line ``text`` writes the opt-in flag: ``(kind, value)``.

    kind is 'corrupt' (not one JSON object), 'absent', 'null', 'bool_true',
    'bool_false', 'string', 'number' or 'other' (object or array); value is
    the string's content or the number's text, else NULL.
    """
    flag = field(obj, FLAG)
    kind = variant_kind(flag)
    census = (
        F.when(obj.isNull(), F.lit("corrupt"))
        .when(flag.isNull(), F.lit("absent"))
        .when(F.is_variant_null(flag), F.lit("null"))
        .when((kind == "BOOLEAN") & (as_text(flag) == "true"), F.lit("bool_true"))
        .when(kind == "BOOLEAN", F.lit("bool_false"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.isin(*INTEGER_TYPES, *FRACTION_TYPES), F.lit("number"))
        .otherwise(F.lit("other"))
    )
    return census, F.when(census.isin("string", "number"), flag_as_text(text, flag))


def profile_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that are one JSON object, with the profile fields extracted.

    Output: ``keep`` columns, ``obj``, ``name``, ``flag_kind``, ``flag_text``,
    ``opted_in``, ``receiveTweets`` (typed), ``friends``, ``has_knows``,
    ``knows_state``, ``lang``, ``followers``.
    """
    keep = keep or []
    parsed = with_parsed(lines).where(F.col("obj").isNotNull())
    flag = field(F.col("obj"), FLAG)
    kind = variant_kind(flag)
    knows = field(F.col("obj"), "knows")
    return parsed.select(
        *keep,
        "obj",
        field(F.col("obj"), "name", "string").alias("name"),
        kind.alias("flag_kind"),
        flag_as_text(F.col("json"), flag).alias("flag_text"),
        flag_passes(flag, kind).alias("opted_in"),
        typed_flag(flag, kind).alias(FLAG),
        F.try_variant_get(F.col("obj"), "$.knows.friends", "array<string>").alias("friends"),
        F.coalesce(variant_kind(knows) == "OBJECT", F.lit(False)).alias("has_knows"),
        knows_state(F.col("obj")).alias("knows_state"),
        field(F.col("obj"), "lang", "string").alias("lang"),
        field(F.col("obj"), "followers", "bigint").alias("followers"),
    )


def non_object_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines whose text is not exactly one JSON object (``keep`` columns)."""
    return with_parsed(lines).where(F.col("obj").isNull()).select(*keep)


def filter_opted_in(records: DataFrame) -> DataFrame:
    """Records whose flag passes the opt-in test."""
    return records.where(F.col("opted_in"))


def distinct_records(records: DataFrame, count_col: str | None = "copies") -> DataFrame:
    """One row per distinct record, comparing every top-level field.

    Absent equals null; field order, spacing, escaping and the way a number is
    written do not matter, in nested fields either; the opt-in flag is left out (every passing flag means true). One group
    per distinct record; partial aggregation keeps a very common record cheap.
    """
    keyed = records.withColumn("record_key", F.expr(RECORD_KEY_SQL))
    aggs = [
        F.any_value(c).alias(c)
        for c in ["name", "knows_state", "friends", "lang", "followers"]
    ]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return keyed.groupBy("record_key").agg(*aggs)


def records_to_json(df: DataFrame, name_col: str = "name", flag: Column | None = None) -> DataFrame:
    """Each record as one ``value`` string ``{"name":N,"receiveTweets":F}``."""
    flag = F.col(FLAG) if flag is None else flag
    return df.select(compact_record_json(F.col(name_col), flag).alias("value"))


def optin_values(lines: DataFrame) -> DataFrame:
    """The export rows: distinct opted-in records as JSON ``value`` strings.

    Filter, then distinct over whole records, then project to the typed record
    and serialize; records differing only in fields outside the typed record
    give equal strings and stay separate rows.
    """
    opted = filter_opted_in(profile_records(lines))
    distinct = distinct_records(opted, count_col=None)
    return records_to_json(distinct, flag=F.lit(True))


def optin_view_text(path: str) -> str:
    """:func:`optin_values` over the Parquet table of lines at ``path``, as the text of a view."""
    path = path.replace("`", "``")
    return f"""
SELECT to_json(named_struct('name', name, 'receiveTweets', true), map('ignoreNullFields', 'false')) AS value
FROM (
  SELECT any_value(try_variant_get(obj, '$.name', 'string')) AS name
  FROM (
    SELECT try_variant_get(one, '$[0]', 'variant') AS obj
    FROM (SELECT json, inline(array(struct(
            try_parse_json(concat('[', json, ']')) AS one, try_parse_json(concat('[', json, ',0]')) AS two)))
          FROM parquet.`{path}`)
    WHERE json RLIKE '^[ \\t\\n\\r]*[{{]' AND one IS NOT NULL
      AND try_variant_get(one, '$[1]', 'variant') IS NULL
      AND try_variant_get(two, '$[1]', 'variant') IS NOT NULL
      AND try_variant_get(two, '$[2]', 'variant') IS NULL)
  WHERE schema_of_variant(try_variant_get(obj, '$.receiveTweets', 'variant')) IN ('BOOLEAN', 'STRING')
    AND try_variant_get(obj, '$.receiveTweets', 'string') = 'true'
  GROUP BY {RECORD_KEY_SQL})
"""
