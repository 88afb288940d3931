"""Secret scans over a ledger of blobs. Every text version is addressed by its
SHA-256, each blob is scanned once per rule version however many paths or
commits hold it, and the findings are joined back to all of them. A later run
over the same ledger scans only new blobs, and old blobs only for rules that
are new or have a new version.

A null text is an empty one. Repeated rows share a blob and get the same
findings; an empty table gives an empty result and leaves the ledger as it is.
The input's columns ride along in one struct and cannot clash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.text import once, running

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
LEDGER = T.StructType([
    T.StructField("blob", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("spans", SPANS),
])


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose group ``group`` has
    at least ``least`` characters. ``needs`` lists strings of which a text with
    a match has at least one; it only saves time. Raise ``version`` with every
    change, so that known blobs are scanned again."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1
    needs: Sequence[str] = ()

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A PEM private key up to its END line. If another block or the end of the text
#: comes first, the key lines that follow: encryption headers, long runs of
#: Base64 and lines of nothing else. Line breaks may be written as \n, lines may
#: be quoted or indented. Possessive loops keep long keys off the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:\\[nrt]|[\s"'>\\])*+(?:Proc-Type|DEK-Info):\x20*+[^\s"'\\]++)*+"""
    r"""(?:(?:\\[nrt]|[\s"'>\\])*+[A-Za-z0-9+/=]{24,}+"""
    r"""|["',;\x20\t]*+(?:\\r|\r)?+(?:\\n|\n)["'>\x20\t]*+[A-Za-z0-9+/=]++(?=["',;\x20\t]*+(?:[\r\n\\]|$)))*+)"""
)

#: In the order in which findings at one place are listed.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=8, needs=("=", ":"),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", needs=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", PRIVATE_KEY, version=2, needs=("-----BEGIN ",)),
)


def find_spans(text: Column, rule: SecretRule) -> Column:
    """``start`` and ``end`` (exclusive, in code points) of the rule's matches.

    Splitting at the matches gives the gaps between them; the lengths of gaps
    and matches, added up, are the positions."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m)).alias("hit"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m)).alias("size"),
    )

    def place(before: Column, part: Column) -> Column:
        start = before + part["gap"]
        return F.when(part["size"] >= rule.least, F.struct(start.alias("start"), (start + part["hit"]).alias("end")))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: (part["gap"] + F.coalesce(part["hit"], F.lit(0))).cast("bigint"))
        return F.filter(F.zip_with(running(lengths, lambda a, b: a + b), parts, place), lambda span: span.isNotNull())

    # The one-element array binds the parts to a variable.
    spans = F.flatten(F.transform(F.array(parts), placed))
    likely = F.lit(not rule.needs)
    for word in rule.needs:
        likely = likely | F.contains(text, F.lit(word))
    return F.when(likely & text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def _scan_unseen(versions: DataFrame, ledger: str, rules: Sequence[SecretRule]) -> None:
    """Add to the ledger what it lacks: the spans of each unseen pair of blob
    and rule version."""
    spark = versions.sparkSession
    keys = F.array(*(F.lit(r.key) for r in rules))
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    due = blobs.join(seen, "blob", "left").select(
        "blob", "text", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))).alias("due")
    ).where(F.size("due") > 0)
    found = F.array(*(
        F.when(F.array_contains("due", r.key), F.struct(F.lit(r.key).alias("rule"), find_spans(F.col("text"), r).alias("spans")))
        for r in rules
    ))
    rows = due.select("blob", F.explode(found).alias("f")).where("f is not null").select("blob", "f.rule", "f.spans")
    rows.write.mode("append").parquet(ledger)


def scan_versions(
    docs: DataFrame, ledger: str, text: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """``doc`` (the input row) and ``findings``: an array of ``start``,
    ``place`` (the rule's place in ``rules``), ``kind`` and ``end``, sorted.

    ``ledger`` is a folder on storage that all executors share. It is created
    if absent and only ever added to."""
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    body = F.coalesce(docs[text], F.lit(""))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    _scan_unseen(docs.select(F.sha2(body, 256).alias("blob"), body.alias("text")), ledger, rules)

    places = F.create_map(*(x for k, r in enumerate(rules) for x in (F.lit(r.key), F.struct(F.lit(k), F.lit(r.kind)))))
    known = spark.read.schema(LEDGER).parquet(ledger)
    # A pair that two runs scanned at once is there twice, with equal spans.
    hits = known.where(F.col("rule").isin(*(r.key for r in rules)) & (F.size("spans") > 0)).select(
        "blob", F.col("rule"), F.explode("spans").alias("s")
    ).distinct().select("blob", once(places[F.col("rule")]).alias("p"), "s")
    hits = hits.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        F.col("s.start").alias("start"), F.col("p.col1").alias("place"), F.col("p.col2").alias("kind"), F.col("s.end").alias("end"),
    ))).alias("findings"))
    held = docs.select(row, F.sha2(body, 256).alias("blob"))
    none = F.array().cast(hits.schema["findings"].dataType)
    return held.join(hits, "blob", "left").select("doc", F.coalesce("findings", none).alias("findings"))


def masked(text: Column, findings: Column, piece: int = 512) -> Column:
    """``text`` with an asterisk for every character of a finding; ``findings``
    are sorted and may overlap.

    The text is cut into pieces once, so that what lies between two findings is
    taken from the pieces around it and not looked for from the text's start."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{piece}}}"), F.lit(0))

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / piece).cast("int")
        around = F.array_join(F.slice(pieces, first + 1, F.floor(end / piece).cast("int") - first + 1), "")
        return F.when(start < end, F.substring(around, (start - first * piece + 1).cast("int"), (end - start).cast("int"))).otherwise("")

    def hidden(pieces: Column) -> Column:
        ends = F.transform(findings, lambda f: f["end"])
        parts = F.zip_with(running(ends, lambda a, b: F.greatest(a, b)), findings, lambda reached, f: F.concat(
            between(pieces, reached, f["start"]), F.repeat(F.lit("*"), F.greatest(f["end"] - F.greatest(f["start"], reached), F.lit(0)).cast("int"))
        ))
        rest = between(pieces, F.coalesce(F.array_max(ends), F.lit(0)), F.length(text).cast("bigint"))
        return F.concat(F.array_join(parts, ""), rest)

    return F.get(F.transform(F.array(pieces), hidden), F.lit(0))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
