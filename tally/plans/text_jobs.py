"""Batch jobs over ``text_files`` (file_id, path, content, modified_ts).

Lines are cut at LF, CRLF or CR, a final break adding no line; tokens are cut
at every single space with the JVM ``split`` rules (see
:mod:`tally.functions.text`). Tokens compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import split_lines, split_tokens
from tally.operators.text import (
    content_tokens,
    count_by_value,
    explode_lines,
    explode_tokens,
    group_spellings,
    heavy_hitters,
    line_pairs,
    standout_pairs,
    top_k,
    word_report,
)
from tally.sources.files import scan_text
from tally.sources.tables import read_table
from tally.workspace import materialize

TOP_TOKENS_K = 100
KEYWORDS = 10  # words listed for each file
PHRASES = 100
HEAVY_PHI = 0.001
HEAVY_EPS = 0.0001
HLL_LG_K = 14  # sketch of 2^14 registers: relative standard error about 0.8 %


def _text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files", ["file_id", "content"], cpu_heavy=True)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: occurrences of every token over all files."""
    tokens = content_tokens(_text_files(spark, data_dir), "content")
    return count_by_value(tokens, "token").withColumnRenamed("token", "word")


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch word-count job: ``word, n, report`` with report ``word:n``."""
    return word_report(word_counts(spark, data_dir))


def text_path_word_count(spark: SparkSession, path: str) -> DataFrame:
    """The word-count job over plain text files at ``path`` (a file, a folder or
    a pattern); fails if no file is there."""
    lines = scan_text(spark, path)
    # Files are named to the driver only if they hold no line at all.
    if lines.select(F.lit(1)).head() is None and not lines.inputFiles():
        raise FileNotFoundError(f"no text file at {path}")
    tokens = lines.select(F.explode(split_tokens("value")).alias("word"))
    return word_report(count_by_value(tokens, "word"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, rank, word, tf, df, score``: the ten words of each file with
    the highest tf-idf score, ties in byte order."""
    per_file = materialize(file_term_counts(spark, data_dir).where("token <> ''"), "file_keywords")
    files = per_file.agg(F.count_distinct("file_id")).first()[0]
    # Stored, so that both sides of the join lie on a shuffle and a word that
    # most files hold is split over tasks.
    spread_of = materialize(per_file.groupBy("token").agg(F.count(F.lit(1)).alias("df")), "file_keywords")
    score = F.round(F.col("n") * F.ln(F.lit(float(files)) / F.col("df")), 6)
    scored = per_file.join(spread_of, "token").select("file_id", F.col("token").alias("word"), F.col("n").alias("tf"), "df", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= KEYWORDS).select("file_id", "rank", "word", "tf", "df", "score")


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n, spellings``: word counts in which forms that differ only in case
    or Unicode composition are one word, under its most frequent spelling."""
    return group_spellings(word_counts(spark, data_dir).where("word <> ''"))


def text_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 two-word phrases whose words are next to each other far more often
    than chance would have it."""
    return standout_pairs(line_pairs(_text_files(spark, data_dir), "content"), PHRASES)


def text_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line: ``file_id, line_no, line`` (line text byte-exact)."""
    return explode_lines(_text_files(spark, data_dir), "file_id", "content")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: ``file_id, line_no, pos, token``."""
    lines = text_line_scan(spark, data_dir)
    return explode_tokens(lines, "line", keep=["file_id", "line_no"])


def file_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, token, n``: occurrences of each token within each file."""
    tokens = content_tokens(_text_files(spark, data_dir), "content", keep=["file_id"])
    return tokens.groupBy("file_id", "token").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, files, n``: files containing each token and its total count.

    Counted per (file, token) first, so the second aggregation sees one row
    per file a token occurs in rather than one per occurrence.
    """
    per_file = file_term_counts(spark, data_dir)
    return per_file.groupBy("token").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("n")
    )


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, word, n``: the 100 most frequent tokens, ties in byte order."""
    return top_k(word_counts(spark, data_dir), TOP_TOKENS_K, "word")


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``files, lines, tokens, distinct_tokens, empty_tokens``.

    File and line totals come from one pass over the files; token totals
    from the word counts. The two one-row aggregates are stacked and folded,
    so no join is needed.
    """
    files = _text_files(spark, data_dir)
    shape = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.size(split_lines("content"))).cast("bigint").alias("lines"),
    ).select(
        "files", "lines",
        F.lit(None).cast("bigint").alias("tokens"),
        F.lit(None).cast("bigint").alias("distinct_tokens"),
        F.lit(None).cast("bigint").alias("empty_tokens"),
    )
    vocab = word_counts(spark, data_dir).agg(
        F.sum("n").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.sum(F.when(F.col("word") == "", F.col("n"))).alias("empty_tokens"),
    ).select(
        F.lit(None).cast("bigint").alias("files"),
        F.lit(None).cast("bigint").alias("lines"),
        "tokens", "distinct_tokens", "empty_tokens",
    )
    both = shape.unionByName(vocab)
    return both.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["files", "lines", "tokens", "distinct_tokens", "empty_tokens"]]
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: exact ``tokens`` and a HyperLogLog estimate ``distinct_est``.

    No shuffle of tokens: each task folds its tokens into a fixed-size sketch
    and the sketches are merged.
    """
    tokens = content_tokens(_text_files(spark, data_dir), "content")
    return tokens.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "token"), HLL_LG_K)).cast("double").alias("distinct_est"),
    )


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, est_n``: tokens with count >= 0.001 N, estimates within 0.0001 N."""
    tokens = content_tokens(_text_files(spark, data_dir), "content")
    return heavy_hitters(tokens, "token", HEAVY_PHI, HEAVY_EPS)


# DuckDB statements that state the same results; tests compare against them.
_DUCK_LINES = r"""
lines_arr AS (
  SELECT file_id,
         CASE WHEN content IS NULL OR content = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS ls
  FROM text_files),
lines AS (SELECT file_id, generate_subscripts(ls, 1) AS line_no, unnest(ls) AS line FROM lines_arr),
tok_arr AS (
  SELECT file_id, line_no,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ts
  FROM lines),
tokens AS (SELECT file_id, line_no, generate_subscripts(ts, 1) AS pos, unnest(ts) AS token FROM tok_arr)
"""

WORD_COUNT_REPORT_SQL = "WITH " + _DUCK_LINES + """
SELECT token AS word, count(*) AS n, token || ':' || count(*) AS report FROM tokens GROUP BY token
"""

WORD_COUNTS_SQL = "WITH " + _DUCK_LINES + """
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
"""

TEXT_LINE_SCAN_SQL = "WITH " + _DUCK_LINES + "SELECT file_id, line_no, line FROM lines"

LINE_TOKENS_SQL = "WITH " + _DUCK_LINES + "SELECT file_id, line_no, pos, token FROM tokens"

FILE_TERM_COUNTS_SQL = "WITH " + _DUCK_LINES + """
SELECT file_id, token, count(*) AS n FROM tokens GROUP BY file_id, token
"""

DOCUMENT_FREQUENCY_SQL = "WITH " + _DUCK_LINES + """
SELECT token, count(DISTINCT file_id) AS files, count(*) AS n FROM tokens GROUP BY token
"""

TOP_TOKENS_SQL = "WITH " + _DUCK_LINES + """,
counts AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word ASC LIMIT 100
"""

VOCABULARY_SIZE_SQL = "WITH " + _DUCK_LINES + """
SELECT (SELECT count(*) FROM text_files) AS files,
       (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(DISTINCT token) FROM tokens) AS distinct_tokens,
       (SELECT count(*) FROM tokens WHERE token = '') AS empty_tokens
"""

FILE_KEYWORDS_SQL = "WITH " + _DUCK_LINES + """,
tf AS (SELECT file_id, token AS word, count(*) AS tf FROM tokens WHERE token <> '' GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (
  SELECT file_id, word, tf, df, round(tf * ln((SELECT count(DISTINCT file_id) FROM tf)::DOUBLE / df), 6) AS score
  FROM tf JOIN df USING (word))
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, tf, df, score
FROM scored QUALIFY rank <= 10
"""

TEXT_PHRASES_SQL = """
WITH l AS (SELECT unnest(string_split(regexp_replace(content, '\\r\\n|\\r', chr(10), 'g'), chr(10))) AS line FROM text_files),
w AS (SELECT list_filter(string_split(line, ' '), lambda t: t <> '') AS w FROM l),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY first_word)::BIGINT AS first_n, sum(n) OVER (PARTITION BY second_word)::BIGINT AS second_n,
             sum(n) OVER ()::DOUBLE AS total FROM c),
s AS (SELECT *, round(n * ln(n * total / (first_n::DOUBLE * second_n)), 6) AS score FROM t)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank,
       first_word, second_word, n, first_n, second_n, score
FROM s ORDER BY score DESC, first_word, second_word LIMIT 100
"""
