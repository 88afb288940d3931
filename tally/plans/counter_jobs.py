"""Jobs over the counter store: stored cells (``counter_cells``), signed
increments from streaming writers (``counter_deltas``), requested cells
(``lookup_keys``) and declared relational views (``column_mappings``)."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.aggregates import checked_sum, wide_sum
from tally.operators.catalog import ensure_namespace
from tally.operators.counters import (
    CELL,
    WORD_FAMILY,
    WORD_QUALIFIER,
    CounterStore,
    apply_deltas,
    delta_rejects,
    unique_deltas,
    word_cells,
)
from tally.operators.events import token_counts
from tally.operators.sinks import write_side_table
from tally.operators.text import top_k
from tally.plans.text_jobs import word_counts
from tally.sources.tables import read_table, table_path
from tally.workspace import new_name, new_run_dir

TOP_ROWS_K = 20
# Declared mapping types and the Spark type each reads as; int is widened so
# totals beyond 32 bits stay exact.
MAPPED_TYPES = {"string": "string", "int": "bigint", "bigint": "bigint"}


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_cells", [*CELL, "total"])


def _deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_deltas")


def new_store(spark: SparkSession, job: str) -> CounterStore:
    """A counter store in a new namespace under the session's work folder."""
    namespace = new_name(job)
    root = new_run_dir(spark, job)
    ensure_namespace(spark, namespace, root)
    return CounterStore(spark, f"{namespace}.counters", root)


def store_from_cells(spark: SparkSession, data_dir: str, job: str) -> CounterStore:
    """A new counter store whose stored totals start as ``counter_cells``."""
    store = new_store(spark, job)
    store.ensure(initial=_cells(spark, data_dir))
    return store


def counter_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivered delta batch to the stored totals, each (writer,
    batch, delta) once, and return the whole counter table afterwards."""
    store = store_from_cells(spark, data_dir, "counter_increment")
    store.write_batches(_deltas(spark, data_dir))
    return store.totals()


def counter_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all batches, then fold them into a new snapshot version recording
    the last folded batch per writer; return the new snapshot."""
    store = store_from_cells(spark, data_dir, "counter_compaction")
    store.write_batches(_deltas(spark, data_dir))
    store.compact()
    return store.snapshot()


def counter_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``version, folded_before, writer_id, last_batch_id, batches, cells``: fold
    the increments at the end of every day on which some were written, and
    report for each snapshot version its cells and how far each writer was in it."""
    store = store_from_cells(spark, data_dir, "counter_snapshot_history")
    deltas = _deltas(spark, data_dir)
    day_micros = 86_400_000_000
    days = deltas.select(F.floor(F.unix_micros("written_ts") / day_micros).alias("day")).distinct().orderBy("day").collect()
    versions = []
    for (day,) in days:
        start, end = (F.timestamp_micros(F.lit((day + k) * day_micros)) for k in (0, 1))
        store.write_batches(deltas.where((F.col("written_ts") >= start) & (F.col("written_ts") < end)))
        versions.append((store.compact(), (day + 1) * day_micros))
    return recorded_progress(store, versions)


def recorded_progress(store: CounterStore, versions: list[tuple[str, int]]) -> DataFrame:
    """What each snapshot version (its folder, and the microsecond of its fold) has
    on record: its number of cells, and how far it says each writer was folded."""
    none = "version BIGINT, folded_before TIMESTAMP, writer_id STRING, last_batch_id BIGINT, batches BIGINT, cells BIGINT"
    history = [store.spark.createDataFrame([], none)]
    for k, (version, instant) in enumerate(versions, 1):
        cells = store.spark.read.parquet(f"{version}/cells").count()
        history.append(store.progress(version).select(
            F.lit(k).cast("bigint").alias("version"), F.timestamp_micros(F.lit(instant)).alias("folded_before"),
            "writer_id", "last_batch_id", "batches", F.lit(cells).cast("bigint").alias("cells"),
        ))
    return reduce(DataFrame.unionByName, history)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, counted, recorded, difference``: words whose recorded increments
    differ from their occurrences in the delivered events."""
    zero = F.lit(0).cast("bigint")
    counted = token_counts(read_table(spark, data_dir, "event_bodies", ["body"], cpu_heavy=True)).where("word <> ''")
    deltas = unique_deltas(_deltas(spark, data_dir)).where(
        (F.col("family") == WORD_FAMILY) & (F.col("qualifier") == WORD_QUALIFIER)
    )
    both = counted.select("word", F.col("n").alias("counted"), zero.alias("recorded")).unionByName(
        deltas.select(F.col("row_key").alias("word"), zero.alias("counted"), F.col("delta").alias("recorded"))
    )
    sums = both.groupBy("word").agg(*(checked_sum(F.col(c)).alias(c) for c in ("counted", "recorded")))
    return sums.where("counted <> recorded").withColumn("difference", F.col("recorded") - F.col("counted"))


def counter_delta_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deltas that cannot be applied, with the reason, as a side table."""
    rejects = delta_rejects(
        _deltas(spark, data_dir), ["delta_id", "writer_id", "batch_id", "written_ts"]
    )
    return write_side_table(rejects, new_run_dir(spark, "counter_delta_quarantine"))


def counter_delta_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered copies of one (writer_id, batch_id, delta_id) that disagree.

    Redeliveries should repeat a delta exactly (only ``written_ts`` differs);
    keys whose copies differ in cell or delta make "count each delta once"
    ambiguous, and the store then counts the earliest written copy. One row
    per such key: ``writer_id, batch_id, delta_id, copies, variants`` (distinct
    cell/delta contents) and ``kept``, the cell and delta that count.
    """
    deltas = _deltas(spark, data_dir)
    content = F.struct(*CELL, "delta")
    per_key = deltas.groupBy("writer_id", "batch_id", "delta_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2(F.to_json(content), 256)).alias("variants"),
    ).where(F.col("variants") > 1)
    kept = unique_deltas(deltas).select(
        "writer_id", "batch_id", "delta_id", F.struct(*CELL, "delta").alias("kept")
    )
    return per_key.join(kept, ["writer_id", "batch_id", "delta_id"], "left")


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each requested cell, 0 when never stored (or the key is NULL);
    one row per request."""
    requests = read_table(spark, data_dir, "lookup_keys", ["lookup_id", *CELL])
    found = requests.join(_cells(spark, data_dir), CELL, "left")
    return found.select(
        "lookup_id", *CELL, F.coalesce(F.col("total"), F.lit(0).cast("bigint")).alias("total")
    )


def counter_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lookup_id, row_key, family, qualifier, total``: what each requested cell
    holds now, after a fold and with the increments logged since; one row per request.

    The increments up to the middle of their time are folded, so that both parts of
    the store answer."""
    store, deltas = store_from_cells(spark, data_dir, "counter_live_lookup"), _deltas(spark, data_dir)
    written = F.unix_micros("written_ts")
    span = deltas.agg(F.min(written).alias("first"), F.max(written).alias("last")).first()
    early = F.coalesce(written <= ((span["first"] or 0) + (span["last"] or 0)) // 2, F.lit(True))
    store.write_batches(deltas.where(early))
    store.compact()
    store.write_batches(deltas.where(~early))
    return store.lookup(read_table(spark, data_dir, "lookup_keys", ["lookup_id", *CELL]))


def counter_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_key, family, counters, n_counters``: each row's qualifiers and
    totals as one map. A row holds a handful of qualifiers, so each group's
    map stays small."""
    per_row = _cells(spark, data_dir).groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "total"))).alias("counters")
    )
    return per_row.select("row_key", "family", "counters", F.size("counters").alias("n_counters"))


def mapped_view(cells: DataFrame, mapping: DataFrame, catalog_name: str) -> DataFrame:
    """Read counter cells through a declared column mapping.

    The mapping rows of ``catalog_name`` (a few declared columns, read to the
    driver as metadata) name an output column, its family (``cf``; ``rowkey``
    for the row key), qualifier (``col``) and type. One output row per row
    key, by conditional aggregation: each column is its cell's total, NULL
    when the row lacks that cell.
    """
    columns = mapping.where(F.col("catalog_name") == catalog_name).orderBy("mapping_id").collect()
    key_name = next(m.column_name for m in columns if m.cf == "rowkey")
    values = [
        F.max(
            F.when((F.col("family") == m.cf) & (F.col("qualifier") == m.col), F.col("total"))
        ).cast(MAPPED_TYPES[m.type]).alias(m.column_name)
        for m in columns
        if m.cf != "rowkey"
    ]
    wide = cells.groupBy("row_key").agg(*values)
    out = [F.col("row_key").alias(key_name) if m.cf == "rowkey" else F.col(m.column_name) for m in columns]
    return wide.select(*out)


def user_activity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter store through the ``user_activity`` mapping."""
    mapping = read_table(spark, data_dir, "column_mappings")
    return mapped_view(_cells(spark, data_dir), mapping, "user_activity")


def counter_wide_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter store through the ``word_counter`` mapping: ``col0, col1``."""
    mapping = read_table(spark, data_dir, "column_mappings")
    return mapped_view(_cells(spark, data_dir), mapping, "word_counter")


def counter_writer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer: batches, last batch, distinct deltas, batches with a delta
    delivered more than once, first and last write time."""
    deltas = _deltas(spark, data_dir).select("writer_id", "batch_id", "delta_id", "written_ts")
    per_delta = deltas.groupBy("writer_id", "batch_id", "delta_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("written_ts").alias("first"),
        F.max("written_ts").alias("last"),
    )
    per_batch = per_delta.groupBy("writer_id", "batch_id").agg(
        (F.max("copies") > 1).cast("int").alias("replayed"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    batches = per_batch.groupBy("writer_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
        F.sum("replayed").cast("bigint").alias("replayed_batches"),
        F.min("first").alias("first_written"),
        F.max("last").alias("last_written"),
    )
    ids = per_delta.groupBy("writer_id").agg(F.count_distinct("delta_id").alias("deltas"))
    return batches.join(ids, "writer_id").select(
        "writer_id", "batches", "last_batch_id", "deltas", "replayed_batches", "first_written", "last_written"
    )


def counter_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, row_key, total``: the 20 largest ('data', 'Counter') totals
    after all deltas, ties by row key in byte order."""
    totals = apply_deltas(_cells(spark, data_dir), _deltas(spark, data_dir))
    words = totals.where((F.col("family") == "data") & (F.col("qualifier") == "Counter"))
    return top_k(words.select("row_key", "total"), TOP_ROWS_K, "row_key", "total")


def counter_table_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a counter namespace and table, store ``counter_cells`` in it,
    ensure it again (which must change nothing) and return its rows."""
    store = new_store(spark, "counter_table_ensure")
    store.ensure()
    store.replace_snapshot(_cells(spark, data_dir))
    store.ensure()
    return store.snapshot()


def load_key(spark: SparkSession, data_dir: str, table: str) -> str:
    """Identity of a batch load: the input's path and every file's path and change time."""
    files = read_table(spark, data_dir, table, ["path", "modified_ts"])
    one, other = (F.xxhash64(F.lit(k), "path", "modified_ts") for k in (1, 2))
    stats = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(one).alias("a"), wide_sum(other).alias("b")).first()
    text = f"{table_path(data_dir, table)}|{stats.n}|{stats.a}|{stats.b}"
    return hashlib.sha256(text.encode()).hexdigest()


def load_word_counts(store: CounterStore, counts: DataFrame, load_id: str) -> bool:
    """Add word counts (``word, n``) to the store as one committed batch.

    The load is logged as writer ``load:<load_id>``, batch 0; a rerun with
    the same id is detected and skipped (and rewriting it would change
    nothing). Returns True when the load was applied by this call.
    """
    writer = f"load:{load_id}"
    if store.is_loaded(writer):
        return False
    # What an interrupted run has logged of the load counts once.
    store.put_batch(writer, 0, word_cells(counts))
    store.mark_loaded(writer)
    return True


def text_word_counter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the word counts of the text files into a counter table that
    starts as ``counter_cells``; return the table after the load."""
    store = store_from_cells(spark, data_dir, "text_word_counter_load")
    load_word_counts(store, word_counts(spark, data_dir), load_key(spark, data_dir, "text_files"))
    return store.totals()


# DuckDB statements of the same results.
_APPLIED = """
WITH d AS (
  SELECT DISTINCT ON (writer_id, batch_id, delta_id) row_key, family, qualifier, delta
  FROM counter_deltas
  WHERE row_key IS NOT NULL AND row_key <> '' AND delta IS NOT NULL
  ORDER BY writer_id, batch_id, delta_id, written_ts, row_key, family, qualifier, delta),
s AS (
  SELECT row_key, family, qualifier, total FROM counter_cells
  UNION ALL SELECT row_key, family, qualifier, delta FROM d)
"""

COUNTER_INCREMENT_SQL = _APPLIED + """
SELECT row_key, family, qualifier, sum(total)::BIGINT AS total FROM s GROUP BY ALL
"""

COUNTER_COMPACTION_SQL = COUNTER_INCREMENT_SQL

COUNTER_TOP_ROWS_SQL = _APPLIED + """,
t AS (SELECT row_key, sum(total)::BIGINT AS total FROM s
      WHERE family = 'data' AND qualifier = 'Counter' GROUP BY row_key)
SELECT CAST(row_number() OVER (ORDER BY total DESC, row_key) AS INTEGER) AS rank, row_key, total
FROM t ORDER BY total DESC, row_key LIMIT 20
"""

COUNTER_DELTA_QUARANTINE_SQL = """
SELECT delta_id, writer_id, batch_id, written_ts,
       CASE WHEN row_key IS NULL THEN 'null_key' WHEN row_key = '' THEN 'empty_key' ELSE 'null_delta' END AS reason
FROM counter_deltas WHERE row_key IS NULL OR row_key = '' OR delta IS NULL
"""

COUNTER_LOOKUP_SQL = """
SELECT l.lookup_id, l.row_key, l.family, l.qualifier, coalesce(c.total, 0) AS total
FROM lookup_keys l LEFT JOIN counter_cells c
  ON l.row_key = c.row_key AND l.family = c.family AND l.qualifier = c.qualifier
"""

COUNTER_LIVE_LOOKUP_SQL = _APPLIED + """
SELECT l.lookup_id, l.row_key, l.family, l.qualifier, coalesce(sum(s.total), 0)::BIGINT AS total
FROM lookup_keys l LEFT JOIN s ON l.row_key = s.row_key AND l.family = s.family AND l.qualifier = s.qualifier
GROUP BY ALL
"""

USER_ACTIVITY_VIEW_SQL = """
SELECT row_key AS "user",
  max(total) FILTER (WHERE family = 'data' AND qualifier = 'views') AS total_views,
  max(total) FILTER (WHERE family = 'data' AND qualifier = 'signup') AS signups,
  max(total) FILTER (WHERE family = 'data' AND qualifier = 'Counter') AS counter,
  CAST(max(total) FILTER (WHERE family = 'meta' AND qualifier = 'Counter') AS VARCHAR) AS legacy
FROM counter_cells GROUP BY row_key
"""

COUNTER_WIDE_READ_SQL = """
SELECT row_key AS col0, max(total) FILTER (WHERE family = 'data' AND qualifier = 'Counter') AS col1
FROM counter_cells GROUP BY row_key
"""

COUNTER_WRITER_PROGRESS_SQL = """
WITH per_delta AS (
  SELECT writer_id, batch_id, delta_id, count(*) AS copies FROM counter_deltas GROUP BY ALL),
replayed AS (
  SELECT writer_id, count(DISTINCT batch_id) AS replayed_batches FROM per_delta WHERE copies > 1 GROUP BY writer_id)
SELECT c.writer_id, count(DISTINCT c.batch_id) AS batches, max(c.batch_id) AS last_batch_id,
       count(DISTINCT c.delta_id) AS deltas, coalesce(any_value(r.replayed_batches), 0) AS replayed_batches,
       min(c.written_ts) AS first_written, max(c.written_ts) AS last_written
FROM counter_deltas c LEFT JOIN replayed r USING (writer_id)
GROUP BY c.writer_id
"""

COUNTER_TABLE_ENSURE_SQL = "SELECT row_key, family, qualifier, total FROM counter_cells"

COUNTER_SNAPSHOT_HISTORY_SQL = """
WITH folds AS (
  SELECT row_number() OVER (ORDER BY day) AS version, day + INTERVAL 1 DAY AS folded_before
  FROM (SELECT DISTINCT date_trunc('day', written_ts) AS day FROM counter_deltas)),
stored AS (
  SELECT row_key, family, qualifier, NULL::TIMESTAMP AS since FROM counter_cells
  UNION ALL SELECT row_key, family, qualifier, written_ts::TIMESTAMP FROM counter_deltas
  WHERE row_key IS NOT NULL AND row_key <> '' AND delta IS NOT NULL),
cells AS (
  SELECT version, count(DISTINCT (row_key, family, qualifier)) AS cells
  FROM folds JOIN stored ON since IS NULL OR since < folded_before GROUP BY version)
SELECT version, folded_before, writer_id, max(batch_id) AS last_batch_id,
       count(DISTINCT batch_id) AS batches, any_value(cells) AS cells
FROM folds JOIN counter_deltas ON written_ts < folded_before JOIN cells USING (version)
GROUP BY version, folded_before, writer_id
"""
