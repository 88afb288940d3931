"""Counter tables that are safe to replay.

A counter store keeps signed 64-bit totals per cell (row_key, family,
qualifier) in two parts:

* a **snapshot**: a catalog table ``(row_key, family, qualifier, total)``
  whose data folder is one immutable version; a new version is committed by
  pointing the table at a new folder (one metadata change). Next to the cells
  each version records, per writer, the last batch folded into it;
* an append-only **delta log** in numbered generations, of which the last one is
  open for writing; each row is one increment with its identity ``(writer_id,
  batch_id, unit)``, where ``unit`` is the delta id of a delivered delta, the write
  and the cell of a per-batch count, or the mark that the batch was delivered.

Totals are the snapshot plus the increments of the generations that it does not
hold yet, each identity counted once (merge on read: should copies disagree,
the earliest written counts). Compaction opens a new generation, folds the closed
ones into a new snapshot version and files their increments away in sorted runs
(:mod:`tally.operators.runs`). A reader opens the generations after the snapshot
and nothing older, however long the store has been running; only if a writer
delivers a batch again that was folded before are its increments looked up in the
runs. So redelivered deltas never change totals, whether they come before or after
a fold, and a per-batch count that is written again is logged as its difference
to the earlier write. Nothing is ever overwritten or deleted, so a reader never
sees a half-replaced batch. A writer that meets a fold writes once more into the
new generation, where its identities keep it from counting twice. One fold runs
at a time.

Deltas with a NULL or empty row key or a NULL delta cannot be applied and are
left out (see :func:`delta_rejects`). Sums are 64-bit and overflow raises
instead of wrapping.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.aggregates import checked_sum, to_long, wide_sum
from tally.operators.catalog import ensure_namespace, quote_identifier
from tally.operators.runs import Run, merge_runs, read_list, read_runs, write_list, write_run
from tally.operators.tables import point_table_at, table_exists

CELL = ["row_key", "family", "qualifier"]
CELLS_DDL = "row_key STRING, family STRING, qualifier STRING, total BIGINT"
LOG_DDL = (
    "batch_id BIGINT, unit STRING, row_key STRING, family STRING, qualifier STRING, "
    "delta BIGINT, written_ts TIMESTAMP, writer_id STRING"
)
IDENTITY = ["writer_id", "batch_id", "unit"]
PROGRESS_DDL = "writer_id STRING, last_batch_id BIGINT, batches BIGINT"
#: The unit of a row that says that a batch was delivered, whatever it holds.
DELIVERED = "b"
#: What the units of per-batch counts start with.
COUNTED = "c:"
#: Table property that names the generation open for writing.
GENERATION = "tally.generation"
#: Up to this many requested row keys are looked for while the snapshot is scanned.
SCANNED_KEYS = 1000
WORD_FAMILY = "data"
WORD_QUALIFIER = "Counter"


def applicable(deltas: DataFrame) -> DataFrame:
    """Deltas that can be applied: row key neither NULL nor empty, delta not NULL."""
    return deltas.where(
        F.col("row_key").isNotNull() & (F.col("row_key") != "") & F.col("delta").isNotNull()
    )


def earliest_copies(rows: DataFrame, identity: list[str]) -> DataFrame:
    """One row per ``identity``: the earliest written copy (ties broken by
    content), so the choice never depends on partitioning. An aggregation
    rather than a sort: each task pre-reduces its copies before the shuffle.
    """
    order = F.struct("written_ts", *CELL, "delta")
    picked = rows.groupBy(*identity).agg(
        F.min_by(F.struct(*CELL, "delta", "written_ts"), order).alias("d")
    )
    return picked.select(*identity, *[F.col(f"d.{c}").alias(c) for c in [*CELL, "delta", "written_ts"]])


def unique_deltas(deltas: DataFrame) -> DataFrame:
    """One applicable row per (writer_id, batch_id, delta_id).

    Redeliveries are identical except for ``written_ts``; should copies
    disagree, the earliest written one counts.
    """
    rows = applicable(deltas)
    if "written_ts" not in rows.columns:
        rows = rows.withColumn("written_ts", F.lit(None).cast("timestamp"))
    return earliest_copies(rows, ["writer_id", "batch_id", "delta_id"])


def reject_reason(row_key: Column, delta: Column) -> Column:
    """'null_key', 'empty_key' or 'null_delta' (first that applies), else NULL.
    A key of only spaces is not empty."""
    return (
        F.when(row_key.isNull(), F.lit("null_key"))
        .when(row_key == "", F.lit("empty_key"))
        .when(delta.isNull(), F.lit("null_delta"))
    )


def delta_rejects(deltas: DataFrame, keep: list[str]) -> DataFrame:
    """Rows that cannot be applied, ``keep`` columns plus ``reason``."""
    return deltas.select(*keep, reject_reason(F.col("row_key"), F.col("delta")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def sum_cells(rows: DataFrame, value_col: str) -> DataFrame:
    """``row_key, family, qualifier, total``: ``value_col`` summed per cell
    (byte-exact). Map-side partial sums absorb hot cells before the shuffle."""
    return rows.groupBy(*CELL).agg(checked_sum(F.col(value_col)).alias("total"))


def apply_deltas(cells: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stored totals plus every applicable delta, each (writer_id, batch_id,
    delta_id) once. Pure DataFrame form of what the store computes."""
    unique = unique_deltas(deltas)
    stacked = cells.select(*CELL, "total").unionByName(
        unique.select(*CELL, F.col("delta").alias("total"))
    )
    return sum_cells(stacked, "total")


def word_cells(counts: DataFrame, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """Word counts as counter cells ``(word, 'data', 'Counter')``; empty words dropped."""
    return counts.where(F.col(word_col).isNotNull() & (F.col(word_col) != "")).select(
        F.col(word_col).alias("row_key"),
        F.lit(WORD_FAMILY).alias("family"),
        F.lit(WORD_QUALIFIER).alias("qualifier"),
        F.col(n_col).cast("bigint").alias("delta"),
    )


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(table)}").where(
        F.col("col_name") == "Location"
    )
    return rows.first()["data_type"]


@dataclass
class CounterStore:
    """A counter table ``table`` (``namespace.name``) with its delta log.

    ``root`` is a folder on a shared file system holding the snapshot
    versions and the delta log.
    """

    spark: SparkSession
    table: str
    root: str

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/delta_log"

    @property
    def namespace(self) -> str | None:
        return self.table.rsplit(".", 1)[0] if "." in self.table else None

    # -- creation ---------------------------------------------------------

    def ensure(self, initial: DataFrame | None = None) -> bool:
        """Create the namespace and the counter table when missing, empty or
        holding ``initial`` cells.

        Does nothing to an existing table, whatever it holds; creation errors
        raise. Returns True when the table was created by this call.
        """
        if self.namespace:
            ensure_namespace(self.spark, self.namespace)
        if table_exists(self.spark, self.table):
            return False
        self._create_generation(0)
        cells = initial if initial is not None else self.spark.createDataFrame([], CELLS_DDL)
        self._commit(cells, self.spark.createDataFrame([], PROGRESS_DDL), [], 0)
        return True

    def _commit(self, cells: DataFrame, progress: DataFrame, runs: list[Run], generation: int) -> str:
        """Write a snapshot version (cells, fold progress and the runs of folded
        increments) that holds all generations before ``generation``, and commit it.

        Cells are written bucketed by cell, so reads that combine them with
        deltas shuffle only the deltas. Bucketed files can only be written
        through a catalog table: a staging table is created at the version
        folder and its catalog entry dropped again (the files stay, as for
        any table with an explicit path); the counter table is then pointed
        at the folder.
        """
        uid = uuid.uuid4().hex
        version = f"{self.root.rstrip('/')}/snapshots/v-{generation}-{uid}"
        progress.write.mode("errorifexists").parquet(f"{version}/folded")
        write_list(self.spark, runs, f"{version}/runs")
        buckets = self.bucket_count()
        staging = f"{self.table}_v{uid[:12]}"
        # Partitioned by the bucketing hash first, so each task writes exactly
        # one bucket: one file per bucket instead of one per task and bucket.
        (
            cells.select(*CELL, "total")
            .repartition(buckets, *CELL)
            .write.format("parquet")
            .bucketBy(buckets, *CELL)
            .sortBy(*CELL)
            .option("path", f"{version}/cells")
            # Lets a lookup skip the buckets that lack its row keys.
            .option("parquet.bloom.filter.enabled#row_key", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .saveAsTable(staging)
        )
        self.spark.sql(f"DROP TABLE {quote_identifier(staging)}")
        location = f"{version}/cells"
        if table_exists(self.spark, self.table):
            point_table_at(self.spark, self.table, location)
        else:
            self.spark.sql(
                f"CREATE TABLE {quote_identifier(self.table)} ({CELLS_DDL}) USING parquet "
                f"CLUSTERED BY ({', '.join(CELL)}) SORTED BY ({', '.join(CELL)}) INTO {buckets} BUCKETS "
                f"LOCATION :location TBLPROPERTIES ('{GENERATION}' = '{generation}')",
                args={"location": location},
            )
        return version

    def bucket_count(self) -> int:
        """Buckets of the snapshot: the table's own count once it exists, else
        the session's shuffle partition count."""
        if table_exists(self.spark, self.table):
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(self.table)}").where(
                F.col("col_name") == "Num Buckets"
            ).collect()
            if rows:
                return int(rows[0]["data_type"])
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    # -- reading ----------------------------------------------------------

    def snapshot(self) -> DataFrame:
        """Cells of the current snapshot version."""
        return self.spark.table(self.table).select(*CELL, "total")

    def progress(self, version: str | None = None) -> DataFrame:
        """``writer_id, last_batch_id, batches``: how far each writer is folded into
        the current snapshot, or into the ``version`` that :meth:`compact` returned."""
        return self.spark.read.schema(PROGRESS_DDL).parquet(f"{version or self._version()}/folded")

    def _version(self) -> str:
        """Folder of the current snapshot version."""
        return _location(self.spark, self.table).rstrip("/").rsplit("/", 1)[0]

    def _generation(self) -> int:
        """The generation that is open for writing."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(self.table)}")
        return int(properties.where(F.col("key") == GENERATION).first()["value"])

    def _create_generation(self, number: int) -> None:
        empty = self.spark.createDataFrame([], LOG_DDL)
        empty.write.mode("append").partitionBy("writer_id").parquet(f"{self.log_path}/{number}")

    def _log(self, version: str, last: int) -> DataFrame:
        """Every increment copy of the generations that ``version`` does not hold, up to ``last``."""
        read = self.spark.read.schema(LOG_DDL)
        return reduce(DataFrame.unionByName, (read.parquet(f"{self.log_path}/{n}") for n in range(self._first(version), last + 1)))

    @staticmethod
    def _first(version: str) -> int:
        """The first generation that ``version`` does not hold."""
        return int(version.rsplit("/", 1)[1].split("-")[1])

    def _folded(self, version: str) -> DataFrame:
        return read_runs(self.spark, read_list(self.spark, f"{version}/runs"), LOG_DDL)

    def pending(self, last: int | None = None) -> DataFrame:
        """Increments that are not folded into the snapshot yet, one per identity
        (the earliest written copy), up to the generation ``last``.

        A batch above the writer's last folded one is new as a whole; parts of
        earlier batches that came late are compared with the folded increments
        of such batches."""
        # The version first: a fold in between then leaves its generations to be read.
        version = self._version()
        last = self._generation() if last is None else last
        log = self._log(version, last)
        late = F.col("batch_id") <= F.col("last_batch_id")
        log = log.join(self.progress(version).drop("batches"), "writer_id", "left").withColumn("late", F.coalesce(late, F.lit(False)))
        span = log.where("late").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("writer_id", "batch_id") for f in (F.min, F.max))).first()
        fresh = log.where("not late")
        if self._first(version) == last:
            # Counts of a batch are written once to a generation: copies lie in several, after a write met a fold.
            counts = F.col("unit").startswith(COUNTED)
            fresh = earliest_copies(fresh.where(~counts), IDENTITY).unionByName(fresh.where(counts).select(*IDENTITY, *CELL, "delta", "written_ts"))
        else:
            fresh = earliest_copies(fresh, IDENTITY)
        if span.min_batch_id is None:
            return fresh
        near = F.col("writer_id").between(span.min_writer_id, span.max_writer_id) & F.col("batch_id").between(span.min_batch_id, span.max_batch_id)
        counted = self._folded(version).where(near).select(*IDENTITY)
        return fresh.unionByName(earliest_copies(log.where("late"), IDENTITY).join(counted, IDENTITY, "left_anti"))

    def totals(self) -> DataFrame:
        """Current totals: snapshot plus pending increments, one row per cell."""
        return self._totals(self.pending())

    def lookup(self, requests: DataFrame) -> DataFrame:
        """``requests`` (``row_key, family, qualifier`` and any other columns but
        ``total``) with the current ``total`` of each cell, 0 for one that was never
        stored or has a NULL in its name.

        The row keys of a short list go into the scan of the snapshot, which then
        reads only the parts that may hold them; a longer list is joined to all of it."""
        keys = requests.select("row_key").where("row_key is not null").distinct().limit(SCANNED_KEYS + 1).collect()
        wanted = F.lit(True) if len(keys) > SCANNED_KEYS else F.col("row_key").isin([k.row_key for k in keys])
        found = requests.join(self._totals(self.pending(), wanted), CELL, "left")
        return found.select(*(requests.columns), F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))

    def _totals(self, pending: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Pending increments are summed per cell and joined to the snapshot on
        the cell, which is the snapshot's bucketing: only the pending side is
        shuffled, however large the snapshot grows. ``wanted`` may restrict the cells."""
        wanted = F.lit(True) if wanted is None else wanted
        pending = pending.where((F.col("unit") != DELIVERED) & wanted).groupBy(*CELL).agg(wide_sum(F.col("delta")).alias("delta"))
        joined = self.snapshot().where(wanted).join(pending, CELL, "full_outer")
        total = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(38,0)") + F.coalesce(F.col("delta"), F.lit(0))
        return joined.select(*CELL, to_long(total).alias("total"))

    # -- writing ----------------------------------------------------------

    def replace_snapshot(self, cells: DataFrame) -> None:
        """Make ``cells`` the stored totals, keeping the fold progress."""
        version = self._version()
        self._commit(cells, self.progress(version), read_list(self.spark, f"{version}/runs"), self._first(version))

    def write_batches(self, deltas: DataFrame) -> None:
        """Log delivered deltas (``writer_id, batch_id, delta_id, row_key,
        family, qualifier, delta`` and optionally ``written_ts``).

        Each (writer_id, batch_id, delta_id) counts once however often it is
        written: in this call, in earlier calls, or in a replay of this call,
        before or after a fold.
        """
        if "written_ts" not in deltas.columns:
            deltas = deltas.withColumn("written_ts", F.lit(None).cast("timestamp"))
        values = [*CELL, "delta"]
        mark = F.struct(F.lit(DELIVERED).alias("unit"), *(F.lit(None).cast(deltas.schema[c].dataType).alias(c) for c in values))
        unit = F.concat(F.lit("d:"), F.col("delta_id").cast("string")).alias("unit")
        applies = reject_reason(F.col("row_key"), F.col("delta")).isNull()
        # One look at the deltas gives the increments and the marks of their batches.
        rows = deltas.select("writer_id", "batch_id", "written_ts", F.inline(
            F.array_compact(F.array(mark, F.when(applies, F.struct(unit, *values))))
        ))
        self._append(earliest_copies(rows, IDENTITY))

    def append_new_deltas(self, deltas: DataFrame) -> None:
        """Log a micro-batch of delivered deltas; same guarantees as
        :meth:`write_batches` (a batch may arrive split, twice or replayed)."""
        self.write_batches(deltas)

    def put_batch(self, writer_id: str, batch_id: int, cells: DataFrame, first_write: bool = False) -> None:
        """Log one batch of per-cell deltas (``row_key, family, qualifier,
        delta``) as (writer_id, batch_id).

        Writing the batch again replaces it: what is logged is the difference to
        all that the log holds of the batch, so a replay adds nothing, a part
        that an interrupted write left is completed, and different contents take
        the place of the earlier ones, also after a fold. A caller that knows the
        batch to be new passes ``first_write`` and saves the look at the log.
        """
        deltas = applicable(cells).select(*CELL, "delta")
        if not first_write:
            version = self._version()
            logged = self._log(version, self._generation()).unionByName(self._folded(version))
            logged = logged.where((F.col("writer_id") == writer_id) & (F.col("batch_id") == batch_id) & (F.col("unit") != DELIVERED))
            logged = earliest_copies(logged, IDENTITY)
            deltas = deltas.unionByName(logged.select(*CELL, (-F.col("delta")).alias("delta")))
        deltas = deltas.groupBy(*CELL).agg(to_long(wide_sum(F.col("delta"))).alias("delta")).where("delta <> 0")
        unit = F.concat(F.lit(f"{COUNTED}{uuid.uuid4().hex}:"), F.to_json(F.array(*[F.col(c) for c in CELL])))
        rows = deltas.select(unit.alias("unit"), *CELL, "delta").unionByName(
            self.spark.range(1).select(F.lit(DELIVERED).alias("unit")), allowMissingColumns=True
        ).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "unit", *CELL, "delta",
            F.lit(None).cast("timestamp").alias("written_ts"), F.lit(writer_id).alias("writer_id"),
        )
        self._append(rows)

    def mark_loaded(self, writer_id: str) -> None:
        """Record that all of a load is in the log."""
        self.spark.createDataFrame([(writer_id,)], "writer_id STRING").write.mode("append").parquet(f"{self.root.rstrip('/')}/loads")

    def is_loaded(self, writer_id: str) -> bool:
        """Whether :meth:`mark_loaded` recorded the load."""
        loads = f"{self.root.rstrip('/')}/loads"
        self.spark.createDataFrame([], "writer_id STRING").write.mode("append").parquet(loads)
        return not self.spark.read.schema("writer_id STRING").parquet(loads).where(F.col("writer_id") == writer_id).isEmpty()

    def _append(self, rows: DataFrame) -> None:
        out = rows.select(
            F.col("batch_id").cast("bigint"), "unit", *CELL, F.col("delta").cast("bigint"),
            F.col("written_ts").cast("timestamp"), F.col("writer_id").cast("string"),
        )
        # A few files per writer and call; adaptive execution still splits a
        # writer that holds many rows.
        out = out.hint("rebalance", "writer_id")
        while True:
            generation = self._generation()
            out.write.mode("append").partitionBy("writer_id").parquet(f"{self.log_path}/{generation}")
            # A fold that closed the generation meanwhile may have missed the rows.
            if self._generation() == generation:
                return

    # -- compaction -------------------------------------------------------

    def compact(self) -> str:
        """Fold every logged increment into a new snapshot version, which records
        how far each writer is folded. The old version stays readable. Returns
        the new version folder."""
        closed = self._generation()
        self._create_generation(closed + 1)
        self.spark.sql(f"ALTER TABLE {quote_identifier(self.table)} SET TBLPROPERTIES ('{GENERATION}' = '{closed + 1}')")
        version, root = self._version(), f"{self.root.rstrip('/')}/folded"
        # The unit too, so that a few large batches are sorted and written by many tasks.
        order = IDENTITY
        run = write_run(self.pending(closed), root, order)
        folded = read_runs(self.spark, [run], LOG_DDL)
        logged = folded.groupBy("writer_id").agg(
            F.max("batch_id").alias("last_batch_id"), F.count_if(F.col("unit") == DELIVERED).alias("batches")
        )
        progress = self.progress(version).unionByName(logged).groupBy("writer_id").agg(
            F.max("last_batch_id").alias("last_batch_id"), F.sum("batches").alias("batches")
        )
        runs = merge_runs(self.spark, [*read_list(self.spark, f"{version}/runs"), run], root, order, LOG_DDL)
        return self._commit(self._totals(folded), progress, runs, closed + 1)
