"""A scheduled load of opted-in records: every landing file is taken in once, only
records that no earlier file brought are exported, and a ledger keeps what each
file brought.

A store folder holds the ledger, the exported values and, in sorted runs, the keys
of all records exported so far. The rows that a load adds to the ledger are its
commit, written last and in one file. Whatever a load that broke off has left is
not in the ledger; the next one takes the same files in again under the same number
and replaces it, so nothing is exported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.json import compact_record_json, field, variant_kind
from tally.operators.records import FLAG, RECORD_KEY_SQL, flag_passes, with_parsed
from tally.operators.runs import merge_runs, read_list, read_runs, write_list, write_run
from tally.streaming.runner import read_epochs, write_epoch
from tally.workspace import materialize

LEDGER_DDL = "load_no BIGINT, src_file STRING, lines BIGINT, corrupt BIGINT, passing BIGINT, exported BIGINT"
KEYS_DDL = "key STRING"


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """What each landing file brought, in the order in which they were taken in."""
    spark.createDataFrame([], LEDGER_DDL).write.mode("append").parquet(f"{store}/ledger")
    return spark.read.schema(LEDGER_DDL).parquet(f"{store}/ledger")


def read_exported(spark: SparkSession, store: str) -> DataFrame:
    """``value``: every record that a finished load exported."""
    finished = read_ledger(spark, store).select(F.col("load_no").alias("epoch"))
    return read_epochs(spark, f"{store}/export", "value STRING").join(finished, "epoch", "left_semi").select("value")


def load_new_files(lines: DataFrame, store: str) -> DataFrame:
    """Take in the files that the ledger lacks, by their earliest ``loaded_ts`` and
    then by name, and return the ledger.

    ``lines`` has ``src_file``, ``loaded_ts`` and ``json``. Lines of files that the
    ledger has are left out before they are parsed."""
    spark = lines.sparkSession
    ledger = read_ledger(spark, store)
    done = ledger.agg(F.max("load_no")).first()[0] or 0
    files = lines.join(ledger.select("src_file"), "src_file", "left_anti").groupBy("src_file").agg(F.min("loaded_ts").alias("at"))
    # One row per new file.
    number = F.row_number().over(Window.orderBy("at", "src_file")).cast("bigint")
    files = materialize(files.select("src_file", (number + done).alias("load_no")), "load")
    last = files.agg(F.max("load_no")).first()[0]
    if last is None:
        return ledger

    parsed, obj = with_parsed(lines.select("src_file", "json").join(files, "src_file")), F.col("obj")
    flag = field(obj, FLAG)
    passes = obj.isNotNull() & flag_passes(flag, variant_kind(flag))
    record = F.struct(
        F.sha2(F.to_json(F.expr(RECORD_KEY_SQL)), 256).alias("key"), compact_record_json(field(obj, "name", "string"), F.lit(True)).alias("value")
    )
    rows = materialize(parsed.select("load_no", obj.isNull().alias("corrupt"), F.when(passes, record).alias("record")), "load")
    # A record belongs to the first file that has it.
    firsts = rows.where("record is not null").groupBy("record.key").agg(F.min(F.struct("load_no", "record.value")).alias("r"))
    runs = read_list(spark, f"{store}/keys/lists/{done}") if done else []
    new = firsts.join(read_runs(spark, runs, KEYS_DDL), "key", "left_anti").select("key", "r.load_no", "r.value")
    new = materialize(new, "load")
    write_epoch(new.select("value"), f"{store}/export", done + 1)
    runs.append(write_run(new.select("key"), f"{store}/keys", ["key"]))
    write_list(spark, merge_runs(spark, runs, f"{store}/keys", ["key"], KEYS_DDL), f"{store}/keys/lists/{last}", mode="overwrite")

    brought = rows.groupBy("load_no").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("corrupt").alias("corrupt"), F.count("record").alias("passing")
    )
    exported = new.groupBy("load_no").agg(F.count(F.lit(1)).alias("exported"))
    entries = files.join(brought, "load_no").join(exported, "load_no", "left").fillna(0, "exported")
    commit(entries.select("load_no", "src_file", "lines", "corrupt", "passing", "exported"), store)
    return read_ledger(spark, store)


def commit(entries: DataFrame, store: str) -> None:
    entries.repartition(1).write.mode("append").parquet(f"{store}/ledger")
