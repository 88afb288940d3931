"""Jobs over landed profile records (``profile_lines``: rec_id, src_file,
line_no, json, loaded_ts).

Each line's text is parsed once as a VARIANT; a line is a record only if it is
exactly one JSON object. The export jobs keep opted-in records, drop records
equal in every top-level field, and publish ``{"name":N,"receiveTweets":true}``
strings to JSON files, a catalog table or a SQL view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.functions.json import (
    array_elements,
    compact_record_json,
    object_entries,
    report_type,
    variant_kind,
)
from tally.operators.catalog import ensure_namespace, list_tables, preview, publish_live_view, publish_view, sql_query
from tally.operators.graph import connected_components, degrees, influence, suggestions, widest_reach
from tally.operators.history import periods
from tally.operators.loads import load_new_files, read_exported
from tally.operators.records import (
    FLAG,
    distinct_records,
    flag_census,
    filter_opted_in,
    non_object_lines,
    optin_values,
    optin_view_text,
    profile_records,
    with_parsed,
)
from tally.operators.sinks import append_table, read_json_lines, write_json_lines, write_side_table
from tally.operators.tables import commit_version, table_exists
from tally.sources.files import scan_text
from tally.sources.tables import read_table, table_path
from tally.workspace import materialize, new_name, new_run_dir

# HLL sketch size 2^14: relative standard error about 0.8 %, so 95 % of
# estimates fall within 2 % of the exact count.
HLL_LG_K = 14
OPTIN_VIEW = "optin_records"
OPTIN_TABLE = "optin_records"
SUGGESTIONS = 10  # names suggested to each person
SEEDS = 20  # people a campaign writes to


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_lines", cpu_heavy=True)


def _records(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return profile_records(_lines(spark, data_dir), keep=keep)


def profile_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rec_id, name, flag, friends, has_knows`` for every line that is one
    JSON object; ``flag`` is the opt-in field as text."""
    return _records(spark, data_dir, ["rec_id"]).select(
        "rec_id", "name", F.col("flag_text").alias("flag"), "friends", "has_knows"
    )


def profile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not one JSON object (``rec_id, src_file, line_no, json``),
    written to a side table and returned from it."""
    bad = non_object_lines(_lines(spark, data_dir), ["rec_id", "src_file", "line_no", "json"])
    return write_side_table(bad, new_run_dir(spark, "profile_quarantine"))


def optin_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rec_id, name`` of records whose flag is boolean true or exactly "true"."""
    return filter_opted_in(_records(spark, data_dir, ["rec_id"])).select("rec_id", "name")


def optin_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opted-in records with their number of ``copies``."""
    opted = filter_opted_in(_records(spark, data_dir))
    return distinct_records(opted).select(
        "name", "knows_state", "friends", "lang", "followers", "copies"
    )


def profile_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rec_id, name, receiveTweets`` bound to the typed record."""
    return _records(spark, data_dir, ["rec_id"]).select("rec_id", "name", FLAG)


def profile_json_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rec_id, value``: each typed record as compact JSON, nulls written."""
    records = _records(spark, data_dir, ["rec_id"])
    return records.select("rec_id", compact_record_json(F.col("name"), F.col(FLAG)).alias("value"))


def export_optin_json(lines: DataFrame, folder: str) -> None:
    """Append this run's opted-in values to a JSON Lines folder as one file.

    Each line is an object with the single field ``value`` (the record JSON,
    so lines are JSON encoded twice). Earlier runs' files are kept: a second
    run over the same input doubles the rows.
    """
    write_json_lines(optin_values(lines), folder, mode="append", single_file=True)


def optin_json_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export to ``folder`` (a new one by default) and return the folder's rows."""
    folder = folder or new_run_dir(spark, "optin_json_export")
    export_optin_json(_lines(spark, data_dir), folder)
    return read_json_lines(spark, folder, "value STRING")


def export_optin_files(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Export the JSON Lines files at ``source`` (a file, a folder or a pattern)
    to ``folder`` and return all that the folder holds then."""
    export_optin_json(scan_text(spark, source).select(F.col("value").alias("json")), folder)
    return read_json_lines(spark, folder, "value STRING")


@dataclass
class TableRun:
    """What the table export shows: the table read back, the namespace listing
    and a preview of at most 20 rows."""

    table: DataFrame
    listing: DataFrame
    preview: DataFrame


def append_optin_table(spark: SparkSession, lines: DataFrame, table: str) -> TableRun:
    """Append this run's opted-in values to ``table`` (created as Parquet with
    the single column ``value`` if absent); nothing is replaced."""
    append_table(optin_values(lines), table)
    stored = spark.table(table)
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    return TableRun(stored, list_tables(spark, namespace), preview(stored, ["value"]))


def optin_table_append(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append to ``table`` (default: a new namespace and table), show the tables
    of its namespace and a preview, and return the whole table read back."""
    if table is None:
        namespace = new_name("optin")
        ensure_namespace(spark, namespace, new_run_dir(spark, "optin_table_append"))
        table = f"{namespace}.{OPTIN_TABLE}"
    run = append_optin_table(spark, _lines(spark, data_dir), table)
    run.listing.show(truncate=False)
    run.preview.show(truncate=False)
    return run.table


def optin_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the opted-in values to a table in a new namespace and list the
    namespace's tables (``namespace, tableName, isTemporary``); temporary
    views of the session are listed too, marked temporary."""
    namespace = new_name("optin")
    ensure_namespace(spark, namespace, new_run_dir(spark, "optin_table_listing"))
    run = append_optin_table(spark, _lines(spark, data_dir), f"{namespace}.{OPTIN_TABLE}")
    return run.listing


OPTIN_VIEW_SQL = "SELECT * FROM IDENTIFIER(:view)"


def optin_sql_view(spark: SparkSession, data_dir: str, view: str = OPTIN_VIEW) -> DataFrame:
    """Publish the opted-in values as temporary view ``view`` (replacing any of
    that name) and answer ``SELECT *`` over it with the name bound. The view
    follows its input: lines that land later are in later answers."""
    publish_live_view(spark, optin_view_text(table_path(data_dir, "profile_lines")), view)
    return sql_query(spark, OPTIN_VIEW_SQL, view=view)


def latest_per_name(records: DataFrame) -> DataFrame:
    """One row per non-null name: the record with the latest ``loaded_ts``,
    ties to the larger ``rec_id``: ``name, friends, last_rec_id, value``."""
    kept = records.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.max_by(F.struct("friends", "rec_id"), F.struct("loaded_ts", "rec_id")).alias("r")
    )
    return kept.select(
        "name",
        F.col("r.friends").alias("friends"),
        F.col("r.rec_id").alias("last_rec_id"),
        compact_record_json(F.col("name"), F.lit(True)).alias("value"),
    )


def merge_optin_table(spark: SparkSession, lines: DataFrame, table: str, base_path: str) -> DataFrame:
    """Upsert opted-in records into ``table`` keyed by name, in one commit.

    Names in the input replace their rows; other rows stay; the result is
    written as a new table version. Merging the same input again yields the
    same rows.
    """
    incoming = latest_per_name(filter_opted_in(profile_records(lines, ["rec_id", "loaded_ts"])))
    if table_exists(spark, table):
        kept = spark.table(table).join(incoming.select("name"), "name", "left_anti")
        contents = kept.unionByName(incoming)
    else:
        contents = incoming
    commit_version(spark, table, contents, base_path)
    return spark.table(table)


def optin_table_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge into ``table`` (default: a new empty one) and return its rows."""
    base = new_run_dir(spark, "optin_table_upsert")
    if table is None:
        namespace = new_name("upsert")
        ensure_namespace(spark, namespace, base)
        table = f"{namespace}.optin_by_name"
    return merge_optin_table(spark, _lines(spark, data_dir), table, base)


def profile_flag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kind, value, n``: how the opt-in flag is written across all lines."""
    parsed = with_parsed(_lines(spark, data_dir).select("json"))
    kind, value = flag_census(F.col("obj"), F.col("json"))
    return parsed.select(kind.alias("kind"), value.alias("value")).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _records(spark, data_dir).where(F.col("name").isNotNull())
    return records.select("name", F.explode("friends").alias("friend")).where(
        F.col("friend").isNotNull()
    )


def friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, friend, mentions`` over all friend lists (self links kept)."""
    return _links(spark, data_dir).groupBy("name", "friend").agg(F.count(F.lit(1)).alias("mentions"))


def friend_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, out_degree, in_degree`` over distinct links."""
    return degrees(_links(spark, data_dir), "name", "friend").withColumnRenamed("node", "name")


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, component, size``: connected communities of undirected links."""
    return connected_components(_links(spark, data_dir), "name", "friend").withColumnRenamed(
        "node", "name"
    )


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, score``: how likely a reader is at a name who follows friend
    lists at random and starts anew 15 % of the time; scores add up to 1."""
    return influence(_links(spark, data_dir), "name", "friend").withColumnRenamed("node", "name")


def optin_invite_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, listed_by, has_record``: people whom opted-in people list as
    friends but who have not opted in, with how many opted-in names list them."""
    records = _records(spark, data_dir).where(F.col("name").isNotNull())
    people = materialize(records.groupBy("name").agg(F.max("opted_in").alias("opted")), "optin_invite_list")
    friends = records.select("name", F.explode("friends").alias("friend")).where(F.col("friend").isNotNull())
    listed = friends.distinct().join(people.where("opted"), "name", "left_semi")
    listed = listed.groupBy(F.col("friend").alias("name")).agg(F.count(F.lit(1)).alias("listed_by"))
    return listed.join(people, "name", "left").where("opted is null or not opted").select(
        "name", "listed_by", F.col("opted").isNotNull().alias("has_record")
    )


def optin_consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, period, opted_in, valid_from, valid_to, lines``: the successive
    periods in which each name's lines, in order of ``loaded_ts`` and ``rec_id``,
    say the same about its opt-in."""
    records = _records(spark, data_dir, ["rec_id", "loaded_ts"]).where(F.col("name").isNotNull())
    return periods(records, "name", "opted_in", "loaded_ts", "rec_id")


def optin_load_ledger(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """``load_no, src_file, lines, corrupt, passing, exported``: take in the landing
    files that ``store`` (a new one by default) has not seen, export their new
    records, and return what each file has brought."""
    lines = read_table(spark, data_dir, "profile_lines", ["src_file", "loaded_ts", "json"], cpu_heavy=True)
    return load_new_files(lines, store or new_run_dir(spark, "optin_load"))


def optin_stored_view(spark: SparkSession, data_dir: str, store: str | None = None, view: str = "optin_stored") -> DataFrame:
    """The same records as :func:`optin_sql_view` from a view that does not compute
    them anew for each query: a refresh parses only the landing files that ``store``
    (a new one by default) has not seen, and adds the records that they bring."""
    store = store or new_run_dir(spark, "optin_stored_view")
    load_new_files(read_table(spark, data_dir, "profile_lines", ["src_file", "loaded_ts", "json"], cpu_heavy=True), store)
    publish_view(read_exported(spark, store), view)
    return sql_query(spark, OPTIN_VIEW_SQL, view=view)


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, rank, suggested, common``: the ten names that most of a person's
    friends list but the person does not."""
    return suggestions(_links(spark, data_dir), SUGGESTIONS, "name", "friend").withColumnRenamed("node", "name")


def campaign_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, name, new_names, total_names``: the 20 opted-in people to write to so
    that the news reaches as many names as possible, each chosen for whom they and
    their friends add to those reached before."""
    records = _records(spark, data_dir).where(F.col("name").isNotNull())
    people = records.groupBy("name").agg(F.max("opted_in").alias("opted")).where("opted")
    reached = F.explode(F.concat(F.array("name"), F.coalesce("friends", F.array().cast("array<string>"))))
    reach = records.select("name", reached.alias("target")).where("target is not null").join(people, "name", "left_semi")
    picks, total = [], 0
    for rank, (name, n) in enumerate(widest_reach(reach.withColumnRenamed("name", "node"), SEEDS), 1):
        total += n
        picks.append((rank, name, n, total))
    return spark.createDataFrame(picks, "rank INT, name STRING, new_names BIGINT, total_names BIGINT")


def without_withdrawn(records: DataFrame) -> DataFrame:
    """``rec_id, name, friends, removed``: records (with ``loaded_ts`` and
    ``opted_in``) without those of people who have withdrawn their consent, nor
    their names in friend lists; ``removed`` counts the latter.

    A name has withdrawn if some line of it opts in but its latest does not."""
    latest = F.max_by("opted_in", F.struct("loaded_ts", "rec_id"))
    people = records.where("name is not null").groupBy("name").agg(F.max("opted_in").alias("ever"), latest.alias("now"))
    gone = materialize(people.where("ever and not now").select("name"), "withdrawn")
    kept = records.join(gone, "name", "left_anti")
    # Only lines that list a withdrawn friend are looked at again.
    listed = kept.select("rec_id", F.explode(F.array_distinct("friends")).alias("name")).join(gone, "name", "left_semi")
    listed = listed.groupBy("rec_id").agg(F.collect_list("name").alias("gone"))
    left = F.filter("friends", lambda f: f.isNull() | ~F.array_contains("gone", f))
    return kept.join(listed, "rec_id", "left").select(
        "rec_id", "name", F.when(F.col("gone").isNull(), F.col("friends")).otherwise(left).alias("friends"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("friends") - F.size(left)).cast("bigint").alias("removed"),
    )


def consent_withdrawal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the profile records and then purge the store of people who withdrew.

    Readers use a view. It changes from the stored records to the purged ones in
    one step, after which the table with the former is dropped, files and all."""
    namespace = new_name("consent")
    ensure_namespace(spark, namespace, new_run_dir(spark, "consent_withdrawal_purge"))
    stored, purged, view = (f"{namespace}.{name}" for name in ("as_landed", "purged", "records"))
    columns = ["rec_id", "loaded_ts", "name", "friends", "opted_in"]
    _records(spark, data_dir, ["rec_id", "loaded_ts"]).select(*columns).write.saveAsTable(stored)
    spark.sql(f"CREATE VIEW {view} AS SELECT * FROM {stored}")
    without_withdrawn(spark.table(view)).write.saveAsTable(purged)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {purged}")
    spark.sql(f"DROP TABLE {stored}")
    return spark.table(view)


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: HyperLogLog estimates of distinct names, and of distinct names
    and friends together, in one pass. Each task folds values into fixed-size
    sketches that are merged, so nothing is shuffled per value. Sketches skip
    empty strings, so every value gets a prefix."""
    records = _records(spark, data_dir)
    people = records.select(
        "name",
        F.explode_outer(F.concat(F.array("name"), F.coalesce("friends", F.array().cast("array<string>")))).alias(
            "person"
        ),
    )
    return people.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "name"), HLL_LG_K)).cast("double").alias("names_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "person"), HLL_LG_K)).cast("double").alias("people_est"),
    )


def profile_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, type, non_null`` for every field path holding a non-null value.

    Paths are ``a``, ``a.b`` for object fields and ``a[]`` for list elements.
    Objects are unfolded one nesting level per step, each step written to the
    shared work folder so the next step starts from it;
    the type per path is the narrowest of boolean, bigint, double, string,
    struct, array holding all its values, integers widening to double and any
    other mix giving string.
    """
    objects = _records(spark, data_dir).select(F.lit("").alias("prefix"), F.col("obj").alias("val"))
    objects = objects.withColumn("kind", F.lit("OBJECT"))
    found = []
    frontier = objects
    while True:
        fields = frontier.where(F.col("kind") == "OBJECT").select(
            "prefix", F.explode(object_entries(F.col("val"))).alias("key", "x")
        ).select(
            F.when(F.col("prefix") == "", F.col("key"))
            .otherwise(F.concat(F.col("prefix"), F.lit("."), F.col("key"))).alias("path"),
            "x",
        )
        items = frontier.where(F.col("kind") == "ARRAY").select(
            F.concat(F.col("prefix"), F.lit("[]")).alias("path"),
            F.explode(array_elements(F.col("val"))).alias("x"),
        )
        level = (
            fields.unionByName(items)
            .where(F.col("x").isNotNull() & ~F.is_variant_null(F.col("x")))
            .withColumn("kind", variant_kind(F.col("x")))
        )
        # Count values to unfold further while the level is written.
        watch = Observation()
        nested = F.count(F.when(F.col("kind").isin("OBJECT", "ARRAY"), F.lit(1))).alias("nested")
        level = materialize(level.observe(watch, nested), "profile_schema_infer")
        found.append(level.select("path", "kind"))
        if watch.get["nested"] == 0:
            break
        frontier = level.where(F.col("kind").isin("OBJECT", "ARRAY")).select(
            F.col("path").alias("prefix"), F.col("x").alias("val"), "kind"
        )
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    per_path = union.select("path", report_type(F.col("kind")).alias("t")).groupBy("path").agg(
        F.collect_set("t").alias("types"), F.count(F.lit(1)).alias("non_null")
    )
    numeric = F.array(F.lit("bigint"), F.lit("double"))
    resolved = (
        F.when(F.size("types") == 1, F.element_at("types", 1))
        .when(F.size(F.array_except("types", numeric)) == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return per_path.select("path", resolved.alias("type"), "non_null")
