"""Jobs over the corpus tables, one function of ``(spark, data_dir)`` each: they
read a table, call an operator of this package and report per document (or
conversation, or query) what it did."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import hard_negatives, manifest, mixing, packing, pieces, quality, resharding, secret_scan, simhash, token_files, toxicity, vector_search
from tally.llm.text import count_words
from tally.sources.tables import read_table
from tally.workspace import materialize, new_run_dir

#: Files of the folder that the environment variable TOKENIZER_DIR names.
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read once here and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measurements, whether the base policy rejects it
    and whether the current policy keeps it, from a stored ledger."""
    ledger = quality.store_ledger(read_table(spark, data_dir, "documents", ["doc_id", "text"]), new_run_dir(spark, "quality-ledger"))
    return ledger.select(
        "key.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
        quality.passes(quality.POLICIES["v1"]).alias("kept"),
        "failed_rules",
    )


def quality_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy version and each of its rules: how many documents fail the
    rule, and how many the policy would keep without it. The texts are read once."""
    ledger = quality.store_ledger(read_table(spark, data_dir, "documents", ["doc_id", "text"]), new_run_dir(spark, "quality-ledger"))
    each = (quality.ablations(ledger, policy).select(F.lit(name).alias("policy"), "*") for name, policy in quality.POLICIES.items())
    return reduce(DataFrame.unionByName, each)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, scanned into a new ledger."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = secret_scan.scan_versions(docs, new_run_dir(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    return found.select(
        "doc.doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in kinds),
        F.sha2(secret_scan.spans_text(of(*kinds)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("findings")).alias("spans"),
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("words")), "mixing")
    return mixing.mix(sizes, F.col("words")).select("doc.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows most similar to every fiftieth embedding, by the product of
    components in units of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    wide = F.col("embedding").cast("array<double>")
    vectors = vectors.where(vector_search.whole(wide) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(wide, lambda x: F.floor(x * 256)).alias("vector")
    )
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def hard_negative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, by the product of
    components in units of 1/256. Every seventh row gets the next label."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    wide, label = F.col("embedding").cast("array<double>"), F.col("label")
    rows = rows.where(vector_search.whole(wide)).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        F.transform(wide, lambda x: F.floor(x * 256)).alias("vector"),
    )
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents from their present files to 40 shards of near-equal
    bytes and report each row's place, size and checksum from the new shards."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "_metadata.file_name"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    placed = resharding.reshard(docs, "file_name", "doc_id", size, 40, new_run_dir(spark, "shards"))
    return placed.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon learned from four fifths of the
    labels; the other fifth is held out to judge it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    lexicon = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files, read them back, and report where
    each document starts, how many ids it has and their checksum."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_file(BYTE_BPE).decode(), end=2)
    return token_files.read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 ids, read these back, and report
    where each piece of a document lies and the checksum of its ids."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    path = new_run_dir(spark, "packed")
    packing.pack(docs, path, tokenizer_file(BYTE_BPE).decode(), end=0)
    place = F.transform("pieces", lambda p: F.struct(
        p["key"].alias("doc_id"), p["piece"].alias("piece"), p["start"].alias("start"), p["length"].cast("bigint").alias("length"),
        F.crc32(F.substring("tokens", p["offset"] * 4 + 1, p["length"] * 4)).alias("ids_crc32"),
        F.col("sequence_id"), p["offset"].cast("bigint").alias("offset"),
    ))
    return packing.read_packed(spark, path).select(F.inline(place))


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    coded = pieces.encode_pieces(docs, tokenizer_file(PIECE_BPE))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "exact", "ids")


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest of all, with the text of every
    third in lower case by then, and report which still fit the root."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.row_digest(*fields, F.col("text"))
    low = manifest.row_digest(*fields, F.translate("text", upper, upper.lower()))
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf.alias("leaf"), F.when(changed, low).otherwise(leaf).alias("seen"))
    return manifest.prove(leaves).withColumnRenamed("key", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
