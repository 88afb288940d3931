"""From raw documents to training ids in five stages. Each stage gets what the
one before it kept, written as Parquet in between, so a lost executor or a
failed stage repeats nothing before it.

Rows with a null text go with the first stage, which rejects them; an empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm import mixing, pieces, quality, secret_scan, simhash
from tally.llm.jobs import PIECE_BPE, tokenizer_file
from tally.llm.text import count_words
from tally.sources.tables import read_table
from tally.workspace import materialize, new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality.rule_ledger(docs).where(quality.passes(quality.POLICIES["v1"])).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id; rows
    without an id come last. Rows are told apart by id and text, so different
    texts that share an id, or have none, are judged each on its own."""
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    row = F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], digest.alias("digest")).alias("row")
    first = simhash.near_duplicates(docs.select(row, "text"), "row").select(F.col("component_id").alias("row")).distinct()
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    rows = docs.select(row, F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    return rows.join(first, "row", "left_semi").select("doc", copy.alias("copy")).where("copy = 1").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with asterisks in place of secrets."""
    found = secret_scan.scan_versions(docs, new_run_dir(spark, "secret-ledger"))
    text = F.when(F.size("findings") > 0, secret_scan.masked(F.col("doc.text"), F.col("findings"))).otherwise(F.col("doc.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, rounded to whole documents."""
    mixed = mixing.mix(docs, count_words(F.col("text")))
    times = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    coded = pieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(PIECE_BPE))
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_pieces"), "exact", "ids")


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
