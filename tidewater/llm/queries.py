"""The corpus operators over the tables of a data folder, with the settings used in production.

Each query takes (spark, data_dir) and returns its result over the whole table.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tidewater
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.divergence import source_divergence
from tidewater.llm.language_id import identify, train
from tidewater.llm.length_histogram import context_limits, length_histogram
from tidewater.llm.line_dedup import drop_boilerplate
from tidewater.llm.manifest import folded, leaf, manifest
from tidewater.llm.mixing import mix, repeating_weights
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.quality_rules import CURRENT, ablation, fails, ledger, measure
from tidewater.llm.secret_scan import scan_secrets
from tidewater.llm.sequence_packing import pack
from tidewater.llm.sharding import shard_documents
from tidewater.llm.staging import stored
from tidewater.llm.substring_dedup import remove_repeats

SHARDS = 16
# The mix: weights of the sources in turn, and its words as a share of all words.
SOURCE_WEIGHTS = (3, 1, 2)
MIXED_SHARE = 1.5
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors, once for each application."""
    package, context = Path(tidewater.__file__).parent, spark.sparkContext
    if context.applicationId not in _shipped and package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="tidewater-"), package.name)
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in SHARDS shards whose row counts differ by one at most, equal texts together."""
    return shard_documents(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def _held_out() -> Column:
    """A third of the documents, by a checksum of doc_id, that language learning never sees."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(checksum, F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that are not held out."""
    docs = read_corpus(spark, data_dir)
    found = identify(docs, train(docs.filter(~_held_out()).select("text", "lang")))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def tokens_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens kept and lost, and documents cut, for a context limit of each length that occurs."""
    return context_limits(length_histogram(read_corpus(spark, data_dir)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of quality rules, and the verdict of the current policy."""
    return ledger(measure(read_corpus(spark, data_dir))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails(CURRENT)).alias("kept"), "n_lines", "failures")


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule of the current policy, documents that fail it and those that it alone rejects."""
    return ablation(ledger(measure(read_corpus(spark, data_dir))), CURRENT)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that a large share of their site's pages carry."""
    return drop_boilerplate(read_corpus(spark, data_dir))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences."""
    return pack(read_corpus(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, and the document that stands for it."""
    return near_duplicates(read_corpus(spark, data_dir)).drop("text_key")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the edit distance."""
    return find_leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, its sources weighted in turn."""
    docs = read_corpus(spark, data_dir)
    return mix(docs, repeating_weights(docs, SOURCE_WEIGHTS), MIXED_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, and whether it holds.

    To show that proofs find changes, they are checked against rows of which a seventh, chosen by a
    checksum of doc_id, have n_chars raised by 1."""
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 0
    seen = F.when(changed, leaf(*row[:3], F.col("n_chars") + 1, row[4])).otherwise(F.col("leaf"))
    leaves = stored(read_corpus(spark, data_dir).withColumn("leaf", leaf(*row)).select("doc_id", "lang", "leaf", seen.alias("seen")), "manifest-rows")
    proven = manifest(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", folded(F.col("seen"), F.col("siblings")))
    path = F.array_join(F.transform("siblings", lambda s: F.substring(s, 2, 64)), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(path, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def sources_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms typical of each."""
    return source_divergence(read_corpus(spark, data_dir))
