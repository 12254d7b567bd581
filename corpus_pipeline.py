"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; the next one reads that from
a table. All stages but the last return the columns of `documents`.

Every stage takes null values in any column, repeated rows and an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import drop_leaked
from tidewater.llm.line_dedup import drop_boilerplate
from tidewater.llm.near_dedup import drop_near_duplicates
from tidewater.llm.quality_rules import fails, ledger, measure
from tidewater.llm.queries import read_corpus, ship_library
from tidewater.llm.sequence_packing import pack
from tidewater.llm.staging import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
POLICY = "any-length"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule; short ones, also without text, are kept."""
    ship_library(spark)
    return ledger(measure(docs, COLUMNS)).filter(~fails(POLICY)).select(*COLUMNS)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without their site's boilerplate lines. A text of nothing else becomes empty."""
    return drop_boilerplate(docs).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates. Empty texts are one class; null texts all stay."""
    ship_library(spark)
    return drop_near_duplicates(docs.select(*COLUMNS))


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; all of them if the benchmark has no usable one."""
    return drop_leaked(docs.select(*COLUMNS), read_corpus(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences. A document without
    text is a piece of one token, the mark that ends it."""
    ship_library(spark)
    return pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_site_lines),
    ("near dedup", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
