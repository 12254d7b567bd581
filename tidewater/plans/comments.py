"""Queries over comment exports: `comment_lines` (month-label lines of export files),
`comment_texts` (crawled comments) and the `adjectives` word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import series as S
from tidewater.operators import text as T
from tidewater.session import run_folder
from tidewater.sources.documents import append_documents, read_collection
from tidewater.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_texts").select(*columns)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-delimited word over all comment content."""
    return T.word_count(_texts(spark, data_dir, "content"), "content")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each single-space token of comment content, line by line, empty token included."""
    return T.token_count(_texts(spark, data_dir, "content"), "content", by_line=True)


def word_count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per product."""
    return T.word_count(_texts(spark, data_dir, "product_id", "content"), "content", by=("product_id",))


def month_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each single-space token of every export line, over every delivery."""
    return T.token_count(_lines(spark, data_dir).select("value"), "value")


def month_counts_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per calendar month of their posting time."""
    return T.month_counts(_texts(spark, data_dir, "posted_at"), "posted_at")


def month_counts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid month labels per product and month, each export file counted from its first delivery only."""
    lines = _lines(spark, data_dir).select("file_name", "arrived_at", "product_id", "value")
    return T.month_counts_by_product(lines)


def month_label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose label is not a valid yyyy-MM month, as stored."""
    return T.month_label_rejects(_lines(spark, data_dir).select("line_id", "file_name", "value"))


def _adjectives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjectives").select("word")


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each listed adjective as a whole word in comment content."""
    return T.vocabulary_counts(_texts(spark, data_dir, "content"), _adjectives(spark, data_dir))


def vocabulary_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each listed adjective per month of posting."""
    texts = (_texts(spark, data_dir, "posted_at", "content")
             .filter(F.col("posted_at").isNotNull() & F.col("content").isNotNull())
             .select(T.month_of(F.col("posted_at")).alias("month"), "content"))
    counts = T.vocabulary_counts(texts, _adjectives(spark, data_dir), by=("month",))
    return counts.select("month", "word", "n")


def approx_distinct_words_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words per product."""
    return T.distinct_words_estimate(_texts(spark, data_dir, "product_id", "content"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with estimated counts."""
    return T.top_words(_texts(spark, data_dir, "content"), k=k)


def month_counts_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store month token counts as one `{token: "n"}` document each in a new monthcount
    collection, then read the collection back as (label, value)."""
    collection = f"{run_folder(spark, 'month_counts_to_documents')}/monthcount"
    counts = T.token_count(_lines(spark, data_dir).select("value"), "value")
    append_documents(S.count_documents(counts), collection)
    docs = S.with_fields(read_collection(spark, collection))
    return docs.select(F.explode("fields").alias("label", "value"))


def comment_adjective_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counts of listed adjectives as one document each in a new collection, then chart
    what was stored as one series of words."""
    collection = f"{run_folder(spark, 'comment_adjective_chart_job')}/adjwordcount"
    append_documents(S.count_documents(vocabulary_counts(spark, data_dir), label="word"), collection)
    return S.collection_series(read_collection(spark, collection), "words")


def product_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, praise and complaints in its comments beside its mean score."""
    return T.product_opinions(_texts(spark, data_dir, "product_id", "score", "content"),
                              read_table(spark, data_dir, "adjectives"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files that arrived more than once: deliveries, first and last arrival, and the
    smallest and largest number of lines in one delivery (equal for a plain resend)."""
    per_delivery = (_lines(spark, data_dir).groupBy("file_name", "arrived_at")
                    .agg(F.count(F.lit(1)).alias("lines")))
    return (per_delivery.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"), F.min("lines").alias("min_lines"),
                 F.max("lines").alias("max_lines"))
            .filter(F.col("deliveries") > 1))
