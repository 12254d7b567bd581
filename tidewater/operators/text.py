"""Word, token and month-label counts over text columns.

Every count is an explode followed by a grouped count; Spark aggregates partially inside each
task before the shuffle, so a very frequent word or label costs one row per task, not one row
per occurrence, on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import (
    drop_one_trailing_cr,
    is_month_label,
    month_label,
    space_tokens,
    whitespace_words,
)


# Words that a sketch of frequent words tracks.
SKETCHED_WORDS = 10_000


def explode_words(df: DataFrame, column: str, keep: tuple[str, ...] = (), name: str = "word") -> DataFrame:
    """One row per whitespace-delimited word of `column` (NULL text gives no row)."""
    return df.select(*keep, F.explode(whitespace_words(F.col(column))).alias(name))


def explode_space_tokens(df: DataFrame, column: str, keep: tuple[str, ...] = (),
                         name: str = "token", by_line: bool = False) -> DataFrame:
    """One row per single-space token. With `by_line`, the text is first cut at each line feed
    and every line loses one trailing carriage return; otherwise the whole value is one line
    that loses one trailing carriage return."""
    text = F.col(column)
    if by_line:
        lines = df.select(*keep, F.explode(F.split(text, "\n")).alias("_line"))
        return lines.select(*keep, F.explode(space_tokens(drop_one_trailing_cr(F.col("_line")))).alias(name))
    return df.select(*keep, F.explode(space_tokens(drop_one_trailing_cr(text))).alias(name))


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, column: str = "content", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each whitespace-delimited word, optionally per `by` columns."""
    return count_by(explode_words(df, column, keep=by), *by, "word")


def token_count(df: DataFrame, column: str = "value", by_line: bool = False,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each single-space token (the empty token included)."""
    return count_by(explode_space_tokens(df, column, keep=by, by_line=by_line), *by, "token")


def month_of(ts: Column) -> Column:
    """`yyyy-MM` of a timestamp, in the session time zone (no conversion for timestamp_ntz)."""
    return F.date_format(ts, "yyyy-MM")


def month_counts(df: DataFrame, column: str = "posted_at") -> DataFrame:
    """Rows per calendar month of a timestamp column; NULL times are left out."""
    return count_by(df.filter(F.col(column).isNotNull()).select(month_of(F.col(column)).alias("month")), "month")


def with_month_label(df: DataFrame, column: str = "value") -> DataFrame:
    """Add `label` (trimmed month text) and `valid` (a yyyy-MM label with month 01 to 12)."""
    label = month_label(F.col(column))
    return df.withColumn("label", label).withColumn("valid", is_month_label(F.col("label")))


def month_label_rejects(lines: DataFrame, column: str = "value",
                        keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Lines whose label is not a valid month, exactly as stored."""
    return with_month_label(lines, column).filter(~F.col("valid")).select(*keep, column)


def first_deliveries(lines: DataFrame, file: str = "file_name", arrived: str = "arrived_at") -> DataFrame:
    """Only the rows of each file's earliest delivery; later deliveries of a file are ignored.

    The first arrival per file is a grouped minimum (one row per file), joined back as a
    semi-join, so no single task ever holds all the lines of a file."""
    first = lines.groupBy(file).agg(F.min(arrived).alias(arrived))
    return lines.join(first, [file, arrived], "left_semi")


def month_counts_by_product(lines: DataFrame, product: str = "product_id") -> DataFrame:
    """Valid month labels per product and month, each file counted from its first delivery."""
    labelled = with_month_label(first_deliveries(lines)).filter(F.col("valid"))
    return count_by(labelled.select(product, F.col("label").alias("month")), product, "month")


def vocabulary_counts(df: DataFrame, vocabulary: DataFrame, column: str = "content",
                      word: str = "word", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of the words of `vocabulary` (exact text) in `column`, optionally per `by`.

    Spark chooses how to join the vocabulary by its size.
    """
    listed = vocabulary.select(F.col(word).alias("word")).filter(F.col("word").isNotNull()).distinct()
    return count_by(explode_words(df, column, keep=by).join(listed, "word", "left_semi"), *by, "word")


def distinct_words_estimate(df: DataFrame, column: str = "content", by: str = "product_id",
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per group (relative standard deviation `rsd`).

    Sketches merge across tasks, so a busy group never needs its words in one place."""
    return (explode_words(df, column, keep=(by,))
            .groupBy(by).agg(F.approx_count_distinct("word", rsd).alias("distinct_words")))


def top_words(df: DataFrame, column: str = "content", k: int = 100) -> DataFrame:
    """The k most frequent words with estimated counts.

    Each task keeps a sketch of its frequent words, and only sketches are shuffled, however many
    distinct words there are. Counts are off by at most 3.5 / SKETCHED_WORDS of all words.
    """
    top = explode_words(df, column).agg(F.expr(f"approx_top_k(word, {k}, {max(SKETCHED_WORDS, k)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("word"), F.col("count").alias("n"))


def product_opinions(texts: DataFrame, adjectives: DataFrame) -> DataFrame:
    """Per product: comments, mean score, occurrences of praising and complaining words, and the
    commonest of each (on a tie the first in byte order). Products without such words stay."""
    summary = texts.groupBy("product_id").agg(F.count(F.lit(1)).alias("comments"), F.avg("score").alias("mean_score"))
    judged = adjectives.filter(F.col("polarity").isin("pos", "neg")).select("word", "polarity")
    counts = (explode_words(texts, "content", keep=("product_id",)).join(judged, "word")
              .groupBy("product_id", "word", "polarity").agg(F.count(F.lit(1)).alias("n")))

    def of(polarity: str, value: Column) -> Column:
        return F.when(F.col("polarity") == polarity, value)

    rank = F.struct(-F.col("n"), F.col("word"))
    opinions = counts.groupBy("product_id").agg(
        F.sum(of("pos", F.col("n"))).alias("positive"), F.sum(of("neg", F.col("n"))).alias("negative"),
        F.min_by("word", of("pos", rank)).alias("praise"), F.min_by("word", of("neg", rank)).alias("complaint"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (summary.join(opinions, "product_id", "left")
            .select("product_id", "comments", "mean_score", count("positive"), count("negative"), "praise", "complaint"))
