"""Boilerplate lines of a site: lines that a large share of its pages carry.

A menu or a licence note is repeated over a whole site, so a line is judged against the pages of
its own site: pages that contain it divided by all pages of the site. Copies of one page count
as one page, else a page stored many times would make boilerplate of its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RATIO = 0.05
MIN_PAGES = 2
# White space at the ends of a line, such as the carriage return of a CRLF text, is no difference.
_BLANK = " \t\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANK))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site the hashes of its boilerplate lines; `pages` has the columns site and text.

    A page with n lines adds at most n lines, and each needs max_ratio of the site's pages, so a
    site's list stays below its mean lines a page divided by max_ratio.
    """
    keyed = pages.select("site", F.xxhash64("text").alias("page"), "text")
    totals = (keyed.select("site", "page").distinct()
              .groupBy("site").agg(F.count("*").alias("site_pages")))
    written = F.filter(_lines(F.col("text")), lambda line: _trimmed(line) != "")
    lines = keyed.select("site", "page", F.explode(F.transform(written, _line_key)).alias("line"))
    return (lines.distinct().groupBy("site", "line").agg(F.count("*").alias("line_pages"))
            .filter(F.col("line_pages") >= min_pages)
            .join(totals, "site").filter(F.col("line_pages") > max_ratio * F.col("site_pages"))
            .groupBy("site").agg(F.collect_list("line").alias("dropped")))


def drop_boilerplate(docs: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Documents without the boilerplate lines of their site, `source`.

    Returns doc_id, lang, source, text, n_chars of the shorter text, and the lines it had and
    lost. Order and blank lines stay. One row for each input row, whatever its doc_id: a null text
    stays null, documents without a source form a site of their own, and a document of
    boilerplate alone keeps an empty text. A site of one page loses nothing.
    """
    site = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    pages = docs.select("doc_id", "lang", "source", "text", site.alias("site"))
    # The second key has Spark shuffle the lists too, and so split the pages of a very large site.
    lists = (boilerplate(pages.filter("text is not null"), max_ratio, min_pages)
             .withColumn("site_key", F.hash("site")))
    joined = pages.withColumn("site_key", F.hash("site")).join(lists, ["site", "site_key"], "left")
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("dropped"), _line_key(line)))
    text = F.when(F.col("dropped").isNull() | F.col("text").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long")
    n_kept = F.when(F.col("dropped").isNull() | F.col("text").isNull(), n_lines).otherwise(F.size(kept)).cast("long")
    return (joined.select("doc_id", "lang", "source", text.alias("text"), n_lines.alias("n_lines"),
                          (n_lines - n_kept).alias("n_dropped"))
            .withColumn("n_chars", F.length("text").cast("long")))
