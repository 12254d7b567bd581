"""Exact histogram of encoded lengths, and what it answers about context limits.

Texts are encoded once. The histogram has one row per length that occurs, so running sums over
it answer every later question without the texts: tokens in all, quantiles, and the tokens that
are left when every document is cut at a context limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import slices
from tidewater.llm.staging import stored
from tidewater.llm.tokens import encoder, vocabulary

# Lengths summed together before the sums are carried from block to block.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Documents per encoded length, as columns length and documents.

    Every row counts, also rows with equal doc_ids; null and empty texts have length 0. Only
    `text` is read.
    """
    packed = vocabulary(docs.sparkSession, vocabulary_path)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(packed.value)
        for batch in slices(batches):
            sizes = [len(ids) // 4 for ids in tokens.encode(batch.column("text"))]
            length, documents = np.unique(np.array(sizes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(documents.astype(np.int64))],
                                             ["length", "documents"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(lengths, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answers for a context limit of each length that occurs.

    longer_documents, longer_tokens: what is longer than the limit (sums from the far end).
    truncated_tokens: tokens left when longer documents are cut at the limit. quantile: share of
    documents up to the limit. Between two lengths that occur, truncated_tokens grows by
    longer_documents for each token of the limit, and the other columns stay.
    """
    # Two branches read the histogram; a table keeps them from encoding the texts twice.
    rows = (stored(histogram, "length-histogram").withColumn("tokens", F.col("length") * F.col("documents"))
            .withColumn("block", F.floor(F.col("length") / BLOCK)))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    or_none = lambda column: F.coalesce(column, F.lit(0))
    blocks = blocks.select(
        "block", or_none(F.sum("block_documents").over(later)).alias("later_documents"),
        or_none(F.sum("block_tokens").over(later)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "length", "documents", "tokens", "all_documents", "all_tokens",
        (F.col("later_documents") + or_none(F.sum("documents").over(longer))).alias("longer_documents"),
        (F.col("later_tokens") + or_none(F.sum("tokens").over(longer))).alias("longer_tokens"))
    return summed.select(
        "length", "documents", "tokens", "longer_documents", "longer_tokens",
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"))


def truncated_tokens(limits: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at `limit` tokens, from context_limits()."""
    below = limits.filter(F.col("length") <= limit).orderBy(F.desc("length")).first()
    if below:
        return below["truncated_tokens"] + (limit - below["length"]) * below["longer_documents"]
    documents = limits.agg(F.sum("documents")).first()[0] or 0
    return limit * documents


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The least length that holds at least `share` of the documents; None without documents."""
    return limits.filter(F.col("quantile") >= share - 1e-12).agg(F.min("length")).first()[0]
