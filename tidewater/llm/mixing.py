"""Mix sources to target weights, cut at the exact number of words.

Each document gets a random key, a hash of itself. Sorted by that key, a source's documents are in
a fixed random order, and the words before a document tell whether it still fits into the source's
share of the mix. A source too small for its share is repeated, up to a limit; what it cannot give
goes to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ranges import before_each, group_key
from tidewater.llm.staging import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, in order of code point and null last, these weights in turn."""
    sources = docs.select("source").distinct().withColumns({"_all": F.lit("all"), "_last": F.col("source").isNull()})
    placed = before_each(sources, "_all", ["_last", "source"], F.lit(1), "place")
    turns = F.array(*map(F.lit, weights))
    return placed.select("source", F.element_at(turns, (F.col("place") % len(weights) + 1).cast("int")).alias("weight"))


def fill_by_weight(sources: DataFrame, words: float, most: int) -> DataFrame:
    """Add `target` to sources (source_size, weight): `words` shared by weight, no source above
    `most` times its size. Whatever a full source leaves is shared again among the others.

    Every turn is one aggregation. Sizes and weights are whole numbers, so their sums, and the
    targets, do not depend on the order in which rows are read.
    """
    limit = most * F.col("source_size")
    share, full = 0.0, None
    while True:
        is_full = F.col("weight") * F.lit(share) >= limit
        row = sources.agg(F.count(F.when(is_full, 1)).alias("full"), F.sum(F.when(is_full, limit)).alias("given"),
                          F.sum(F.when(~is_full, F.col("weight"))).alias("weights")).first()
        if row.full == full or not row.weights:
            break
        share, full = (words - (row.given or 0)) / row.weights, row.full
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(share)))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 2, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How many words of each document the mix takes.

    `weights` has the columns source and weight, a whole number; sources that it leaves out weigh
    nothing. The mix takes `share` of all words of `docs`, and at most `most` times a document.
    Returns the columns `keep`, source, size, source_size, target (the source's words in the mix)
    and taken. A source's taken words are its target, rounded down: all its documents as often as
    they fit whole, then the first ones in random order, the last of them in part.

    One row for each input row. A null text, like one without words, has size 0 and is never taken.
    Documents without a source form a source of their own. The order depends on doc_id and text
    alone, so another run takes the same words; equal rows count one by one.
    """
    texts = F.xxhash64(F.lit("mix"), F.col("doc_id").cast("string"), F.col("text").cast("string"))
    rows = stored(docs.select(*keep, "source", group_key("source").alias("_group"), texts.alias("_key"),
                              word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = rows.groupBy("_group").agg(F.sum("size").alias("source_size"))
    known = weights.select(group_key("source").alias("_group"), "weight")
    sources = stored(sizes.join(known, "_group", "left").fillna(0, ["weight"]), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # The second key has Spark shuffle both sides, and so split a very large source.
    targets = fill_by_weight(sources, share * total, most).withColumn("_hash", F.hash("_group")).drop("weight")
    placed = before_each(rows, "_group", ["_key", "size"], F.col("size"), "_before").withColumn("_hash", F.hash("_group"))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return (placed.join(targets, ["_group", "_hash"])
            .select(*keep, "source", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken")))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix whose columns include text, once for each time they are taken: all columns
    and `epoch`, from 0. A text taken in part keeps its first words, parted by single spaces."""
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    left = F.col("taken") - F.col("epoch") * F.col("size")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), 1, left.cast("int"))
    return (mixed.withColumn("epoch", F.explode(copies))
            .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(words, " "))))
