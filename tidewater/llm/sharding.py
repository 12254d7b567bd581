"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: a document's label is its shard. In each round every linked document
looks at the shards of its neighbours and wants to move to the commonest one. A quota for each
pair of shards admits only as many moves as leave no shard with more linked documents than it may
hold. Documents without links follow at the end and fill every shard to the same count.

Links are groups of documents, such as the holders of one text; a link between two documents is a
group of two. A group's members vote through one row of counts, so no pairs are formed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import numbered, stored

ROUNDS = 8
# A shard with more than this share of what it may hold counts as full. Admission is by lot and
# meets a quota only nearly, so waiting for the last places would stall the others.
FULL = 0.9


def _quotas(moves: np.ndarray, room: int) -> np.ndarray:
    """Share of the wished moves between each two shards that may happen.

    `moves[i, j]` documents of shard i want to be in j; the diagonal stays. Where a shard would
    hold more than `room`, fewer may enter; that keeps others from leaving, so it is repeated.
    """
    wished = moves - np.diag(np.diag(moves))
    admitted = np.ones_like(wished, float)
    for _ in range(200):
        flow = wished * admitted
        over = moves.sum(1) - flow.sum(1) + flow.sum(0) - room
        if (over <= 0.5).all():
            break
        entering = flow.sum(0)
        admitted *= np.where(over > 0, 1 - np.minimum(1, np.maximum(over, 0) / np.maximum(entering, 1e-9)), 1)
    return admitted


def _round(placed: DataFrame, shards: int, room: int, number: int) -> tuple[DataFrame, int]:
    """One round over the rows (row, link, shard); returns them moved, and how many moved."""
    loads = {r["shard"]: r["n"] for r in placed.select("row", "shard").distinct().groupBy("shard").agg(F.count("*").alias("n")).collect()}
    votes = placed.groupBy("link").agg(F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)]).alias("votes"))
    # The second key has Spark shuffle the votes too, and so split the members of a large link.
    told = (placed.withColumn("link_key", F.hash("link"))
            .join(votes.withColumn("link_key", F.hash("link")), ["link", "link_key"]))
    each = told.groupBy("row", "shard").agg(
        *[F.sum(F.col("votes")[s]).alias(f"votes_{s}") for s in range(shards)], F.min("link").alias("first_link"))
    # Ties go to a shard with room, then to one that the link picks, the same for all its members.
    # A full shard keeps its documents and takes no others.
    wish = F.greatest(*[
        F.struct((F.when((F.col("shard") == s) | F.lit(loads.get(s, 0) < FULL * room), F.col(f"votes_{s}") * 2 + F.lit(int(loads.get(s, 0) < FULL * room)))
                  .otherwise(F.lit(-1))).alias("votes"),
                 F.xxhash64("first_link", F.lit(s)).alias("pick"), F.lit(s).alias("shard")) for s in range(shards)])
    wishes = stored(each.select("row", "shard", wish["shard"].alias("wish")), "shard-wishes")
    moves = np.zeros((shards, shards))
    for r in wishes.groupBy("shard", "wish").count().collect():
        moves[r["shard"], r["wish"]] = r["count"]
    quota = F.array(*[F.lit(float(x)) for x in _quotas(moves, room).ravel()])
    draw = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(1_000_003)) / 1_000_003
    admitted = draw < F.element_at(quota, F.col("shard") * shards + F.col("wish") + 1)
    moved = wishes.select("row", F.when(admitted, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return (stored(placed.select("row", "link").join(moved, "row"), "shard-labels"),
            int((moves - np.diag(np.diag(moves))).sum()))


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Columns row, shard from 0 to shards - 1, and slot, the place in the shard without gaps.

    `rows` has the unique column `row`; `links` has rows and the links they belong to, in columns
    `row` and `link`. Shards differ by one row at most, so a group larger than a shard is spread
    over as few shards as the rounds find.
    """
    total = rows.count()
    room = total // shards
    groups = links.distinct()
    shared = groups.groupBy("link").agg(F.count("*").alias("members")).filter("members > 1").select("link")
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    shared = shared.withColumn("link_key", F.hash("link"))
    placed = stored(groups.withColumn("link_key", F.hash("link")).join(shared, ["link", "link_key"]).select("row", "link", start), "shard-labels")
    for number in range(rounds):
        placed, wished = _round(placed, shards, room, number)
        if not wished:
            break
    labels = placed.select("row", "shard").distinct()
    # Unlinked rows wait as shard number `shards`, and get the places that are left.
    waiting = rows.select("row").join(labels, "row", "left").withColumn("shard", F.coalesce("shard", F.lit(shards)))
    queued = stored(numbered(waiting, "shard", "row", "number", total), "shard-queue")
    counts = np.zeros(shards + 1, np.int64)
    for r in queued.groupBy("shard").count().collect():
        counts[r["shard"]] = r["count"]
    size = np.array([total // shards + (s < total % shards) for s in range(shards)])
    kept = np.minimum(counts[:shards], size)
    over = np.concatenate([[0], np.cumsum(counts[:shards] - kept)])  # linked rows beyond a shard's size wait first
    free = np.concatenate([[0], np.cumsum(size - kept)])
    listed = lambda values: F.array(*[F.lit(int(v)) for v in values])
    at = lambda values, index: F.element_at(listed(values), index + 1)
    stays = (F.col("shard") < shards) & (F.col("number") < at([*kept, 0], F.col("shard")))
    turn = at(over, F.col("shard")) + F.col("number") - at([*kept, 0], F.col("shard"))
    filled = sum((F.col("turn") >= int(f)).cast("int") for f in free[1:])
    final = F.when(stays, F.col("shard")).otherwise(filled)
    return (queued.withColumn("turn", turn).withColumn("final", final)
            .select("row", F.col("final").alias("shard"),
                    F.when(stays, F.col("number"))
                    .otherwise(at([*kept, 0], F.col("final")) + F.col("turn") - at(free, F.col("final"))).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shards of equal row counts in which documents with equal texts lie together.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard and slot. One row for
    each input row, whatever its doc_id. A null text has size 1 and checksum 0 and is linked to
    nothing; empty texts are equal to each other.
    """
    text = F.col("text").cast("string").cast("binary")
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.md5(text).alias("link")), "shard-rows")
    placed = balanced_shards(rows, rows.filter("link is not null").select("row", "link"), shards)
    return rows.drop("link").join(placed, "row").drop("row")
