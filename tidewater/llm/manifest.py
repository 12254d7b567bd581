"""Merkle manifest of a data set, written as a log of digests in postorder.

The rows of a group are the leaves of a tree, in order. Every two successive nodes of a level make
one of the next; a node left over at the end is hashed alone. The groups' roots are in turn the
leaves of a tree, and its root stands for the whole data set.

Builders own aligned blocks of leaves and append each node to their log as soon as its last leaf has
come. So a finished subtree of k leaves takes 2k - 1 successive places, and a node's place follows
from its level and index alone. Proofs read siblings from the log by those places. The roots of the
blocks are the leaves of the next tier of logs, until a group has one block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.ranges import before_each, group_key
from tidewater.llm.staging import stored

# Levels of a builder's block, which has 2^LEVELS leaves.
LEVELS = 12
BLOCK = 1 << LEVELS


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a block of so many leaves holds a node.

    Before leaf k come the k leaves and the nodes that they complete, 2k less the binary ones of k.
    A node follows its last leaf by as many places as it has levels. Nodes over the ragged end of the
    block complete last, the lowest first.
    """
    last = (index + 1 << level) - 1
    if last < leaves:
        return 2 * last - last.bit_count() + level
    whole_levels = (leaves & -leaves).bit_length()
    return 2 * leaves - leaves.bit_count() + level - whole_levels


def write_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they complete; its root, `levels` up, comes last."""
    log: list[str] = []
    for count, leaf in enumerate(leaves, 1):
        log.append(leaf)
        subtree = 2
        while count % subtree == 0:
            # The right child has just been written; its subtree takes subtree - 1 places.
            log.append(digest(log[-subtree], log[-1]))
            subtree *= 2
    for level in range(levels):
        last = len(leaves) - 1 >> level
        if ((last >> 1) + 1 << level + 1) > len(leaves):
            log.append(digest(*(log[place(level, k, len(leaves))] for k in range(last & ~1, last + 1))))
    return log


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> list[str]:
    """The sibling on each level, after `<` if it is a left one and `>` if a right one; empty where
    the node has none."""
    out = []
    for level in range(levels):
        own = leaf >> level
        other = own ^ 1
        exists = other << level < leaves
        out.append(("<" if other < own else ">") + log[place(level, other, leaves)] if exists else "")
    return out


def _levels(nodes: int) -> int:
    """Levels of a block in a group of so many nodes."""
    return LEVELS if nodes > BLOCK else (nodes - 1).bit_length()


_LOG = "grp string, block long, nodes long, log array<string>"


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    group, start, nodes = rows["grp"][0].as_py(), rows["place"][0].as_py(), rows["nodes"][0].as_py()
    log = write_log(rows["digest"].to_pylist(), _levels(nodes))
    return pa.table({"grp": pa.array([group], pa.string()), "block": pa.array([start // BLOCK], pa.int64()),
                     "nodes": pa.array([nodes], pa.int64()), "log": pa.array([log], pa.list_(pa.string()))})


def _prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
    """The rows of a block with the siblings in its log and those above it."""
    log, above, nodes = (logs[c][0].as_py() for c in ("log", "above", "nodes"))
    leaves, levels = min(BLOCK, nodes - logs["block"][0].as_py() * BLOCK), _levels(nodes)
    paths = [siblings(log, at % BLOCK, leaves, levels) + above for at in rows["place"].to_pylist()]
    return rows.drop(["block"]).append_column("siblings", pa.array(paths, pa.list_(pa.string())))


class Trees:
    """One tree for each `grp` of `leaves` (columns grp, place, nodes, digest and any others).

    place numbers the rows of a group from 0, and nodes is their number.
    """

    def __init__(self, leaves: DataFrame):
        self.tiers = []
        block = F.floor(F.col("place") / BLOCK).alias("block")
        while True:
            rows = leaves.withColumn("block", block)
            log = stored(rows.select("grp", "block", "place", "nodes", "digest").groupBy("grp", "block").applyInArrow(_build, _LOG), "manifest-log")
            self.tiers.append((rows, log))
            if log.filter("block > 0").isEmpty():
                break
            leaves = log.select("grp", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
                                F.element_at("log", -1).alias("digest"))

    def roots(self) -> DataFrame:
        """Columns grp and digest."""
        return self.tiers[-1][1].select("grp", F.element_at("log", -1).alias("digest"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with `siblings`, from the leaf upwards. `above` has the columns grp and above:
        the siblings that follow on those of the group's tree."""
        above = above.withColumn("block", F.lit(0).cast("long"))
        for rows, log in reversed(self.tiers):
            schema = T.StructType([f for f in rows.schema if f.name != "block"] + [T.StructField("siblings", T.ArrayType(T.StringType()))])
            known = log.join(above, ["grp", "block"])
            proven = rows.groupBy("grp", "block").cogroup(known.groupBy("grp", "block")).applyInArrow(_prove, schema)
            above = proven.select("grp", F.col("place").alias("block"), F.col("siblings").alias("above"))
        return proven


def field(column: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and the value, or `-` for null."""
    text = column.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf(*columns: Column) -> Column:
    """The digest of a row. No two rows of different values give the same bytes to hash."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings. It is the manifest's root only if the row
    is unchanged."""
    def up(node: Column, other: Column) -> Column:
        sibling = F.substring(other, 2, 64)
        return F.sha2(F.when(other.startswith("<"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(siblings, digest, up)


def manifest(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Add the proof of every row to `rows`, which are few bytes each and are read more than once.

    Each value of the column `group` has a tree, null included, and its rows are leaves in the order
    of the column `order`; `digest` names the leaves' column. Adds place (in the group, from 0),
    subroot (the group's root), root, and siblings, as `folded` takes them. Equal values of `order`
    follow the digests, so repeated rows do not change the root. An empty table gives no rows.
    """
    keyed = rows.withColumns({"grp": group_key(group), "digest": F.col(digest)})
    placed = before_each(keyed, "grp", [order, "digest"], F.lit(1), "place").withColumn("_hash", F.hash("grp"))
    # The second key has Spark shuffle both sides, and so split a very large group.
    nodes = keyed.groupBy("grp").agg(F.count("*").alias("nodes")).withColumn("_hash", F.hash("grp"))
    trees = Trees(stored(placed.join(nodes, ["grp", "_hash"]).drop("_hash"), "manifest-leaves"))

    groups = trees.roots().select(F.lit("all").alias("grp"), F.col("grp").alias("name"), "digest")
    top = before_each(groups, "grp", ["name"], F.lit(1), "place").withColumn("nodes", F.lit(groups.count()).cast("long"))
    top = Trees(stored(top, "manifest-groups"))
    none = F.array().cast("array<string>")
    above = stored(top.proofs(top.roots().select("grp", none.alias("above")))
                   .select(F.col("name").alias("grp"), F.col("digest").alias("subroot"), F.col("siblings").alias("above")), "manifest-above")
    root = top.roots().first()
    proven = trees.proofs(above.select("grp", "above"))
    return (proven.join(above.select("grp", "subroot"), "grp")
            .withColumn("root", F.lit(root.digest if root else None).cast("string")).drop("grp", "nodes", "digest"))
