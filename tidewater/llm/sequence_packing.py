"""Packing of tokenized documents into sequences of one context length.

Pieces of equal length are interchangeable, so the packing is decided on the histogram of lengths
alone, which never has more rows than the context length. A pattern is a set of lengths that fit
one sequence. The linear program "which patterns, how often" is solved by multiplicative weights:
each length has a price that falls as its pieces are used up, and a knapsack table finds the
pattern of most value at the current prices. The solution is rounded down and the pieces left
over are packed by the same pricing, whole patterns at a time. Spark then numbers the pieces of
each length and looks up the place of each in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import slices
from tidewater.llm.staging import numbered, stored
from tidewater.llm.tokens import encoder, vocabulary

CONTEXT = 2048
# Rounds of the linear program, and how far a length's price falls when all its pieces are used.
ROUNDS = 12
PATTERNS_PER_TABLE = 50
PRICE_FALL = 0.5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
Pattern = dict[int, int]  # length -> pieces of it


class Plan(NamedTuple):
    """Places for the pieces, in order of length and of number within a length.

    Each entry serves the pieces from `first` on: `per_sequence` of them in each sequence from
    `sequence` on, beginning at `offset`.
    """

    length_first: np.ndarray
    first: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def best_patterns(lengths: np.ndarray, prices: np.ndarray, context: int) -> list[Pattern]:
    """Patterns of most total price that fit the context, by dynamic programming.

    The table holds the best filling of every room, so one table gives the best pattern around
    each length. The best of these are returned, none sharing a length with an earlier one.
    """
    value, chosen = np.zeros(context + 1), np.full(context + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(context + 1), "right")
    for room in range(lengths[0], context + 1):
        worth = prices[:fitting[room]] + value[room - lengths[:fitting[room]]]
        at = int(worth.argmax())
        value[room], chosen[room] = worth[at], at
    patterns, taken = [], set()
    for at in np.argsort(-(prices + value[context - lengths]), kind="stable").tolist():
        pattern: Pattern = {}
        room = context
        while at >= 0 and lengths[at] not in taken:
            length = int(lengths[at])
            pattern[length] = pattern.get(length, 0) + 1
            room -= length
            at = chosen[room]
        if at < 0:
            patterns.append(pattern)
            taken.update(pattern)
            if len(patterns) == PATTERNS_PER_TABLE:
                break
    return patterns


def choose_patterns(counts: dict[int, int], context: int = CONTEXT) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each, so that all pieces have a place."""
    left = np.zeros(context + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    done = [({context: 1}, int(left[context]))] if left[context] else []
    left[context] = 0
    total = left.copy()
    # Long pieces are the hardest to place, so they are worth a little more than their length.
    share = np.arange(context + 1) / context
    prices = share * (1 + share / 20)

    def use(pattern: Pattern, copies: float) -> None:
        for length, pieces in pattern.items():
            prices[length] *= np.exp(-PRICE_FALL * pieces * copies / total[length])

    used, solution = np.zeros(context + 1), {}
    lengths = np.flatnonzero(total)
    for _ in range(ROUNDS if len(lengths) else 0):
        for pattern in best_patterns(lengths, prices[lengths], context):
            copies = min(total[length] / pieces for length, pieces in pattern.items())
            use(pattern, copies)
            key = tuple(sorted(pattern.items()))
            solution[key] = solution.get(key, 0) + copies
            for length, pieces in key:
                used[length] += pieces * copies
    # Each pattern is scaled by its scarcest length, then rounded down.
    for key, copies in solution.items():
        whole = int(copies * min(total[length] / max(used[length], total[length]) for length, _ in key))
        if whole:
            done.append((dict(key), whole))
            for length, pieces in key:
                left[length] -= pieces * whole
    while (lengths := np.flatnonzero(left)).size:
        for pattern in best_patterns(lengths, prices[lengths], context):
            pattern = {length: min(pieces, int(left[length])) for length, pieces in pattern.items() if left[length]}
            # Pieces that ran out leave room: fill it best, with the longest that fits each time.
            room = context - sum(length * pieces for length, pieces in pattern.items())
            for length in lengths[::-1].tolist() if room >= lengths[0] else ():
                more = min(room // length, int(left[length]) - pattern.get(length, 0))
                if more > 0:
                    pattern[length] = pattern.get(length, 0) + more
                    room -= more * length
            if not pattern:
                continue
            copies = min(int(left[length]) // pieces for length, pieces in pattern.items())
            use(pattern, copies)
            done.append((pattern, copies))
            for length, pieces in pattern.items():
                left[length] -= pieces * copies
    return done


def make_plan(counts: dict[int, int], context: int = CONTEXT) -> Plan:
    """Where the pieces of each length go."""
    entries, sequence = [], 0
    for pattern, copies in choose_patterns(counts, context):
        offset = 0
        for length, pieces in pattern.items():
            entries.append((length, pieces * copies, pieces, sequence, offset))
            offset += length * pieces
        sequence += copies
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    first = np.cumsum(table[:, 1]) - table[:, 1]
    length_first = np.concatenate([first, [0]])[np.searchsorted(table[:, 0], np.arange(context + 1))]
    return Plan(length_first, first, table[:, 2], table[:, 3], table[:, 4], sequence)


def token_pieces(docs: DataFrame, context: int = CONTEXT, vocabulary_path: str | None = None) -> DataFrame:
    """Cut each document's token ids, followed by id 0, into pieces of at most `context`.

    Per piece: its number, the document's ids before it, its length, and the CRC-32 of its ids as
    little-endian 32-bit numbers. A null or empty text is the closing id alone. Each input row
    gives its own pieces, whatever its doc_id.
    """
    packed = vocabulary(docs.sparkSession, vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = encoder(packed.value), 4 * context
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text"))):
                ids += b"\0\0\0\0"
                rows += [(doc_id, at // size, at // 4, len(part) // 4, zlib.crc32(part))
                         for at in range(0, len(ids), size) for part in [ids[at:at + size]]]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def _place(plan: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p: Plan = plan.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = p.length_first[length] + batch.column("number").to_numpy()
            entry = np.searchsorted(p.first, number, "right") - 1
            copy, place = np.divmod(number - p.first[entry], p.per_sequence[entry])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(p.sequence[entry] + copy), pa.array(p.offset[entry] + place * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, context: int = CONTEXT, vocabulary_path: str | None = None) -> DataFrame:
    """All pieces of all documents with their sequence and their offset in it.

    Only documents longer than `context` are cut. Returns the columns of token_pieces() with
    sequence_id, from 0 without gaps, and offset.
    """
    pieces = stored(token_pieces(docs, context, vocabulary_path).withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(make_plan(counts, context))
    placed = numbered(pieces, "length", "row", "number", sum(counts.values()))
    return (placed.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInArrow(_place(plan), PIECES + ", sequence_id long, offset long"))
