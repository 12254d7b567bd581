"""Removal of passages that an earlier document already has, judged by windows of words.

Most windows of a corpus occur once, and shuffling them all to find the others is most of the
cost. So a first pass counts windows in a count-min sketch: each partition counts its own, the
partial sketches are merged piece by piece, and what is left is one bit per cell, set where the
count is two or more. A sketch never counts too low, so every repeated window has its bits set.
The second pass sends only windows with set bits to an exact grouping.

The sketch has a fixed size. Beyond some billion windows it lets more single windows through,
which costs shuffle but changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import Runs, slices, text_bytes

WINDOW = 13
# Two rows of 2^CELL_BITS cells, merged in pieces of 2^PIECE_BITS: 128 MB as bits.
CELL_BITS = 29
PIECE_BITS = 20
# Windows that a task holds before it passes them on.
HELD_WINDOWS = 2_000_000


def _cells(hashes: np.ndarray) -> np.ndarray:
    """Cell of each window in both rows of the sketch; the second row follows the first."""
    return np.concatenate([hashes >> np.uint64(64 - CELL_BITS),
                           (hashes & np.uint64((1 << CELL_BITS) - 1)) + np.uint64(1 << CELL_BITS)])


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cell numbers within a piece, in about ten bits each (Elias and Fano): the last byte of every
    number, after a row of bits in which the k-th one stands at k plus the rest of the k-th number."""
    bits = np.zeros(len(cells) + (1 << PIECE_BITS - 8), np.uint8)
    bits[(cells >> 8) + np.arange(len(cells))] = 1
    return np.packbits(bits).tobytes() + (cells & 255).astype(np.uint8).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    # n numbers take n bytes, and n bits after the fixed ones.
    count = (len(data) - (1 << PIECE_BITS - 11)) * 8 // 9
    ones = np.flatnonzero(np.unpackbits(data[:len(data) - count]))
    return ones - np.arange(count) << 8 | data[len(data) - count:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sketches: per piece the cells hit, twice where they were hit more than once."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(_cells(np.concatenate(held)).astype(np.int64))
        if len(cells) > 2:
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])]
        piece = cells >> PIECE_BITS
        cuts = np.flatnonzero(np.diff(piece, prepend=-1))
        inner = cells & ((1 << PIECE_BITS) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(piece[cuts].astype(np.int32)), pa.array([_pack(c) for c in np.split(inner, cuts[1:])], pa.binary())],
            ["piece", "cells"])

    held: list[np.ndarray] = []
    for batch in slices(batches):
        held.append(Runs(*text_bytes(batch.column("text"))).windows(WINDOW)[1])
        if sum(map(len, held)) >= HELD_WINDOWS:
            yield counted(held)
            held = []
    if sum(map(len, held)):
        yield counted(held)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partial sketches that arrive in order of piece; per piece the bits of the cells
    counted twice or more."""
    def bits(piece: int, counts: np.ndarray) -> pa.RecordBatch:
        packed = zlib.compress(np.packbits(counts > 1, bitorder="little").tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([packed], pa.binary())], ["piece", "cells"])

    current, counts = None, None
    for batch in batches:
        for piece, cells in zip(batch.column("piece").to_pylist(), batch.column("cells")):
            if piece != current:
                if current is not None:
                    yield bits(current, counts)
                current, counts = piece, np.zeros(1 << PIECE_BITS, np.uint8)
            np.add.at(counts, _unpack(cells.as_py()), 1)
            np.minimum(counts, 2, out=counts)
    if current is not None:
        yield bits(current, counts)


class Sketch:
    """Bits of the cells that were counted twice or more."""

    def __init__(self, pieces: list[tuple[int, bytes]]):
        self._pieces = pieces

    @cached_property
    def _bits(self) -> np.ndarray:
        size = 1 << PIECE_BITS - 3
        bits = np.zeros(size << CELL_BITS + 1 - PIECE_BITS, np.uint8)
        for piece, packed in self._pieces:
            bits[piece * size:(piece + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
        return bits

    def __getstate__(self) -> dict:
        return {"_pieces": self._pieces}

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each window may have occurred before or after; True for all that did."""
        cells = _cells(hashes)
        hit = self._bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1
        return (hit[:len(hashes)] & hit[len(hashes):]).astype(bool)


def window_sketch(docs: DataFrame) -> Sketch:
    """Count all windows of the column text. The driver gets the merged bits, 128 MB at most."""
    merged = (docs.select(F.col("text").cast("string")).mapInArrow(_count, "piece int, cells binary")
              .repartition("piece").sortWithinPartitions("piece").mapInArrow(_merge, "piece int, cells binary"))
    return Sketch([(r["piece"], bytes(r["cells"])) for r in merged.collect()])


def _candidates(shared):
    """Windows that may be repeated. Of several documents of a task that hold one window, only
    the first still has to be compared with other tasks; the others lose it here already.

    These windows are most of what is shuffled, so a row is three numbers: the window, the document
    and the place, which packs the text's key, the first word and whether the words are lost already.
    For a stretch of lost words, the window's lower half is their number."""
    def rows(window: np.ndarray, document: np.ndarray, key: np.ndarray, start: np.ndarray, lost: int) -> pa.RecordBatch:
        place = key.astype(np.int64) << 32 | start.astype(np.int64) << 1 | lost
        return pa.RecordBatch.from_arrays([pa.array(window), pa.array(document), pa.array(place)], ["window", "document", "place"])

    def settled(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        window, document, key, start = map(np.concatenate, zip(*held))
        order = np.lexsort((document, window))
        window, document, key, start = (x[order] for x in (window, document, key, start))
        begins = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
        first = np.repeat(document[begins], np.diff(np.append(begins, len(window))))
        lost = document > first
        kept = ~lost
        yield rows(window[kept].view(np.int64), document[kept], key[kept], start[kept], 0)
        # Successive lost windows of a text become one stretch of words.
        document, key, start = document[lost], key[lost], start[lost]
        order = np.lexsort((start, key, document))
        document, key, start = document[order], key[order], start[order]
        if len(start):
            fresh = np.concatenate([[True], (np.diff(start) != 1) | (np.diff(key) != 0) | (np.diff(document) != 0)])
            begins = np.flatnonzero(fresh)
            words = np.diff(np.append(begins, len(start))) + WINDOW - 1
            yield rows(key[begins].astype(np.int64) << 32 | words, document[begins], key[begins], start[begins], 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch: Sketch = shared.value
        held, size = [], 0
        for batch in slices(batches):
            words = Runs(*text_bytes(batch.column("text")))
            at, hashes = words.windows(WINDOW)
            may = sketch.repeated(hashes)
            at, hashes = at[may], hashes[may]
            row = words.text[at]
            counts = words.counts()
            held.append((hashes, batch.column("document").to_numpy()[row], batch.column("text_key").to_numpy()[row],
                         at - (np.cumsum(counts) - counts)[row]))
            size += len(at)
            if size >= HELD_WINDOWS:
                yield from settled(held)
                held, size = [], 0
        if size:
            yield from settled(held)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove words. Rows arrive in order of text, the stretches to remove before the text."""
    key, stretches = None, []
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("document", "text_key", "start", "words", "doc_id"))
        for document, text_key, start, words, doc_id, text in zip(*columns, batch.column("text")):
            if (document, text_key) != key:
                key, stretches = (document, text_key), []
            if start is not None:
                stretches.append((start, start + words))
                continue
            found = (text.as_py() or "").encode().split()
            kept, done = [], 0
            for begin, end in sorted(stretches):
                kept += found[done:begin]
                done = max(done, end)
            kept += found[done:]
            rows.append((doc_id, len(found), len(found) - len(kept), b" ".join(kept).decode()))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the words of every window that also starts in a document of smaller doc_id.

    Windows are judged on the texts as given. Returns doc_id, n_words, n_removed and kept_text,
    the other words joined by single spaces. One row for each input row: a null text has no
    words, a null doc_id counts as the largest, and rows with equal doc_ids take nothing from
    each other. Windows are told apart by 64-bit hashes of their words.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("document"),
        F.hash("text").alias("text_key"), F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(window_sketch(docs))
    found = texts.filter("text is not null").select("document", "text_key", "text").mapInArrow(_candidates(shared), "window long, document long, place long")
    lost = (found.withColumn("first", F.min("document").over(Window.partitionBy("window")))
            .filter("place & 1 = 1 or first < document")
            .selectExpr("document", "int(shiftright(place, 32)) text_key", "int(shiftright(place, 1) & 2147483647) start",
                        f"if(place & 1 = 1, int(window & 4294967295), {WINDOW}) words"))
    rows = texts.select("document", "text_key", F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("words"), "doc_id", "text")
    stretches = lost.select("*", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    return (rows.unionAll(stretches).repartition("document", "text_key")
            .sortWithinPartitions("document", "text_key", F.col("start").asc_nulls_last())
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))
