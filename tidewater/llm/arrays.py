"""Words, lines and word windows of a batch of texts as numpy arrays.

A batch of texts is one run of UTF-8 bytes with the offset at which each text starts, as Arrow
stores it. Words are maximal runs of bytes other than the six ASCII white-space characters;
they never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a single longer text is handled whole.
SLICE_BYTES = 1_000_000

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE_FEED = np.zeros(256, bool)
LINE_FEED[10] = True

_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the bounds of each (one more than there are texts).
    A null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits given."""
    out = values ^ np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        out ^= out >> np.uint64(33)
        out *= np.uint64(factor)
    out ^= out >> np.uint64(33)
    return out


class Runs:
    """Maximal runs of bytes without a break byte, cut where a text ends.

    starts, ends: byte offsets. text: index of the text that holds the run. hashes: 64-bit
    hashes of the runs' bytes, the same in every process.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = WHITE_SPACE):
        self.texts = len(bounds) - 1
        inside = ~breaks[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        self.hashes = self._hash(data[inside])

    def _hash(self, data: np.ndarray) -> np.ndarray:
        sizes = self.ends - self.starts
        if not len(sizes):
            return np.zeros(0, np.uint64)
        begin = np.cumsum(sizes) - sizes
        powers = np.full(int(sizes.max()), _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        place = np.arange(len(data)) - np.repeat(begin, sizes)
        return mix(np.add.reduceat(_BYTE_VALUES[data] * powers[place], begin))

    def counts(self) -> np.ndarray:
        """Runs in each text."""
        return np.bincount(self.text, minlength=self.texts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All runs of `size` words within one text: index of the first word, and a hash."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[size - 1:] == self.text[:count])
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total *= _BASE
            total += self.hashes[k:k + count]
        return at, mix(total[at], size)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of `total` words lie in a window of `size` words that begins at one of `starts`."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, total), -1)
    return np.cumsum(steps[:-1]) > 0


def sums(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sum of `values` in each text, as whole numbers."""
    return np.bincount(text, weights=values, minlength=texts).astype(np.int64)
