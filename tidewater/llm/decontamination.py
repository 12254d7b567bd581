"""Benchmark items that leaked into documents, also with small edits.

An item may differ from a document's passage by a number of edits, its budget. Cut the item into
budget + 1 pieces: that many edits cannot touch all of them, so at least one piece is in the
passage unchanged. One automaton finds the pieces of all items in one pass over a text, and each
place found is checked with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
# Shorter items must occur as they are, as whole words: with edits, ordinary texts contain them too.
LEAST_CHARS = 32
# Characters of benchmark text looked for in one pass over the documents.
BLOCK_CHARS = 4_000_000

# Key and text. The key is the item_id, or the text of an item that has none.
Item = tuple[int | str, str]


def plain(text: str | None) -> str:
    """Lower case, with single spaces for white space: layout is no difference."""
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return len(item) // CHARS_PER_EDIT if len(item) >= LEAST_CHARS else 0


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word of the text goes on across the bounds of text[begin:end]."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (begin, end))


def best_distance(pattern: str, text: str) -> int:
    """Least number of edits between `pattern` and any part of `text` (Myers 1999).

    One column of the alignment table is kept as two bit vectors of vertical steps, up and down.
    """
    places: dict[str, int] = {}
    for at, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << at
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = distance
    for char in text:
        equal = places.get(char, 0)
        diagonal = ((equal & up) + up ^ up | equal | down) & full
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
            best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


class Matcher:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[Item]):
        import ahocorasick

        self._items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            count = edit_budget(text) + 1
            cuts = [len(text) * k // count for k in range(count + 1)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:stop], []).append((number, start))
        self._automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self._automaton.add_word(piece, (len(piece), owners))
        self._automaton.make_automaton()  # of no items: find() must not ask it

    def find(self, text: str | None) -> dict[int | str, int]:
        """Keys of the items that occur in the text, with their least distance."""
        text = plain(text)
        tried: set[tuple[int, int]] = set()
        found: dict[int | str, int] = {}
        if not self._items:
            return found
        for end, (size, owners) in self._automaton.iter(text):
            for number, offset in owners:
                begin = end + 1 - size - offset
                item_id, item = self._items[number]
                budget = edit_budget(item)
                # Pieces of one passage point to nearly the same beginning: check it once.
                if found.get(item_id) == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                if len(item) < LEAST_CHARS:
                    if whole_words(text, begin, end + 1):
                        found[item_id] = 0
                    continue
                if text.startswith(item, max(begin, 0)) and begin >= 0:
                    found[item_id] = 0
                    continue
                distance = best_distance(item, text[max(0, begin - budget):begin + len(item) + budget])
                if distance <= budget:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


@lru_cache(maxsize=1)
def _matcher(items: tuple[Item, ...]) -> Matcher:
    return Matcher(list(items))


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The distinct items, in blocks of bounded size for the tasks."""
    share = benchmark.sparkSession.sparkContext.broadcast
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        text = plain(text)
        if len(text) < LEAST_CHARS and " " not in text:  # a single short word is no evidence
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield share(tuple(block))
            block, size = [], 0
        block.append((text if item_id is None else item_id, text))
        size += len(text)
    yield share(tuple(block))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where the document contains the item, with the edit distance.

    An item of n characters may differ by n / CHARS_PER_EDIT edits; case and white space do not
    count. Items shorter than LEAST_CHARS must occur unchanged, as whole words, and
    are not looked for if they are a single word. An item without an
    item_id gives a null one, and null texts contain nothing. Rows with equal doc_ids are judged each for itself.
    """
    def search(items: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(items.value)
            for batch in batches:
                rows = [(doc_id, None if isinstance(item, str) else item, distance) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for item, distance in matcher.find(text.as_py()).items()]
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance"])
        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for items in _blocks(benchmark):
        part = texts.mapInArrow(search(items), "doc_id long, item_id long, distance long")
        found = part if found is None else found.unionAll(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all their columns, without those that contain a benchmark item, as find_leaks()
    finds them. Null texts and repeated rows stay; a benchmark without usable items drops nothing."""
    def keep(items: Broadcast, at: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(items.value)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(text.as_py()) for text in batch.column(at)], pa.bool_()))
        return run

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(keep(items, docs.columns.index("text")), docs.schema)
    return docs
