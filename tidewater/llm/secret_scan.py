"""Secrets in text: known key forms, and strings that look random.

Known forms are found by pattern. Other secrets show as high entropy: for each class of
characters, every long enough run is read with a sliding window whose Shannon entropy is kept up
to date from character counts, one character in and one out. Strings on an allow list, such as
plain words and identifiers made of words, are no secrets however varied they are.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An assignment of a value to a name such as "password".
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")


class CharacterClass(NamedTuple):
    """Runs of `characters` of at least `window` are read; windows from `bits` up are random."""

    characters: str
    window: int
    bits: float


CLASSES = (
    CharacterClass("0-9A-Fa-f", 32, 3.2),
    CharacterClass("0-9A-Za-z", 20, 3.7),
    CharacterClass("0-9A-Za-z+/=_-", 32, 4.2),
)
# Random-looking strings that hold no secret: words or numbers alone or joined by marks, the
# usual form of record identifiers, and characters in alphabetical or numerical order. Those of the
# first form must also read like words.
ALLOWED = (
    r"(?:[A-Za-z]+|[0-9]+)(?:[+/=_-]+(?:[A-Za-z]+|[0-9]+))*[+/=_-]*",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-9A-Za-z+/=_-]*(?:abcdefghij|ABCDEFGHIJ|0123456789)[0-9A-Za-z+/=_-]*",
)

Span = tuple[int, int, str]


def random_spans(text: str, kind: CharacterClass) -> Iterator[tuple[int, int]]:
    """Stretches covered by windows of high entropy, in runs of the class's characters."""
    size = kind.window
    weight = [0.0, *(n * math.log2(n) for n in range(1, size + 1))]
    # H = log2(size) - sum(n * log2(n)) / size, so high entropy means a low sum.
    most = size * (math.log2(size) - kind.bits)
    for run in re.finditer(f"[{kind.characters}]{{{size},}}", text):
        string, counts, total, start, end = run[0], {}, 0.0, None, 0
        for at, char in enumerate(string):
            n = counts.get(char, 0)
            total += weight[n + 1] - weight[n]
            counts[char] = n + 1
            if at >= size:
                gone = string[at - size]
                n = counts[gone]
                total += weight[n - 1] - weight[n]
                counts[gone] = n - 1
            if at >= size - 1 and total <= most + 1e-9:
                if start is not None and at - size + 1 > end:
                    yield run.start() + start, run.start() + end
                    start = None
                start = at - size + 1 if start is None else start
                end = at + 1
        if start is not None:
            yield run.start() + start, run.start() + end


def like_words(string: str) -> bool:
    """Whether letters could be words: a quarter of them are vowels, and case changes seldom, as in names
    that join words. Few random strings of letters in mixed case pass."""
    letters = [c for c in string if c.isalpha()]
    vowels = sum(c in "aeiouAEIOU" for c in letters)
    changes = sum(a.isupper() != b.isupper() for a, b in zip(letters, letters[1:]))
    return 4 * vowels >= len(letters) and 3 * changes <= len(letters)


def base_spans(text: str) -> list[Span]:
    """Secrets of the known forms."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def added_spans(text: str, known: list[Span], classes: tuple[CharacterClass, ...] = CLASSES,
                allowed: re.Pattern = re.compile("|".join(ALLOWED))) -> list[Span]:
    """Random-looking strings beside the known ones, overlapping finds joined into one."""
    found: list[Span] = []
    for start, end in sorted(s for kind in classes for s in random_spans(text, kind)):
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]), "entropy")
        else:
            found.append((start, end, "entropy"))
    words = re.compile(ALLOWED[0])
    return [s for s in found if not (allowed.fullmatch(text, s[0], s[1])
                                     and (like_words(text[s[0]:s[1]]) or not words.fullmatch(text, s[0], s[1])))
            and not any(s[0] < end and start < s[1] for start, end, _ in known)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = base_spans(text)
            spans = sorted(base + added_spans(text, base), key=lambda s: (s[0], KINDS.index(s[2])))
            count = [sum(s[2] == kind for s in spans) for kind in KINDS]
            rows.append((*count, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
        columns = zip(*rows) if rows else [[]] * (len(KINDS) + 2)
        types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: counts by kind, and their places as `kind:start:end` in order.

    Places are code points, the end exclusive. `base_sha256` digests the places of the known
    forms alone. One row for each input row, whatever its doc_id; a null text has no secrets.
    Only `doc_id` and `text` are read.
    """
    schema = ("doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS)
              + ", base_sha256 string, spans string")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, schema)
