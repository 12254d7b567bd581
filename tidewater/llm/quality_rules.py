"""Quality rules kept as a ledger: every rule is evaluated once and its verdict stored as a bit.

`measure` reads the texts and returns the measurements. `ledger` turns them into one bit mask of
failed rules per document. Policies are sets of rules under a version name; applying one, or
asking what each of its rules does alone, reads only the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import LINE_FEED, WHITE_SPACE, Runs, covered, slices, sums, text_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# Rule name and the condition under which a document fails it. A rule's bit is its place here,
# so new rules go to the end and stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
}
# Versions of the filter. "base" is the least that any version asks for.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "symbols", "duplicate_lines"),
    "2024-2": ("few_words", "repeated_words", "symbols", "short_words", "duplicate_lines"),
    # For training, where short texts are packed with others: being short is no fault.
    "any-length": ("repeated_words", "symbols", "short_words", "duplicate_lines"),
}
CURRENT = "2024-2"


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measurements after all columns but the last, which is the text as `_text`."""
    for batch in slices(batches, "_text"):
        data, bounds = text_bytes(batch.column("_text"))
        texts = batch.num_rows
        words, lines = Runs(data, bounds), Runs(data, bounds, LINE_FEED)
        # Code points, not bytes: continuation bytes do not count.
        counted = ~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)
        first = np.concatenate([[0], np.cumsum(counted)])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
        with_word = line_words > 0
        text, later = lines.text[with_word], _repeats(lines.text[with_word], lines.hashes[with_word], later_only=True)
        at, hashes = words.windows(3)
        repeated = covered(at[_repeats(words.text[at], hashes)], 3, len(words.hashes))
        columns = [words.counts(), first[bounds[1:]] - first[bounds[:-1]], symbols[bounds[1:]] - symbols[bounds[:-1]],
                   np.bincount(text, minlength=texts), sums(later, text, texts), sums(repeated, words.text, texts)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in columns)], [*batch.schema.names[:-1], *MEASURES])


def _repeats(text: np.ndarray, hashes: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which items have an equal one in the same text; with later_only, an earlier equal one."""
    order = np.lexsort((hashes, text))
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    out = np.zeros(len(text), bool)
    out[order[1:]] = same
    if not later_only:
        out[order[:-1]] |= same
    return out


def measure(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and per document: words, characters in words, symbol characters, lines
    with a word, such lines equal to an earlier one, and words in three-word windows that occur
    twice or more.

    One row for each input row, whatever its doc_id; a null text measures as an empty one. Other
    columns are not read.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return rows.mapInArrow(_measured, schema)


def ledger(measures: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add `failures`: bit k is set when the document fails the k-th rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(rules.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measures.withColumn("failures", mask.cast("long"))


def policy_mask(policy: str, rules: dict[str, str] = RULES) -> int:
    names = list(rules)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(entries: DataFrame, policy: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects, which
    would come back without it. Counts one row per distinct mask first."""
    mask = policy_mask(policy, rules)
    masks = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures"))
             .agg(F.count("*").alias("documents")))
    listed = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(rules).index(name)).alias("bit"))
                       for name in POLICIES[policy]])
    each = masks.select("failures", "documents", F.inline(listed))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    return each.groupBy("rule").agg(
        count(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        count(F.col("failures") == F.col("bit")).alias("rejected_alone"))
