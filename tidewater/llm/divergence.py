"""How far the sources of a language differ in their words.

Each source, and each language, has a segment tree over the language's terms. Its leaves are counts,
and equal subtrees are one node (hash-consing). Two trees are compared by going down both at once:
equal pairs of nodes, of which rare terms make many, are merged with their number and priced once.

Terms are numbered by frequency, so that like counts lie side by side. The trees are cut into
aligned segments of SEGMENT terms, each compared in a task of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import slices
from tidewater.llm.ranges import before_each
from tidewater.llm.staging import stored

# Terms in a segment, a power of two. A task holds so many counts for each source of a language.
SEGMENT = 1024
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 400_000

SCALE = 1_000_000_000
# Letters in lower case; every other ASCII character parts two terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and source, occurrences and documents of each term; a row without a term tells
    that the source occurs."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            known = documents.pop((lang, source))
            columns = [pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *terms.values()], pa.int64()),
                       pa.array([0, *map(known.__getitem__, terms)], pa.int64())]
            group = [pa.repeat(pa.scalar(value, pa.string()), len(terms) + 1) for value in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, *columns], ["lang", "source", "term", "n", "documents"])
        counts.clear()

    for batch in slices(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.encode().translate(_LETTERS).split()
            counts[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > COUNTED_TERMS:
            yield from flush()
    yield from flush()


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """SCALE * count / total rounded down, for count <= total < 2^53: long division, three digits at
    a time, as the product itself may not fit."""
    out, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out


class Forest:
    """Hash-consed segment trees over the columns of `counts`, one for each row."""

    def __init__(self, counts: np.ndarray):
        self.values, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.children = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // size, pairs % size))
            nodes = above.reshape(nodes.shape[0], -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each other tree, in order, the distinct pairs of counts that the same term has in tree
        `one` and in it: index into others, both counts, and the number of such terms."""
        tree, times = np.arange(len(others)), np.ones(len(others), np.int64)
        ours, theirs = np.full(len(others), self.roots[one]), self.roots[others]
        for left, right in reversed(self.children):
            size = max(int(left.max()), int(right.max())) + 1
            pairs = np.concatenate([(tree * size + side[ours]) * size + side[theirs] for side in (left, right)])
            pairs, inverse = np.unique(pairs, return_inverse=True)
            times = np.bincount(inverse, np.concatenate([times, times])).astype(np.int64)
            tree, ours, theirs = pairs // size // size, pairs // size % size, pairs % size
        return tree, self.values[ours], self.values[theirs], times


def _price(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return (ours - theirs) ** 2 // theirs


_RESULT = "lang string, source string, part string, item string, value long"


def _compare(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of all pairs of sources within a segment, and of each term from the language."""
    groups = groups.sort_by("source")
    sources, lang = groups["source"].to_pylist(), groups["lang"][0].as_py()
    words = groups["words"].to_numpy() + groups["vocabulary"].to_numpy()
    if not cells.num_rows:
        return _result(lang, [(s, "pair", other, 0) for s in sources for other in sources if other != s])
    rows = []
    _, first, of_term = np.unique(cells["id"].to_numpy(), return_index=True, return_inverse=True)
    names, totals = cells["term"].take(pa.array(first)).to_pylist(), cells["total"].to_numpy()[first]
    known = {source: k for k, source in enumerate(sources)}
    counts = np.zeros((len(sources), SEGMENT), np.int64)
    # Places without a term are no counts.
    counts[:, len(names):] = -1
    counts[[known[s] for s in cells["source"].to_pylist()], of_term] = cells["n"].to_numpy()

    forest = Forest(counts)
    for one, source in enumerate(sources):
        others = np.arange(one + 1, len(sources))
        if not len(others):
            break
        tree, ours, theirs, times = forest.leaf_pairs(one, others)
        real = ours >= 0
        tree, ours, theirs, times = tree[real], ours[real], theirs[real], times[real]
        p, q = 1 + share(ours + 1, words[one]), 1 + share(theirs + 1, words[others][tree])
        begins = np.searchsorted(tree, np.arange(len(others)))
        for first, second, back in ((p, q, False), (q, p, True)):
            values = np.add.reduceat(_price(first, second) * times, begins)
            rows += [(sources[o], "pair", source, v) if back else (source, "pair", sources[o], v)
                     for o, v in zip(others.tolist(), values.tolist())]

    everywhere = int(groups["lang_words"][0].as_py() + groups["vocabulary"][0].as_py())
    q = 1 + share(totals + 1, everywhere)
    at, term = np.nonzero(counts[:, :len(names)] > 0)
    p = 1 + share(counts[at, term] + 1, words[at])
    more = p > q[term]
    values = _price(p[more], q[term][more])
    rows += [(sources[a], "term", names[t], v) for a, t, v in zip(at[more].tolist(), term[more].tolist(), values.tolist())]
    return _result(lang, rows)


def _result(lang: str, rows: list[tuple]) -> pa.Table:
    source, part, item, value = zip(*rows) if rows else ((),) * 4
    return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its divergence from each other source, and its most typical terms.

    A term is a run of letters and non-ASCII characters, with A to Z in lower case. A language keeps
    the terms that at least `least_documents` of its documents have. With n occurrences among the N
    of V kept terms, a term's share is p = 1 + floor(10^9 (n + 1) / (N + V)), also where n is 0. The
    divergence of a share p from q is floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (from 1, by falling value and then by item):
    part `pair` has the sum over all kept terms for each other source of the language; part `term`
    the terms that the source has more often than its language as a whole, up to rank `top_terms`.

    Null texts, languages and sources count as empty ones. Every source that occurs is compared, even
    without terms; where a language keeps no term, all its divergences are 0. Repeated rows count
    as documents of their own. An empty table gives no rows.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*columns).mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    # Tasks have summed their own counts. One shuffle by term serves this grouping and the next.
    cells = stored(counted.repartition("lang", "term").groupBy("lang", "source", "term")
                   .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "divergence-counts")
    kept = (cells.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
            .filter(F.col("documents") >= least_documents).select("lang", "term", "total", (-F.col("total")).alias("_rarity")))
    terms = stored(before_each(stored(kept, "divergence-terms"), "lang", ["_rarity", "term"], F.lit(1), "id").drop("_rarity"), "divergence-ids")
    counts = stored(cells.select("lang", "term", "source", "n").join(terms, ["lang", "term"])
                    .withColumn("segment", F.floor(F.col("id") / SEGMENT)), "divergence-segments")

    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_words"), F.count("*").alias("vocabulary"))
    groups = (cells.filter("term is null").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["words", "lang_words", "vocabulary"]))
    segments = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0).cast("long"), F.floor((F.col("vocabulary") - 1) / SEGMENT)))
    groups = groups.withColumn("segment", F.explode(segments))
    compared = counts.groupBy("lang", "segment").cogroup(groups.groupBy("lang", "segment")).applyInArrow(_compare, _RESULT)
    compared = stored(compared, "divergence-compared")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    pairs = compared.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).select("*", rank)
    typical = compared.filter("part = 'term'").select("*", rank).filter(F.col("rank") <= top_terms)
    return pairs.unionByName(typical)
