"""Operators that relate all documents to each other, against plain statements of their rules."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import divergence
from tidewater.llm.divergence import source_divergence
from tidewater.llm.manifest import folded, leaf, manifest, place, siblings, write_log
from tidewater.llm.mixing import fill_by_weight, mix, mixed_texts, repeating_weights

# A column that the operators do not know, and names that they use themselves.
DOCS = "doc_id long, text string, lang string, source string, size string, place int, extra string"


def word(k: int) -> str:
    return f"w{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with a very large source, nulls, empty and very long texts, and repeated rows."""
    out = []
    for k in range(240):
        text = " ".join(word(j * j % (7 + k % 50)) for j in range(k % 17)) + ("\n Été, ÀB-c" if k % 5 == 0 else "")
        source = None if k % 19 == 0 else "big" if k % 3 else f"s{k % 4}"
        out.append((k, None if k % 23 == 0 else text, ("en", "de", None, "")[k % 7 % 4], source, "clash", 7, None))
    return [*out, *out[30:40], (None, "no id", "en", "big", None, None, None), (None, "no id", "en", "big", None, None, None),
            (900, "one two three " * 20_000, "en", "s1", None, None, None), (901, "only here", "xx", "alone", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def sizes_by_source(rows):
    total = Counter()
    for _, text, _, source, *_ in rows:
        total[source] += len((text or "").split())
    return total


def test_mix_takes_each_target_to_the_word(docs, rows):
    mixed = mix(docs, repeating_weights(docs, (3, 1, 2)), share=1.5).collect()
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    sizes, taken, target = sizes_by_source(rows), Counter(), {}
    for r in mixed:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.source_size == sizes[r.source]
    assert all(taken[s] == int(target[s]) for s in sizes)
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate([*sorted(s for s in sizes if s), None])}
    level = max(target[s] / weight[s] for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] == pytest.approx(min(2 * sizes[s], level * weight[s])) for s in sizes)


def test_mix_is_the_same_in_another_order(docs):
    def taken(some):
        return Counter(map(tuple, mix(some, repeating_weights(some, (1, 2))).select("doc_id", "taken").collect()))

    assert taken(docs) == taken(docs.repartition(3, "lang"))


def test_mixed_texts_hold_the_words_taken(docs):
    mixed = mix(docs, repeating_weights(docs, (1,)), share=1.3, keep=("doc_id", "text", "extra"))
    words = mixed_texts(mixed).agg(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), 0)))).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]


def test_what_full_sources_leave_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 100, 2), ("d", 0, 3), ("e", 50, 0)], "source string, source_size long, weight int")
    found = {r.source: r.target for r in fill_by_weight(sources, 110, 2).collect()}
    assert found == {"a": 20, "b": 30, "c": 60, "d": 0, "e": 0}


def test_mix_of_nothing(nothing):
    assert mix(nothing, repeating_weights(nothing, (1, 2))).count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """All levels of a tree, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[k:k + 2]) for k in range(0, len(last), 2)])
    return levels


@pytest.mark.parametrize("leaves", [*range(1, 18), 31, 32, 33, 100])
def test_log_holds_each_node_at_its_place(leaves):
    levels = tree([digest(str(k)) for k in range(leaves)])
    height = len(levels) - 1
    log = write_log(levels[0], height)
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    assert all(log[place(level, k, leaves)] == node for level, nodes in enumerate(levels) for k, node in enumerate(nodes))
    raised = write_log(levels[0], height + 2)
    assert raised[-1] == digest(digest(log[-1])) and len(siblings(raised, leaves - 1, leaves, height + 2)) == height + 2


def test_proofs_lead_to_the_root_of_all_groups(spark, docs, rows):
    # More leaves than one block holds.
    many = spark.range(1000, 10_000).select(F.col("id").alias("doc_id"), F.lit("many").alias("lang"), F.col("id").cast("string").alias("text"))
    leaves = docs.select("doc_id", "lang", "text").unionByName(many).withColumn("digest_of", leaf(F.col("doc_id"), F.col("text"))).drop("text")
    proven = manifest(leaves, "lang", "doc_id", "digest_of").withColumn("folded", folded(F.col("digest_of"), F.col("siblings"))).collect()
    groups = defaultdict(list)
    for r in leaves.collect():
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, r.digest_of))
    roots = {lang: tree([leaf_digest for *_, leaf_digest in sorted(found)])[-1][0] for lang, found in groups.items()}
    root = tree([roots[lang] for lang in sorted(groups, key=lambda lang: (lang is not None, lang))])[-1][0]
    assert len(proven) == len(rows) + 9000
    assert all(r.subroot == roots[r.lang] and r.root == root == r.folded for r in proven)


def test_a_changed_row_does_not_lead_to_the_root(docs):
    leaves = docs.select("doc_id", "lang", leaf(F.col("doc_id"), F.col("text")).alias("own"), leaf(F.col("doc_id"), F.lit("changed")).alias("other"))
    assert manifest(leaves, "lang", "doc_id", "own").filter(folded(F.col("other"), F.col("siblings")) == F.col("root")).count() == 0


def test_leaf_tells_values_apart(spark):
    values = [(None, "a"), ("-", "a"), ("", "-a"), ("", "a"), ("a", ""), ("a", None), ("1:a", "")]
    made = spark.createDataFrame(values, "x string, y string").select(leaf(F.col("x"), F.col("y")).alias("leaf"))
    assert made.distinct().count() == len(values)


def test_manifest_of_nothing(nothing):
    assert manifest(nothing.withColumn("own", F.lit("x")), "lang", "doc_id", "own").count() == 0


def plain_divergence(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = Counter()
    for lang, found in documents.items():
        kept = [t for t in found if found[t] >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        def price(p, q):
            return (p - q) ** 2 // q

        share = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s, c in groups.items():
            pairs = [(sum(price(share[s][t], share[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(price(share[s][t], whole[t]), t) for t in kept if c[t] and share[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))
                out.update((lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1) if part == "pair" or k <= top)
    return out


@pytest.mark.parametrize("segment", [1024, 8])
def test_divergence_equals_a_plain_computation(docs, rows, monkeypatch, segment):
    # Many small segments; tasks still make room for 1024 terms, so most places stay empty.
    monkeypatch.setattr(divergence, "SEGMENT", segment)
    found = Counter(map(tuple, source_divergence(docs, top_terms=9).collect()))
    assert found == plain_divergence(rows, 3, 9)


def test_share_is_exact_where_the_product_overflows():
    import numpy as np

    total = 2**53 - 1
    counts = np.array([1, 10**10, 2**52 + 12345, total], np.int64)
    assert divergence.share(counts, total).tolist() == [10**9 * int(c) // total for c in counts]


def test_divergence_of_nothing(nothing):
    assert source_divergence(nothing).count() == 0
