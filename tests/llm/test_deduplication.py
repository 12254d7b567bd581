"""Removal of repeated passages, lines and documents, against brute force on small corpora."""

import random

import numpy as np
import pytest

from tidewater.llm.components import connected_components
from tidewater.llm.line_dedup import drop_boilerplate
from tidewater.llm.near_dedup import SIMILARITY, drop_near_duplicates, near_duplicates, word_similarity
from tidewater.llm.staging import numbered
from tidewater.llm.substring_dedup import PIECE_BITS, WINDOW, _pack, _unpack, remove_repeats


def words(seed, count):
    choose = random.Random(seed)
    return ["".join(choose.choices("aeioustrn", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def passages(spark):
    shared, long = " ".join(words(0, 20)), " ".join(words(9, 3000))
    texts = [None, "", " ".join(words(1, 30)), shared + " " + " ".join(words(2, 5)), " ".join(words(3, 4)) + "\n" + shared.replace(" ", "\t"),
             "a " * 40, "a " * 30, long, long, " ".join(words(0, 12)), shared]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, shared), (3, shared + " other end")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_words_of_earlier_windows_are_removed(passages):
    rows = [(r.doc_id if r.doc_id is not None else float("inf"), (r.text or "").split()) for r in passages.collect()]
    first = {}
    for document, found in rows:
        for k in range(len(found) - WINDOW + 1):
            window = tuple(found[k:k + WINDOW])
            first[window] = min(document, first.get(window, document))
    expected = []
    for document, found in rows:
        lost = {k + j for k in range(len(found) - WINDOW + 1) for j in range(WINDOW)
                if first[tuple(found[k:k + WINDOW])] < document}
        expected.append((len(found), len(lost), " ".join(w for k, w in enumerate(found) if k not in lost)))
    assert sorted(tuple(r)[1:] for r in remove_repeats(passages).collect()) == sorted(expected)


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 10, 255, 4000, 4001, 30_000])
def test_packed_cells_come_back(count):
    cells = np.sort(np.random.default_rng(count).integers(0, 1 << PIECE_BITS, count))
    cells[-1] = (1 << PIECE_BITS) - 1
    assert (_unpack(_pack(cells)) == cells).all()


def test_boilerplate_is_judged_per_site(spark):
    rows = [(k, "en", "one", f"page {k}\nAll rights reserved\n\nmore {k}", 1) for k in range(40)]
    rows += [(100 + k, "en", "two", f"other {k}\n" + ("All rights reserved" if k == 0 else "text"), 1) for k in range(5)]
    rows += [(200 + k, "en", "three", "the same page", 1) for k in range(50)]  # copies are one page
    rows += [(300, None, None, None, None), (None, None, None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n_chars long")
    found = {r.doc_id: r for r in drop_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "page 3\n\nmore 3" and (found[3].n_lines, found[3].n_dropped) == (4, 1)
    assert found[100].text.endswith("reserved") and found[200].text == "the same page"
    assert found[300].text is None and found[None].text == ""


def test_small_sites_lose_their_boilerplate_too(spark):
    notice = "All rights reserved by the owner"
    rows = [(k, "en", "small", f"page {k}\n{notice}\nHome" + ("\nYes." if k < 2 else ""), 1) for k in range(6)]
    rows += [(100 + k, "en", "larger", f"other {k}" + (f"\n{notice}" if k < 8 else ""), 1) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n_chars long")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert found == {k: f"page {k}" for k in range(6)} | {100 + k: f"other {k}" for k in range(50)}


@pytest.mark.parametrize("carriers, stays", [(5, True), (6, False)])
def test_the_ratio_alone_decides(spark, carriers, stays):
    rows = [(k, "en", "site", f"page {k}\r\n\r\n" + ("Home\r\n" if k < carriers else "") + "end", 1) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n_chars long")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert found[0] == "page 0\r\n\r" + ("\nHome\r" if stays else "")  # `end` is on every page; blank lines stay


def edited(original, edits, seed):
    choose, out = random.Random(seed), list(original)
    for at in choose.sample(range(len(out)), edits):
        out[at] = "".join(choose.choices("bcdfg", k=6))
    return " ".join(out)


@pytest.fixture(scope="module")
def copies(spark):
    original = words(50, 400)
    rows = [(1, " ".join(original), 0)]
    rows += [(10 + k, edited(original, 6, k), 0) for k in range(60)]  # near the original, less so to each other
    rows += [(100 + k, " ".join(words(100 + k, 200)), 0) for k in range(30)]
    rows += [(200 + k, " ".join(words(50, 60) + words(300 + k, 300)), 0) for k in range(30)]  # share a passage only
    rows += [(300, "two words", 0), (301, "two words", 0), (302, "two  words", 0), (303, None, 0), (304, None, 0), (305, "", 0), (None, "two words", 0), (300, "two words", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, class_id int")


def test_near_copies_share_a_class_and_others_do_not(copies):
    found = {}
    for r in near_duplicates(copies).collect():
        found.setdefault(r.class_id, []).append((r.doc_id, r.kept))
    assert sorted(d for d, _ in found[1]) == [1, *range(10, 70)]
    assert [d for d, _ in found[300]].count(300) == 2 and len(found[300]) == 4
    assert all(sum(kept for _, kept in members) == 1 for members in found.values())
    assert all(len(members) == 1 for k, members in found.items() if k not in (1, 300))


def longest_common(one, other):
    row = [0] * (len(other) + 1)
    for a in one:
        before = 0
        for k, b in enumerate(other, 1):
            before, row[k] = row[k], before + 1 if a == b else max(row[k], row[k - 1])
    return row[-1]


@pytest.mark.parametrize("seed", range(60))
def test_word_similarity_equals_the_full_alignment(seed):
    choose = random.Random(seed)
    one = [choose.randrange(choose.choice([5, 400])) for _ in range(choose.randrange(1, 120))]
    other = list(one)
    for _ in range(choose.randrange(1 + len(one) // 4)):
        at = choose.randrange(len(other) + 1)
        other[at:at + choose.randrange(2)] = [choose.randrange(400)] * choose.randrange(3)
    share = longest_common(one, other) / max(len(one), len(other))
    found = word_similarity(np.array(one), np.array(other, np.int64))
    assert found == pytest.approx(share) if share >= SIMILARITY else found < SIMILARITY


def test_classes_equal_those_of_all_pairs(spark):
    """Copies with up to a sixth of their words changed, shifted or cut off, among unrelated texts, a
    very long one and texts that only share a passage."""
    choose, passage = random.Random(4), words(90, 40)
    texts = [words(5000, 20_000), words(5000, 20_000)[:19_000], [], ["one"], ["one"]]
    for k in range(12):
        original = words(6000 + k, choose.randrange(30, 300))
        texts += [original, original[:len(original) * 9 // 10], ["first", "words"] + original, original + passage[:len(original) // 8]]
        texts += [edited(original, len(original) // 40, seed).split() for seed in range(3)]
        texts += [words(7000 + k, 60) + passage]
    root = list(range(len(texts)))
    for a, one in enumerate(texts):
        for b in range(a):
            if min(len(one), len(texts[b])) >= SIMILARITY * max(len(one), len(texts[b])) and one[:3000] and set(one) & set(texts[b]):
                if len(one) > 1000 or longest_common(one, texts[b]) >= SIMILARITY * max(len(one), len(texts[b])):
                    root = [root[b] if r == root[a] else r for r in root]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert found == {k: min(j for j, r in enumerate(root) if r == root[k]) for k in range(len(texts))}


def test_successive_versions_share_a_class(spark):
    """Each version is near the one before it; the first and last have little in common."""
    versions = [words(70, 200)]
    for k in range(40):
        versions.append(edited(versions[-1], 3, k).split())
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(versions)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_near_copies_meet_in_a_large_family_of_one_template(spark):
    """All texts share seven tenths of their words; only the two of each pair are near each other."""
    template, rows = words(80, 175), []
    for k in range(200):
        own = words(1000 + k, 75)
        changed = [f"changed{k}" if at % 10 == 5 and at < 40 else word for at, word in enumerate(own)]
        rows += [(2 * k, " ".join(template + own)), (2 * k + 1, " ".join(template + changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {k: k // 2 * 2 for k in range(400)}


def test_one_document_of_each_class_stays(copies):
    kept = drop_near_duplicates(copies)
    assert kept.columns == copies.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, *range(100, 130), *range(200, 230), 300, 302, 303, 304, 305]


def test_operators_accept_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, source string, text string, n_chars long")
    assert remove_repeats(none).count() == near_duplicates(none).count() == drop_boilerplate(none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 150)}


def test_numbering_has_no_gaps_over_many_buckets(spark):
    df = spark.range(3000).selectExpr("id as row", "if(id % 3 = 0, 'a', 'b') as part")
    found = numbered(df, "part", "row", "number", 5_000_000).collect()
    for part, size in (("a", 1000), ("b", 2000)):
        assert sorted(r.number for r in found if r.part == part) == list(range(size))
