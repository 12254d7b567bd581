"""Near-duplicate documents by order min-hash and banded alignment.

A text is a sequence of five-word shingles, each with a number that tells repeated ones apart.
For each of several hash functions a sketch takes the two shingles of least hash and keeps them in
text order (Marcais and others, 2019). Equal sketches therefore mean shared shingles in the same
order, which is what few edits leave and mere common vocabulary does not.

Texts with an equal sketch form a bucket. Each is compared with the bucket's hubs, the texts that
share most with others, such as the original among its edited copies: copies are near it, though
often too far from each other. So the comparisons grow with the number of texts, not with the
square of a bucket. Each comparison aligns the words of the two texts within a band, and links that
hold are joined into classes.

Hubs do not settle a large bucket of texts that share a template, where two may be near each other
and no hub. A second turn therefore joins such texts on their rarest shingles: if all shingles are
sorted by how many texts hold them, texts that share SIMILARITY of them have one in common among the
first few (prefix filter; Chaudhuri and others, 2006). A template comes late in that order, so it
makes no pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import Runs, mix, slices, text_bytes
from tidewater.llm.components import connected_components
from tidewater.llm.staging import stored

SHINGLE = 5
# Least share of the longer text's words that lie on a common alignment.
SIMILARITY = 0.8
SKETCHES = 16
# Hubs of a bucket.
HUBS = 2
# Texts compared with one hub in a task.
COMPARED = 256
# Shingles are counted in 2^CELL_BITS cells, merged in pieces of 2^PIECE_BITS. Shingles that share a
# cell seem more frequent than they are, which costs comparisons but loses none.
CELL_BITS = 24
PIECE_BITS = 20

_LARGEST = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def labelled_shingles(words: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; the k-th occurrence of a shingle in a text has its own."""
    at, hashes = words.windows(SHINGLE)
    text = words.text[at]
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    begins = np.flatnonzero(fresh)
    occurrence = np.empty(len(at), np.uint64)
    occurrence[order] = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    return text, mix(hashes + occurrence * _STEP)


def order_sketches(text: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and SKETCHES values for each."""
    counts = np.bincount(text, minlength=texts)
    filled = np.flatnonzero(counts)
    sizes = counts[filled]
    begins = np.cumsum(sizes) - sizes
    out = np.empty((len(filled), SKETCHES), np.uint64)
    for k in range(SKETCHES if len(filled) else 0):
        hashes = mix(shingles, 7919 * (k + 1))
        least = np.minimum.reduceat(hashes, begins)
        one = np.flatnonzero(hashes == np.repeat(least, sizes))
        hashes[one] = _LARGEST
        two = np.flatnonzero(hashes == np.repeat(np.minimum.reduceat(hashes, begins), sizes))
        # Where equal hashes gave more than one place for a text, the first counts.
        one = one[np.searchsorted(one, begins)]
        two = two[np.searchsorted(two, begins)]
        out[:, k] = mix(shingles[np.minimum(one, two)] * _STEP + shingles[np.maximum(one, two)], k)
    return filled, out


def _lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    """Values in order of text as one list per text."""
    ends = np.cumsum(np.bincount(text, minlength=texts), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(1, np.int32), ends])), pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Runs(*text_bytes(batch.column("text")))
        filled, values = order_sketches(*labelled_shingles(words), batch.num_rows)
        sketches = _lists(np.repeat(filled, SKETCHES), values.ravel().view(np.int64), batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), sketches, pa.array(words.counts(), pa.int64())],
            ["doc_id", "text_key", "sketches", "words"])


def aligned_words(one: np.ndarray, other: np.ndarray, band: int) -> int:
    """Most words that two texts have in common in one order, none shifted by more than `band` places.

    Bit k of `open_places` tells that the count does not rise at word k of `one` (Hyyro, 2004).
    """
    places: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(one)) - 1
    near = (1 << 2 * band + 1) - 1
    open_places = every
    for k, word in enumerate(other.tolist()):
        if word in places:
            here = near << k - band if k > band else near >> band - k
            matched = open_places & places[word] & here
            open_places = (open_places + matched | open_places - matched) & every
    return len(one) - open_places.bit_count()


def word_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Words on the best common alignment, as a share of the longer text. A result under `least` may
    be too high: the alignment is left out where word counts alone show that it falls short."""
    longer, shorter = max(len(one), len(other)), min(len(one), len(other))
    if not longer or shorter < least * longer:
        return shorter / max(longer, 1)
    differ = np.flatnonzero(one[:shorter] != other[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(one[head - shorter or len(one):][::-1] != other[head - shorter or len(other):][::-1])
    tail = int(differ[0]) if len(differ) else shorter - head
    one, other = one[head:len(one) - tail], other[head:len(other) - tail]
    known, places = np.unique(np.concatenate([one, other]), return_inverse=True)
    counts = [np.bincount(part, minlength=len(known)) for part in (places[:len(one)], places[len(one):])]
    common = int(np.minimum(*counts).sum())
    if head + tail + common >= least * longer:
        # Few enough words are left out that none on the alignment is shifted further.
        common = aligned_words(places[:len(one)], places[len(one):], int((1 - least) * longer) + 1)
    return (head + tail + common) / longer


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order of hub and part, the hub's own text before those to compare with it."""
    at, hub_words = None, None
    for batch in slices(batches):
        words = Runs(*text_bytes(batch.column("text")))
        bounds = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
        links = []
        for row, (hub, part, node) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "node")))):
            own = words.hashes[bounds[row]:bounds[row + 1]]
            if node is None:
                at, hub_words = (hub, part), own.copy()
            elif at == (hub, part) and word_similarity(hub_words, own) >= SIMILARITY:
                links.append((node, hub))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["u", "v"])


def _with_key(df: DataFrame, column: str) -> DataFrame:
    """Add a second join key, so that Spark shuffles both sides and can split a frequent value."""
    return df.withColumn(f"{column}_key", F.hash(column))


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Columns node, words, slot, bucket and members for every bucket of two or more distinct texts.

    Besides single sketches, two successive ones together form a bucket, so that texts of one
    origin also meet within a large bucket of texts that only share a passage.
    """
    pair = F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda k: F.xxhash64(
        F.element_at("sketches", k + 1), F.element_at("sketches", (k + 1) % SKETCHES + 1)))
    buckets = (texts.filter(F.size("sketches") > 0)
               .select("node", "words", F.posexplode(F.concat("sketches", pair)).alias("slot", "bucket")))
    sizes = buckets.groupBy("slot", "bucket").agg(F.count("*").alias("members")).filter("members > 1")
    return (_with_key(buckets, "bucket").join(_with_key(sizes, "bucket"), ["slot", "bucket", "bucket_key"])
            .select("node", "words", "slot", "bucket", "members"))


def _part(hubs: int) -> Column:
    """Part of its bucket that a node is in. Each names its best member, so the best of all is always a hub."""
    return F.pmod(F.xxhash64("node"), F.lit(hubs)).alias("part")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Columns hub and node: the members of each bucket with its hubs, where their lengths allow a link.

    `members` has the columns node, words, slot, bucket and company, by which hubs are chosen. Of two
    hubs that meet, the one of more company is the hub, so that they are compared once.
    """
    best = F.max(F.struct("company", "node", "words"))
    chosen = (members.groupBy("slot", "bucket", _part(HUBS)).agg(best.alias("best"))
              .select("slot", "bucket", F.col("best.company").alias("hub_company"), F.col("best.node").alias("hub"), F.col("best.words").alias("hub_words")))
    one, other = _with_key(members, "bucket").alias("one"), _with_key(chosen, "bucket").alias("other")
    same = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("slot", "bucket", "bucket_key")]
    near = F.least("words", "hub_words") >= SIMILARITY * F.greatest("words", "hub_words")
    met = one.join(other, [*same, near, F.col("node") != F.col("hub")])
    swap = F.struct("company", "node") > F.struct("hub_company", "hub")
    return met.select(F.when(swap, F.col("node")).otherwise(F.col("hub")).alias("hub"),
                      F.when(swap, F.col("hub")).otherwise(F.col("node")).alias("node")).distinct()


def bucket_texts(keyed: DataFrame, texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Columns node and text of the texts in buckets; one of a text's copies gives it."""
    wanted = (texts.join(buckets.select("node").distinct(), "node", "left_semi")
              .select("node", "text_key", F.coalesce("doc_id", F.lit(-1)).alias("id")))
    return keyed.withColumn("id", F.coalesce("doc_id", F.lit(-1))).join(wanted, ["text_key", "id"]).select("node", "text")


def verified_links(bodies: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (hub, node) whose texts, taken from `bodies`, are near duplicates, as u and v.

    A hub's text is sent once for every COMPARED texts, not with each of them.
    """
    sizes = _with_key(pairs.groupBy("hub").agg(F.count("*").alias("compared")), "hub")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("compared") / COMPARED)).alias("part")
    pairs = _with_key(pairs, "hub").join(sizes, ["hub", "hub_key"]).select("hub", "node", part)
    hubs = pairs.select("hub", "part", F.lit(None).cast("long").alias("node"), F.col("hub").alias("wanted")).distinct()
    wanted = _with_key(hubs.unionAll(pairs.select("hub", "part", "node", F.col("node").alias("wanted"))), "wanted")
    told = (_with_key(bodies.withColumnRenamed("node", "wanted"), "wanted").join(wanted, ["wanted", "wanted_key"])
            .select("hub", "part", "node", "text"))
    return (told.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("node").asc_nulls_first())
            .mapInArrow(_verify, "u long, v long"))


def crowded_nodes(members: DataFrame) -> DataFrame:
    """Columns node and root of the texts that may be near another one that was not compared with
    them: members of buckets with several classes, and two or more texts that were no hubs."""
    open_buckets = (members.groupBy("slot", "bucket")
                    .agg((F.count("*") - F.size(F.collect_set(_part(HUBS)))).alias("others"),
                         F.min("root").alias("least"), F.max("root").alias("most"))
                    .filter("others > 1 and least < most").select("slot", "bucket"))
    return (_with_key(members, "bucket").join(_with_key(open_buckets, "bucket"), ["slot", "bucket", "bucket_key"])
            .select("node", "root").distinct())


def _cells(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - CELL_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of this task that hold shingles of each cell, up to 255, in pieces."""
    counts = np.zeros(1 << CELL_BITS, np.uint32)
    for batch in slices(batches):
        np.add.at(counts, _cells(labelled_shingles(Runs(*text_bytes(batch.column("text"))))[1]), 1)
    pieces = np.minimum(counts, 255).astype(np.uint8).reshape(-1, 1 << PIECE_BITS)
    filled = np.flatnonzero(pieces.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(filled.astype(np.int32)), pa.array([zlib.compress(pieces[k].tobytes(), 1) for k in filled], pa.binary())],
        ["piece", "counts"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counts, which arrive in order of piece, as their number of binary digits."""
    def digits(piece: int, total: np.ndarray) -> pa.RecordBatch:
        packed = zlib.compress(np.frexp(total.astype(np.float64))[1].astype(np.uint8).tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([packed], pa.binary())], ["piece", "counts"])

    current, total = None, None
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            if piece != current:
                if current is not None:
                    yield digits(current, total)
                current, total = piece, np.zeros(1 << PIECE_BITS, np.int64)
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
    if current is not None:
        yield digits(current, total)


def shingle_frequency(texts: DataFrame) -> np.ndarray:
    """For each cell the binary digits of its count: 1 where only one text holds a shingle of it."""
    merged = (texts.select("text").mapInArrow(_count, "piece int, counts binary")
              .repartition("piece").sortWithinPartitions("piece").mapInArrow(_merge, "piece int, counts binary"))
    out = np.zeros((1 << CELL_BITS - PIECE_BITS, 1 << PIECE_BITS), np.uint8)
    for row in merged.toLocalIterator():
        out[row["piece"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint8)
    return out.ravel()


def _rarest(shared):
    """The first shingles of each text in order of frequency, without those no other text has.
    `rest` counts the text's shingles from there on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in slices(batches):
            text, shingles = labelled_shingles(Runs(*text_bytes(batch.column("text"))))
            holders = frequency[_cells(shingles)]
            order = np.lexsort((shingles, holders, text))
            text, shingles, holders = text[order], shingles[order], holders[order]
            size = np.bincount(text, minlength=batch.num_rows)
            rest = np.cumsum(size)[text] - np.arange(len(text))
            size = size[text]
            kept = (rest >= SIMILARITY * size - 1e-6) & (holders > 1)
            row = text[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[kept].view(np.int64)), batch.column("node").take(pa.array(row)), batch.column("root").take(pa.array(row)),
                 pa.array(rest[kept].astype(np.int32)), pa.array(size[kept].astype(np.int32))],
                ["shingle", "node", "root", "rest", "size"])
    return run


def rare_pairs(crowd: DataFrame) -> DataFrame:
    """All pairs (hub, node) of different roots that share SIMILARITY of their shingles, and some others.

    `crowd` has the columns node, root and text. Texts of n and m shingles are near only if they
    share SIMILARITY / (1 + SIMILARITY) * (n + m). So many must be left in both texts from the first
    common shingle on, and in the shorter text that is a place among its first ninth.
    """
    shared = crowd.sparkSession.sparkContext.broadcast(shingle_frequency(crowd))
    held = stored(crowd.mapInArrow(_rarest(shared), "shingle long, node long, root long, rest int, size int"), "near-rarest")
    # A shingle's largest class is never joined with itself, however many texts it has.
    largest = (held.groupBy("shingle", "root").agg(F.count("*").alias("texts"))
               .groupBy("shingle").agg(F.max(F.struct("texts", "root"))["root"].alias("largest"), F.count("*").alias("roots"))
               .filter("roots > 1").drop("roots"))
    held = (_with_key(held, "shingle").join(_with_key(largest, "shingle"), ["shingle", "shingle_key"])
            .withColumn("outside", F.col("root") != F.col("largest")).drop("largest"))
    needed = lambda sizes: F.lit(SIMILARITY / (1 + SIMILARITY)) * sizes - 1e-6
    short = held.filter(F.col("rest") >= needed(2 * F.col("size"))).alias("short")
    sides = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    long = held.withColumn("side", F.explode(sides)).alias("long")
    same = [F.col(f"short.{c}") == F.col(f"long.{c}") for c in ("shingle", "shingle_key")]
    ordered = F.struct("short.size", "short.node") < F.struct("long.size", "long.node")
    enough = F.least("short.rest", "long.rest") >= needed(F.col("short.size") + F.col("long.size"))
    return (short.join(long, [*same, F.col("short.outside") == F.col("long.side"), F.col("short.root") != F.col("long.root"), ordered, enough])
            .select(F.col("long.node").alias("hub"), F.col("short.node").alias("node")).distinct())


def _as_links(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("node").alias("u"), F.col("root").alias("v"))


def linked_texts(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """Columns node and root, one root for each class, for every text that has a near duplicate."""
    buckets = stored(shared_buckets(texts), "near-buckets")
    company = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    members = buckets.join(company, "node")
    bodies = stored(bucket_texts(keyed, texts, buckets), "near-bodies")
    links = stored(verified_links(bodies, stored(candidate_pairs(members), "near-pairs")), "near-links")
    roots = connected_components(links)
    members = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    crowd = _with_key(crowded_nodes(members), "node")
    crowd = stored(_with_key(bodies, "node").join(crowd, ["node", "node_key"]).select("node", "root", "text"), "near-crowd")
    if crowd.isEmpty():
        return roots
    more = stored(verified_links(bodies, stored(rare_pairs(crowd), "near-pairs")), "near-links")
    return roots if more.isEmpty() else connected_components(more.unionAll(_as_links(roots)))


def _text_key() -> Column:
    return F.md5(F.col("text").cast("binary"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with its class of near duplicates.

    Texts are near duplicates when SIMILARITY of the longer one's words, taken as they are, lie on
    one alignment with the other's. Pairs that share SIMILARITY of their five-word shingles are found
    for sure once their sketches meet; of those with more scattered edits, that share a third of
    them, about one in seven shares no sketch and is found only through other texts. Classes also join what is linked through others. Returns doc_id,
    text_key (a digest of the text), class_id (least doc_id of the class), class_size (documents),
    and kept, true for one document of each class, that with the least doc_id.

    One row for each input row. Equal texts always share a class, also texts of fewer than five
    words, which have no other near duplicates. Null texts are each a class of their own. Null
    doc_ids come last in a class, and a class of nothing else has a null class_id.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), _text_key().alias("text_key"), F.col("text").cast("string"))
    rows = stored(keyed.mapInArrow(_sketch, "doc_id long, text_key string, sketches array<long>, words long")
                  .withColumn("row", F.monotonically_increasing_id()), "near-sketches")
    known = rows.filter("text_key is not null")
    texts = stored(known.groupBy("text_key").agg(
        F.min("row").alias("node"), F.min_by("doc_id", "row").alias("doc_id"), F.min_by("sketches", "row").alias("sketches"),
        F.min("words").alias("words")), "near-texts")
    roots = linked_texts(keyed, texts)
    classes = (texts.select("text_key", "node").join(roots, "node", "left")
               .select("text_key", F.hash("text_key").alias("key"), F.coalesce("root", "node").alias("root")))
    member = (rows.drop("sketches", "words").withColumn("key", F.hash("text_key")).join(classes, ["text_key", "key"], "left")
              .select("doc_id", "text_key", "row", F.coalesce("root", "row").alias("root")))
    member = stored(member, "near-members")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    summary = (member.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"),
                                          F.min(order)["row"].alias("first_row"))
               .withColumn("key", F.hash("root")))
    return (member.withColumn("key", F.hash("root")).join(summary, ["root", "key"])
            .select("doc_id", "text_key", "class_id", "class_size", (F.col("row") == F.col("first_row")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all their columns, one of each class: that which near_duplicates() keeps.

    Rows with null texts all stay; of rows that are stored twice, one stays."""
    same_row = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.coalesce(_text_key(), F.lit(""))]
    kept = near_duplicates(docs).filter("kept").select(
        F.coalesce("doc_id", F.lit(-1)).alias("_kept_id"), F.coalesce("text_key", F.lit("")).alias("_kept_key")).distinct()
    left = docs.withColumns({"_kept_id": same_row[0], "_kept_key": same_row[1]})
    # A row may also be stored twice, doc_id and text alike.
    turn = F.row_number().over(Window.partitionBy("_kept_id", "_kept_key").orderBy("_kept_id"))
    return (left.join(kept, ["_kept_id", "_kept_key"], "left_semi").withColumn("_turn", turn)
            .filter("_turn = 1 or text is null").select(*docs.columns))
