"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier per bit, linear in byte trigrams, tells the
languages with that bit from the others. A text's language is the one whose codeword loses least
against all the classifiers' verdicts, so single wrong verdicts are corrected; bits that part the
languages well weigh more. A runner-up that loses hardly more marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import slices, text_bytes

UNKNOWN = "und"
# Trigrams are hashed to this many features.
FEATURES = 1 << 16
# Least difference in loss between the best two languages of an unambiguous text.
CLEAR_MARGIN = 0.5

# Bytes as the classifiers see them: marks and digits are spaces, letters as they are.
_SEEN = np.arange(256, dtype=np.uint32)
_SEEN[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray       # languages x bits, -1 or 1
    classifiers: np.ndarray  # bits x features: log odds of a trigram
    weights: np.ndarray     # bits


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The feature of the trigram that starts at each byte but the last two."""
    seen = _SEEN[data]
    return ((seen[:-2] << 16 | seen[1:-1] << 8 | seen[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First trigram of each text, and the one after its last."""
    return bounds[:-1], np.maximum(bounds[1:] - 2, bounds[:-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        if len(data) < 3:
            continue
        languages = batch.column("lang").dictionary_encode()
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[:-2]
        whole = np.arange(len(row)) + 2 < bounds[row + 1]  # trigrams within one text
        place = languages.indices.to_numpy()[row[whole]] * np.int64(FEATURES) + _trigrams(data)[whole]
        counts = np.bincount(place, minlength=len(languages.dictionary) * FEATURES).reshape(-1, FEATURES)
        for language, n in zip(languages.dictionary.to_pylist(), counts):
            totals[language] = totals.get(language, 0) + n
    for language, total in totals.items():
        feature = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(feature), pa.string()), pa.array(feature.astype(np.int32)), pa.array(total[feature])],
            ["lang", "feature", "n"])


def codewords(languages: int) -> np.ndarray:
    """Distinct rows of -1 and 1, one per language, that differ in many places.

    Up to six languages get every way to part them in two; more get the best of many random
    codes by the least distance between two codewords.
    """
    if languages <= 6:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random, best, widest = np.random.default_rng(1), None, -1
    for _ in range(200):
        codes = random.choice([-1, 1], (languages, 8 * int(np.ceil(np.log2(languages)))))
        apart = codes.shape[1] - codes @ codes.T
        least = apart[~np.eye(languages, dtype=bool)].min()
        if least > widest and (np.abs(codes.sum(0)) < languages).all():
            best, widest = codes, least
    return best


def train(labelled: DataFrame) -> Model:
    """Learn from the columns text and lang of all rows where neither is null.

    Trigrams are counted in Spark; the driver gets at most FEATURES counts per language. Each
    language counts the same, however many texts it has.
    """
    rows = labelled.filter("text is not null and lang is not null").select(F.lower("text").alias("text"), "lang")
    counts = (rows.mapInArrow(_count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return Model([], np.zeros((0, 0)), np.zeros((0, FEATURES), np.float32), np.zeros(0))
    shares = np.full((len(languages), FEATURES), 0.01)
    shares[[languages.index(x) for x in counts["lang"]], counts["feature"]] += counts["n"]
    shares /= shares.sum(1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.array([shares[bit == sign].mean(0) if (bit == sign).any() else shares.mean(0) for bit in codes.T])
    ones, others = side(1), side(-1)
    odds = np.log(ones) - np.log(others)
    parted = ((ones - others) * odds).sum(1)
    weights = parted / parted.sum() if parted.sum() else np.ones(len(parted)) / len(parted)
    return Model(languages, codes, odds.astype(np.float32), weights)


def _losses(data: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Per text and language the weighted logistic loss of its codeword."""
    starts, stops = _bounds(bounds)
    n = np.maximum(stops - starts, 1)
    margins = np.zeros((len(starts), len(model.weights)))
    if len(data) >= 3:
        features = _trigrams(data)
        for bit, odds in enumerate(model.classifiers):
            summed = np.concatenate([[0.0], np.cumsum(odds[features], dtype=np.float64)])
            at = np.minimum([starts, stops], len(features))
            margins[:, bit] = (summed[at[1]] - summed[at[0]]) / np.sqrt(n)
    return np.logaddexp(0, -margins[:, None, :] * model.codes[None]) @ model.weights


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row doc_id, lang_pred, score between 0 and 1, and whether the text is ambiguous.

    The whole text counts and nothing else. Null texts, texts without a letter, and all texts
    when nothing was learned are `und` with score 0. One row for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches):
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best = np.full(batch.num_rows, len(names) - 1)
            score, close = np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            if model.languages:
                losses = _losses(*text_bytes(batch.column("text")), model)
                ordered = np.sort(losses, 1)
                best = np.where(known, losses.argmin(1), best)
                score = np.where(known, 1 / np.exp(ordered[:, :1] - losses).sum(1), 0.0)
                if len(model.languages) > 1:
                    close = ordered[:, 1] - ordered[:, 0] < CLEAR_MARGIN
                else:
                    close[:] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(close | ~known)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
