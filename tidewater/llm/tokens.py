"""Token ids of whole texts, each distinct word encoded once per task.

For tokenizers that never join characters across white space. The vocabulary file travels with
the job, so executors need no copy of their own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

VOCABULARY = "word_bpe_49k.json"
# Distinct words kept by one Python process, some 150 bytes each.
CACHED_WORDS = 250_000


def vocabulary(spark: SparkSession, path: str | None = None):
    """The tokenizer file for use inside tasks; by default VOCABULARY in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(zlib.compress(file.read()))


@lru_cache(maxsize=2)
def encoder(packed: bytes) -> Encoder:
    """The encoder of a vocabulary, kept for the next tasks of the same Python process."""
    return Encoder(packed)


class WordMerger:
    """Byte-pair encoding of many plain words in one call.

    tiktoken merges several times faster than tokenizers, with the same result: it always joins
    the pair of least id, and the ids of such a vocabulary follow the order of its merges. The mark
    that ends a word is one more byte here, END, and the first merge joins it to the last letter.
    """

    END = "\x01"
    # Printable ASCII and Latin letters, which composing characters leaves as they are.
    PLAIN = re.compile(rb"^[\x21-\x7e\x80-\xbf\xc3-\xc9]+$", re.MULTILINE)

    def __init__(self, spec: dict):
        import regex
        import tiktoken

        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        to_byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>") or token
                ranks[bytes(map(to_byte.get, word)) + self.END.encode() * (word != token)] = number
        self._merger = tiktoken.Encoding("words", pat_str=f"[^{self.END}]*{self.END}", mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile("\n|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._break = self._merger.encode_ordinary("\n" + self.END)[0]
        self._special = re.compile(b"|".join(re.escape(token.encode()) for token in special) or b"$^")

    @staticmethod
    def serves(spec: dict) -> bool:
        """Whether a tokenizer lower-cases, splits by one pattern and marks the ends of words."""
        steps = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        return spec["model"].get("end_of_word_suffix") == "</w>" and steps == ["NFC", "Replace", "Lowercase"]

    def encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of those of the words that are plain."""
        plain = self.PLAIN.findall(b"\n".join(words))
        if self._special.search(b"\n".join(plain)):
            plain = [word for word in plain if not self._special.search(word)]
        if not plain:
            return {}
        parts = self._split(b"\n".join(plain).decode().lower())
        ids = np.array(self._merger.encode_ordinary(self.END.join(parts) + self.END), "<u4")
        ends = (4 * np.flatnonzero(ids == self._break)).tolist()
        packed = ids.tobytes()
        return {word: packed[start:end] for word, start, end in zip(plain, [0, *(end + 4 for end in ends)], [*ends, len(packed)])}


class Encoder:
    def __init__(self, packed: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        text = zlib.decompress(packed).decode()
        self._tokenizer = Tokenizer.from_str(text)
        spec = json.loads(text)
        self._merger = WordMerger(spec) if WordMerger.serves(spec) else None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Per text its ids as little-endian 32-bit numbers; a null text has none."""
        # bytes.split() cuts at ASCII white space alone.
        words = [(text.as_py() or "").encode().split() for text in texts]
        new = list(set().union(*words).difference(self._known))
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = list(set().union(*words))
        if self._merger:
            self._known.update(self._merger.encode(new))
        others = [w for w in new if w not in self._known]
        encoded = self._tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self._known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded))
        return [b"".join(map(self._known.__getitem__, w)) for w in words]
