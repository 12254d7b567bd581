"""Tokenizers and integer parsing on random strings, against plain Python statements of the rules."""

import random
import re

from pyspark.sql import functions as F

from tidewater.functions import space_tokens, strict_int, whitespace_words
from tidewater.functions.text import drop_one_trailing_cr, month_label, is_month_label

ALPHABET = ["a", "B", "7", "-", "+", ",", ".", " ", " ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　",
            "好", "１", "\x00", "0", "1", "2", "9"]


def _strings(seed, n=500, max_len=12):
    rng = random.Random(seed)
    return [("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_len))),) for _ in range(n)]


def _python_words(s):
    return re.findall(r"[^ \t\n\r\f]+", s)


def _python_space_tokens(s):
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s != "" and s.strip(" ") == "":
        return []
    return parts


def _python_strict_int(s):
    body = s.strip("".join(chr(c) for c in range(0x21)))
    if re.fullmatch(r"[+-]?[0-9]+", body, flags=re.ASCII) and -2 ** 31 <= int(body) < 2 ** 31:
        return int(body)
    return None


def _python_month_valid(s):
    line = s[:-1] if s.endswith("\r") else s
    label = line.strip(" \t")
    return re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", label, flags=re.ASCII) is not None


def test_tokenizers_on_random_strings(spark):
    rows = _strings(11)
    df = spark.createDataFrame(rows, "s string").select(
        "s", whitespace_words(F.col("s")).alias("w"), space_tokens(F.col("s")).alias("t"))
    for r in df.collect():
        assert r.w == _python_words(r.s), repr(r.s)
        assert r.t == _python_space_tokens(r.s), repr(r.s)


def test_strict_int_on_random_strings(spark):
    rng = random.Random(5)
    rows = _strings(12) + [(f"{rng.choice(['', ' ', '+', '-', chr(9)])}{rng.randint(0, 10 ** rng.randint(1, 11))}",)
                           for _ in range(300)]
    df = spark.createDataFrame(rows, "s string").select("s", strict_int(F.col("s")).alias("i"))
    for r in df.collect():
        assert r.i == _python_strict_int(r.s), repr(r.s)


def test_month_labels_on_random_strings(spark):
    rng = random.Random(3)
    pieces = ["2017", "-", "09", "13", "00", "1", " ", "\t", "\r", "/", "１"]
    rows = [("".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))),) for _ in range(600)]
    rows += [("2018-02\r",), (" 2018-02",), ("2018-02\r\r",), ("\t2018-12 ",)]
    label = month_label(F.col("s"))
    df = spark.createDataFrame(rows, "s string").select(
        "s", is_month_label(label).alias("valid"), drop_one_trailing_cr(F.col("s")).alias("line"))
    for r in df.collect():
        assert r.valid == _python_month_valid(r.s), repr(r.s)
        assert r.line == (r.s[:-1] if r.s.endswith("\r") else r.s)
