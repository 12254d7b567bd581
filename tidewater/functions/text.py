"""Tokenizers and line clean-up as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these five: space, tab, line feed,
# carriage return and form feed. Vertical tab, no-break space and ideographic space are
# word characters, so this is deliberately narrower than `\s`.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# A month label: four ASCII digits, a dash and a month 01 to 12; `\z` is the absolute end,
# because `$` would also match before a final line terminator.
MONTH_LABEL_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def whitespace_words(text: Column) -> Column:
    """Words of a text: maximal runs of non-delimiters; never empty tokens. NULL stays NULL."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def drop_one_trailing_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the end of a line (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def space_tokens(line: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty fields and dropping trailing ones.

    `""` gives one empty token, a non-empty line of only spaces gives none, and `a  b` gives
    `a`, ``, `b`. Tabs and other characters stay inside tokens.
    """
    body = F.regexp_replace(line, r" +\z", "")
    return F.when((line != "") & (body == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, " ")
    )


def split_once(line: Column, sep: str = ",") -> tuple[Column, Column]:
    """Cut a line at the first separator into (key, payload); no separator gives a NULL payload."""
    parts = F.split(line, sep, 2)
    return F.get(parts, 0), F.get(parts, 1)


def month_label(line: Column) -> Column:
    """The label of a month line: one trailing CR removed, spaces and tabs trimmed at both ends."""
    return F.btrim(drop_one_trailing_cr(line), F.lit(" \t"))


def is_month_label(label: Column) -> Column:
    return F.coalesce(label.rlike(MONTH_LABEL_PATTERN), F.lit(False))
