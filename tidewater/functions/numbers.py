"""Strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 are trimmed from both ends before parsing, as a line-oriented
# feed trims padding and control characters.
_EDGE_CONTROL = "".join(chr(c) for c in range(0x21))


def strict_int(field: Column) -> Column:
    """ASCII decimal 32-bit integer with optional sign, else NULL.

    Decimals, blanks, full-width digits and values outside the int range are NULL.
    """
    text = F.btrim(field, F.lit(_EDGE_CONTROL))
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def digits_count(text: Column) -> Column:
    """A count written as ASCII digits (surrounding spaces allowed) that fits a bigint, else NULL."""
    body = F.btrim(text, F.lit(" "))
    return F.when(body.rlike(r"^[0-9]+\z"), body.try_cast("bigint"))
